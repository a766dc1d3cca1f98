"""Repeated byte strings against a plain search over all of them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from filmlytics.llm.suffix_dedup import LENGTH, refined_buckets, remove_repeated_strings, repeated_string_digest


def by_hand(rows):
    """doc_id -> (n_bytes, n_removed, n_spans, kept) of (doc_id, text) rows."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            s = data[i:i + LENGTH]
            first[s] = min(doc, first.get(s, doc))
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_rows(seed, n=120):
    """Texts made up for the test: random syllables with passages copied between them."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(["an", "é", "to", "ra", "ß", "x"]) for _ in range(rnd.randint(1, 4)))
    shared = [" ".join(word() for _ in range(rnd.randint(5, 40))) for _ in range(8)]
    rows = []
    for i in range(n):
        parts = [" ".join(word() for _ in range(rnd.randint(0, 30))) for _ in range(3)]
        for _ in range(rnd.randint(0, 2)):
            s = rnd.choice(shared)
            a = rnd.randint(0, len(s) // 2)
            parts.insert(rnd.randint(0, 3), s[a:a + rnd.randint(30, 200)])
        rows.append((i * 3 % n + (i * 3 // n) * 1000, "".join(parts)))
    return rows + [(5001, None), (5002, ""), (5003, "a" * 400), (5004, "b" + "a" * 120), (5005, rows[3][1]),
                   (5006, rows[3][1] * 3), (5007, " ".join(t for _, t in rows[:40]))]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_plain_search(spark, seed):
    rows = made_up_rows(seed)
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()} == by_hand(rows)


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_buckets_are_in_the_order_of_their_strings(letters):
    rnd = np.random.default_rng(letters)
    data = rnd.integers(0, letters, 1500).astype(np.uint8)
    data = np.concatenate([data, data[100:900], np.zeros(300, np.uint8), data[:200]])
    at = np.sort(rnd.choice(len(data) - LENGTH + 1, 1200, replace=False))
    buckets, strings = refined_buckets(data, at), [data[i:i + LENGTH].tobytes() for i in at]
    assert [strings[i] for i in np.argsort(buckets, kind="stable")] == sorted(strings)
    assert len(set(buckets.tolist())) == len(set(strings))


def test_digest_of_a_folder(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = {d: (*v[:3], hashlib.sha256(v[3]).hexdigest()) for d, v in by_hand(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in repeated_string_digest(spark, small).collect()} == want


def test_odd_tables(spark):
    text = "The same made-up sentence, which is longer than fifty bytes, stands here."
    rows = [(1, text, "x", 7), (1, text, "x", 7), (None, text, None, 8), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, _n int")
    got = {(r.doc_id, r.n_removed, r._n) for r in remove_repeated_strings(docs).collect()}
    assert got == {(1, 0, 7), (None, len(text), 8), (2, 0, None)}
    empty = spark.createDataFrame([], T.StructType.fromJson(docs.schema.jsonValue()))
    assert remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("doc", [None, 7])
def test_rows_that_share_an_id_lose_only_their_own_repeats(spark, doc):
    # Texts made up for the test: one row repeats an earlier document, the other of equal length repeats nothing.
    said, other = ("".join(f"{w}{i} " for i in range(40)) for w in ("said", "else"))
    docs = spark.createDataFrame([(1, said), (doc, said), (doc, other)], "doc_id long, text string").repartition(3)
    got = sorted((r.n_removed, bytes(r.kept).decode()) for r in remove_repeated_strings(docs).collect())
    assert got == [(0, other), (0, said), (len(said), "")]
