"""Repeated passages against a plain search over all runs of words."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from filmlytics.llm.passage_dedup import WINDOW, remove_repeated_passages, repeated_passage_digest


def by_hand(rows):
    """doc_id -> (n_words, n_removed, kept) of (doc_id, text) rows."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d, w in words.items():
        for i in range(len(w) - WINDOW + 1):
            s = tuple(w[i:i + WINDOW])
            first[s] = min(d, first.get(s, d))
    out = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - WINDOW + 1):
            if first[tuple(w[i:i + WINDOW])] < d:
                gone[i:i + WINDOW] = [True] * WINDOW
        out[d] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search(spark, seed):
    # Texts made up for the test, with passages copied between them.
    rnd = random.Random(seed)
    some = lambda n: [rnd.choice(["an", "é", "to", "ra", "ß", " "]) for _ in range(n)]
    shared = [some(rnd.randint(40, 160)) for _ in range(6)]
    rows = [(900, None), (901, " \n\t"), (902, "to " * 300), (903, "to " * 80 + "ra"), (904, " " + "to\n" * 60)]
    for i in range(150):
        words = some(rnd.randint(0, 80))
        for s in rnd.sample(shared, rnd.randint(0, 2)):
            a = rnd.randint(0, len(s) // 3)
            words += s[a:a + rnd.randint(30, 150)] + some(rnd.randint(0, 40))
        rows.append((i * 7 % 151, "".join(w + rnd.choice([" ", "\n", "  "]) for w in words)))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == by_hand(rows)


def test_digest_of_a_folder(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = {d: (*v[:2], hashlib.sha256(v[2].encode()).hexdigest()) for d, v in by_hand(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passage_digest(spark, small).collect()} == want


def test_odd_tables(spark):
    text = "word " * 3 + " ".join(map(str, range(60)))
    rows = [(1, text, "x"), (1, text, "x"), (None, text, None), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, 0), (None, 63), (2, 0)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc", [None, 7])
def test_rows_that_share_an_id_lose_only_their_own_repeats(spark, doc):
    # Texts made up for the test: one row repeats an earlier document, the other of equal length repeats nothing.
    said, other = (" ".join(f"{w}{i}" for i in range(70)) for w in ("said", "else"))
    docs = spark.createDataFrame([(1, said), (doc, said), (doc, other)], "doc_id long, text string").repartition(3)
    got = sorted((r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, other), (0, said), (70, "")]
