"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

from filmlytics.llm import near_dedup
from filmlytics.llm.components import components
from filmlytics.llm.near_dedup import near_duplicate_groups, near_duplicates, without_near_duplicates


def by_hand(rows):
    """doc_id -> (n_shingles, component_id, kept) of (doc_id, text) rows."""
    sets = {}
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    holds = {}
    for d, s in sets.items():
        for x in s:
            holds.setdefault(x, []).append(d)
    pairs = {p for ds in holds.values() for p in combinations(sorted(ds), 2)}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d
    for a, b in pairs:
        i = len(sets[a] & sets[b])
        if 100 * i >= 75 * (len(sets[a]) + len(sets[b]) - i):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_equals_all_pairs(spark):
    # Texts made up for the test: chains of edited copies, so that links lead on.
    rnd = random.Random(5)
    some = lambda n: [rnd.choice("abcdefghijklmnop") + rnd.choice("Aeiou") for _ in range(n)]
    rows, k = [(9000, None), (9001, " \n"), (9002, "One two"), (9003, "one  TWO"), (9004, "É two"), (9005, "é two")], 0
    for _ in range(40):
        words = some(rnd.randint(3, 200))
        for _ in range(rnd.randint(1, 12)):
            words = list(words)
            for _ in range(rnd.randint(0, 1 + len(words) // 60)):
                words[rnd.randrange(len(words))] = some(1)[0]
            rows.append((k * 37 % 1009, " ".join(words)))
            k += 1
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == by_hand(rows)


def test_blocks_of_a_bucket_meet(spark, monkeypatch):
    # Made-up texts that differ in one or two of 60 words, so that pairs lie on both sides of the limit.
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 100)
    rnd = random.Random(3)
    base, rows = [f"w{i}" for i in range(60)], []
    for k in range(60):
        words = list(base)
        for i in rnd.sample(range(0, 60, 6), rnd.choice((1, 2, 2))):
            words[i] = f"x{k}"
        rows.append((k, " ".join(words)))
    want = by_hand(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()} == want
    rows = docs.selectExpr("doc_id", "text", "doc_id as _row")
    classes = rows.mapInArrow(near_dedup._signatures, near_dedup._SIGNATURE)
    sets = rows.mapInArrow(near_dedup._sets, "_row long, shingles array<long>")
    alone = rows.selectExpr("1L as bucket", "_row", "_row as component")
    found = {r.node: r.component for r in components(near_dedup._links_across(sets, classes, alone)).collect()}
    assert {d: found.get(d, d) for d in want} == {d: c for d, (_, c, _) in want.items()}


def test_groups_of_a_folder(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(spark, small).collect()} == by_hand(rows)


def test_odd_tables(spark):
    text = "a made up text of some words that stands here twice"
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 6), (2, None, None)],
                                 "doc_id long, text string, component_id int")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(1, 7, 1, False), (1, 7, 1, True), (2, 0, 2, True), (None, 7, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_alone(spark):
    # Texts made up for the test: copies and texts of their own, with shared and missing ids.
    a, b, c, d = (" ".join(f"{w}{i}" for i in range(30)) for w in "abcd")
    docs = spark.createDataFrame([(5, a), (None, a), (None, b), (None, c), (None, c), (7, d), (7, d), (7, b), (3, a + " x")],
                                 "doc_id long, text string").repartition(3)
    kept = sorted((tuple(r) for r in without_near_duplicates(docs).collect()), key=str)
    assert kept == [(3, a + " x"), (7, b), (7, d), (None, c)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(100, 100), (101, 100), (102, 100)}
