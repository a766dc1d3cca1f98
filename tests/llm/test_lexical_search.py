"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from filmlytics.llm import lexical_search
from filmlytics.llm.lexical_search import best_documents, documents_for_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items):
    """(item, rank, document, score), told plainly."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    documents, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 100 - 75 + 75 * c.total() * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score:
                scored.append((-score, doc))
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    return sorted(out)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    # Made-up texts: frequent and rare terms, copies with equal scores, marks between terms.
    rnd = random.Random(7)
    words = [rnd.choice(["w", "É", "Wort", "漢"]) + str(i) for i in range(300)]
    text = lambda n: rnd.choice([" ", "-", "\n"]).join(words[int(299 * rnd.random() ** 3)] for _ in range(n))
    texts = [text(rnd.choice([0, 1, 5, 40, 300])) for _ in range(500)] + ["", None, "?!", "a" * 5000 + " w1"]
    docs = [(i, rnd.choice(texts)) for i in rnd.sample(range(9000), 900)]
    items = [(i, text(rnd.choice([1, 3, 12, 60]))) for i in range(40)] + [(90, "nowhere"), (91, "..")]
    want = plain_ranking(docs, items)
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
              spark.createDataFrame(items, "item_id int, text string"))
    for first in (0.02, 0.5):
        monkeypatch.setattr(lexical_search, "FIRST", first)
        assert sorted(tuple(r) for r in best_documents(*frames).collect()) == want
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2000)
    assert sorted(tuple(r) for r in best_documents(*frames).collect()) == want


def test_sample_folder(spark, small):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in documents_for_items(spark, small).collect()) == plain_ranking(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "red fox", 1), (4, "red fox", 1), (4, "red fox", 1), (5, None, 1), (6, "hen", 1)],
                                 "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (1, "RED"), (None, "hen"), (2, None)], "item_id long, text string")
    got = [tuple(r) for r in best_documents(docs, items).collect()]
    assert sorted((i or 0, k, d) for i, k, d, _ in got) == [(0, 1, 6), (1, 1, 4), (1, 2, 4), (1, 3, None)]
    assert best_documents(docs.limit(0), items).count() == 0 == best_documents(docs, items.limit(0)).count()
