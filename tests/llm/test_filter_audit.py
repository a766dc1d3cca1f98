"""The filter audit against filters that are run one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from filmlytics.llm.filter_audit import audit_filters, filter_interactions


def failures(rows):
    """The letters of the filters that each (doc_id, text) fails, told plainly."""
    first = {}
    for doc, text in rows:
        first[text or ""] = min(first.get(text or "", doc), doc)
    out = []
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({f for f, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc > first[text])) if bad})
    return out


def one_after_the_other(rows, labels):
    """All figures, by running the filters in each order over (doc_id, text, lang)."""
    fails, want = failures([r[:2] for r in rows]), {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left_before, left = left, [d for d in left if f not in d[1]]
                total[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - sum(f in d[1] for d in left_before),
                    sum(d[1] == {f} for d in docs), *(sum(labels.get(d[0], (0, 0))[k] == 1 for d in gone) for k in (0, 1))]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(total[order[step - 1]])
    return want


def results(df):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in df.collect()}


def test_equals_filters_run_in_turn(spark):
    # Made-up texts that fail the filters in many combinations, with copies across languages.
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = [None, "", "É " * 120, "#", "AB cd " * 20]
    for _ in range(60):
        some = rnd.sample(words, rnd.choice([60, 99, 100, 130])) + rnd.choices(words[:3], k=rnd.choice([0, 20, 60]))
        texts.append(rnd.choice([" ", "\n", "  ", "  "]).join(some) + rnd.choice(["", " #", "|", " ABC" * 30]))
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", "", None])) for i in rnd.sample(range(1000), 250)]
    labels = {r[0]: (rnd.choice([0, 1, None]), rnd.choice([0, 1])) for r in rows if rnd.random() < 0.6}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, lang string, mask string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert results(audit_filters(docs, marks)) == one_after_the_other(rows, labels)


def test_sample_folder(spark, small):
    rows = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    assert results(filter_interactions(spark, small)) == one_after_the_other(rows, labels)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x", None), (None, "x", None), (3, "x", None), (3, "x", None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = results(audit_filters(docs, labels))
    # All four fail A, three of them E too, so A comes first for these in half of the 120 orders.
    assert len(got) == 600 and got["", "EABCD", 1][:2] == [1, 3] and got["", "AEBCD", 1] == [0, 4, 0, 1, 2, 2, 120 + 3 * 60]
    assert audit_filters(docs.limit(0), labels).count() == 0 and len(results(audit_filters(docs, labels.limit(0)))) == 600
