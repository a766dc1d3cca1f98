"""Text measures against plain Python, and host verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter
from statistics import pvariance

from filmlytics.llm.quality_rules import document_verdicts, host_verdicts, judge_documents


def by_hand(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            n < 50 or 100 * len(inside) > 50 * n)


def measured(df):
    return {r.doc_id: tuple(r)[1:7] for r in df.collect()}


def test_measures(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert measured(document_verdicts(spark, small)) == {d: by_hand(t) for d, t in rows}


def test_measures_of_odd_texts(spark):
    rnd = random.Random(2)
    texts = [None, "", " ", "\n\n", "a", "a a a", "a a a a", "a b a b a b", "é é\x0b€ <|>  x", "x\n x\nx\n\nx"]
    texts += [" ".join(rnd.choice("ab\n") for _ in range(rnd.randint(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words int")
    assert measured(judge_documents(docs)) == {i: by_hand(t) for i, t in enumerate(texts)}
    assert judge_documents(docs.limit(0)).count() == 0


def test_hosts_are_judged_by_their_rates(spark):
    # Ten ordinary hosts, one that fails nearly always, and one with a single failed document.
    rows = [(f"h{h}", i % 10 == 0) for h in range(10) for i in range(200)]
    rows += [("bad", i % 50 > 0) for i in range(500)] + [("new", True)]
    got = {r.source: r for r in host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert [s for s, r in got.items() if r.host_failed] == ["bad"]
    assert got["h0"].failure_rate < got["new"].failure_rate < got["bad"].failure_rate


def test_host_rates_equal_the_formula(spark):
    rnd = random.Random(5)
    hosts = {f"h{h}": [rnd.random() < h / 12 for _ in range(rnd.randint(1, 60))] for h in range(12)}
    rows = [(h, f) for h, failed in hosts.items() for f in failed]
    got = {r.source: r for r in host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    mean = sum(f for _, f in rows) / len(rows)
    rates = [sum(f) / len(f) for f in hosts.values()]
    chance = mean * (1 - mean) * sum(1 / len(f) for f in hosts.values()) / len(hosts)
    weight = max(1, mean * (1 - mean) / max(1e-6, pvariance(rates) - chance) - 1)
    for host, failed in hosts.items():
        rate = (sum(failed) + mean * weight) / (len(failed) + weight)
        assert abs(got[host].failure_rate - rate) < 1e-9 and got[host].host_failed == (rate >= 0.8)
