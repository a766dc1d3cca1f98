"""Language and quality on texts that nothing was learned from, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from filmlytics.llm import language_id, quality_classifier
from filmlytics.llm.language_id import document_languages, learn_languages, predict_languages
from filmlytics.llm.quality_classifier import document_quality, learn_quality, with_quality


def test_languages_of_unseen_texts(spark, small):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = [r for r in document_languages(spark, small).collect() if r.held_out]
    assert len(got) > 200 and sum(known[r.doc_id] == r.lang_pred for r in got) >= 0.97 * len(got)


def test_odd_texts_and_columns(spark):
    learned = spark.createDataFrame([("der die das und ist nicht " * 9, "de"), ("the of and to in is that " * 9, "en"),
                                     (None, "en"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "the that is of", 1.0), (2, None, None), (3, "123 !", None), (4, "", None), (5, "é", None),
                                  (6, "Und das ist nicht", None)], "doc_id long, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, learn_languages(learned)).collect()}
    assert [got[i][0] for i in (1, 6, 2, 3, 4)] == ["en", "de", "und", "und", "und"] and got[5][0] in ("de", "en")
    assert all(0 <= s <= 1 for _, s in got.values())
    nothing = predict_languages(docs, learn_languages(learned.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_more_languages_than_a_mask_has_bits(spark):
    # Made-up languages, each with words of its own and fewer of them than the one before.
    rnd = random.Random(2)
    words = {f"l{i:03}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)] for i in range(135)}
    learned = [(" ".join(w * (1 + (134 - i) // 20)), lang) for i, (lang, w) in enumerate(words.items())]
    filters = learn_languages(spark.createDataFrame(learned, "text string, lang string"))
    docs = spark.createDataFrame([(lang, " ".join(w[3:15])) for lang, w in words.items()], "lang string, text string")
    assert [r.lang for r in predict_languages(docs, filters).collect() if r.lang != r.lang_pred] == []


def test_filters_equal_plain_sets():
    # Made-up languages that share letters; one text is longer than a block.
    rnd = random.Random(3)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randint(3, 9))) for _ in range(300)]
             for lang, letters in (("x", "abcdefgh"), ("y", "efghijkl"), ("z", "ijklabcd"))}
    text = lambda lang, n: " ".join(rnd.choices(words[lang], k=n))
    grams = lambda t: [t[i:i + language_id.GRAM] for i in range(len(t) - language_id.GRAM + 1)]
    learned = {lang: text(lang, 3000) for lang in words}
    known = {lang: set(grams(t)) for lang, t in learned.items()}
    filters = language_id.LanguageFilters.build(list(words), [
        np.unique(language_id._grams(np.frombuffer(t.encode(), np.uint8))) for t in learned.values()])
    texts = [text(lang, n) for lang in words for n in (1, 5, 50)] + ["", text("x", 90) + text("y", 180_000)]
    assert len(texts[-1]) > language_id.BLOCK
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    n, found = filters.counts(data, np.cumsum([0, *map(len, texts)]))
    chance = filters.by_chance()
    for t, total, counts in zip(texts, n, found):
        exact = np.array([sum(g in known[lang] for g in grams(t)) for lang in words])
        assert total == len(grams(t)) and (counts >= exact).all()
        assert (counts - exact <= 5 + 3 * chance * total).all()
    best = [max(words, key=lambda lang: sum(g in known[lang] for g in grams(t))) for t in texts if len(t) > 20]
    assert [p for p, t in zip(filters.decide(pa.array(texts))[0], texts) if len(t) > 20] == best


def test_copies_do_not_fill_the_language_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LEARNED_TEXTS", 5)
    texts = spark.range(400).selectExpr("concat('text ', id % 20) as text", "if(id % 20 < 16, 'en', 'de') as lang")
    got = [tuple(r) for r in language_id._sample(texts).collect()]
    first = texts.distinct().orderBy(F.xxhash64("text")).collect()
    assert sorted(got) == sorted(tuple(r) for lang in ("en", "de") for r in [r for r in first if r.lang == lang][:5])


def test_quality_of_unseen_texts(spark, small):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    got = [r for r in document_quality(spark, small).collect() if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert sum(labels[r.doc_id] == r.predicted for r in got) >= 0.95 * len(got)


def test_quality_of_odd_texts(spark):
    # Made-up texts: bad ones carry symbols.
    rnd = random.Random(1)
    rows = [(" ".join(rnd.choice(["ab", "cd", "ef"]) + "#$" * (i % 2) for _ in range(30)), 1 - i % 2) for i in range(80)]
    learned = spark.createDataFrame(rows + [(None, 0), ("x", None)], "text string, quality int")
    docs = spark.createDataFrame([("ab cd ef " * 9, 5), ("ab#$ cd#$ " * 9, 5), (None, 5), ("", 5)], "text string, score int")
    good, bad, *rest = (r.score for r in with_quality(docs, learn_quality(learned)).collect())
    assert good > 0.8 and bad < 0.2 and rest[0] == rest[1]
    same = with_quality(docs, learn_quality(learned.where("quality = 1"))).agg(F.min("score")).first()[0]
    assert same > 0.9 and with_quality(docs, learn_quality(learned.limit(0))).first().score == 0.5


def test_copies_do_not_fill_the_quality_sample(spark, monkeypatch):
    # Made-up texts: bad ones carry symbols. The one that is sampled first has many copies.
    monkeypatch.setattr(quality_classifier, "LEARNED_TEXTS", 60)
    rnd = random.Random(4)
    rows = [(" ".join(rnd.choice(["ab", "cd", "ef"]) + "#$" * (i % 2) for _ in range(30)), 1 - i % 2) for i in range(80)]
    learned = spark.createDataFrame(rows, "text string, quality int")
    first = learned.orderBy(F.xxhash64("text")).limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(90)))).drop("n")
    docs = spark.createDataFrame([("ab cd ef " * 9,), ("ab#$ cd#$ " * 9,)], "text string")
    good, bad = (r.score for r in with_quality(docs, learn_quality(learned.union(first))).collect())
    assert good > 0.8 and bad < 0.2
