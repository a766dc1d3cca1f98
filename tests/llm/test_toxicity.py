"""Toxic texts that nothing was learned from, disguised words, and lattices against trying all ways."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from filmlytics.llm import toxicity
from filmlytics.llm.samples import labelled_texts
from filmlytics.llm.toxicity import (CharacterModel, Restorer, beginnings, document_toxicity, learn_characters, learn_toxicity,
                                     with_toxicity)


def model_of(*texts):
    """A character model counted plainly."""
    counts = np.zeros((toxicity._CLASSES,) * 3)
    for text in texts:
        classes = [0, 0, *toxicity._CLASS[np.frombuffer((text or "").encode(), np.uint8)], 0, 0]
        for cell in zip(classes, classes[1:], classes[2:]):
            counts[cell] += 1
    return CharacterModel.of(counts)


# Made-up prose with the mild insults that the tests look for.
PROSE = "the idiot and the clown met a worthless moron in the old town, then the stupid loser lost it all to an idiot. " * 5


def test_counts_equal_plain_ones(spark):
    texts = ["Ab 1é", None, "", "über 漢"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, cell int")
    assert np.allclose(learn_characters(frame).costs, model_of(*texts).costs, atol=1e-5)


def test_best_way_through_a_lattice():
    model = model_of(PROSE)

    def cost(text):
        at, total = (0, 0), 0.0
        for c in toxicity._classes(text):
            total, at = total + model.costs[at][c], (at[1], c)
        return total

    rnd = random.Random(3)
    for _ in range(150):
        token = "".join(rnd.choice("idot10$@!mrne") for _ in range(rnd.randint(2, 6)))
        ways = itertools.product(*toxicity._lattice(token))
        best = min(cost("".join(x for x, _ in way) + " ") + sum(p for _, p in way) for way in ways)
        found = model.restore(token)
        again = min(cost("".join(x for x, _ in way) + " ") + sum(p for _, p in way)
                    for way in itertools.product(*toxicity._lattice(token)) if "".join(x for x, _ in way) == found)
        assert again == pytest.approx(best, abs=1e-3)


def test_disguised_words():
    restore = Restorer(model_of(PROSE))
    for text, want in (("An 1d10t!", "an idiot "), ("a m0r0n, i d i o t", "a moron, idiot"), ("the c.l.o.w.n", "the clown"),
                       ("stuuuupid l0$er", "stupid loser"), ("No signs here.", "no signs here."), ("in 2024 | 50$", "in 2024 | 50$")):
        assert restore.all(pa.array([text, None])).to_pylist() == [want, ""]


def test_byte_hints_miss_no_token():
    restore, rnd = Restorer(model_of(PROSE)), random.Random(8)
    texts = ["".join(rnd.choice(["a", "b", "e", " ", ".", "1", "$", "é", "t", "-", "!"]) for _ in range(rnd.randint(0, 14))) for _ in range(4000)]
    assert restore.all(pa.array(texts)).to_pylist() == [restore(t) for t in texts]


def test_beginnings_of_words():
    text, found = beginnings(pa.array(["abcd abc x", None, "abcd"]))
    letters = lambda n: ((n & (1 << 56) - 1).to_bytes(8, "little").rstrip(b"\0").decode(), n >> 59 & 1, n >> 60)
    assert sorted((t, *letters(int(n))) for t, n in zip(text, found)) == [
        (0, "abc", 0, 0), (0, "abc", 0, 1), (0, "abc", 1, 0), (0, "abcd", 0, 0), (0, "abcd", 1, 0),
        (2, "abc", 0, 0), (2, "abcd", 0, 0), (2, "abcd", 1, 0)]


def test_unseen_texts(spark, small):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = document_toxicity(spark, small).collect()
    got = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert sum(a == b for a, b in got) >= 0.93 * len(got) and not any(p for a, p in got if not a)
    assert sum(p for a, p in got if a) >= 0.6 * sum(a for a, _ in got)


def test_disguised_and_odd_texts_are_scored(spark):
    # Made-up texts: toxic ones hold two of three insults.
    rnd, words = random.Random(6), "then they met all along the old road into town".split()
    clean = lambda: rnd.choices(words, k=20)
    insults = ["idiot", "moron", "loser"]
    rows = [(" ".join(clean() + (rnd.sample(insults, 2) if i % 2 else [])), i % 2) for i in range(120)] + [(None, 0), ("x", None)]
    learned = spark.createDataFrame(rows, "text string, toxic int")
    docs = spark.createDataFrame([("They met an 1d10t and a m0r0n", 5), ("they met all along", 5), (None, 5), ("", 5),
                                  ("they met " * 300_000 + "i d i o t l0ser", 5)], "text string, score int")
    model = learn_toxicity(learn_characters(learned), learned)
    bad, good, *empty, long = (r.score for r in with_toxicity(docs, model).collect())
    assert bad > 0.9 and good < 0.1 and empty[0] == empty[1] < 0.5 and long > 0.9
    same = learn_toxicity(model.characters, learned.where("toxic = 1"))
    assert {r.score > 0.9 for r in with_toxicity(docs, same).collect()} == {True}
    assert with_toxicity(docs, learn_toxicity(model.characters, learned.limit(0))).first().score == 0.5


def test_samples_are_bounded_and_hold_different_texts(spark):
    docs = spark.createDataFrame([(i, f"t{i % 50}", 0) for i in range(400)] + [(None, "none", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 50 % 2 if i < 390 else None) for i in range(400)], "doc_id long, toxic int")
    docs = docs.drop("toxic")
    everything = sorted(tuple(r) for r in labelled_texts(docs, labels, "toxic", 1000).collect())
    assert everything == sorted((f"t{i}", i % 2) for i in range(50))
    few = [tuple(r) for r in labelled_texts(docs, labels, "toxic", 7).collect()]
    assert len(set(few)) == 7 and set(few) <= set(everything)
