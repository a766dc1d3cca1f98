"""The language of a text, by n-gram filters that answer for all languages at once.

A table of language masks, one for each 64 languages, serves as a Bloom filter per
language, sliced by bit: an n-gram sets its language's bit in ``HASHES`` slots, and the masks in these slots, ANDed,
name all languages that hold the n-gram. Over a text, each language's bits are counted and
corrected for those that its filter sets by chance; the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import BLOCK, mix, read_documents, stored
from filmlytics.llm.tokens import text_bytes

GRAM = 5  # bytes
HASHES = 3
# Slots of the table for each n-gram of the language that has most.
ROOM = 8
# Texts of each language that are learned from.
LEARNED_TEXTS = 3000
# An n-gram counts for a language unless another one has it so many times as often: passages in
# foreign languages are not learned.
FOREIGN = 10
# Chosen texts whose hashes go to every task; beyond, texts are shuffled to them.
FEW = 300_000
UNKNOWN = "und"

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER[9:14] = 32
_ASCII_LETTER = ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122) & (np.arange(256) < 128)


def _grams(data: np.ndarray) -> np.ndarray:
    """All n-grams in lower case, each as one number."""
    data, n = _LOWER[data], max(0, len(data) - GRAM + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | data[k:k + n]
    return grams


def _slots(grams: np.ndarray, k: int, size: int) -> np.ndarray:
    """The slot of each n-gram by one of the hashes, in a table of ``size`` slots (a power of two)."""
    return (grams * _FACTORS[k] >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _bit(masks: np.ndarray, i: int) -> np.ndarray:
    return masks >> masks.dtype.type(i) & masks.dtype.type(1)


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, most frequent first, and a table of masks for each 64 of them."""

    languages: list[str]
    masks: list[np.ndarray]

    @staticmethod
    def build(languages: list[str], grams: list[np.ndarray]) -> LanguageFilters:
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        size = 1 << max(16, (ROOM * max(map(len, grams), default=0)).bit_length())
        masks = [np.zeros(size, kind) for _ in range(0, len(languages), 64)]
        for i, known in enumerate(grams):
            for k in range(HASHES):
                np.bitwise_or.at(masks[i // 64], _slots(known, k, size), kind(1 << i % 64))
        return LanguageFilters(languages, masks)

    def by_chance(self) -> np.ndarray:
        """How often each language's filter holds an n-gram it has not seen."""
        return np.array([np.mean(_bit(self.masks[i // 64], i % 64)) ** HASHES for i in range(len(self.languages))])

    def counts(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language holds."""
        found = np.zeros((len(borders) - 1, len(self.languages)))
        for at in range(0, len(data), BLOCK):
            grams = _grams(data[at:at + BLOCK + GRAM - 1])
            slots = [_slots(grams, k, len(self.masks[0])) for k in range(HASHES)]
            # Those that start in a text and end in it.
            low, high = (np.clip(x - at, 0, len(grams)) for x in (borders[:-1], np.maximum(borders[1:] - GRAM + 1, borders[:-1])))
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    held = np.bitwise_and.reduce([self.masks[i // 64][s] for s in slots])
                sums = np.concatenate([[0], np.cumsum(_bit(held, i % 64), dtype=np.int64)])
                found[:, i] += sums[high] - sums[low]
        return np.maximum(np.diff(borders) - GRAM + 1, 0), found

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its n-grams that the language holds."""
        data, borders = text_bytes(texts)
        n, found = self.counts(data, borders)
        chance = self.by_chance()
        share = np.clip((found / np.maximum(n, 1)[:, None] - chance) / (1 - chance), 0, 1)
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
        spelled = np.diff(letters[borders]) > 0
        for i in np.flatnonzero(~spelled & (np.diff(borders) > 0)):
            spelled[i] = any(c.isalpha() for c in texts[int(i)].as_py())
        best = share.argmax(axis=1)
        return ([self.languages[b] if s else UNKNOWN for b, s in zip(best, spelled)],
                np.where(spelled, share[np.arange(len(best)), best], 0.0))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for language in sorted(set(languages)):
            data, borders = text_bytes(batch.column(0).filter(pa.array([x == language for x in languages])))
            grams, n = np.unique(np.concatenate([_grams(data[a:b]) for a, b in zip(borders, borders[1:])]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(n), pa.string()), pa.array(grams.view(np.int64)),
                                              pa.array(n, pa.int64())], ["lang", "gram", "n"])


def _sample(texts: DataFrame) -> DataFrame:
    """``LEARNED_TEXTS`` different texts of each language, those with the smallest hashes. Only
    hashes are ranked, first in parts of a language, so that no task gets all of a language."""
    texts = texts.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("_key"))
    keys = texts.select("lang", "_key").distinct()
    for part in (["lang", F.pmod("_key", F.lit(64))], ["lang"]):
        some = Window.partitionBy(*part).orderBy("_key")
        keys = keys.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= LEARNED_TEXTS).drop("_n")
    keys = stored(keys, "chosen_texts")
    if keys.count() <= FEW:
        keys = F.broadcast(keys)
    return texts.join(keys, ["lang", "_key"]).dropDuplicates(["lang", "_key"]).select("text", "lang")


def learn_languages(texts: DataFrame) -> LanguageFilters:
    """Learn from ``text`` and ``lang``, from up to ``LEARNED_TEXTS`` different texts of each
    language; rows without either are left out. Without any rows, no language is known."""
    counts = stored(_sample(texts).mapInArrow(_count_grams, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language_grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    rate = F.col("n") / F.col("total")
    counts = stored(counts.join(totals, "lang").withColumn("most", F.max(rate).over(Window.partitionBy("gram")))
                    .where(rate * FOREIGN > F.col("most")).select("lang", "gram"), "own_grams")
    # As many as the learned texts of a language have.
    grams = [counts.where(F.col("lang") == x).select("gram").toArrow().column(0).to_numpy().view(np.uint64) for x in languages]
    return LanguageFilters.build(languages, grams)


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` (with ``text``) and ``lang_pred`` and ``score`` (0 to 1), which replace columns
    with these names. Texts that are null or have no letter, and all texts if no language is
    known, are ``und`` with score 0. Texts too short for an n-gram get the first language."""
    docs = docs.drop("lang_pred", "score")
    columns = [*docs.columns, "lang_pred", "score"]
    place, known = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(filters)

    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            found = known.value.decide(texts) if known.value.languages else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())],
                                             columns)
    names = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(function, f"{names}, lang_pred string, score double")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in the part of the corpus that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents of a folder, learned from three quarters of them."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 4, 2))
    filters = learn_languages(docs.where("not held_out"))
    found = stored(predict_languages(docs.select("doc_id", "held_out", "text"), filters).drop("text"), "languages")
    return found.select("doc_id", "held_out", "lang_pred", "score")
