"""The best matching documents for each item of a test set, by weighted terms.

A document's score for an item is the inner product of two sparse vectors over terms: how often
the item has a term, and the term's impact in the document. Most documents can't reach the best
scores, and are ruled out without being scored (as LEMP does for such products):

1. Impact vectors are searched in order of their length. By Cauchy-Schwarz no score exceeds the
   product of both vectors' lengths, so what is too short for an item's ``MOST``-th best score so
   far is skipped, whole blocks at a time.
2. Among the others, an item's weightiest terms are looked at first. Their exact share of the
   score, and the same bound on all other terms, leave few documents.
3. These are scored in integers, so that equal scores are equal everywhere.

The longest vectors of the whole corpus are searched first; their scores are the ones that all
tasks start from for the rest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import doc_ids, read_documents, stored, item_parts, word_spans, word_symbols
from filmlytics.llm.tokens import text_bytes
from filmlytics.sources.tables import read_table

MOST = 10  # documents for each item
# Share of the corpus, those with the longest vectors, that is searched first.
FIRST = 0.02
# Terms of an item that are looked at before all others.
FOCUS = 4
# Characters of items that are searched for at once; larger test sets take several passes.
ITEMS_AT_ONCE = 20_000_000

_BYTE = np.arange(256)
# Terms are runs of ASCII letters and digits and all other characters from U+0080.
_TERM = (_BYTE >= 128) | (_BYTE >= 48) & (_BYTE <= 57) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_NO_ID = np.iinfo(np.int64).max

_VECTOR = "doc_id long, n long, terms array<int>, counts array<int>"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each term of all texts end to end, and the terms before each text."""
    data, borders = text_bytes(texts)
    data = _LOWER[data]
    first, last, before = word_spans(data, borders, _TERM)
    return word_symbols(data, first, last), before


@dataclass(frozen=True)
class Items:
    """Test items as vectors over the terms that any of them has."""

    ids: list[int | None]
    known: np.ndarray  # the terms, in ascending order
    terms: list[np.ndarray]  # of each item: places in ``known``
    counts: list[np.ndarray]  # and how often it has them

    @staticmethod
    def of(rows: list[tuple[int | None, str]]) -> Items:
        """Texts that share an id are one item, with the terms of all."""
        texts = defaultdict(list)
        for item, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
            texts[item].append(text)
        symbols, before = _terms(pa.array([" ".join(t) for t in texts.values()], pa.string()))
        known, place = np.unique(symbols, return_inverse=True)
        found = [np.unique(place[a:b], return_counts=True) for a, b in zip(before[:-1], before[1:])]
        return Items(list(texts), known, [t for t, _ in found], [n.astype(np.int64) for _, n in found])


@dataclass(frozen=True)
class Weights:
    """What a term's impact depends on besides its document."""

    documents: int  # with a term
    terms: int  # in all documents
    weight: np.ndarray  # of each of the items' terms

    @staticmethod
    def of(documents: int, terms: int, holding: np.ndarray) -> Weights:
        """``holding``: how many documents have each term."""
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        return Weights(documents, terms, np.array(weight, np.int64))

    def impacts(self, n: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of terms that occur ``counts`` times in documents of ``n`` terms."""
        length = 100 - 75 + 75 * n * self.documents // self.terms
        return self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


def _vectors(known: np.ndarray):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, before = _terms(batch.column(1))
            place = np.minimum(np.searchsorted(known, symbols), len(known) - 1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(before))
            ours = known[place] == symbols
            cells, counts = np.unique(owner[ours] * len(known) + place[ours], return_counts=True)
            borders = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            lists = [pa.ListArray.from_arrays(borders, pa.array(v, pa.int32())) for v in (cells % len(known), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids(batch.column(0))), pa.array(np.diff(before)), *lists],
                                             ["doc_id", "n", "terms", "counts"])
    return function


@dataclass(frozen=True)
class _Block:
    """Impact vectors, the longest first, also by term."""

    docs: np.ndarray
    length: np.ndarray
    row: np.ndarray  # of each impact, by term
    impact: np.ndarray
    start: np.ndarray  # where each term's impacts begin

    @staticmethod
    def of(batch: pa.RecordBatch, weights: Weights) -> _Block:
        docs, n, lists, counts = (batch.column(i) for i in range(4))
        sizes = np.diff(lists.offsets.to_numpy())
        row = np.repeat(np.arange(len(docs)), sizes)
        terms = lists.flatten().to_numpy()
        impact = weights.impacts(n.to_numpy()[row], terms, counts.flatten().to_numpy().astype(np.int64))
        length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(docs)))
        order = np.argsort(-length)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        by_term = np.argsort(terms, kind="stable")
        return _Block(docs.to_numpy()[order], length[order], place[row[by_term]], impact[by_term],
                      np.searchsorted(terms[by_term], np.arange(len(weights.weight) + 1)))

    def add(self, score: np.ndarray, term: int, count: int, squares: np.ndarray | None = None) -> None:
        """One term's share of all scores, and the squares of its impacts."""
        rows, impact = (x[self.start[term]:self.start[term + 1]] for x in (self.row, self.impact))
        score[rows] += count * impact
        if squares is not None:
            squares[rows] += impact.astype(float) ** 2


def _lengths(weights):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_Block.of(batch, weights.value).length)], ["length"])
    return function


class _Best:
    """The best documents of each item so far, and the scores that others must reach."""

    def __init__(self, floors: np.ndarray):
        self.floors = floors.copy()
        self.found = np.zeros((3, 0), np.int64)  # item, score, document

    def take(self, new: list[np.ndarray]) -> None:
        item, score, doc = found = np.concatenate([self.found, *new], axis=1)
        item, score, doc = found = found[:, np.lexsort((doc, -score, item))]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.found = found[:, rank < MOST]
        last = rank == MOST - 1
        self.floors[item[last]] = np.maximum(self.floors[item[last]], score[last])


def _search_block(block: _Block, begin: int, end: int, items: Items, weights: Weights, best: _Best) -> None:
    """Take the documents from ``begin`` to ``end`` into the best ones."""
    new = []
    for i, (terms, counts) in enumerate(zip(items.terms, items.counts)):
        floor, own = best.floors[i] * (1 - 1e-9), math.sqrt(float((counts ** 2).sum()))
        if own * block.length[begin] < floor or not len(terms):
            continue
        stop = min(end, int(np.searchsorted(-block.length, -floor / own, side="right")))
        score, squares = np.zeros(len(block.docs), np.int64), np.zeros(len(block.docs))
        order = np.argsort(-counts * weights.weight[terms], kind="stable")
        for k in order[:FOCUS]:
            block.add(score, terms[k], counts[k], squares)
        others = math.sqrt(float((counts[order[FOCUS:]] ** 2).sum()))
        rest = np.maximum(block.length[begin:stop] ** 2 * (1 + 1e-9) - squares[begin:stop], 0)
        left = begin + np.flatnonzero(score[begin:stop] + others * np.sqrt(rest) >= floor)
        if not len(left):
            continue
        for k in order[FOCUS:]:
            block.add(score, terms[k], counts[k])
        left = left[score[left] >= max(1, best.floors[i])]
        new.append(np.stack([np.full(len(left), i), score[left], block.docs[left]]))
    if new:
        best.take(new)


def _search(items, weights, floors: np.ndarray, limit: float, longer: bool):
    """The best documents among those with vectors longer than ``limit``, or among the others."""
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(floors)
        for batch in batches:
            block = _Block.of(batch, weights.value)
            middle, size = int(np.searchsorted(-block.length, -limit)), len(block.docs)
            begin, end = (0, middle) if longer else (middle, size)
            if begin < end:
                _search_block(block, begin, end, items.value, weights.value, best)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.found], ["item", "score", "doc_id"])
    return function


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST)


def _best_documents(texts: DataFrame, items: Items) -> DataFrame:
    """``item`` (its place), ``rank``, ``score`` and ``doc_id``."""
    spark = texts.sparkSession
    vectors = stored(texts.mapInArrow(_vectors(items.known), _VECTOR).where("n > 0"), "term_vectors")
    documents, terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(items.known), np.int64)
    # One row for each term of the items.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = spark.sparkContext.broadcast(Weights.of(documents, terms, holding))
    known = spark.sparkContext.broadcast(items)
    limit = vectors.mapInArrow(_lengths(weights), "length double").agg(
        F.percentile_approx("length", 1 - FIRST, 1000)).first()[0] or 0.0

    def search(floors: np.ndarray, longer: bool) -> DataFrame:
        return stored(vectors.mapInArrow(_search(known, weights, floors, limit, longer), "item long, score long, doc_id long"),
                      "best_documents")

    floors = np.zeros(len(items.ids), np.int64)
    first = search(floors, True)
    for item, score in _ranked(first).where(F.col("rank") == MOST).select("item", "score").collect():  # one row for each item
        floors[item] = score
    return _ranked(first.union(search(floors, False)))


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``MOST`` documents with the highest scores for each item of a test set.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``item_id``, ``rank`` (from 1; equal scores by document id), ``doc_id`` and
    ``score`` (above 0). Null and empty texts have no terms and match nothing. Texts that share an
    item id are one item, repeated ones count once. Repeated documents are found each; a null
    document id counts as the largest. Empty tables give an empty one.
    """
    spark, found = docs.sparkSession, None
    schema = "item long, item_id long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for rows in item_parts(items, ITEMS_AT_ONCE):
        part = Items.of(rows)
        if len(part.known):
            names = spark.createDataFrame(list(enumerate(part.ids)), schema)
            best = _best_documents(texts, part).join(F.broadcast(names), "item")  # as many as the items of a pass
            found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], schema + ", rank int, doc_id long, score long")
    return found.select("item_id", F.col("rank").cast("int").alias("rank"),
                        F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder for each item of its benchmark."""
    return best_documents(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
