"""Documents that hold items of a test set, with a few edits or none.

By the pigeonhole principle, an item that occurs in a text with at most ``e`` edits leaves one
of its ``e + 1`` pieces whole. So all pieces of all items are searched for at once, exactly;
around each hit, Myers' bit-parallel edit distance tells whether the whole item is there.

Texts and items are compared in lower case, with single spaces for white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import item_parts, read_documents, with_rest, without_rest
from filmlytics.sources.tables import read_table

# Edits allowed, as a share of an item's characters.
EDITS = 0.05
# Shorter items, which would turn up inside other words by chance, count only without edits and
# between word borders.
SHORTEST = 25
# Characters of test items that one pass over the documents searches for; larger test sets
# take several passes.
ITEMS_AT_ONCE = 20_000_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance_within(pattern: str, text: str, most: int) -> int | None:
    """The least number of edits that turn ``pattern`` into some part of ``text``, if it is at
    most ``most`` (Myers 1999: one column of the distance table in two bit vectors)."""
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << size - 1
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = full, 0, size, size
    for c in text:
        match = where.get(c, 0)
        zero = ((match & up) + up ^ up) | match | down
        right_up, right_down = down | full & ~(zero | up), up & zero
        score += bool(right_up & last) - bool(right_down & last)
        best = min(best, score)
        right_up = right_up << 1 & full
        up, down = (right_down << 1 & full) | full & ~(zero | right_up), right_up & zero
    return best if best <= most else None


class ItemSearch:
    """Finds items of a test set, given as (id, text) pairs, in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        import ahocorasick

        self._items = [(i, t, int(len(t) * EDITS) if len(t) >= SHORTEST else 0) for i, t in ((i, normal(t)) for i, t in items) if t]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self._items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Ids of the items that the whole ``text`` holds, each with the edits in its closest place."""
        text, found, tried = normal(text), {}, set()
        if not self._items or not text:
            return found
        for end, (size, places) in self._pieces.iter(text):
            for n, offset in places:
                item, pattern, edits = self._items[n]
                start = end + 1 - size - offset
                if found.get(item) == 0 or (n, start) in tried:
                    continue
                if len(pattern) < SHORTEST:
                    if not text[max(0, start - 1):start].isalnum() and not text[end + 1:end + 2].isalnum():
                        found[item] = 0
                    continue
                tried.add((n, start))
                around = text[max(0, start - edits):start + len(pattern) + edits]
                distance = 0 if pattern in around else distance_within(pattern, around, edits)
                if distance is not None:
                    found[item] = min(distance, found.get(item, distance))
        return found


@lru_cache(maxsize=2)
def _search(items: tuple[tuple[int, str], ...]) -> ItemSearch:
    """One search per worker process and pass."""
    return ItemSearch(items)


def _passes(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The test items, in parts of bounded size."""
    for rows in item_parts(benchmark, ITEMS_AT_ONCE):
        yield tuple(sorted({(-1 if item is None else item, text) for item, text in rows}))


def find_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``n_edits``) for each test item in each document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Null texts hold nothing; a null item id becomes -1; repeated items
    count once, repeated documents each time; empty tables give an empty one.
    """
    def search(items):
        def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _search(items.value)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                        for hit in found.find(text).items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                                 ["doc_id", "item_id", "n_edits"])
        return function

    spark, found = docs.sparkSession, None
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for items in _passes(benchmark):
        hits = texts.mapInArrow(search(spark.sparkContext.broadcast(items)), "doc_id long, item_id long, n_edits long")
        found = hits if found is None else found.union(hits)
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no test item."""
    rows = with_rest(docs)

    def clean(items):
        def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _search(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not found.find(t) for t in batch.column(1).to_pylist()], pa.bool_()))
        return function

    for items in _passes(benchmark):
        rows = rows.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(items)), rows.schema)
    return without_rest(rows, docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The test items in all documents of a folder."""
    return find_contaminated(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
