"""Packing of tokenized documents into few sequences of fixed length.

Only the lengths of documents matter, and there are no more lengths than a sequence has
tokens. So the lengths are counted on the cluster, the small table of counts is packed by bin
completion, and every document looks up its place in the plan. The search takes the same time
for a thousand documents as for a trillion.

Bin completion (branch and bound): the largest length left opens a sequence, and the search
branches over the fillings of its remaining space that no other filling dominates: one that
could take a larger length in place of some of its own never needs a try. A branch ends when its
waste rules out fewer sequences than the best plan so far, which at first is best-fit's. A
filling is used as often as the counts allow. The search ends when it reaches the lower bound,
has tried everything or has taken ``STEPS`` steps.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import give_back_memory, read_documents, stored
from filmlytics.llm.tokens import encoder, id_width, vocabulary_path, with_end

CAPACITY = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
# Steps of the search for a better plan than the best one known.
STEPS = 300_000
# Rows of a plan that each task gets whole; larger plans are joined by shuffling.
PLAN_ROWS = 500_000

_PIECES = "doc_id long, piece int, start long, length int, part int, nth long, ids_crc32 long, ids binary"


def _dominated(chosen: tuple[int, ...], waste: int, others: int) -> bool:
    """Whether one of the ``others`` (lengths as bits) fits beside the ``chosen`` lengths, or in
    place of some of them and fills at least as much."""
    sums, of_several = 1, 0  # what some of the chosen lengths add up to, as bits
    for length in chosen:
        of_several |= (of_several | sums & ~1) << length
        sums |= sums << length
    above, width = (sums << 1 if waste else 0), 1  # places up to ``waste`` above a sum
    while width < waste:
        step = min(width, waste - width)
        above |= above << step
        width += step
    return bool(others & (above | of_several))


def _fillings(left: np.ndarray, capacity: int, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """All undominated ways to fill a sequence that the largest length left opens, those with
    large lengths first, until the ``steps`` run out."""
    largest = int(np.flatnonzero(left)[-1])
    left = left[:capacity - largest + 1].copy()
    if largest < len(left):
        left[largest] -= 1
    lengths = np.flatnonzero(left).tolist()
    counts = left[lengths].tolist()
    open_: list[tuple[int, int, tuple[int, ...]]] = [(len(lengths) - 1, capacity - largest, ())]
    for _ in steps:
        if not open_:
            return
        i, space, chosen = open_.pop()
        i = min(i, bisect_right(lengths, space) - 1)
        if i >= 0:
            open_.append((i - 1, space, chosen))
            if chosen.count(lengths[i]) < counts[i]:
                open_.append((i, space - lengths[i], (*chosen, lengths[i])))
            continue
        others = sum(1 << x for x, n in zip(lengths, counts) if chosen.count(x) < n)
        if not _dominated(chosen, space, others):
            yield largest, *chosen


def _best_fit(largest: int, space: int, lengths: list[int], counts: list[int]) -> tuple[int, ...]:
    """Fill up with the largest length that fits, again and again."""
    used, chosen = Counter([largest]), (largest,)
    i = bisect_left(lengths, space + 1) - 1
    while i >= 0:
        if used[lengths[i]] < counts[i] and lengths[i] <= space:
            used[lengths[i]] += 1
            chosen += (lengths[i],)
            space -= lengths[i]
        else:
            i -= 1
    return chosen


def _times(filling: tuple[int, ...], left: np.ndarray) -> int:
    return min(int(left[x]) // n for x, n in Counter(filling).items())


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: lengths over half a sequence can't share one; if those over
    ``capacity - small`` stand alone, the rest needs its sum."""
    lengths = np.arange(len(counts))
    best = -(-int((counts * lengths).sum()) // capacity)
    for small in np.flatnonzero(counts[:capacity // 2 + 1]):
        alone, half = counts[capacity - small + 1:].sum(), counts[capacity // 2 + 1:capacity - small + 1].sum()
        room = half * capacity - (counts * lengths)[capacity // 2 + 1:capacity - small + 1].sum()
        rest = (counts * lengths)[small:capacity // 2 + 1].sum() - room
        best = max(best, int(alone + half + max(0, -(-int(rest) // capacity))))
    return best


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts[n]`` documents of each length ``n``: fillings, and how often each."""
    counts = np.asarray(counts, np.int64)

    def greedy() -> list[tuple[tuple[int, ...], int]]:
        left, plan = counts.copy(), []
        while left.any():
            lengths = np.flatnonzero(left)
            filling = _best_fit(int(lengths[-1]), capacity - int(lengths[-1]), lengths.tolist(), left[lengths].tolist())
            times = _times(filling, left)
            np.subtract.at(left, list(filling), times)
            plan.append((filling, times))
        return plan

    best, bound = greedy(), fewest_sequences(counts, capacity)
    size, total = sum(n for _, n in best), int((counts * np.arange(len(counts))).sum())
    steps = iter(range(STEPS))
    # Lengths left, waste and sequences so far, how they were filled, and fillings to try next.
    open_ = [(counts, 0, 0, None, _fillings(counts, capacity, steps))] if size > bound else []
    while open_ and size > bound:
        left, waste, used, way, fillings = open_[-1]
        filling = next(fillings, None)
        if filling is None:
            open_.pop()
            continue
        times, rest = _times(filling, left), left.copy()
        np.subtract.at(rest, list(filling), times)
        waste, used, way = waste + times * (capacity - sum(filling)), used + times, (way, filling, times)
        if waste > (size - 1) * capacity - total:
            continue
        if rest.any():
            open_.append((rest, waste, used, way, _fillings(rest, capacity, steps)))
            continue
        size, best = used, []
        while way:
            way, *step = way
            best.append(tuple(step))
    return best


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to what ``tokenized_pieces`` returns.

    The plan says which of all pieces of a length go where. A piece's place among them follows
    from its number within its part and from how many the parts before hold, so pieces are
    neither sorted nor brought together.
    """
    spark = pieces.sparkSession
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("_n")), "pieces_by_length")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("_n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    rows, next_id, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length in filling:
            rows.append((length, int(taken[length]), int(taken[length]) + times, next_id - int(taken[length]), offset))
            taken[length] += times
            offset += length
        next_id += times
    plan = spark.createDataFrame(rows, "length int, _from long, _to long, _shift long, offset long")
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_before", F.coalesce(before, F.lit(0)))
    places = stored(parts.join(plan, "length").where("_from < _before + _n and _to > _before").select(
        "length", "part", "offset", (F.col("_from") - F.col("_before")).alias("_from"), (F.col("_to") - F.col("_before")).alias("_to"),
        (F.col("_shift") + F.col("_before")).alias("_shift")), "places")
    if places.count() <= PLAN_ROWS:
        places = F.broadcast(places)
    return (pieces.join(places, ["length", "part"]).where("nth >= _from and nth < _to")
            .withColumn("sequence_id", F.col("nth") + F.col("_shift")).drop("part", "nth", "_from", "_to", "_shift"))


def _tokenized(vocabulary: str, width: int):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(CAPACITY + 1, np.int64)
        for batch in batches:
            ids, borders = with_end(*encoder(vocabulary).encode(batch.column(1)), END_ID)
            size = np.diff(borders)
            n = -(-size // CAPACITY)
            text = np.repeat(np.arange(len(size)), n)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            cuts = borders[text] + piece * CAPACITY
            length = np.minimum(CAPACITY, size[text] - piece * CAPACITY)
            order = np.argsort(length, kind="stable")
            nth = np.empty_like(order)
            nth[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=CAPACITY + 1)
            wide = memoryview(ids.astype("<u4").tobytes())
            ends = cuts + length
            crc = [crc32(wide[4 * a:4 * b]) for a, b in zip(cuts.tolist(), ends.tolist())]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [
                None, pa.py_buffer(np.append(cuts, len(ids)) * width), pa.py_buffer(ids.astype(f"<u{width}"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()).take(pa.array(text)), pa.array(piece, pa.int32()),
                 pa.array(piece * CAPACITY, pa.int64()), pa.array(length, pa.int32()), pa.array([part] * len(cuts), pa.int32()),
                 pa.array(nth), pa.array(crc, pa.int64()), data.cast(pa.binary())], [f.split()[0] for f in _PIECES.split(", ")])
            del batch, ids, wide, data
        give_back_memory()
    return function


def tokenized_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The ids of each text and ``END_ID``, cut only where they exceed ``CAPACITY``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``part`` (of the
    table) and ``nth`` (among the part's pieces of this length, from 0), ``ids_crc32`` (over unsigned
    32-bit ids) and ``ids`` (in 2 bytes each if the vocabulary fits, else 4). A null text is an
    empty one, texts may have any length; ids of documents, null and repeated ones too, are passed
    on; other columns are ignored; no rows give none. Store the pieces before using them twice.
    """
    path = vocabulary or vocabulary_path(VOCABULARY)
    return docs.select("doc_id", "text").mapInArrow(_tokenized(path, id_width(path)), _PIECES)


def _widened(width: int):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(p["ids"] for p in parts), f"<u{width}").astype("<u4").tobytes()
                   for parts in batch.column(2).to_pylist()]
            docs = pa.array([[p["doc_id"] for p in parts] for parts in batch.column(2).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], docs, pa.array(ids, pa.binary())],
                                             ["sequence_id", "n_tokens", "doc_ids", "ids"])
    return function


def packed_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Training sequences: ``sequence_id``, ``n_tokens``, ``doc_ids`` (in order) and ``ids`` (unsigned 32-bit)."""
    path = vocabulary or vocabulary_path(VOCABULARY)
    pieces = stored(tokenized_pieces(docs, path).drop("ids_crc32"), "pieces")
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (place_pieces(pieces).groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .mapInArrow(_widened(id_width(path)), "sequence_id long, n_tokens long, doc_ids array<long>, ids binary"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a folder's documents lies in the packed sequences."""
    pieces = stored(tokenized_pieces(read_documents(spark, folder, "doc_id", "text")).drop("ids"), "pieces")
    return place_pieces(pieces).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                                       "sequence_id", "offset")
