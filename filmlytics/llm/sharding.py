"""Shards of nearly equal size in key order, by histogram sort, in Spark's own functions only.

Shard borders are found by counting before any row moves: all tasks count the exact bytes below
a few candidate keys for each border; the border then lies between two candidates, and the next
candidates lie there, until every border is within the tolerance. Only these counts leave the
tasks. Then rows are exchanged once, by the borders found. A candidate is a key and a row number,
so that rows with equal keys, however many, can be split between shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import numbered, read_documents

SHARDS = 24
# How far a border may be off, as a share of one shard's size.
TOLERANCE = 0.002
# Rows that one task brings into order, roughly; larger shards are split between tasks.
PIECE_ROWS = 1_000_000
_LAST = 2**63 - 1

Border = tuple[int, int]  # the key and row number of the first row behind it


def _longs(values: list[int]) -> Column:
    """An array constant, quick to build however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _place(borders: list[Border]) -> Column:
    """How many of the sorted ``borders`` a row is at or behind, by binary search."""
    if not borders:
        return F.lit(0)
    keys, numbers = (_longs(list(part)) for part in zip(*borders))
    steps = [2**i for i in reversed(range(len(borders).bit_length()))]

    def further(place: Column, step: Column) -> Column:
        key, number = F.get(keys, place + step - 1), F.get(numbers, place + step - 1)
        behind = (key < F.col("_key")) | ((key == F.col("_key")) & (number <= F.col("_row")))
        return F.when(behind, place + step).otherwise(place)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def _candidates(a: Border, b: Border, share: float, rows: int) -> set[Border]:
    """A few places between two others: keys, or row numbers once no key lies between.
    The border is expected at ``share`` of the way."""
    (key, number), (next_key, next_number) = a, b
    if next_key + (next_number > 0) - key > 1:
        low, high, border = key, next_key + (next_number > 0), lambda p: (p, 0)
    else:
        low, high, border = number, next_number if next_key == key else rows, lambda p: (key, p)
    guess, step = low + int((high - low) * share), max(1, (high - low) // 64)
    return {border(p) for p in (guess - step, guess, guess + step, (low + high) // 2) if low < p < high}


def find_borders(rows: DataFrame, size: Column, parts: int, tolerance: float = TOLERANCE) -> list[Border]:
    """The ``parts - 1`` places at which the next part starts, each as close to its share of the
    total ``size`` as the tolerance asks, or as single rows allow.

    ``rows`` has ``_key`` and a unique ``_row``, neither null, and is read once for each round.
    """
    quantiles = [i / (4 * parts) for i in range(1, 4 * parts)]
    total, least, most, last, probes = rows.agg(F.sum(size), F.min("_key"), F.max("_key"), F.max("_row"),
                                                F.percentile_approx("_key", quantiles, 10 * len(quantiles))).first()
    if total is None:
        return []
    goals = [total * (i + 1) / parts for i in range(parts - 1)]
    # For each border: the closest places before and behind it, with what lies before them.
    around = [(((least, 0), 0), ((most, last + 1), total)) for _ in goals]
    probes = {(key, 0) for key in probes}
    while probes:
        probes = sorted(probes)
        counts = dict(rows.groupBy(_place(probes).alias("cell")).agg(F.sum(size)).collect())
        before, seen = 0, []
        for i, probe in enumerate(probes):
            before += counts.get(i, 0)
            seen.append((probe, before))
        around = [(max([a, *(s for s in seen if s[1] <= goal)]), min([b, *(s for s in seen if s[1] > goal)]))
                  for goal, (a, b) in zip(goals, around)]
        probes = set()
        for goal, ((a, below), (b, above)) in zip(goals, around):
            if min(goal - below, above - goal) > tolerance * total / parts:
                probes |= _candidates(a, b, (goal - below) / (above - below), last + 1)
    return [b if above - goal <= goal - below else a for goal, ((a, below), (b, above)) in zip(goals, around)]


def into_shards(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id", size: str = "size",
                piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard, in key order).

    Rows with the same key are told apart by a number dealt to each row, so one key may span
    shards. A null key comes last, a null size counts as 0. Columns named ``shard`` and ``slot``
    are replaced, all others stay as they are. An empty table gives an empty one.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    sized = numbered(rows.select(F.struct(*others).alias("rest"), F.coalesce(F.col(size), F.lit(0)).alias("_size"),
                                 F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("_key")))
    borders = find_borders(sized, F.col("_size"), shards)
    pieces = sized.count() // piece_rows + 1
    cells = sorted({*borders, *find_borders(sized, F.lit(1), pieces, 0.25)}) if pieces > 1 else sorted({*borders})
    # What a cell adds to the places of its rows: the rows of the same shard in the cells before it.
    counts = dict(sized.groupBy(_place(cells).alias("cell")).count().collect())
    shard_of = [sum(b <= first for b in borders) for first in [(-_LAST - 2, 0), *cells]]
    starts = [0]
    for cell in range(1, len(shard_of)):
        starts.append(starts[-1] + counts.get(cell - 1, 0) if shard_of[cell] == shard_of[cell - 1] else 0)
    in_order = F.row_number().over(Window.partitionBy("_cell").orderBy("_key", "_row"))
    return (sized.withColumn("_cell", _place(cells)).withColumn("_slot", in_order - 1 + F.get(_longs(starts), "_cell"))
            .select("rest.*", F.get(_longs(shard_of), "_cell").cast("int").alias("shard"), F.col("_slot").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder in one of ``SHARDS`` shards of nearly equal bytes."""
    docs = read_documents(spark, folder, "doc_id", "text")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return into_shards(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                    F.lit(None).cast("int").alias("grown_shard"))
