"""Near-duplicate documents by b-bit MinHash.

Documents are linked if their sets of ``SHINGLE``-word shingles are alike (intersection by
union) by ``SIMILARITY`` percent or more; linked documents form groups.

1. ``BANDS * ROWS`` minima are taken of each set. Bands of full minima propose pairs; of
   each minimum only ``BITS`` bits are kept, packed into bit planes.
2. Documents with equal sets are one class, and only its first document goes on. So a text
   with very many copies costs no more than one.
3. In each band bucket, all members are paired with one of them, another one in each
   bucket. Bit counts over the packed planes, corrected for bits that agree by chance,
   discard pairs far below the limit; the rest is confirmed on the full sets.
4. Only buckets that still hold several groups are compared in full, across groups. Blocks of
   a bucket's documents meet in one task each, which returns no more links than join groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import (Fingerprints, doc_ids, mix, numbered, read_documents, stored, whole, with_rest,
                                   without_rest, word_spans, word_symbols)
from filmlytics.llm.components import components
from filmlytics.llm.tokens import text_bytes

SHINGLE, SIMILARITY = 5, 75
# A pair at the limit shares no band with a chance of 5 in a million.
BANDS, ROWS, BITS = 32, 4, 2
# Pairs whose estimate is this low lie over four standard deviations below the limit.
LEAST_ESTIMATE = 0.55
# Shingles in a block of a bucket's documents.
BLOCK_SHINGLES = 1 << 18

_HASHES = BANDS * ROWS
_PLANES = [f"plane_{i}" for i in range(BITS * _HASHES // 64)]
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SIGNATURE = "_row long, doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(
    f"{p} long" for p in _PLANES)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text end to end, sorted, and the len + 1 borders. A text
    with fewer words than a shingle has is one shingle."""
    data, borders = text_bytes(texts)
    data = _LOWER[data]
    first, last, before = word_spans(data, borders)
    prints, n = Fingerprints(word_symbols(data, first, last)), np.diff(before)
    owner = np.repeat(np.arange(len(n)), n)
    grams = prints.grams(SHINGLE)
    inside = owner[:len(grams)] == owner[len(owner) - len(grams):]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    shingles = np.concatenate([grams[inside], prints.of(before[short], before[short + 1])])
    owner = np.concatenate([owner[:len(grams)][inside], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, borders = _shingles(batch.column(1))
        size = np.diff(borders)
        full = np.flatnonzero(size)
        at = borders[full]
        minima = np.empty((_HASHES, len(full)), np.uint64)
        sums = np.zeros((2, len(size)), np.uint64)
        if len(full):
            for k in range(_HASHES):
                minima[k] = np.minimum.reduceat(shingles * _FACTORS[k], at)
            sums[0, full], sums[1, full] = np.add.reduceat(shingles, at), np.add.reduceat(mix(shingles), at)
        minima = mix(minima)
        bands = np.zeros((BANDS, len(full)), np.uint64)
        for k in range(ROWS):
            bands = mix(bands + minima[k::ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None])
        planes = np.zeros((len(_PLANES), len(size)), np.uint64)
        for k in range(_HASHES):
            for b in range(BITS):
                planes[b * _HASHES // 64 + k // 64, full] |= ((minima[k] >> np.uint64(b)) & np.uint64(1)) << np.uint64(k % 64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((size > 0) * BANDS)]), pa.int32()),
                                         pa.array(np.ascontiguousarray(bands.T).reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), pa.array(doc_ids(batch.column(0))), pa.array(size),
             *(pa.array(s.view(np.int64)) for s in sums), lists, *(pa.array(p.view(np.int64)) for p in planes)],
            ["_row", "doc_id", "n_shingles", "set_a", "set_b", "bands", *_PLANES])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, borders = _shingles(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(shingles.view(np.int64)))],
            ["_row", "shingles"])


def _corrected(differ):
    """Similarity at which so many minima differ in a kept bit: the share that agree, less
    those that agree by chance."""
    chance = 2.0 ** -BITS
    return (1 - differ / float(_HASHES) - chance) / (1 - chance)


def estimate(a: str, b: str) -> Column:
    """Estimated similarity of the signatures of two row aliases."""
    half = len(_PLANES) // BITS
    differ = F.lit(0)
    for i in range(half):
        bits = F.lit(0).cast("long")
        for plane in _PLANES[i::half]:
            bits = bits.bitwiseOR(F.col(f"{a}.{plane}").bitwiseXOR(F.col(f"{b}.{plane}")))
        differ = differ + F.bit_count(bits)
    return _corrected(differ)


class _Meetings:
    """Documents that share a ``meeting``. Where a meeting has two sides, only documents of
    different sides are compared."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("meeting", "ascending"), ("side", "ascending")]).combine_chunks()
        self.group = self.rows["component"].to_numpy().copy()
        self._planes = np.stack([self.rows[p].to_numpy() for p in _PLANES]).reshape(BITS, -1, len(self.group))

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """First row of each meeting, of its second side (or its end) and of the next meeting."""
        meeting, side = self.rows["meeting"].to_numpy(), self.rows["side"].to_numpy()
        borders = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
        for start, end in zip(borders[:-1], borders[1:], strict=True):
            yield start, start + int(np.count_nonzero(side[start:end] == 0)), end

    def near(self, x: int, low: int, end: int) -> np.ndarray:
        """Which rows from ``low`` to ``end`` are of other groups than ``x`` and may be like it."""
        differ = np.bitwise_or.reduce(self._planes[:, :, low:end] ^ self._planes[:, :, x:x + 1]).view(np.uint64)
        return ((self.group[low:end] != self.group[x])
                & (_corrected(np.bitwise_count(differ).sum(0)) >= LEAST_ESTIMATE))


def _with_mates(rows: pa.Table) -> pa.Table:
    """Those rows that may be like one of another group."""
    met = _Meetings(rows)
    keep = np.zeros(len(met.group), bool)
    for start, left, end in met:
        for x in range(start, left):
            low = x + 1 if left == end else left
            near = met.near(x, low, end)
            keep[x] |= near.any()
            keep[low:end] |= near
    return met.rows.filter(pa.array(keep))


def _block_links(rows: pa.Table) -> pa.Table:
    """Links between like documents, as many as it takes to join their groups."""
    met, links = _Meetings(rows), []
    ids, group, sets = met.rows["_row"].to_numpy(), met.group, whole(met.rows["shingles"])
    borders, shingles = sets.offsets.to_numpy(), sets.values.to_numpy()
    size = np.diff(borders)
    for start, left, end in met:
        codes = np.unique(shingles[borders[start]:borders[end]], return_inverse=True)[1]
        at, held = borders[start:end + 1] - borders[start], np.zeros(len(codes), bool)
        for x in range(start, left):
            low = x + 1 if left == end else left
            near = met.near(x, low, end)
            if not near.any():
                continue
            own = codes[at[x - start]:at[x - start + 1]]
            held[own] = True
            common = np.add.reduceat(held[codes[at[low - start]:]], at[low - start:-1] - at[low - start], dtype=np.int64)
            held[own] = False
            near &= 100 * common >= SIMILARITY * (size[x] + size[low:end] - common)
            joined, first = np.unique(group[low:end][near], return_index=True)
            links += [(ids[x], y) for y in ids[low:end][near][first]]
            group[start:end][np.isin(group[start:end], joined)] = group[x]
    return pa.table({k: pa.array([link[i] for link in links], pa.int64()) for i, k in enumerate("ab")})


def _meet(rows: DataFrame, function: Callable, schema, sets: DataFrame | None = None) -> DataFrame:
    """Call ``function`` on whole meetings, about two blocks of them in each group of rows."""
    tasks = int(rows.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * BLOCK_SHINGLES) + 1
    rows = rows.join(sets, "_row") if sets else rows
    return rows.groupBy(F.pmod("meeting", F.lit(tasks))).applyInArrow(function, schema)


def _links_across(sets: DataFrame, classes: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links between the groups in each bucket of ``grouped`` (``bucket``, ``_row``,
    ``component``). A bucket's documents are dealt into blocks, and each two blocks meet: first
    with signatures alone, then those that may have a link with their full sets."""
    grouped = grouped.join(classes.select("_row", "n_shingles", *_PLANES), "_row")
    blocks = grouped.groupBy("bucket").agg(
        F.expr(f"int(sum(n_shingles) div {BLOCK_SHINGLES} + 1)").alias("blocks"))
    rows = (grouped.join(blocks, "bucket")
            .withColumn("block", F.pmod(F.xxhash64("_row"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("_row", "component", "n_shingles", *_PLANES,
                    F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
                    (F.col("block") > F.col("other")).cast("int").alias("side")))
    near = stored(_meet(stored(rows, "meetings"), _with_mates, rows.schema), "near_meetings")
    return _meet(near, _block_links, "a long, b long", sets)


def _confirmed(sets: DataFrame, signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (a < b) whose full sets are alike enough."""
    planes = signatures.select("_row", *_PLANES)
    pairs = stored(pairs.join(planes.alias("x"), F.col("a") == F.col("x._row"))
                   .join(planes.alias("y"), F.col("b") == F.col("y._row"))
                   .where(estimate("x", "y") >= LEAST_ESTIMATE).select("a", "b"), "near_pairs")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    union = F.size("x.shingles") + F.size("y.shingles") - common
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x._row"))
            .join(sets.alias("y"), F.col("b") == F.col("y._row"))
            .where(100 * common >= SIMILARITY * union).select("a", "b"))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _groups(rows: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of numbered rows."""
    docs = rows.select("doc_id", "text", "_row")
    signatures = stored(docs.mapInArrow(_signatures, _SIGNATURE), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(signatures.where("n_shingles > 0").groupBy(*same).agg(
        F.min("_row").alias("_row"), F.min(F.struct("doc_id", "_row")).alias("first"),
        *[F.min_by(c, "_row").alias(c) for c in ("bands", *_PLANES)]), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), "_row")
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"),
                                             F.min_by("_row", F.xxhash64("_row", "bucket")).alias("centre"))
               .where("n > 1"))
    members = stored(members.join(buckets, "bucket"), "buckets")
    sets = stored(docs.join(members.select("_row").distinct(), "_row", "left_semi").select(docs.columns)
                  .mapInArrow(_sets, "_row long, shingles array<long>"), "shingle_sets")
    links = stored(_confirmed(sets, classes, members.where("_row <> centre").select(*_pair("_row", "centre"))
                              .distinct()), "near_links")
    found = components(links)

    grouped = (members.select("bucket", "_row").join(found.withColumnRenamed("node", "_row"), "_row", "left")
               .select("bucket", "_row", F.coalesce("component", "_row").alias("component")))
    mixed = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    grouped = stored(grouped.join(mixed, "bucket"), "mixed_buckets")
    found = components(links.union(_links_across(sets, classes, grouped))).withColumnRenamed("node", "_row")

    # Components are named by a row; the first document of all their classes stands for them.
    joined = stored(classes.select(*same, "_row", "first").join(found, "_row", "left")
                    .select(*same, "first", F.coalesce("component", "_row").alias("component")), "class_components")
    leaders = joined.groupBy("component").agg(F.min("first").alias("leader"))
    groups = joined.join(leaders, "component").select(*same, "leader")
    known = lambda doc: F.when(doc < 2**63 - 1, doc)
    return (signatures.select("_row", "doc_id", *same).join(groups, same, "left")
            .select("_row", known(F.col("doc_id")).alias("doc_id"), "n_shingles",
                    known(F.coalesce("leader.doc_id", "doc_id")).alias("component_id"),
                    F.coalesce(F.col("leader._row") == F.col("_row"), F.lit(True)).alias("kept")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns for each row: ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (true for one row of each
    group, which has that id). A null or blank text has no shingles and no links. A null id
    counts as the largest and is given back as null. Rows that share an id are judged each by
    its own text. An empty table gives an empty one.
    """
    return _groups(numbered(docs.select("doc_id", "text"))).drop("_row")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row of each group of near-duplicates that is kept."""
    rows = numbered(with_rest(docs))
    return without_rest(rows.join(_groups(rows).where("not kept").select("_row"), "_row", "left_anti"), docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of a folder."""
    return near_duplicates(read_documents(spark, folder, "doc_id", "text"))
