"""What the corpus operators share: stored steps, texts as arrays, fingerprints of spans."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.session import fresh_folder
from filmlytics.sources.tables import read_table

# Small Arrow batches bound a task's memory; shuffle files go as soon as a step is stored.
_STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Bytes of text that array steps treat at a time.
BLOCK = 1 << 20
# Bytes of text that are brought together with notes about them.
GROUP = 4 << 20


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a folder, or some of its columns."""
    docs = read_table(spark, folder, "documents")
    return docs.select(*columns) if columns else docs


def item_parts(items: DataFrame, characters: int) -> Iterator[list[tuple[int | None, str]]]:
    """``item_id`` and ``text`` of a test set, in parts of about so many characters; so each part
    fits into a task, however large the set is. Texts that share an id are in one part."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    parts = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // characters + 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings for one step, put back afterwards."""
    before = {k: spark.conf.get(k, None) for k in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the cluster's shared folder and read them from there.

    The rows outlive lost executors, are computed once however often they are read, and
    the step's shuffle files are freed at once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "corpus", name)
    with step_settings(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def document_groups(docs: DataFrame) -> int:
    """Into how many groups to deal documents, so that each holds about ``GROUP`` bytes of text."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP + 1


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, ``_row``, from 0 and nearly without gaps.

    The rows are stored, so that a row has the same number whenever it is read; ids can be
    null or shared, and can't tell rows apart.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    parts = ((rows.agg(F.max("_row")).first()[0] or 0) >> 33) + 1
    place, part = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)), F.shiftright("_row", 33)
    return rows.withColumn("_row", place * parts + part)


def with_rest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``rest``: all other columns in one, so that no name of theirs clashes."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("rest"))


def without_rest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``with_rest`` was given, in their order."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in columns])


def group_of(row: str, groups: int) -> Column:
    """The group of a row, for arrays of row numbers ``rows % groups``."""
    return F.pmod(row, F.lit(groups)).cast("int")


def beside(docs: DataFrame, notes: DataFrame, function: Callable, schema, groups: int) -> DataFrame:
    """Bring each document together with what was noted about it (both have ``_group``)
    and call ``function(documents, notes)`` on Arrow tables of one group each."""
    return docs.groupBy("_group").cogroup(notes.groupBy("_group")).applyInArrow(function, schema)


def give_back_memory() -> None:
    """Return what a finished task has freed to the system. Python workers live on between tasks,
    beside an executor's own memory, and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def doc_ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Document ids; null counts as the largest."""
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False) \
        if isinstance(column, pa.Array) else doc_ids(column.combine_chunks())


def whole(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """One array, whatever a table holds."""
    if isinstance(column, pa.Array):
        return column
    column = column.combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


# ---- fingerprints -------------------------------------------------------------------

_POWER, _INVERSE = 0x9E3779B97F4A7C1B, pow(0x9E3779B97F4A7C1B, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


class Fingerprints:
    """64-bit fingerprints of any spans of a sequence, from prefix sums of a polynomial."""

    def __init__(self, symbols: np.ndarray):
        if len(_powers[0]) <= len(symbols):
            for k, base in enumerate((_POWER, _INVERSE)):
                series = np.full(len(symbols) + 1, base, np.uint64)
                series[0] = 1
                _powers[k] = np.cumprod(series, dtype=np.uint64)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers[0][:len(symbols)], out=self._sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Of the spans from ``start`` up to ``end``: arrays of positions."""
        return mix((self._sums[end] - self._sums[start]) * _powers[1][start])

    def grams(self, length: int) -> np.ndarray:
        """Of all spans of one length, by where they start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * _powers[1][:n]) if n > 0 else np.zeros(0, np.uint64)


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by where they start."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def stretches(fingerprints: Fingerprints, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a sequence into stretches that share their smallest gram.

    Every window of ``window`` symbols holds ``window - gram + 1`` grams; the one with the
    smallest fingerprint depends on nothing but the window, so equal windows, wherever
    they are, lie in stretches with the same mark. Returns for each stretch: mark, first
    window, number of windows. Windows that cross from one owner to another are left out.
    """
    marks = running_minimum(fingerprints.grams(gram), window - gram + 1)
    if not len(marks):
        return marks, np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = owner[:len(marks)] == owner[window - 1:]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:len(marks)] != owner[:len(marks) - 1])
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(marks))
    keep = inside[start]
    return marks[start[keep]], start[keep], count[keep]


# ---- words --------------------------------------------------------------------------

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def word_spans(data: np.ndarray, borders: np.ndarray, letters: np.ndarray = _WORD) -> tuple[np.ndarray, ...]:
    """Start and end byte of all words of texts that lie end to end, and how many words lie
    before each border. Words are runs of bytes that ``letters`` marks, by default those without
    white space from U+0009 to U+000D or U+0020."""
    inside = letters[data]
    start, end = inside.copy(), np.zeros(len(data) + 1, bool)
    start[1:] &= ~inside[:-1]
    end[1:] = inside
    end[1:-1] &= ~inside[1:]
    cuts = borders[(borders > 0) & (borders < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    start[cuts] = True
    end[cuts] = True
    first = np.flatnonzero(start)
    return first, np.flatnonzero(end), np.searchsorted(first, borders)


def word_symbols(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, from its bytes; in blocks, so that memory is bounded."""
    out, i = np.empty(len(first), np.uint64), 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(first, first[i] + BLOCK)))
        prints = Fingerprints(BYTE_SYMBOLS[data[first[i]:last[j - 1]]])
        out[i:j] = prints.of(first[i:j] - first[i], last[i:j] - first[i])
        i = j
    return out


def located(rows: pa.ChunkedArray, noted: np.ndarray) -> np.ndarray:
    """Where in a table the noted rows are, by their numbers."""
    rows = rows.to_numpy()
    order = np.argsort(rows)
    return order[np.searchsorted(rows[order], noted)]


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a span."""
    steps = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
