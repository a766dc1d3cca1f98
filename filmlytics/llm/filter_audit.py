"""What each quality filter removes, for every order in which the filters may run.

Filters overlap: a document that one filter removes would often have failed others too, so what
a filter seems to remove depends on its place. Each document is judged by all filters once, and
its failures become a mask. Documents with equal masks share their fate, so the corpus shrinks to
a count for each mask.

Which step removes a mask is a product of two matrices with minimum for sum and sum for product:
one has 0 where a mask fails a filter and infinity elsewhere, the other the place of each filter
in each order (the inverse permutation). The counts are then scattered over these steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import read_documents, stored, word_spans, word_symbols
from filmlytics.llm.tokens import text_bytes
from filmlytics.sources.tables import read_table

FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT, MOST_CAPITALS = 80, 10  # percent of words, percent of characters
SYMBOLS = "#$%&*|"

_COPY = 1 << FILTERS.index("E")
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))

_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _in_texts(marked: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many marked places each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[borders])


def text_failures(texts: pa.Array) -> np.ndarray:
    """A mask for each text: which of the filters A to D, which look at one text alone, it fails."""
    data, borders = text_bytes(texts)
    first, last, before = word_spans(data, borders)
    words, symbols = np.diff(before), word_symbols(data, first, last)
    owner = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((symbols, owner))
    symbols = symbols[order]
    new = np.ones(len(order), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(words))
    fails = [words < FEWEST_WORDS, 100 * distinct < LEAST_DISTINCT * words,
             100 * _in_texts(_CAPITAL[data], borders) > MOST_CAPITALS * _in_texts(_CHARACTER[data], borders),
             _in_texts(_SYMBOL[data], borders) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(text_failures(batch.column(0)), pa.int32())],
                                         ["doc_id", "part", "digest", "mask"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``part``, ``mask``, ``n``, ``good``, ``toxic``): documents by what they fail.

    A text is a copy if a document with a smaller id has it too. So of each text one row is no
    copy, and subtracting these rows leaves the copies: no text is joined with its copies.
    """
    given = F.coalesce("text", F.lit(""))
    judged = docs.select(given.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                         F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(given, 256)).alias("digest"))
    judged = judged.mapInArrow(_judged, "doc_id long, part string, digest binary, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    traits = ["part", "mask", "good", "toxic"]
    rows = stored(judged.join(marks, "doc_id", "left").select("doc_id", "digest", *[
        F.coalesce(c, F.lit(0)).alias(c) if c in ("good", "toxic") else F.col(c) for c in traits]), "judged")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *traits)).alias("first")).select("first.*")
    count = lambda x: x.groupBy(*traits).agg(F.count("*").alias("n"))
    originals = count(first)
    copies = (count(rows).unionByName(originals.withColumn("n", -F.col("n"))).groupBy(*traits).agg(F.sum("n").alias("n"))
              .withColumn("mask", F.col("mask").bitwiseOR(F.lit(_COPY))))
    return originals.unionByName(copies).where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")])


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """At which step (from 0) each order removes each mask; ``len(FILTERS)`` if it doesn't.

    ``orders`` has a row of filters for each order.
    """
    never = len(FILTERS)
    fails = np.where(masks[:, None] >> np.arange(never) & 1, 0, never)
    places = np.argsort(orders, axis=1).T
    return np.minimum((fails[:, :, None] + places[None]).min(axis=1), never)


def _audit_part(counts: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its few rows of counts."""
    masks, n, good, toxic = (counts.column(c).to_numpy() for c in ("mask", "n", "good", "toxic"))
    size = len(FILTERS)
    orders = np.array(list(permutations(range(size))))
    steps = removal_steps(masks, orders)

    def scattered(weights: np.ndarray) -> np.ndarray:
        found = np.zeros((len(orders), size + 1), np.int64)
        np.add.at(found, (np.arange(len(orders))[None], steps), weights[:, None])
        return found[:, :size]

    removed = scattered(n)
    failing = (masks[:, None, None] >> orders[None] & 1).astype(bool)
    earlier = steps[:, :, None] < np.arange(size)[None, None]
    shapley = np.zeros(size, np.int64)
    np.add.at(shapley, orders, removed)
    alone = np.array([n[masks == 1 << f].sum() for f in range(size)])
    columns = [n.sum() - removed.cumsum(axis=1), removed, (n[:, None, None] * (failing & earlier)).sum(axis=0),
               alone[orders], scattered(good), scattered(toxic), shapley[orders]]
    names = ["".join(FILTERS[f] for f in order) for order in orders for _ in range(size)]
    return pa.table([pa.array([counts.column("part")[0].as_py()] * len(names), pa.string()), pa.array(names),
                     pa.array(np.tile(np.arange(1, size + 1), len(orders)), pa.int32()),
                     *(pa.array(c.reshape(-1).astype(np.int64)) for c in columns)],
                    names=[f.split()[0] for f in _AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the filter at each step of each order does, for each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored. Filters: A few words, B few different words, C many
    capitals, D symbols, E copy of a document with a smaller id.

    Returns ``part`` (the language), ``filter_order``, ``step`` (from 1), and how many documents are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but went earlier),
    ``unique_fails`` (fail nothing else), ``good_lost`` and ``toxic_lost`` (removed ones with these
    labels), and ``shapley`` (what the step's filter removes, summed over all orders).

    A null text is an empty one, a null language the part ``""``, a null id the largest. Of rows
    with the same id and text, all but one are copies. Of several labels for one id, one that
    says good or toxic is enough. Without documents there are no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInArrow(_audit_part, _AUDIT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of all documents of a folder."""
    return audit_filters(read_documents(spark, folder, "doc_id", "text", "lang"), read_table(spark, folder, "labels"))
