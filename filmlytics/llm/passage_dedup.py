"""Removal of word passages that already occur in an earlier document.

The k-mers of ``WINDOW`` consecutive words are the edges of a de Bruijn graph over the
corpus. Most edges lie on paths that don't branch: wherever one of them occurs, its
neighbours do too. Such a path is kept as one row, cut where the k-mers' smallest
``GRAM``-word gram changes, so that equal passages give equal paths in every document.
Spark joins then find

1. the paths that an earlier document holds as a whole, and
2. the branches: different paths of several documents through one gram. Only there the
   single edges are written out and compared.

The source coordinates (row, first word, number of k-mers) of all repeated edges go
back to the texts, where the words under them are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlytics.llm.common import (Fingerprints, beside, covered, doc_ids, document_groups, group_of, located,
                                   numbered, read_documents, stored, stretches, whole, word_spans, word_symbols)
from filmlytics.llm.tokens import text_bytes

WINDOW, GRAM = 50, 25

_PATHS = "gram long, path long, doc_id long, _row long, start int, count int"
_EDGES = "head long, tail long, doc_id long, _row long, start int"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Fingerprints]:
    """The text each word is of, the words before each text, and fingerprints over words."""
    data, borders = text_bytes(texts)
    first, last, before = word_spans(data, borders)
    return np.repeat(np.arange(len(borders) - 1), np.diff(before)), before, Fingerprints(word_symbols(data, first, last))


def _rows(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, kinds[k])
                                       for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, before, prints = _words(batch.column(1))
        gram, start, count = stretches(prints, owner, WINDOW, GRAM)
        path, text = prints.of(start, start + count + WINDOW - 1), owner[start]
        yield _rows(_PATHS, gram, path, doc_ids(batch.column(0))[text], batch.column(2).to_numpy()[text],
                    start - before[text], count)


def _notes(notes: pa.Table, docs: pa.Table, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the noted runs of k-mers, counted over all texts of a group."""
    row, start, count = (notes.column(c).to_numpy().astype(np.int64) for c in ("_row", "start", "count"))
    first = before[located(docs.column("_row"), row)] + start
    return first, first + count


def _edges(docs: pa.Table, notes: pa.Table) -> pa.Table:
    owner, before, prints = _words(whole(docs.column("text")))
    at = np.flatnonzero(covered(*_notes(notes, docs, before), len(owner)))
    text = owner[at]
    return pa.Table.from_batches([_rows(_EDGES, prints.of(at, at + GRAM), prints.of(at + GRAM, at + WINDOW),
                                        doc_ids(docs.column("doc_id"))[text], docs.column("_row").to_numpy()[text],
                                        at - before[text])])


def _cut(columns: list[str], schema: pa.Schema):
    def function(docs: pa.Table, notes: pa.Table) -> pa.Table:
        data, borders = text_bytes(whole(docs.column("text")))
        first, last, before = word_spans(data, borders)
        start, end = _notes(notes, docs, before)
        gone = covered(start, end + WINDOW - 1, len(first))
        stays = np.flatnonzero(~gone)
        # Kept words and, between two of one text, the white space after the first as one space.
        out = covered(first[stays], last[stays], len(data))
        text = np.searchsorted(before, stays, side="right") - 1
        joints = last[stays[:-1][text[:-1] == text[1:]]]
        data = data.copy()
        data[joints] = 32
        out[joints] = True
        ends = np.concatenate([[0], np.cumsum(out)])[borders]
        kept = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data[out].tobytes()))
        removed = np.concatenate([[0], np.cumsum(gone)])[before]
        new = {"n_words": np.diff(before), "n_removed": np.diff(removed), "kept": kept}
        return pa.table([docs.column(c) if c not in new else new[c] for c in columns], names=columns).cast(schema)
    return function


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each text the words of passages that start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; a passage is ``WINDOW`` consecutive words, taken
    unchanged between white space. Returns its columns with ``n_words``, ``n_removed`` and
    ``kept`` (the other words, joined by single spaces); columns of ``docs`` with these names
    are replaced. Passages are judged on the texts as given. A null text has no words. A null
    id counts as the largest; rows that share an id are not earlier than each other; an empty
    table gives an empty one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = numbered(docs)
    groups = document_groups(rows)
    paths = stored(rows.select("doc_id", "text", "_row").mapInArrow(_paths, _PATHS), "paths")
    routes = paths.groupBy("gram", "path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    branches = (routes.groupBy("gram").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b"))
                .where("n > 1 and a < b").select("gram", F.lit(True).alias("branch")))
    shared = (routes.join(branches, "gram", "left").where("first < last or branch")
              .select("gram", "path", "first", F.coalesce("branch", F.lit(False)).alias("branch")))
    notes = stored(paths.join(shared, ["gram", "path"]).where("doc_id > first or branch")
                   .select("_row", "start", "count", F.expr("doc_id > first").alias("again")), "path_notes")

    dealt = rows.withColumn("_group", group_of("_row", groups))
    grouped = notes.withColumn("_group", group_of("_row", groups))
    edges = stored(beside(dealt.select("_group", "_row", "doc_id", "text"), grouped.where("not again"), _edges, _EDGES,
                          groups), "edges")
    known = edges.groupBy("head", "tail").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    single = (edges.join(known.where("first < last"), ["head", "tail"]).where("doc_id > first")
              .select(group_of("_row", groups).alias("_group"), "_row", "start", F.lit(1).alias("count")))
    repeats = grouped.where("again").select("_group", "_row", "start", "count").union(single)

    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                          T.StructField("kept", T.StringType())])
    schema = T.StructType([f for f in docs.schema.fields if f.name not in added.names] + added.fields)
    return beside(dealt, repeats, _cut(schema.names, to_arrow_schema(schema)), schema, groups)


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: how many words earlier documents hold already, and the
    SHA-256 of the rest."""
    cut = remove_repeated_passages(read_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
