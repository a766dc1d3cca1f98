"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_keys(keys: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest values of ``key``, a 64-bit hash. Since hashes are
    evenly spread, nearly all other rows are left out before any are brought together."""
    n = keys.count()
    limit = int(2**64 * min(1.0, (1.2 * most + 100) / max(n, 1))) - 2**63
    return keys.where(F.col(key) <= F.lit(min(limit, 2**63 - 1))).orderBy(*[key, *[c for c in keys.columns if c != key]]).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` different labelled texts, chosen by their hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the label; rows without a
    label are left out. A text counts once for each label, however many copies it has. Only
    ids and hashes are shuffled; the chosen ones are few and go to the texts.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    keys = (docs.select("doc_id", text.alias("_key")).join(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id")
            .groupBy("_key", label).agg(F.min("doc_id").alias("_id")))
    chosen = smallest_keys(keys, "_key", most)
    return (docs.join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (text == F.col("_key")))
            .select("text", label))
