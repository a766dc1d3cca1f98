"""From raw documents to training sequences, in five stages.

Each stage gets what the one before it kept, and its result is stored before the next
starts. All but the last return the columns of ``documents``, and further ones unchanged.

Null and empty texts stay documents until a stage rejects them. Of repeated rows one stays, as of
all near-duplicates; rows without an id are told apart. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import read_documents, stored
from filmlytics.llm.decontamination import without_contaminated
from filmlytics.llm.near_dedup import without_near_duplicates
from filmlytics.llm.packing import packed_sequences
from filmlytics.llm.quality_classifier import LEARNED_TEXTS, LEAST_SCORE, learn_quality
from filmlytics.llm.samples import labelled_texts
from filmlytics.llm.suffix_dedup import cut_repeated_strings
from filmlytics.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, learned from the folder's labels, accepts."""
    ensemble = learn_quality(labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", LEARNED_TEXTS))
    return docs.where(ensemble.score("text") >= LEAST_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long strings that earlier documents hold. A character that a cut splits goes too."""
    cut = cut_repeated_strings(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_strings),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
