"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlytics.schema import RAW_FILM_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_film_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw film export with every field as text (row_id as BIGINT).

    Columns are selected and cast explicitly, so an export whose numbers were
    written as numbers reads the same as one written as text.
    """
    df = read_table(spark, folder, "film_records")
    present = set(df.columns)
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in RAW_FILM_SCHEMA.fields
            if f.name in present]
    return df.select(*cols)
