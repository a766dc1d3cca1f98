"""Film exports delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.schema import RAW_FILM_FIELDS, RAW_FILM_SCHEMA

# Field values that mean "missing" in a CSV export (matched exactly, case-sensitive).
MISSING_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Reader options: header row, comma separator, double quotes with doubled inner
# quotes, line breaks inside quoted fields, white space kept as written.
CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def missing_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty text and the missing-value tokens become NULL; other text is unchanged."""
    def clean(c):
        return F.when((F.col(c) == "") | F.col(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(c))
    return df.select(*[clean(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def read_film_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw film records from CSV files with an explicit schema (row_id BIGINT, all else text).

    Multi-line records make each file one task; an export split into many files
    is read in parallel, one file per task.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(RAW_FILM_SCHEMA).csv(path)
    return missing_to_null(raw, RAW_FILM_FIELDS)


def write_film_csv(df: DataFrame, path: str) -> None:
    """Write raw film records as CSV that :func:`read_film_csv` reads back unchanged.

    NULL becomes an empty field; text is quoted when it needs to be, inner
    quotes are doubled and outer white space is kept.
    """
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("encoding", "UTF-8").csv(path))

