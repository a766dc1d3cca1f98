"""Cleaning raw film records into typed rows, numbering and selecting training rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlytics.functions import (first_digits, flatten_lines, normalize_genre_list,
                                  parse_decimal, parse_grouped_decimal, parse_grouped_integer,
                                  parse_whole_number, strip_text)
from filmlytics.session import checkpoint_root
from filmlytics.schema import CLEAN_FILM_FIELDS, RAW_FILM_FIELDS, RAW_FILM_SCHEMA

CERTIFICATE_DEFAULT = "Unknown"


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names (``' Gross '`` becomes ``'Gross'``)."""
    return df.toDF(*[c.strip() for c in df.columns])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the fields of ``schema`` in its order.

    Column names are stripped first. Absent columns are added as typed NULLs,
    extra columns are dropped, and present ones are cast to the declared type.
    """
    df = trim_headers(df)
    present = set(df.columns)
    return df.select(*[
        (df[f.name].cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def parsed_film_columns(prefix: str = "") -> dict:
    """Typed expressions for the 15 film fields of a raw record (text columns)."""
    def c(name: str):
        return F.col(prefix + name)

    return {
        "series_title": strip_text(c("series_title")),
        "released_year": parse_whole_number(c("released_year")),
        "certificate": F.coalesce(strip_text(c("certificate")), F.lit(CERTIFICATE_DEFAULT)),
        "runtime": first_digits(c("runtime")),
        "genre": normalize_genre_list(c("genre")),
        "user_rating": parse_decimal(c("user_rating")),
        "overview": flatten_lines(c("overview")),
        "meta_score": parse_decimal(c("meta_score")),
        "director": strip_text(c("director")),
        "star1": strip_text(c("star1")),
        "star2": strip_text(c("star2")),
        "star3": strip_text(c("star3")),
        "star4": strip_text(c("star4")),
        "no_of_votes": parse_grouped_integer(c("no_of_votes")),
        "gross": parse_grouped_decimal(c("gross")),
    }


def parse_request_fields(requests: DataFrame, keep: list[str]) -> DataFrame:
    """Parse the 14 text fields of prediction requests by the film cleaning rules."""
    exprs = parsed_film_columns()
    return requests.select(*keep, *[exprs[n].alias(n) for n in CLEAN_FILM_FIELDS if n != "user_rating"])


def parse_films(raw: DataFrame) -> DataFrame:
    """Parse every field of raw film records; one output row per input row."""
    raw = conform_schema(raw, RAW_FILM_SCHEMA)
    exprs = parsed_film_columns()
    return raw.select("row_id", *[exprs[n].alias(n) for n in CLEAN_FILM_FIELDS])


def clean_films(raw: DataFrame) -> DataFrame:
    """Typed film rows with re-delivered copies collapsed.

    Rows equal in all 16 output columns (NULL equals NULL) become one; since
    ``row_id`` is part of the row, only true copies collapse. The distinct is a
    hash aggregate with map-side combining, so copies are merged before the shuffle.
    """
    return parse_films(raw).dropDuplicates()


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two versions of a table with the same columns and a unique ``key``.

    ``change`` is ``new``, ``withdrawn`` or ``changed``; ``changed_columns`` names the columns whose
    values differ, in table order, and is empty for the first two. NULL equals NULL only.
    """
    old, new = (df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(name))
                for df, name in ((before, "_old"), (after, "_new")))
    differ = [F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in after.columns if c != key]
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(both, "changed").when(F.col("_old").isNull(), "new").otherwise("withdrawn")
    columns = F.when(both, F.array_compact(F.array(*differ))).otherwise(F.array().cast("array<string>"))
    return (old.join(new, key, "full").select(key, change.alias("change"), columns.alias("changed_columns"))
            .where("change <> 'changed' or size(changed_columns) > 0"))


def number_rows(df: DataFrame, order_by: str | list[str], id_col: str = "id",
                partitions: int | None = None, drop_order: bool = True) -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order_by`` (a unique key).

    Distributed: rows are range-partitioned and sorted by the key and written
    once to the checkpoint folder, so partition contents are fixed even if an
    executor is lost. Each partition's row count (one row per partition, a
    fixed bound) feeds a running sum that gives its starting offset, joined
    back by broadcast. No step moves the whole table into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.repartitionByRange(partitions, *[F.col(c) for c in order])
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = staged.join(F.broadcast(offsets), "_pid")
    cols = [c for c in df.columns if not (drop_order and c in order)]
    return numbered.select((F.col("_off") + F.col("_pos") + 1).alias(id_col), *cols)


def stored_films(raw: DataFrame) -> DataFrame:
    """The stored film table: clean rows numbered ``id`` 1..n by ``row_id``."""
    return number_rows(clean_films(raw), "row_id", "id")


def training_rows(raw: DataFrame) -> DataFrame:
    """Complete, labelled, de-duplicated films the rating models learn from.

    Keeps raw records whose 14 fields other than ``row_id`` and the title are
    all present (empty text counts as present), parses them, drops unlabelled
    rows and merges rows equal in all 14 parsed fields, keeping the smallest
    ``row_id``; so films differing only in id or title merge.
    """
    raw = conform_schema(raw, RAW_FILM_SCHEMA)
    required = [c for c in RAW_FILM_FIELDS if c != "series_title"]
    complete = raw.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))
    parsed = parse_films(complete).drop("series_title").where(F.col("user_rating").isNotNull())
    fields = [c for c in CLEAN_FILM_FIELDS if c != "series_title"]
    merged = parsed.groupBy(*fields).agg(F.min("row_id").alias("row_id"))
    return merged.select("row_id", *fields)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning rules, over a view ``film_records``.
# Tests run these beside the Spark operators on the same tables.
# ---------------------------------------------------------------------------

# Unicode white space as an RE2 character class.
_WS_CLASS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
             r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')"


def _decimal_sql(expr: str) -> str:
    s = _strip_sql(f"CAST({expr} AS VARCHAR)")
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def _year_sql(expr: str) -> str:
    d = _decimal_sql(expr)
    return (f"CASE WHEN ({d}) = floor({d}) AND ({d}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({d} AS INTEGER) END")


def _votes_sql(expr: str) -> str:
    s = _strip_sql(f"replace(CAST({expr} AS VARCHAR), ',', '')")
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def parsed_films_sql(source: str = "film_records") -> str:
    """DuckDB SELECT parsing every raw film field of ``source``."""
    return f"""SELECT row_id,
  {_strip_sql('series_title')} AS series_title,
  {_year_sql('released_year')} AS released_year,
  coalesce({_strip_sql('certificate')}, 'Unknown') AS certificate,
  TRY_CAST(nullif(regexp_extract(runtime, '([0-9]+)', 1), '') AS DOUBLE) AS runtime,
  replace(genre, ', ', ',') AS genre,
  {_decimal_sql('user_rating')} AS user_rating,
  {_strip_sql("replace(overview, chr(10), ' ')")} AS overview,
  {_decimal_sql('meta_score')} AS meta_score,
  {_strip_sql('director')} AS director,
  {_strip_sql('star1')} AS star1, {_strip_sql('star2')} AS star2,
  {_strip_sql('star3')} AS star3, {_strip_sql('star4')} AS star4,
  {_votes_sql('no_of_votes')} AS no_of_votes,
  {_decimal_sql("replace(gross, ',', '')")} AS gross
FROM {source}"""


CLEAN_FILMS_SQL = f"SELECT DISTINCT * FROM ({parsed_films_sql()}) AS parsed"

STORED_FILMS_SQL = f"""SELECT row_number() OVER (ORDER BY row_id) AS id,
  series_title, released_year, certificate, runtime, genre, user_rating, overview,
  meta_score, director, star1, star2, star3, star4, no_of_votes, gross
FROM ({CLEAN_FILMS_SQL}) AS clean"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in RAW_FILM_FIELDS if c != "series_title")
_TRAIN_FIELDS = ", ".join(c for c in CLEAN_FILM_FIELDS if c != "series_title")

TRAINING_ROWS_SQL = f"""SELECT min(row_id) AS row_id, {_TRAIN_FIELDS}
FROM ({parsed_films_sql(f"(SELECT * FROM film_records WHERE {_COMPLETE}) AS complete")}) AS p
WHERE user_rating IS NOT NULL
GROUP BY ALL"""

# Common table expression naming the stored film table ``films``.
FILMS_CTE = f"WITH films AS ({STORED_FILMS_SQL})\n"
