"""Watching what goes in and out: export audits, input drift and score drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlytics.functions import strip_text
from filmlytics.operators.cleaning import (_strip_sql, conform_schema, parse_request_fields, parsed_film_columns,
                                           parsed_films_sql, TRAINING_ROWS_SQL)
from filmlytics.operators.evaluation import LOWEST_VERDICT, VERDICT_EDGES, distinct_outputs, verdict
from filmlytics.operators.quantiles import running_counts
from filmlytics.operators.requests import PARSE_RATING_REQUESTS_SQL, parse_rating_requests
from filmlytics.schema import RAW_FILM_FIELDS, RAW_FILM_SCHEMA

DRIFT_COLUMNS = ["released_year", "runtime", "meta_score", "no_of_votes", "gross"]
VERDICTS = [name for _, name in VERDICT_EDGES] + [LOWEST_VERDICT]


def export_quality(raw: DataFrame) -> DataFrame:
    """How usable each column of a raw film export is, one row per column.

    A value is ``missing`` (NULL), ``blank`` (white space only), ``unreadable`` (the load job
    would turn it into NULL) or ``usable``. Copies of a record count once; only the classes,
    not the texts, are shuffled to find them.
    """
    raw = conform_schema(raw, RAW_FILM_SCHEMA)
    parsed = parsed_film_columns()
    classes = raw.select("row_id", *[
        F.when(F.col(c).isNull(), "missing").when(strip_text(c) == "", "blank")
        .when(parsed[c].isNull(), "unreadable").otherwise("usable").alias(c)
        for c in RAW_FILM_FIELDS]).dropDuplicates(["row_id"])
    kinds = ["missing", "blank", "unreadable", "usable"]
    counts = classes.agg(F.count(F.lit(1)).alias("records"), *[
        F.struct(*[F.count_if(F.col(c) == k).alias(k) for k in kinds]).alias(c) for c in RAW_FILM_FIELDS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), "records", *[F.col(f"{c}.{k}").alias(k) for k in kinds])
                     for c in RAW_FILM_FIELDS])
    return counts.select(F.inline(rows))


def _long(rows: DataFrame, *keep: str) -> DataFrame:
    """(``keep``, column_name, value): the watched numbers that are present, one a row."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in DRIFT_COLUMNS])
    return rows.select(*keep, F.inline(cells)).where(F.col("value").isNotNull())


def input_drift(requests: DataFrame, films: DataFrame) -> DataFrame:
    """How far each day's requests differ from the training films, per numeric input.

    ``distance`` is the Kolmogorov-Smirnov statistic: the largest difference between the two
    shares of values up to any number. Between two neighbouring values of a day only the
    films' share changes, and it only rises, so the largest difference is at a value of the
    day or just below one. Running counts give both shares there; no day is compared with
    every film.
    """
    parsed = parse_rating_requests(requests).where(~F.col("corrupt")).withColumn("day", F.to_date("received_at"))
    rows = parse_request_fields(parsed, ["day"]).select("day", *DRIFT_COLUMNS)
    asked = _long(rows, "day").groupBy("day", "column_name", "value").agg(F.count(F.lit(1)).alias("asked"))
    # Values that only requests have enter the films' running counts with no film.
    known = (_long(films).withColumn("films", F.lit(1))
             .union(asked.select("column_name", "value", F.lit(0))).groupBy("column_name", "value")
             .agg(F.sum("films").alias("films")))
    known = (running_counts(known, ["column_name"], "value", "films", few_groups=True)
             .select("column_name", "value", F.try_divide("up_to", "n").alias("share"),
                     F.try_divide(F.col("up_to") - F.col("films"), F.col("n")).alias("share_below")))
    distance = (running_counts(asked, ["day", "column_name"], "value", "asked").join(known, ["column_name", "value"])
                .groupBy("day", "column_name").agg(F.max(F.greatest(
                    F.abs(F.col("up_to") / F.col("n") - F.col("share")),
                    F.abs((F.col("up_to") - F.col("asked")) / F.col("n") - F.col("share_below")))).alias("distance")))
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                     *[F.count_if(F.col(c).isNull()).alias(c) for c in DRIFT_COLUMNS])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in DRIFT_COLUMNS])
    return (counts.select("day", "requests", F.inline(cells)).join(distance, ["day", "column_name"], "left")
            .select("day", "column_name", "requests", "missing", "distance"))


def score_drift(served: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each day's share of served ratings per model and verdict, beside the hold-out share.

    Every model that answered on a day has a row for each verdict. ``holdout_share`` and
    ``shift`` are NULL for a model without hold-out predictions.
    """
    def bands(rows: DataFrame, keys: list[str], total: str) -> DataFrame:
        counts = rows.where(F.col("predicted").isNotNull()).withColumn("verdict", verdict("predicted")) \
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(total),
                                *[F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS])
        cells = F.array(*[F.struct(F.lit(v).alias("verdict"), F.col(v).alias("rows")) for v in VERDICTS])
        return counts.select(*keys, total, F.inline(cells))

    live = bands(served.dropDuplicates(["score_id"]).withColumn("day", F.to_date("served_at")),
                 ["day", "model_name"], "answered")
    holdout = bands(distinct_outputs(outputs), ["model_name"], "predictions").select(
        "model_name", "verdict", (F.col("rows") / F.col("predictions")).alias("holdout_share"))
    share = F.col("rows") / F.col("answered")
    return live.join(holdout, ["model_name", "verdict"], "left").select(
        "day", "model_name", "verdict", F.col("rows").alias("requests"), share.alias("share"), "holdout_share",
        (share - F.col("holdout_share")).alias("shift"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------

EXPORT_QUALITY_SQL = f"""WITH r AS (
  SELECT * FROM film_records QUALIFY row_number() OVER (PARTITION BY row_id) = 1
), p AS ({parsed_films_sql("r")})
""" + "\nUNION ALL\n".join(f"""SELECT '{c}' AS column_name, count(*) AS records,
  count(*) FILTER (WHERE r.{c} IS NULL) AS missing,
  count(*) FILTER (WHERE {_strip_sql("r." + c)} = '') AS blank,
  count(*) FILTER (WHERE {_strip_sql("r." + c)} <> '' AND p.{c} IS NULL) AS unreadable,
  count(*) FILTER (WHERE {_strip_sql("r." + c)} <> '' AND p.{c} IS NOT NULL) AS usable
FROM r JOIN p ON r.row_id = p.row_id""" for c in RAW_FILM_FIELDS)

_REQUEST_NUMBERS_SQL = parsed_films_sql(
    "(SELECT *, NULL AS row_id, NULL AS user_rating FROM (" + PARSE_RATING_REQUESTS_SQL
    + ") WHERE NOT corrupt) AS p").replace("SELECT row_id,", "SELECT CAST(received_at AS DATE) AS day,", 1)


def _long_sql(source: str, keep: str = "") -> str:
    return " UNION ALL ".join(f"SELECT {keep} '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {source}"
                              for c in DRIFT_COLUMNS)


# Both shares at every value that occurs in either table, for every day.
INPUT_DRIFT_SQL = f"""WITH q AS ({_REQUEST_NUMBERS_SQL}), t AS ({TRAINING_ROWS_SQL}),
a AS ({_long_sql("q", "day,")}), f AS ({_long_sql("t")}),
d AS (SELECT day, column_name, count(*) AS requests, count(*) - count(value) AS missing, count(value) AS n
  FROM a GROUP BY day, column_name),
v AS (SELECT column_name, value, sum(film) AS films FROM (
    SELECT column_name, value, 1 AS film FROM f UNION ALL SELECT column_name, value, 0 FROM a)
  WHERE value IS NOT NULL GROUP BY column_name, value),
w AS (SELECT column_name, value, sum(films) OVER (PARTITION BY column_name ORDER BY value)
    / nullif(sum(films) OVER (PARTITION BY column_name), 0) AS share FROM v),
c AS (SELECT day, column_name, value, count(*) AS asked FROM a WHERE value IS NOT NULL GROUP BY ALL),
g AS (SELECT d.day, d.column_name, w.share,
    sum(coalesce(c.asked, 0)) OVER (PARTITION BY d.day, d.column_name ORDER BY w.value) / nullif(d.n, 0) AS day_share
  FROM d JOIN w ON d.column_name = w.column_name
  LEFT JOIN c ON c.day = d.day AND c.column_name = d.column_name AND c.value = w.value),
m AS (SELECT day, column_name, max(abs(share - day_share)) AS distance FROM g GROUP BY day, column_name)
SELECT d.day, d.column_name, d.requests, d.missing, m.distance
FROM d LEFT JOIN m ON m.day = d.day AND m.column_name = d.column_name"""

_VERDICT_SQL = """CASE WHEN predicted >= 8 THEN 'excellent' WHEN predicted >= 7 THEN 'very_good'
  WHEN predicted >= 6 THEN 'good' ELSE 'low' END"""

SCORE_DRIFT_SQL = f"""WITH s AS (
  SELECT CAST(served_at AS DATE) AS day, model_name, {_VERDICT_SQL} AS verdict
  FROM (SELECT DISTINCT * FROM served_scores) WHERE predicted IS NOT NULL
), h AS (
  SELECT model_name, {_VERDICT_SQL} AS verdict FROM (
    SELECT * FROM model_outputs QUALIFY row_number() OVER (PARTITION BY run_id, row_id, model_name) = 1)
  WHERE predicted IS NOT NULL
), b AS (SELECT unnest(['excellent', 'very_good', 'good', 'low']) AS verdict),
l AS (SELECT day, model_name, b.verdict, count(*) FILTER (WHERE s.verdict = b.verdict) AS requests,
    count(*) FILTER (WHERE s.verdict = b.verdict) / count(*) AS share
  FROM s, b GROUP BY day, model_name, b.verdict),
o AS (SELECT model_name, b.verdict, count(*) FILTER (WHERE h.verdict = b.verdict) / count(*) AS holdout_share
  FROM h, b GROUP BY model_name, b.verdict)
SELECT l.day, l.model_name, l.verdict, l.requests, l.share, o.holdout_share, l.share - o.holdout_share AS shift
FROM l LEFT JOIN o ON l.model_name = o.model_name AND l.verdict = o.verdict"""
