"""Batch jobs: load the film export, and the reports run over the stored table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from filmlytics.operators.cleaning import changed_rows, conform_schema, stored_films
from filmlytics.schema import RAW_FILM_SCHEMA
from filmlytics.session import fresh_folder
from filmlytics.sources.store import latest_version, read_stored, replace_table


def ingest_films(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """The load job: clean the raw export, number films by ``row_id``, replace ``target``.

    Absent export columns are added as NULL and unknown ones dropped before
    cleaning. Returns the stored table as read back from ``target``.
    """
    stored = stored_films(conform_schema(raw, RAW_FILM_SCHEMA))
    replace_table(stored, target)
    return read_stored(spark, target)


def update_film_table(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """The nightly job: make the film table at ``target`` equal to ``export`` and report the differences.

    ``export`` holds clean films; returns the rows of ``changed_rows``. Each change writes a new
    version of the table beside the earlier ones, which readers find with ``latest_version``. A
    version counts once it is complete, so a job that was stopped can simply run again. Without
    differences nothing is written; without an earlier version all films are new.
    """
    version, path = latest_version(spark, target)
    stored = read_stored(spark, path) if version else export.limit(0)
    report = fresh_folder(spark, "film_changes")
    replace_table(changed_rows(stored, export, "row_id"), report)
    changes = read_stored(spark, report)
    if not version or not changes.isEmpty():
        replace_table(export, f"{target}/v{version + 1}")
    return changes


def quarantine_requests(spark: SparkSession, requests: DataFrame, scorable_path: str,
                        quarantine_path: str) -> DataFrame:
    """Split requests into a scorable table and a quarantine table with reasons.

    Both tables are written from one triage pass (cached for the two writes);
    each distinct request lands in exactly one of them. Returns the quarantine.
    """
    from filmlytics.operators.requests import triage_requests
    from filmlytics.schema import REQUEST_FIELDS
    from pyspark.sql import functions as F

    triaged = triage_requests(requests).persist()
    try:
        replace_table(triaged.where(F.col("status") == "scored").select(
            "request_id", "received_at", "channel", "model_name", *REQUEST_FIELDS), scorable_path)
        replace_table(triaged.where(F.col("status") != "scored").select(
            "request_id", "received_at", "reason", "body"), quarantine_path)
    finally:
        triaged.unpersist()
    return read_stored(spark, quarantine_path)


def score_requests_job(spark: SparkSession, requests: DataFrame, models: dict, scores_path: str,
                       quarantine_path: str) -> DataFrame:
    """Batch scoring: one row per distinct request; quarantined requests written apart."""
    from filmlytics.ml.scoring import score_triaged
    from filmlytics.operators.requests import triage_requests
    from pyspark.sql import functions as F

    triaged = triage_requests(requests).persist()
    try:
        replace_table(score_triaged(triaged, models), scores_path)
        replace_table(triaged.where(F.col("status") != "scored").select(
            "request_id", "received_at", "reason", "body"), quarantine_path)
    finally:
        triaged.unpersist()
    return read_stored(spark, scores_path)


# Reports of the analysis job written at the same time.
REPORT_CONCURRENCY = 4


def eda_report(spark: SparkSession, films: DataFrame, stop_terms: DataFrame, out: str) -> DataFrame:
    """The analysis job: every catalogue report over the stored film table.

    Each report reads only its own columns and is written as its own table under ``out``.
    Returns one row per report with its row count and path.
    """
    from filmlytics.operators import reports, text

    popular = reports.popular_titles(films)
    outputs = {
        "film_coverage_counts": lambda: reports.coverage_counts(films),
        "numeric_correlation_matrix": lambda: reports.correlation_matrix(films),
        "top_correlated_pairs": lambda: reports.top_correlated_pairs(films),
        "top_recommendations": lambda: reports.best_of(popular),
        "popular_genres": lambda: reports.genres_of(popular),
        "revenue_bands": lambda: reports.revenue_bands(films),
        "gross_correlations": lambda: reports.gross_correlations(films),
        "revenue_by_rating_band": lambda: reports.revenue_by_rating_band(films),
        "gross_box_stats": lambda: reports.gross_box_stats(films),
        "revenue_by_genre": lambda: reports.revenue_by_genre(films),
        "revenue_by_decade": lambda: reports.revenue_by_decade(films),
        "revenue_by_director": lambda: reports.revenue_by_director(films),
        "overview_summary": lambda: text.overview_summary(films),
        "overview_length_histogram": lambda: text.overview_length_histogram(films),
        "top_main_genres": lambda: text.top_main_genres(films),
        "genre_text_profile": lambda: text.genre_text_profile(films),
        "top_overview_keywords": lambda: text.top_overview_keywords(films, stop_terms),
        "keywords_by_genre": lambda: text.keywords_by_genre(films, stop_terms),
        "genre_term_weights": lambda: text.genre_term_weights(films, stop_terms),
    }

    # The reports are independent; running several at once, steps that a report takes
    # beforehand included, keeps the cluster busy while small ones finish.
    def write(item):
        name, report = item
        path = f"{out}/{name}"
        replace_table(report(), path)
        return name, read_stored(spark, path).count(), path

    with ThreadPoolExecutor(max_workers=REPORT_CONCURRENCY) as pool:
        summary = list(pool.map(write, outputs.items()))
    return spark.createDataFrame(summary, "report string, rows bigint, path string")
