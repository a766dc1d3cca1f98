"""Spark reports against their DuckDB reference SQL on the sample and the odd tables."""

from __future__ import annotations

import pytest

from filmlytics.operators import cleaning, duplicates, monitoring, people, reports, text
from filmlytics.plans import catalog
from tests.oracle import assert_same

CASES = [
    ("clean_films", catalog.clean_films, cleaning.CLEAN_FILMS_SQL, ["row_id"]),
    ("ingest_films", catalog.ingest_films, cleaning.STORED_FILMS_SQL, ["id"]),
    ("training_rows", catalog.training_rows, cleaning.TRAINING_ROWS_SQL, ["row_id"]),
    ("film_coverage_counts", catalog.film_coverage_counts, reports.COVERAGE_COUNTS_SQL, None),
    ("numeric_correlation_matrix", catalog.numeric_correlation_matrix,
     reports.CORRELATION_MATRIX_SQL, ["column_x", "column_y"]),
    ("top_correlated_pairs", catalog.top_correlated_pairs, reports.TOP_CORRELATED_PAIRS_SQL, ["rank"]),
    ("gross_correlations", catalog.gross_correlations, reports.GROSS_CORRELATIONS_SQL, ["column_name"]),
    ("popular_titles", catalog.popular_titles, reports.POPULAR_TITLES_SQL, ["id"]),
    ("top_recommendations", catalog.top_recommendations, reports.TOP_RECOMMENDATIONS_SQL, ["rank"]),
    ("popular_genres", catalog.popular_genres, reports.POPULAR_GENRES_SQL, ["rank"]),
    ("revenue_bands", catalog.revenue_bands, reports.REVENUE_BANDS_SQL, ["id"]),
    ("revenue_by_rating_band", catalog.revenue_by_rating_band, reports.REVENUE_BY_RATING_BAND_SQL,
     ["rating_band"]),
    ("gross_box_stats", catalog.gross_box_stats, reports.GROSS_BOX_STATS_SQL, ["rating_band"]),
    ("revenue_by_genre", catalog.revenue_by_genre, reports.REVENUE_BY_GENRE_SQL, ["main_genre"]),
    ("revenue_by_decade", catalog.revenue_by_decade, reports.REVENUE_BY_DECADE_SQL, ["decade"]),
    ("revenue_by_director", catalog.revenue_by_director, reports.REVENUE_BY_DIRECTOR_SQL, ["director"]),
    ("frequent_collaborators", catalog.frequent_collaborators, reports.FREQUENT_COLLABORATORS_SQL,
     ["person_a", "person_b"]),
    ("release_calendar_report", catalog.release_calendar_report, reports.RELEASE_CALENDAR_SQL, ["period", "value"]),
    ("people_track_record", catalog.people_track_record, people.PEOPLE_TRACK_RECORD_SQL, ["row_id", "person"]),
    ("duplicate_films", catalog.duplicate_films, duplicates.DUPLICATE_FILMS_SQL, ["id"]),
    ("export_quality_report", catalog.export_quality_report, monitoring.EXPORT_QUALITY_SQL, ["column_name"]),
    ("input_drift_report", catalog.input_drift_report, monitoring.INPUT_DRIFT_SQL, ["day", "column_name"]),
    ("score_drift_report", catalog.score_drift_report, monitoring.SCORE_DRIFT_SQL, ["day", "model_name", "verdict"]),
    ("overview_lengths", catalog.overview_lengths, text.OVERVIEW_LENGTHS_SQL, ["id"]),
    ("overview_summary", catalog.overview_summary, text.OVERVIEW_SUMMARY_SQL, None),
    ("overview_length_histogram", catalog.overview_length_histogram,
     text.OVERVIEW_LENGTH_HISTOGRAM_SQL, ["bin"]),
    ("overview_keywords", catalog.overview_keywords, text.OVERVIEW_KEYWORDS_SQL, ["id"]),
    ("top_overview_keywords", catalog.top_overview_keywords, text.TOP_OVERVIEW_KEYWORDS_SQL, ["rank"]),
    ("top_main_genres", catalog.top_main_genres, text.TOP_MAIN_GENRES_SQL, ["rank"]),
    ("keywords_by_genre", catalog.keywords_by_genre, text.KEYWORDS_BY_GENRE_SQL, ["main_genre", "rank"]),
    ("genre_text_profile", catalog.genre_text_profile, text.GENRE_TEXT_PROFILE_SQL, ["main_genre"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_matches_reference(request, spark, dataset, name, query, sql, key):
    folder = request.getfixturevalue(dataset)
    assert_same(query(spark, folder), folder, sql, key)
