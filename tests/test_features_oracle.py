"""Feature state and feature rows against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from filmlytics.ml import features
from filmlytics.plans import catalog
from tests.oracle import assert_same

CASES = [
    ("feature_statistics", catalog.feature_statistics, features.FEATURE_STATISTICS_SQL, None),
    ("genre_vocabulary", catalog.genre_vocabulary, features.GENRE_VOCABULARY_SQL, ["genre"]),
    ("people_frequency", catalog.people_frequency, features.PEOPLE_FREQUENCY_SQL, ["role", "name"]),
    ("film_feature_table", catalog.film_feature_table, features.FILM_FEATURE_TABLE_SQL, ["row_id"]),
    ("sparse_training_matrix", catalog.sparse_training_matrix, features.SPARSE_MATRIX_SQL,
     ["row_id", "position"]),
    ("request_features", catalog.request_features, features.REQUEST_FEATURES_SQL, ["request_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_matches_reference(request, spark, dataset, name, query, sql, key):
    folder = request.getfixturevalue(dataset)
    assert_same(query(spark, folder), folder, sql, key)


def test_matrix_has_one_genre_indicator_per_film(spark, small):
    films = catalog.training_rows(spark, small).count()
    assert catalog.sparse_training_matrix(spark, small).count() == 23 * films
