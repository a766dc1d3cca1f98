"""Hold-out and fold assignment invariants, and bounded-memory feature statistics."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from filmlytics.ml.features import FeatureState


def _training_like(spark, values):
    return spark.createDataFrame(
        [(i, v, "Drama", v, v, v, int(v)) for i, v in enumerate(values)],
        "row_id bigint, released_year double, genre string, meta_score double, runtime double, "
        "gross double, no_of_votes bigint").withColumn("director", F.lit("d")) \
        .withColumn("star1", F.lit("a")).withColumn("star2", F.lit("b")) \
        .withColumn("star3", F.lit("c")).withColumn("star4", F.lit("e"))


def test_exact_medians_interpolate(spark):
    state = FeatureState.fit(_training_like(spark, [1.0, 2.0, 3.0, 10.0]))
    assert state.year_median == 2.5 and state.runtime_median == 2.5
    assert state.votes_p75 == 4.75


def test_approximate_statistics_within_rank_tolerance(spark):
    values = [float(v) for v in range(1, 2001)]
    state = FeatureState.fit(_training_like(spark, values), approximate=True)
    m = len(values)
    for got, q in [(state.year_median, 0.5), (state.votes_p75, 0.75)]:
        i = values.index(got)
        assert abs(i - q * (m - 1)) <= 0.01 * m


def test_trim_headers_and_align(spark):
    from filmlytics.ml.features import align_features
    from filmlytics.operators.cleaning import conform_schema
    from filmlytics.schema import RAW_FILM_SCHEMA
    df = spark.createDataFrame([(1, " 7.5 ", "x")], "` row_id ` bigint, `user_rating ` string, extra string")
    out = conform_schema(df, RAW_FILM_SCHEMA)
    assert out.columns == [f.name for f in RAW_FILM_SCHEMA.fields]
    row = out.first()
    assert row["row_id"] == 1 and row["user_rating"] == " 7.5 " and row["gross"] is None
    aligned = align_features(spark.createDataFrame([(1, 2.0, 3.0)], "k int, b double, z double"),
                             ["a", "b"], keep=["k"]).first()
    assert (aligned["k"], aligned["a"], aligned["b"]) == (1, 0.0, 2.0)


@pytest.mark.parametrize("m", [37, 60, 101, 250])
def test_single_group_sketch_hits_nearest_rank(spark, m):
    from filmlytics.operators.quantiles import approx_quantiles
    values = [float(v) for v in range(m)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.25, 0.5, 0.7, 0.75):
        got = approx_quantiles(df, [], "v", {"x": q}).first()["x"]
        assert abs(values.index(got) - q * (m - 1)) <= max(0.5, 0.01 * m)
