"""Edge cases of the cleaning rules, bands and metrics on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from filmlytics.functions import (first_digits, flatten_lines, normalize_genre_list,
                                  parse_decimal, parse_grouped_decimal, parse_whole_number,
                                  strip_text, word_count)
from filmlytics.operators import reports, text
from filmlytics.operators.quantiles import exact_quantiles


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_year_parsing(spark):
    got = _one_col(spark, ["1994", "1994.0", "1994.5", "PG", "12d", "nan", " 1997 ", "c. 1976", None],
                   parse_whole_number)
    assert got == [1994, 1994, None, None, None, None, 1997, None, None]


def test_numbers_minutes_and_gross(spark):
    assert _one_col(spark, ["142 min", "2h 22min", "unknown", None], first_digits) == [142.0, 2.0, None, None]
    assert _one_col(spark, ["28,341,469", "", "$5", "1,000.50", "~7"], parse_grouped_decimal) == \
        [28341469.0, None, None, 1000.5, None]
    assert _one_col(spark, ["8", "8.0", "8,1", "N/A", " 6.7"], parse_decimal) == [8.0, 8.0, None, None, 6.7]


def test_text_rules(spark):
    assert _one_col(spark, ["\tAnn\n", None, " Bo　"], strip_text) == ["Ann", None, "Bo"]
    assert _one_col(spark, ["Crime, Drama", "Crime , Drama"], normalize_genre_list) == \
        ["Crime,Drama", "Crime ,Drama"]
    assert _one_col(spark, [" a\nb\r\nc "], flatten_lines) == ["a b\r c"]
    assert _one_col(spark, ["", "a  b\tc d"], word_count) == [0, 4]


def _films(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_revenue_bands_and_rating_bands(spark):
    films = _films(spark, [(1, 0.0, 6.5), (2, 50_000_000.0, 7.5), (3, 200_000_000.0, 8.5),
                           (4, 200_000_001.0, 10.0)], "id bigint, gross double, user_rating double")
    bands = {r["id"]: r["revenue_band"] for r in reports.revenue_bands(films).collect()}
    assert bands == {1: None, 2: "low", 3: "medium", 4: "high"}
    stats = {r["rating_band"]: r for r in reports.revenue_by_rating_band(films).collect()}
    assert sorted(stats) == [1, 2, 3, 4] and all(r["stddev_gross"] is None for r in stats.values())


def test_pairwise_correlation_and_constant_column(spark):
    films = _films(spark, [(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (None, 9.0, 5.0), (4.0, 3.0, 5.0)],
                   "a double, b double, c double")
    m = {(r["column_x"], r["column_y"]): r["r"] for r in
         reports.correlation_matrix(films, ["a", "b", "c"]).collect()}
    assert math.isclose(m[("a", "b")], 0.981981, rel_tol=1e-5) and m[("a", "c")] is None
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None


def test_popular_titles_cut(spark):
    films = _films(spark, [(i, f"t{i}", 8.0, v, "Drama", 2000) for i, v in
                           enumerate([100, 200, 300, 400, 500])],
                   "id bigint, series_title string, user_rating double, no_of_votes bigint, "
                   "genre string, released_year int")
    assert sorted(r["no_of_votes"] for r in reports.popular_titles(films).collect()) == [400, 500]


def test_top_mean_genres_not_promoted(spark):
    rows = [(i * 10 + j, f"G{i:02d}", 1000.0 * (20 - i) if i else 1e9) for i in range(11)
            for j in range(4 if i == 0 else 5)]
    films = spark.createDataFrame(rows, "id bigint, genre string, gross double")
    out = reports.revenue_by_genre(films).collect()
    assert len(out) == 9 and "G00" not in {r["main_genre"] for r in out} and "G10" not in \
        {r["main_genre"] for r in out}


def test_overview_length_threshold_and_keywords(spark):
    films = _films(spark, [(1, "x" * 10), (2, "y" * 11), (3, "The spy's café, 1984: two go to_war!")],
                   "id bigint, overview string")
    assert {r["id"] for r in text.overview_lengths(films).collect()} == {2, 3}
    stops = spark.createDataFrame([("the",), ("two",)], "term string")
    kw = {r["id"]: r["keywords"] for r in text.overview_keywords(films, stops).collect()}
    assert kw[3] == ["spy", "café", "1984", "to_war"]


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0], [2.0, 2.0, 2.0, 7.0, 9.0]])
def test_exact_quantiles_match_interpolation(spark, values):
    df = spark.createDataFrame([("k", v) for v in values] + [("k", None)], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5}, partitions=3).first()
    s = sorted(values)

    def interp(q):
        pos = q * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])
    assert row["n"] == len(values) and row["q1"] == interp(0.25) and row["med"] == interp(0.5)


def test_exact_quantiles_hot_group(spark):
    # One group holds most rows; it is split over several range partitions.
    rows = [("hot", float(i)) for i in range(5000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["med"] for r in exact_quantiles(df, ["g"], "v", {"med": 0.5}, partitions=16).collect()}
    assert got == {"hot": 2499.5, "cold": 3.0}


def test_word_pairs_stand_side_by_side(spark):
    from filmlytics.operators.text import genre_term_weights
    films = spark.createDataFrame([(i, "The king of spain walks", "Drama") for i in range(3)],
                                  "id long, overview string, genre string")
    stops = spark.createDataFrame([("the",), ("of",)], "term string")
    terms = {r.term for r in genre_term_weights(films, stops, threshold=-1e9).collect()}
    assert "spain walks" in terms and "king spain" not in terms
