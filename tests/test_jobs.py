"""Whole jobs and reports without a reference query: invariants and brute-force checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from filmlytics.operators import text
from filmlytics.plans import catalog, jobs
from filmlytics.session import fresh_folder
from filmlytics.sources.store import latest_version


def _stop_terms(spark, *terms):
    return spark.createDataFrame([(t,) for t in terms], "term string")


def test_term_weights_shape(spark, small):
    weights = catalog.genre_term_weights(spark, small).toPandas()
    genres = set(catalog.top_main_genres(spark, small).toPandas().main_genre)
    assert set(weights.main_genre) == genres
    for _, g in weights.groupby("main_genre"):
        assert len(g) <= 75
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert abs(g.weight.max() - 1.0) < 1e-12 and (g.weight > 0).all()
        assert g.sort_values("rank").occurrences.is_monotonic_decreasing


def test_term_weights_fold_plurals_and_find_collocations(spark):
    # Made-up synopses for the test: "night owl" always appears together.
    rows = [(i, "Drama", f"The night owl watches cats; a cat sleeps near {i} night owls.")
            for i in range(40)]
    films = spark.createDataFrame(rows, "id bigint, genre string, overview string")
    out = text.genre_term_weights(films, _stop_terms(spark, "the", "a", "near")).toPandas()
    terms = dict(zip(out.term, out.occurrences))
    assert "cats" not in terms and terms["cat"] == 80
    assert "night owl" in terms and bool(out[out.term == "night owl"].is_bigram.iloc[0])
    assert not any(t.isdigit() for t in terms)


def test_keywords_keep_text_order_and_empty_lists(spark):
    # Made-up synopses for the test.
    rows = [(1, "Zeta and alpha, zeta again"), (2, "and the and the"), (3, "?? !! ?? !! ??")]
    films = spark.createDataFrame(rows, "id bigint, overview string")
    got = dict(text.overview_keywords(films, _stop_terms(spark, "and", "the", "the")).collect())
    assert got == {1: ["zeta", "alpha", "zeta", "again"], 2: [], 3: []}


def test_top_keywords_brute_force(spark):
    # Made-up synopses for the test.
    rows = [(1, "Ana's café: café, CAFÉ and 1984 go_to!"), (2, "Zeta zeta the café")]
    films = spark.createDataFrame(rows, "id bigint, overview string")
    got = {r["keyword"]: r["occurrences"] for r in
           text.top_overview_keywords(films, _stop_terms(spark, "the", "and")).collect()}
    expected = Counter(["ana", "café", "café", "café", "1984", "go_to", "zeta", "zeta", "café"])
    assert got == dict(expected)


def test_eda_report_writes_every_report(spark, small):
    summary = catalog.eda_report(spark, small).toPandas()
    assert len(summary) == 19 and (summary["rows"] > 0).all()
    top = spark.read.parquet(summary.set_index("report").loc["top_recommendations", "path"])
    assert top.count() == catalog.top_recommendations(spark, small).count()
    assert top.agg(F.min("rank")).first()[0] == 1


def test_publish_once_keeps_first_complete_copy(spark):
    import os
    import tempfile

    from filmlytics.sources.store import publish_once
    target = os.path.join(tempfile.mkdtemp(prefix="publish-"), "table")
    publish_once(spark, lambda: spark.range(5), target)
    publish_once(spark, lambda: spark.range(50), target)
    assert spark.read.parquet(target).count() == 5
    assert not [p for p in os.listdir(os.path.dirname(target)) if "staging" in p]


def test_updating_the_film_table_twice_changes_nothing(spark):
    target = fresh_folder(spark, "updates")
    table = lambda *rows: spark.createDataFrame(rows, "row_id long, series_title string, gross double")
    first, second = table((1, "a", None), (2, "b", 2.0), (3, "c", 3.0)), table((1, "a", 1.0), (2, "b", 2.0), (4, None, None))
    assert {r.change for r in jobs.update_film_table(spark, first, target).collect()} == {"new"}
    got = {tuple(r)[:2] + (tuple(r.changed_columns),) for r in jobs.update_film_table(spark, second, target).collect()}
    assert got == {(1, "changed", ("gross",)), (3, "withdrawn", ()), (4, "new", ())}
    assert jobs.update_film_table(spark, second, target).count() == 0
    version, path = latest_version(spark, target)
    assert version == 2 and sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, second.collect()))
