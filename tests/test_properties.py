"""Property checks: parsing against a plain-Python statement of the rules, plan checks."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filmlytics.functions import (first_digits, parse_decimal, parse_grouped_decimal,
                                  parse_grouped_integer, parse_whole_number, strip_text)
from filmlytics.functions.text import UNICODE_WHITESPACE
from filmlytics.plans import catalog

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _strip(s):
    return s.strip(UNICODE_WHITESPACE)


def _decimal(s):
    s = _strip(s)
    return float(s) if NUMBER.fullmatch(s) else None


def _year(s):
    d = _decimal(s)
    return int(d) if d is not None and d == int(d) and -2**31 <= d < 2**31 else None


def _votes(s):
    s = _strip(s.replace(",", ""))
    if re.fullmatch(r"[+-]?[0-9]+", s) and -2**63 <= int(s) < 2**63:
        return int(s)
    return None


def _minutes(s):
    m = re.search(r"[0-9]+", s)
    return float(m.group(0)) if m else None


texts = st.lists(st.text(alphabet="0123456789+-.,  \t 　abcMk$~", max_size=12),
                 min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_parsing_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip_text("v"), parse_decimal("v"), parse_whole_number("v"),
                     parse_grouped_integer("v"), parse_grouped_decimal("v"), first_digits("v")).collect()
    for v, r in zip(values, rows):
        assert r[0] == _strip(v)
        assert r[1] == _decimal(v)
        assert r[2] == _year(v)
        assert r[3] == _votes(v)
        assert r[4] == _decimal(v.replace(",", ""))
        assert r[5] == _minutes(v)


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=7))
def test_cleaning_ignores_partitioning(spark, small, parts):
    from filmlytics.operators.cleaning import clean_films
    from filmlytics.sources.tables import read_film_records
    raw = read_film_records(spark, small)
    a = clean_films(raw)
    b = clean_films(raw.repartition(parts).orderBy(F.rand(parts)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_python_in_report_plans(spark, small):
    names = ["clean_films", "popular_titles", "revenue_by_director", "gross_box_stats",
             "keywords_by_genre", "overview_keywords", "parse_rating_requests", "median_prune_trials",
             "request_features", "stream_request_counts"]
    for name in names:
        plan = getattr(catalog, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan, (name, marker)


def test_quantiles_with_half_the_rows_on_one_value(spark):
    import numpy as np

    from filmlytics.operators.quantiles import exact_quantiles
    values = [7.0] * 500 + [float(i % 83) for i in range(500)]
    rows = spark.createDataFrame([(None if i % 2 else "a", v) for i, v in enumerate(values)], "k string, v double")
    got = {r.k: (r.n, r.q1, r.q2) for r in exact_quantiles(rows, ["k"], "v", {"q1": 0.25, "q2": 0.7}, 6).collect()}
    for k, part in (("a", values[::2]), (None, values[1::2])):
        assert got[k] == (500, *(float(np.quantile(part, q)) for q in (0.25, 0.7)))
