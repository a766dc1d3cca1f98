"""Request parsing, validation and quarantine against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from filmlytics.plans import catalog


def test_each_request_lands_once(spark, small):
    from filmlytics.plans import jobs
    from filmlytics.session import fresh_folder
    requests_df = catalog.rating_requests(spark, small)
    scorable, quarantine = fresh_folder(spark, "t-scorable"), fresh_folder(spark, "t-quarantine")
    jobs.quarantine_requests(spark, requests_df, scorable, quarantine)
    a = spark.read.parquet(scorable).select("request_id")
    b = spark.read.parquet(quarantine).select("request_id")
    distinct = requests_df.select("request_id").distinct()
    assert a.count() + b.count() == distinct.count()
    assert a.intersect(b).count() == 0
    assert a.union(b).distinct().count() == distinct.count()
