"""Streaming jobs: drained results equal the batch answer, also across stops and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from filmlytics.plans import catalog
from filmlytics.streaming import requests as streams
from tests.oracle import assert_same

CASES = [
    ("stream_dedupe_requests", catalog.stream_dedupe_requests, streams.STREAM_DEDUPE_REQUESTS_SQL,
     ["request_id"]),
    ("stream_request_counts", catalog.stream_request_counts, streams.STREAM_REQUEST_COUNTS_SQL,
     ["window_start", "channel"]),
    ("stream_requests_by_sent_hour", catalog.stream_requests_by_sent_hour,
     streams.STREAM_REQUESTS_BY_SENT_HOUR_SQL, ["window_start", "model_name"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_drained_stream_matches_reference(request, spark, dataset, name, query, sql, key):
    folder = request.getfixturevalue(dataset)
    assert_same(query(spark, folder), folder, sql, key)
    # A second run over the same checkpoint adds nothing.
    assert_same(query(spark, folder), folder, sql, key)


def _landing_files(spark, folder, parts):
    """The requests cut into ``parts`` files (landing batches) without regard to their times."""
    rows = spark.read.parquet(os.path.join(folder, "rating_requests.parquet"))
    ordered = rows.withColumn("_part", F.pmod(F.xxhash64("request_id"), F.lit(parts)) + 1)
    out = tempfile.mkdtemp(prefix="landing-")
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(out, f"part{p:03d}"))
    return out


def _add_files(src_root, dst, names):
    for name in names:
        for f in os.listdir(os.path.join(src_root, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_root, name, f), os.path.join(dst, f"{name}-{f}"))


def test_restart_without_loss_or_duplicates(spark, small):
    staged = _landing_files(spark, small, 6)
    names = sorted(os.listdir(staged))
    source = tempfile.mkdtemp(prefix="source-")
    work = tempfile.mkdtemp(prefix="stream-")
    land, counts = os.path.join(work, "land"), os.path.join(work, "counts")
    # First run sees half of the files, one per micro-batch; then the job stops.
    _add_files(staged, source, names[:3])
    for _ in range(2):
        stream = streams.read_request_stream(spark, source, files_per_trigger=1)
        streams.run_to_end(streams.land_requests(stream, land + "/sink", land + "/ck"))
        stream = streams.read_request_stream(spark, land + "/sink", files_per_trigger=1)
        streams.run_to_end(streams.request_counts_stream(stream, counts + "/sink", counts + "/ck"))
        # The restart picks up the remaining files from the checkpointed offsets.
        _add_files(staged, source, [n for n in names[3:] if not any(
            x.startswith(n) for x in os.listdir(source))])
    landed = spark.read.parquet(land + "/sink")
    assert landed.count() == landed.select("request_id").distinct().count()
    assert_same(landed, small, streams.STREAM_DEDUPE_REQUESTS_SQL, ["request_id"])
    assert_same(streams.request_counts(spark, counts + "/sink", ended=True), small, streams.STREAM_REQUEST_COUNTS_SQL,
                ["window_start", "channel"])


MONITORS = [(streams.request_counts_stream, streams.request_counts, streams.STREAM_REQUEST_COUNTS_SQL, "channel", 0),
            (streams.requests_by_sent_hour_stream, streams.requests_by_sent_hour,
             streams.STREAM_REQUESTS_BY_SENT_HOUR_SQL, "model_name", 2)]


@pytest.mark.parametrize("start,read,sql,group,wait", MONITORS, ids=["arrival", "sent"])
def test_hours_are_published_once_complete(spark, small, start, read, sql, group, wait):
    """Requests arrive in order, in three batches; in between, only complete hours are seen."""
    rows = spark.read.parquet(os.path.join(small, "rating_requests.parquet")).dropDuplicates(["request_id"])
    micros = F.unix_micros("received_at")
    cuts = [float("-inf"), *rows.select(micros.alias("t")).approxQuantile("t", [0.3, 0.7], 0), float("inf")]
    source, work = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="stream-")
    for low, high in zip(cuts, cuts[1:]):
        rows.where((micros > low) & (micros <= high)).coalesce(1).write.mode("append").parquet(source)
        streams.run_to_end(start(streams.read_request_stream(spark, source), work + "/sink", work + "/ck"))
        newest = spark.read.parquet(source).agg(F.max("received_at")).first()[0]
        seen = {(r.window_start, r[group]): r.requests for r in read(spark, work + "/sink").collect()}
        so_far = {(r.window_start, r[group]): r.requests for r in read(spark, work + "/sink", ended=True).collect()}
        complete = {k: n for k, n in so_far.items() if k[0] + timedelta(hours=1 + wait) <= newest}
        assert seen == complete and len(seen) < len(so_far)
    assert_same(read(spark, work + "/sink", ended=True), small, sql, ["window_start", group])
