"""Streaming jobs over prediction requests as they arrive.

Requests land as Parquet files; each job reads them with a file stream, keeps
its progress (offsets, de-duplication and aggregation state) in a checkpoint
folder, and writes to an exactly-once sink, so a job can be stopped at any
point and restarted without losing or repeating a request.

Requests may arrive in any order and replays at any time, so landing keeps the ids of all
requests it has seen (in RocksDB) and drops nothing else. The hourly monitors read the landed
table, where each request stands once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.schema import RATING_REQUEST_SCHEMA
from filmlytics.sources.json_records import parse_request_body
from filmlytics.sources.store import path_exists

LATE_SENDER_MINUTES = 10
MAX_SEND_DELAY_SECONDS = 2 * 3600
HOUR_MICROS = 3600 * 1_000_000

# Files per micro-batch: bounds a batch when a backlog of landed files is read.
FILES_PER_TRIGGER = 1000
# De-duplication and window state lives in RocksDB (on local disk, with changes
# checkpointed), so state larger than executor memory does not fail a job.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE_PROVIDER)


def read_request_stream(spark: SparkSession, path: str,
                        files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of raw requests from Parquet files under ``path`` (or one file)."""
    use_rocksdb_state(spark)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RATING_REQUEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))) \
            .parquet(str(hpath.getParent()))
    return reader.parquet(path)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each request once: replays of an id already seen are dropped, however late."""
    return stream.dropDuplicates(["request_id"])


def run_to_end(query) -> None:
    """Block until an available-now query has processed everything, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- landing ----------------------------------------------------------------

def land_requests(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Append each request the first time it arrives to the landing table at ``sink``."""
    out = first_arrivals(stream).select(*[f.name for f in RATING_REQUEST_SCHEMA.fields])
    return (out.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# --- hourly monitors --------------------------------------------------------
#
# Each batch of landed requests is counted by hour and added to the hours that are still open,
# which the batch before left in ``open/batch_id=N``. Hours that are now complete are published in
# ``closed/batch_id=N`` and carried no further, so what a job keeps does not grow with its history.
# A request that turns up after its hour was published adds a row to it. A batch that is run again
# after a failure replaces its own folders only.

def _hour(time: str) -> Column:
    """Start of the UTC hour of a timestamp."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def _arrival_hour_counts(rows: DataFrame) -> DataFrame:
    late = F.col("sent_at") < F.col("received_at") - F.expr(f"INTERVAL {LATE_SENDER_MINUTES} MINUTES")
    corrupt, _ = parse_request_body(F.col("body"))
    return rows.select(_hour("received_at").alias("window_start"), "channel", F.lit(1).alias("requests"),
                       corrupt.cast("int").alias("corrupt"), F.coalesce(late, F.lit(False)).cast("int").alias("late"),
                       F.unix_micros("received_at").alias("newest"))


def _sent_hour_counts(rows: DataFrame) -> DataFrame:
    """Requests that are not counted get no hour; they still show how far arrivals have come."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    counted = delay <= MAX_SEND_DELAY_SECONDS * 1_000_000
    return rows.select(F.when(counted, _hour("sent_at")).alias("window_start"), "model_name", F.lit(1).alias("requests"),
                       delay.alias("delay"), F.unix_micros("received_at").alias("newest"))


def _added_up(counts: DataFrame) -> DataFrame:
    hour, group, *numbers, newest = counts.columns
    return counts.groupBy(hour, group).agg(*[F.sum(n).alias(n) for n in numbers], F.max(newest).alias(newest))


def _publish_hours(landed: DataFrame, count: Callable[[DataFrame], DataFrame], wait_seconds: int, sink: str,
                   checkpoint: str, trigger: dict | None):
    """Publish each hour once a request has arrived ``wait_seconds`` or more after its end."""
    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch)
        if batch_id:
            counts = counts.unionByName(batch.sparkSession.read.parquet(f"{sink}/open/batch_id={batch_id - 1}"))
        counts = _added_up(counts).persist()
        try:
            newest = counts.agg(F.max("newest")).first()[0]
            end = F.unix_micros("window_start") + HOUR_MICROS + wait_seconds * 1_000_000
            closed = F.coalesce(end <= F.lit(newest), F.lit(False))
            counts.where(closed).coalesce(1).write.mode("overwrite").parquet(f"{sink}/closed/batch_id={batch_id}")
            counts.where(~closed).coalesce(1).write.mode("overwrite").parquet(f"{sink}/open/batch_id={batch_id}")
        finally:
            counts.unpersist()

    return (landed.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _published_hours(spark: SparkSession, sink: str, ended: bool) -> DataFrame:
    hours = spark.read.parquet(f"{sink}/closed")
    if ended:
        left = spark.read.parquet(f"{sink}/open")
        # The hour of the newest arrival is always open, so the last batch has left rows.
        hours = hours.union(left.where(F.col("batch_id") == left.agg(F.max("batch_id")).first()[0]))
    return _added_up(hours.drop("batch_id").where("window_start is not null")).drop("newest")


def request_counts_stream(landed: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Requests, corrupt bodies and late senders per arrival hour and channel, from a stream of
    landed requests. An hour is published once a request of a later hour has arrived."""
    return _publish_hours(landed, _arrival_hour_counts, 0, sink, checkpoint, trigger)


def request_counts(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    """What ``request_counts_stream`` has published; of a run that has ``ended``, all hours."""
    return _published_hours(spark, sink, ended)


def requests_by_sent_hour_stream(landed: DataFrame, sink: str, checkpoint: str,
                                 trigger: dict | None = None):
    """Requests per client send hour and model, from a stream of landed requests. Those over two
    hours late are not counted, so an hour is published two hours after its end."""
    return _publish_hours(landed, _sent_hour_counts, MAX_SEND_DELAY_SECONDS, sink, checkpoint, trigger)


def requests_by_sent_hour(spark: SparkSession, sink: str, ended: bool = False) -> DataFrame:
    """What ``requests_by_sent_hour_stream`` has published; of a run that has ``ended``, all hours."""
    return _published_hours(spark, sink, ended).select(
        "window_start", "model_name", "requests", (F.col("delay") / F.col("requests") / 1e6).alias("mean_delay_seconds"))


# --- scoring ----------------------------------------------------------------

def score_stream(stream: DataFrame, models: dict, sink: str, quarantine: str, checkpoint: str,
                 trigger: dict | None = None):
    """Score requests as they arrive, exactly once per request.

    Each micro-batch is triaged and scored with the loaded models; results go
    to ``sink/batch_id=N`` and corrupt or rejected requests also to
    ``quarantine/batch_id=N``. A batch that is re-run after a failure writes
    the same rows to the same folders, replacing its earlier attempt.
    """
    from filmlytics.ml.scoring import score_triaged
    from filmlytics.operators.requests import triage_requests

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        triaged = triage_requests(batch).persist()
        try:
            scored = score_triaged(triaged, models)
            scored.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            triaged.where(F.col("status") != "scored").select(
                "request_id", "received_at", "reason", "body") \
                .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            triaged.unpersist()

    return (first_arrivals(stream).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch-partitioned sink (empty if nothing was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the drained results, over ``rating_requests``.
# ---------------------------------------------------------------------------

_DISTINCT_CTE = """WITH d AS (
  SELECT * FROM rating_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
"""

STREAM_DEDUPE_REQUESTS_SQL = _DISTINCT_CTE + \
    "SELECT request_id, received_at, sent_at, channel, model_name, body FROM d"

STREAM_REQUEST_COUNTS_SQL = _DISTINCT_CTE + f""", c AS (
  SELECT *, NOT coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END)
                         = 'OBJECT', false) AS is_corrupt
  FROM d
)
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, channel, count(*) AS requests,
  count(*) FILTER (WHERE is_corrupt) AS corrupt,
  count(*) FILTER (WHERE sent_at IS NOT NULL
                   AND sent_at < received_at - INTERVAL {LATE_SENDER_MINUTES} MINUTE) AS late
FROM c GROUP BY ALL"""

STREAM_REQUESTS_BY_SENT_HOUR_SQL = _DISTINCT_CTE + f"""SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
  model_name, count(*) AS requests,
  avg((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS mean_delay_seconds
FROM d
WHERE sent_at IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) <= CAST({MAX_SEND_DELAY_SECONDS} AS BIGINT) * 1000000
GROUP BY ALL"""
