"""Session defaults and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution (runtime
# coalescing of small shuffles, splitting of skewed join partitions).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "filmlytics",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster the master and resources come from ``spark-submit``; this helper
    is for local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone above all)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``. Only when that setting is
    absent (local runs, tests) do we choose one: a ``_filmlytics`` folder under
    the session's warehouse directory, registered as the checkpoint folder so
    that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_filmlytics"
        sc.setCheckpointDir(root + "/rdd")
    elif not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


# Layout of stored derived tables, models and stream state; a new layout name
# starts a fresh tree instead of reading outputs written by older code.
STORE_LAYOUT = "store-v5"


def dataset_folder(spark: SparkSession, source: str, *parts: str) -> str:
    """A stable folder under the checkpoint root for outputs derived from ``source``.

    Jobs run against several source folders in one session; each gets its own
    subtree, named by a short digest of the source path.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source
                          else source.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), STORE_LAYOUT, digest, *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the checkpoint root (not created yet)."""
    return "/".join([checkpoint_root(spark), "runs", *parts, uuid.uuid4().hex[:12]])
