"""Stored tables: replace-on-write Parquet datasets in a shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (never appends; one copy remains)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a stored table."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def latest_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and folder of the last complete version of a table kept as ``v1``, ``v2``, ...; 0 if there is none."""
    version = 0
    while path_exists(spark, f"{path}/v{version + 1}/_SUCCESS"):
        version += 1
    return version, f"{path}/v{version}"


def path_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(total bytes, latest modification time) of the files under ``path``."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def publish_once(spark: SparkSession, build, target: str) -> None:
    """Write the table ``build()`` returns to ``target`` unless a complete copy exists.

    The table is written to a staging folder beside ``target`` and renamed into
    place in one step, so jobs in other processes never see a half-written
    table and two writers cannot mix their files. If another writer published
    first, the staging copy (made by this call) is removed and theirs is kept.
    """
    if path_exists(spark, target + "/_SUCCESS"):
        return
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    build().write.mode("errorifexists").parquet(staging)
    fs = jvm.org.apache.hadoop.fs.Path(target).getFileSystem(conf)
    target_path, staging_path = jvm.org.apache.hadoop.fs.Path(target), jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target_path) and not fs.exists(jvm.org.apache.hadoop.fs.Path(target + "/_SUCCESS")):
        # A copy that never completed: replace it with the complete one.
        replace_table(spark.read.parquet(staging), target)
        fs.delete(staging_path, True)
        return
    fs.mkdirs(target_path.getParent())
    if not fs.rename(staging_path, target_path) or fs.exists(staging_path):
        fs.delete(staging_path, True)
