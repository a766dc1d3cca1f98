"""Exact and bounded-memory quantiles per group.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
hash map and merges the maps of a group in a single task; a group holding a
third of a 100 TB table would not fit. ``exact_quantiles`` instead counts the
rows of each (group, value) first, so that a value that very many rows share is
one row, and sorts these counts with a range-partitioned exchange, which splits
a group with many values over many tasks. Running sums of the counts give the
rank of each value, and only the values at the wanted ranks are fetched. Memory
per task stays bounded whatever the skew; results equal linear interpolation
between order statistics at 0-based position ``q * (n - 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.session import checkpoint_root


def running_counts(counted: DataFrame, keys: list[str], value: str, count: str,
                   partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Adds ``up_to``, the rows of the group with this value or a smaller one, and ``n``, all its rows.

    ``counted`` holds one row per group of ``keys`` and ``value`` with the number of rows
    (``count``). ``few_groups`` states that the number of groups has a small fixed bound, so the
    table of offsets is broadcast; otherwise adaptive execution picks the join from its size.
    """
    spark = counted.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Offsets depend on which partition a value lands in, so the sorted counts are
    # written once to the checkpoint folder: both branches below read the same
    # partitions, also after an executor is lost.
    checkpoint_root(spark)
    staged = (counted.repartitionByRange(partitions, *keys, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))

    # One row per (partition, group): its row count and the rows before it.
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (staged.groupBy("_pid", *keys).agg(F.sum(count).alias("_c"))
              .withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
              .withColumn("n", F.sum("_c").over(group))
              .select(F.col("_pid").alias("_p"), "_off", "n", *[F.col(k).alias(f"_b{k}") for k in keys]))
    if few_groups or not keys:
        blocks = F.broadcast(blocks)
    same = F.col("_pid") == F.col("_p")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_b{k}"))
    so_far = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (staged.withColumn("_sum", F.sum(count).over(so_far)).join(blocks, same)
            .select(*counted.columns, (F.col("_off") + F.col("_sum")).alias("up_to"), "n"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (NULL values ignored).

    Returns one row per group that has at least one non-NULL value: the keys,
    ``n`` (the non-NULL count) and one DOUBLE column per entry of ``probs``.
    ``few_groups`` states that the number of groups has a small fixed bound
    (bands, a global figure).
    """
    groups = [f"_k{i}" for i in range(len(keys))]
    counted = (df.select(*[F.col(k).alias(g) for k, g in zip(keys, groups)], F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull()).groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_w")))
    ranked = running_counts(counted, groups, "_v", "_w", partitions, few_groups)

    # Ranks needed per group: the two order statistics around each q * (n - 1).
    targets = []
    for q in probs.values():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        targets += [F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")]
    here = F.filter(F.array_distinct(F.array(*targets)),
                    lambda r: (r >= F.col("up_to") - F.col("_w")) & (r < F.col("up_to")))
    picked = ranked.select(*groups, "n", "_v", F.explode(here).alias("_r"))

    aggs = []
    for name, q in probs.items():
        pos = F.lit(float(q)) * (F.col("n") - 1)
        lo = F.max(F.when(F.col("_r") == F.floor(pos), F.col("_v")))
        hi = F.max(F.when(F.col("_r") == F.ceil(pos), F.col("_v")))
        aggs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    # Interpolation needs n, a grouping column, inside each aggregate.
    out = picked.groupBy(*groups, "n").agg(*aggs)
    return out.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], "n", *probs)


def aimed(q: float, m: int) -> float:
    """The share to ask a sketch of ``m`` values for, to get the one nearest position ``q * (m - 1)``
    (the sketch answers rank ``ceil(share * m)``)."""
    return min(1.0, max(0.0, (q * (m - 1) + 0.5) / m)) if m else q


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Bounded-memory quantile estimates per group (Greenwald-Khanna sketches).

    Each estimate is a value of the group whose rank is within ``n / accuracy``
    of the target; sketches are combined map-side, so a hot group costs one
    fixed-size sketch per task rather than its values.
    """
    qs = list(probs.values())
    if not keys:
        m = df.where(F.col(value).isNotNull()).count()
        qs = [aimed(q, m) for q in qs]
    else:
        # Below the middle, the sketch's rank ceil(q * m) can be one short of the nearest.
        qs = [q + 1e-9 if q < 0.5 else q for q in qs]
    sketch = F.percentile_approx(F.col(value).cast("double"), qs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
