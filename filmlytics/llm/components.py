"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlytics.llm.common import stored


def _hang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours (all larger ones, or all smaller ones and itself) on the
    smallest node among them and itself. Keeps what is connected and shortens the ways."""
    ends = links if larger_only is False else links.union(links.select("low", "high"))
    ends = ends.toDF("node", "other")
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    hung = ends.join(least, "node")
    if larger_only:
        hung = hung.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        hung = hung.select(F.explode(F.array("other", "node")).alias("high"), F.col("least").alias("low"))
    return hung.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes with a link; a component is named by its smallest node.

    ``links`` has two columns of ids. Rounds of two joins run until every node hangs on its
    component's smallest one, which takes about the logarithm of the longest way.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_hang(_hang(links, True), False), "links")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))
