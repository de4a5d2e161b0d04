"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The ``root`` (smallest member) of every ``node`` that has a link.

    ``links`` has columns ``a`` and ``b``. Each pass points the larger neighbours of
    every node at its smallest one, then the smaller neighbours too, until nothing
    changes; the number of passes grows with the logarithm of the graph's size.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = staged(links.distinct(), "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (ways.where("b > a").join(nearest, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").where("b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(smaller.unionByName(nearest.withColumnRenamed("least", "b")).distinct(),
                       "component-links")
