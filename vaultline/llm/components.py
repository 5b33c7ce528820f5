"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import checkpoint_root


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are checkpointed.

    It does so once the steps' objects are collected on the driver, which can take longer than the steps after them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots; a root is the smallest node of its component.

    ``links`` has two columns of node ids.  Alternating large-star and
    small-star steps (Kiveris et al., 2014) move links towards smaller nodes
    until every node hangs on its root.  Each step's links are checkpointed, so
    a lost executor costs one step; only counts reach the driver.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    stars, seen = stars.checkpoint(), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars
        seen = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"),
                                                                     F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"),
                                                                        F.col("least").alias("root"))
        stars = small.unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
