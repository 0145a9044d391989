"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.storage import new_run_dir


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.  Needs ``a > b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named after its smallest node.

    Alternates two ways of drawing links towards smaller nodes until every
    component is a star around its smallest one.  Each step needs joins and
    groupings only, and writes its links, so that none is ever gathered in one
    place and a lost executor costs one step.  Links to NULL or to oneself
    count for nothing.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct() \
        .write.parquet(f"{folder}/0")
    state = None
    for step in range(1, 1000):
        links = spark.read.parquet(f"{folder}/{step - 1}")
        # Equal counts and hash sums in two steps: the links did not change.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        _smaller_to_smallest(_to_smallest_neighbour(links)).write.parquet(f"{folder}/{step}")
    raise RuntimeError("the links did not settle")
