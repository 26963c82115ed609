"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b``, long), named by its smallest node.

    Each round points the neighbours of a node to the smallest of them, first the larger ones, then the smaller
    ones, so chains shorten by half and the links end as stars. Every round's links are written
    to the shared folder. Nodes that occur only in links to themselves and nulls are left out.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_parquet(links, scratch_path(spark, "links"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = write_parquet(smaller.union(least).distinct(), scratch_path(spark, "links"))
