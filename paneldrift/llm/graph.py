"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldrift.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected to) of every node in ``links`` (columns a, b).

    In each pass every node moves to the smallest of its neighbours and itself, and on to where that one moves.
    Links then join the places moved to; those within one place vanish, so the graph shrinks with every
    pass. A node with very many links is only ever aggregated, never gathered.
    """
    spark = links.sparkSession
    ordered = lambda frame: frame.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, labels = written(spark, ordered(links), "links"), None
    while True:
        near = links.union(links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        near = written(spark, near.select("node", F.least("node", "low").alias("next")), "neighbours")
        moved = written(spark, near.join(near.select(F.col("node").alias("next"), F.col("next").alias("root")), "next").select("node", "root"), "moved")
        if labels is None:
            labels = moved
        else:
            onward = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = written(spark, labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels")
        first = links.join(moved, F.col("a") == F.col("node")).select(F.col("root").alias("a"), "b")
        links = written(spark, ordered(first.join(moved, F.col("b") == F.col("node")).select("a", F.col("root").alias("b"))), "links")
        if links.isEmpty():
            return labels
