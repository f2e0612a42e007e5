"""Connected components of an edge table, by repeated aggregation and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from yieldstar.session import run_folder


def stored(frame: DataFrame, name: str = "links") -> DataFrame:
    """Compute a table once, write it to the shared checkpoint folder and read it back."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges(a, b)``.

    Returns (node, component) for nodes that are not themselves the smallest of
    their component.  Every pass hooks each node's neighbours onto the smallest
    of them and then skips one level of parents, so long chains halve.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct())
    while True:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        hooked = links.join(least, "a").select(
            F.explode(F.when(F.col("b") == F.col("low"), F.array(F.struct("a", "b")))
                      .otherwise(F.array(F.struct("a", F.col("low").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))).alias("e"))
        hooked = hooked.select("e.a", "e.b").distinct()
        parents = hooked.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), "low")
        jumped = hooked.join(parents, "b", "left")
        links = stored(jumped.select("a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("moved"))
                       .groupBy("a", "b").agg(F.max("moved").alias("moved")))
        open_links = links.agg(F.max("moved"), F.count("*") - F.count_distinct("a")).first()
        links = links.select("a", "b")
        if not open_links[0] and not open_links[1]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
