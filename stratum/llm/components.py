"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each node of ``links`` (``a long, b long``): rows ``id, component``.

    Each round hangs a node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until every node hangs on the
    smallest of its component; the number of rounds grows with the logarithm of
    the component's size. Rounds are written to the shared folder, which cuts the
    lineage. Nodes without a link to another node don't come back.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")

    def stored(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.where("a > b").distinct().write.parquet(f"{folder}/{name}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{name}")
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang_larger(edges: DataFrame) -> DataFrame:
        """Hang each node's larger neighbours on the smallest of all its neighbours and itself."""
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min(F.least("a", "b")).alias("least"))
        return edges.join(least, "b").select("a", F.col("least").alias("b"))

    def hang_smaller(edges: DataFrame) -> DataFrame:
        """Hang each node and its smaller neighbours on the smallest of those."""
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)

    edges, mark = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, turn = None, 0
    while mark != before:
        before, turn = mark, turn + 1
        edges, mark = stored(hang_smaller(hang_larger(edges).where("a > b").distinct()), f"round-{turn}")
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(
        edges.select("b", "b").distinct())
