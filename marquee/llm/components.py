"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import job_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach: ``node, root``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours. Each turn is written to the shared folder, which cuts the
    lineage; the number of turns grows with the logarithm of the longest path.
    """
    spark, path = edges.sparkSession, job_dir(edges.sparkSession, "components")

    def kept(frame: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        frame.where("a != b").distinct().write.parquet(f"{path}/{turn}")
        saved = spark.read.parquet(f"{path}/{turn}")
        state = saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return saved, tuple(state)

    pairs, state = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    turn = 0
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        turn += 1
        pairs, new = kept(small, turn)
        if new == state:
            break
        state = new
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
                 .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("root")))
                 .distinct())
