"""What comes before each row of its key, also where one key fills many tasks.

A window over a key puts all its rows into one task. Here the rows are saved in
ranges of key and order, each range is summed up on its own, and only one row per
range is carried over to the next ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import job_dir


def ordered_parts(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Save ``rows`` in ranges of ``keys`` and ``order``; adds ``_part`` and ``_turn``.

    ``_turn`` tells rows apart that are equal in both, so that they can be in
    different ranges too. NULL comes first.
    """
    spark, path = rows.sparkSession, job_dir(rows.sparkSession, "ordered")
    # The numbers must not change if a task runs again, so they are given to saved rows.
    rows.write.parquet(f"{path}/rows")
    (spark.read.parquet(f"{path}/rows").withColumn("_turn", F.monotonically_increasing_id())
          .repartitionByRange(*keys, *order, "_turn").withColumn("_part", F.spark_partition_id())
          .write.parquet(f"{path}/parts"))
    return spark.read.parquet(f"{path}/parts")


def preceding(parts: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column],
              total: Callable[[str | Column], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add, for each of ``values``, its ``total`` over the rows of the key before each row; NULL if there are none.

    ``parts`` comes from :func:`ordered_parts` with the same keys and order.
    ``total`` is an aggregate that can be taken in steps, such as ``F.sum`` or
    ``F.max``, and ``combine`` does the same to two values.
    """
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_part", *keys).orderBy(*order, "_turn").rowsBetween(*before)
    across = Window.partitionBy(*keys).orderBy("_part").rowsBetween(*before)
    sums = parts.groupBy("_part", *keys).agg(*(total(v).alias(f"_{name}") for name, v in values.items()))
    # Only the first key of a range can have begun in an earlier one.
    carried = (sums.select(F.col("_part").alias("_at"), *(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)),
                           F.lag("_part").over(Window.partitionBy(*keys).orderBy("_part")).alias("_from"),
                           *(total(f"_{name}").over(across).alias(f"_{name}") for name in values))
                   .where("_from IS NOT NULL").drop("_from"))
    same = F.col("_part") == F.col("_at")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    found = parts.withColumns({name: total(v).over(inside) for name, v in values.items()})
    found = found.join(F.broadcast(carried), same, "left")
    return found.withColumns({name: F.coalesce(combine(F.col(name), F.col(f"_{name}")), name, f"_{name}")
                              for name in values}).select(*parts.columns, *values)


def positions(parts: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number the rows of each key from 0 on, in order; ``parts`` as for :func:`preceding`."""
    counted = preceding(parts, keys, order, {name: F.lit(1).cast("bigint")}, F.sum, lambda a, b: a + b)
    return counted.withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
