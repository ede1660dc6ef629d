"""Grouped counts, means and nested bags.

All of these compile to a partial aggregate before the shuffle and a final
aggregate after it, so a hot key (one movie holding a tenth of the ratings)
is combined map-side and never ships its raw rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordered import ordered_parts, positions


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None,
             name: str = "n") -> DataFrame:
    """``COUNT(*)`` per key, or ``COUNT(col)`` when a column is given."""
    counted = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(counted.alias(name))


def rating_stats(df: DataFrame, key: str, col: str = "rating",
                 count_rows: bool = False) -> DataFrame:
    """Mean of ``col`` and a count per key in one pass.

    ``n`` counts non-NULL values of ``col`` unless ``count_rows`` is set, in
    which case it counts rows (NULL values included).
    """
    n = F.count(F.lit(1)) if count_rows else F.count(F.col(col))
    return df.groupBy(key).agg(n.alias("n"), F.avg(col).alias("avg_rating"))


def sum_and_count(df: DataFrame, keys: Sequence[str], col: str = "rating") -> DataFrame:
    """Partial ``(total, n)`` pairs per key over non-NULL values."""
    return df.groupBy(*keys).agg(F.sum(col).alias("total"), F.count(col).alias("n"))


def merge_partial_means(partials: DataFrame, key: str) -> DataFrame:
    """Add up ``(total, n)`` partials per key and divide once; NULL when n = 0."""
    merged = partials.groupBy(key).agg(F.sum("total").alias("total"),
                                       F.sum("n").alias("n"))
    return merged.withColumn(
        "avg_rating", F.try_divide(F.col("total").cast("double"), F.col("n")))


def group_to_bags(df: DataFrame, key: str, fields: Sequence[str],
                  sort_fields: Sequence[str] | None = None, name: str = "bag") -> DataFrame:
    """Nest each key's rows into one list of structs, sorted ascending, NULLs first.

    ``sort_fields`` orders the list (default: ``fields``); the output structs
    keep the field order of ``fields``. The sort runs per key inside the
    final aggregate, on JVM-side arrays.
    """
    order = list(sort_fields or fields)
    rest = [f for f in fields if f not in order]
    sort_key = order + rest
    bag = F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in sort_key])))
    reshaped = F.transform(bag, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return df.groupBy(key).agg(reshaped.alias(name))


def group_to_bag_parts(df: DataFrame, key: str, fields: Sequence[str], sort_fields: Sequence[str],
                       size: int, name: str = "bag") -> DataFrame:
    """The lists of :func:`group_to_bags` in numbered parts of ``size`` rows: ``key, part, name``.

    Joined in the order of ``part`` they give the whole list. Rows get their
    place in the list across tasks, so a key with very many rows is spread.
    """
    rows = ordered_parts(df.select(key, *fields), [key], sort_fields)
    placed = positions(rows, [key], sort_fields, "_place").withColumn("part", F.floor(F.col("_place") / size))
    bag = F.sort_array(F.collect_list(F.struct("_place", F.struct(*fields).alias("row"))))
    return placed.groupBy(key, "part").agg(F.transform(bag, lambda x: x["row"]).alias(name))


def occupation_totals(ratings: DataFrame, users: DataFrame, key: str = "user_id",
                      group: str = "occupation") -> DataFrame:
    """Rating rows, non-NULL ratings and their sum per ``group`` of the matched users.

    Ratings are first reduced to one row per user (map-side combined), so the
    join moves one row per user rather than every rating, and a heavy rater
    costs no more than anyone else.
    """
    per_user = ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"))
    joined = per_user.join(users.select(key, group), key, "inner")
    return joined.groupBy(group).agg(
        F.sum("rows").alias("rows"), F.sum("rated").alias("rated"),
        F.sum("total").alias("total"))


def mean_of(total: Column, n: Column) -> Column:
    """total / n as DOUBLE, NULL when n is 0 or NULL."""
    return F.try_divide(total.cast("double"), n)
