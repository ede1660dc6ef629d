"""Joins that attach catalogue columns to results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_to_bounded(small: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                      how: str = "left") -> DataFrame:
    """Join a result of bounded size (a top-k) to a large dimension keyed by ``key``.

    The dimension is first cut to the rows whose key occurs in ``small``
    with a semi-join that broadcasts ``small``; since ``key`` is unique in
    the dimension, that cut holds at most as many rows as ``small`` and is
    safe to broadcast back. The dimension is scanned once and never shuffled.
    """
    keys = small.select(key).distinct()
    wanted = dim.select(key, *cols).join(F.broadcast(keys), key, "left_semi")
    return small.join(F.broadcast(wanted), key, how)


def lookup(df: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
           how: str = "left") -> DataFrame:
    """Attach ``cols`` of ``dim`` by ``key``; the strategy is left to Spark.

    Spark broadcasts ``dim`` when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans with measured
    sizes, so no unchecked broadcast hint is given.
    """
    return df.join(dim.select(key, *cols), key, how)
