"""Time-window counts over event tables.

A 300-second window sliding by one second puts every event in 300 windows;
Spark's ``window()`` would copy each row 300 times. :func:`sliding_counts`
counts per key and second once, turns each count into a +n/-n pair at the
first and past-last window end it belongs to, and takes a running sum. Time
is cut into blocks so that no window partition holds more than one block of
one key, however hot the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marquee.session import ship_by_value

#: Keys whose windows are counted at a time.
KEYS_AT_A_TIME = 1024
#: Keys are told apart by the low half of a 64-bit score.
LOW_HALF = (1 << 32) - 1

ship_by_value(__name__)


def pane_counts(events: DataFrame, key: str, ts: str, slide: int = 1) -> DataFrame:
    """Rows per ``(key, pane)``, a pane being ``slide`` seconds of ``ts``."""
    pane = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide * 1_000_000)).cast("bigint")
    return events.groupBy(F.col(key).alias(key), pane.alias("pane")).agg(
        F.count(F.lit(1)).alias("c"))


def sliding_counts_from_panes(panes: DataFrame, key: str, size: int = 300, slide: int = 1,
                              block_panes: int = 3600) -> DataFrame:
    """``(window_end, key, n)`` for windows ``[end - size, end)`` ending on multiples of ``slide``.

    ``panes`` holds ``(key, pane, c)``; rows of one ``(key, pane)`` are added
    up. Only windows with ``n > 0`` are emitted. ``size`` must be a multiple
    of ``slide``.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    length = size // slide
    block = max(block_panes, length)
    p, c = F.col("pane"), F.col("c")
    blocks = F.array_distinct(F.array(F.floor((p + 1) / block), F.floor((p + length) / block)))
    spread = panes.select(key, "pane", "c",
                          F.explode(blocks.cast("array<bigint>")).alias("blk"))
    start = F.greatest(p + 1, F.col("blk") * block)
    stop = p + length + 1
    block_end = (F.col("blk") + 1) * block
    deltas = spread.select(
        key, "blk",
        F.explode(F.filter(
            F.array(F.struct(start.alias("e"), c.alias("d")),
                    F.struct(stop.alias("e"), (-c).alias("d"))),
            lambda x: x["e"] < block_end)).alias("x"))
    deltas = (deltas.select(key, "blk", "x.e", "x.d")
                    .repartition(F.col(key), F.col("blk"))
                    .groupBy(key, "blk", "e").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(key, "blk").orderBy("e")
    runs = (deltas
            .withColumn("n", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next_e", F.coalesce(F.lead("e").over(w),
                                             (F.col("blk") + 1) * block))
            .filter(F.col("n") > 0))
    ends = F.explode(F.sequence(F.col("e"), F.col("next_e") - 1)).alias("end_pane")
    return (runs.select(key, "n", ends)
                .select(F.timestamp_seconds(F.col("end_pane") * slide).alias("window_end"),
                        F.col(key), F.col("n")))


def sliding_counts(events: DataFrame, key: str, ts: str, size: int = 300,
                   slide: int = 1, block_panes: int = 3600) -> DataFrame:
    """Rows per key in every window ``[end - size, end)``; see the module notes."""
    return sliding_counts_from_panes(pane_counts(events, key, ts, slide), key, size,
                                     slide, block_panes)


def tumbling_start(ts: Column | str, seconds: int) -> Column:
    """Start of the back-to-back window of ``seconds`` holding ``ts`` (UTC epoch aligned)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("bigint") * F.lit(step))


def tumbling_counts(events: DataFrame, key: str, ts: str, seconds: int = 5) -> DataFrame:
    """``(window_start, key, n)`` for back-to-back windows of ``seconds``."""
    return (events.groupBy(tumbling_start(ts, seconds).alias("window_start"), F.col(key))
                  .agg(F.count(F.lit(1)).alias("n")))


def top_per_window(counts: DataFrame, window_col: str, key: str, k: int = 10) -> DataFrame:
    """Ranks 1..k per window by ``n`` descending, then key ascending with NULL last."""
    w = Window.partitionBy(window_col).orderBy(F.col("n").desc(), F.col(key).asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select(window_col, "rank", key, "n"))


def _best_of_blocks(length: int, k: int, key_type: pa.DataType):
    """The ``k`` keys with the most rows in each window of a block of ``length`` window ends.

    Rows hold a block, a key and the key's panes, in order of block and key. Only the best keys so far are
    held. A score is a count with the key's place below it, so that the first key wins a tie.
    """
    def flush(block: int, best: np.ndarray, names: dict) -> pa.RecordBatch:
        ordered = -np.sort(-best, axis=0)
        end, rank = np.nonzero(ordered.T)
        score = ordered[rank, end]
        return pa.RecordBatch.from_arrays(
            [pa.array(block * length + end), pa.array((rank + 1).astype(np.int32)),
             pa.array([names[x] for x in (score & LOW_HALF).tolist()], key_type), pa.array(score >> 32)],
            ["end_pane", "rank", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, names, left = None, None, {}, LOW_HALF
        for batch in batches:
            blocks, keys, panes = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
            bounds = np.concatenate([[0], np.cumsum(panes.value_lengths().to_numpy())])
            pane, count = (panes.flatten().field(i).to_numpy() for i in (0, 1))
            new = np.flatnonzero(np.diff(blocks)) + 1
            cuts = np.unique(np.concatenate([new, np.arange(0, len(blocks), KEYS_AT_A_TIME), [len(blocks)]]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if blocks[a] != block:
                    if block is not None:
                        yield flush(block, best, names)
                    block, best, names, left = int(blocks[a]), np.zeros((k, length), np.int64), {}, LOW_HALF
                own = slice(bounds[a], bounds[b])
                owner, first = np.repeat(np.arange(b - a), np.diff(bounds[a:b + 1])), pane[own] + 1 - block * length
                change = np.zeros((b - a, length + 1), np.int64)
                np.add.at(change, (owner, np.maximum(first, 0)), count[own])
                np.add.at(change, (owner, np.minimum(first + length, length)), -count[own])
                counts = np.cumsum(change[:, :length], axis=1)
                score = np.where(counts > 0, counts << 32 | (left - np.arange(b - a))[:, None], 0)
                best = np.partition(np.concatenate([best, score]), b - a, axis=0)[b - a:]
                names = {x: names[x] if x > left else keys[a + left - x].as_py()
                         for x in np.unique(best[best > 0] & LOW_HALF).tolist()}
                left -= b - a
        if block is not None:
            yield flush(block, best, names)
    return run


def top_of_sliding_windows(panes: DataFrame, key: str, size: int = 300, slide: int = 1, k: int = 10) -> DataFrame:
    """``(window_end, rank, key, n)``: ranks 1..k of every window, as :func:`top_per_window` gives them.

    ``panes`` is as for :func:`sliding_counts_from_panes`. Panes are brought
    together by blocks of time, at most two for each, and the windows are
    counted there, so a count never becomes a row unless it is among the best.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    length, p = size // slide, F.col("pane")
    blocks = F.array_distinct(F.array(F.floor((p + 1) / length), F.floor((p + length) / length)))
    keyed = (panes.select(F.col(key).alias("key"), "pane", "c", F.explode(blocks).alias("block")).repartition("block")
                  .groupBy("block", "key").agg(F.collect_list(F.struct("pane", "c")).alias("panes"))
                  .sortWithinPartitions("block", F.col("key").asc_nulls_last()))
    key_type = keyed.schema["key"].dataType
    best = keyed.mapInArrow(_best_of_blocks(length, k, to_arrow_type(key_type)),
                            f"end_pane bigint, rank int, key {key_type.simpleString()}, n bigint")
    return best.select(F.timestamp_seconds(F.col("end_pane") * slide).alias("window_end"), "rank", F.col("key").alias(key), "n")
