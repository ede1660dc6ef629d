"""Streaming word counts: closed tumbling windows, running totals and a per-occurrence trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.text import single_separator_tokens, words
from marquee.operators.windows import tumbling_counts
from marquee.plans.text import SENTENCE_TOKENS_SQL, SENTENCE_WORDS_SQL
from marquee.streaming.spool import start, write_batch_partition

WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, word STRING, n BIGINT"
#: Occurrences that a trace spells out from one row at a time.
TRACE_PIECE = 65536


def windowed_word_counts(lines: DataFrame, out: str, checkpoint: str, seconds: int = 5,
                         trigger: dict | None = None) -> StreamingQuery:
    """Count single-separator tokens per back-to-back window of arrival time, and deliver closed windows.

    A window closes when a line, or a row of the clock (whose line is NULL),
    arrives after its end; see :func:`marquee.streaming.spool.with_clock`. It
    is delivered to ``out`` once, and again with its new counts if late lines
    change it. Counts are kept in ``out`` with the ending ``_parts``, so old
    windows can be corrected without any state in memory. All output is keyed
    by batch id: a batch that runs again replaces its own.
    """
    parts, progress = f"{out}_parts", f"{out}_progress"
    step = seconds * 1_000_000

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tokens = batch.select("arrival_ts", F.explode(single_separator_tokens("line")).alias("word"))
        write_batch_partition(tumbling_counts(tokens, "word", "arrival_ts", seconds), parts, batch_id)
        newest = batch.agg(F.max(F.floor(F.unix_micros("arrival_ts") / step)).alias("newest")).where("newest IS NOT NULL")
        write_batch_partition(newest, progress, batch_id)
        seen = spark.read.schema("newest BIGINT, batch_id BIGINT").parquet(progress)
        now, before = seen.where(F.col("batch_id") <= batch_id).agg(
            F.max("newest"), F.max(F.when(F.col("batch_id") < batch_id, F.col("newest")))).first()
        if now is None:
            return
        counts = spark.read.schema(f"{WINDOW_COUNT_SCHEMA}, batch_id BIGINT").parquet(parts)
        counts = counts.where((F.col("batch_id") <= batch_id) & (F.col("window_start") < F.timestamp_micros(F.lit(now * step))))
        # Windows that closed since the last batch, and older ones that lines of this batch fall into.
        fresh = counts.where(F.col("batch_id") == batch_id)
        if before is not None:
            fresh = fresh.unionByName(counts.where(F.col("window_start") >= F.timestamp_micros(F.lit(before * step))))
        due = fresh.select("window_start").distinct()
        oldest = due.agg(F.min("window_start")).first()[0]
        if oldest is not None:
            closed = counts.where(F.col("window_start") >= F.lit(oldest)).join(due, "window_start", "left_semi")
            write_batch_partition(closed.groupBy("window_start", "word").agg(F.sum("n").alias("n")), out, batch_id)

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last delivered counts of every closed window (counts only grow, so the last are the largest)."""
    delivered = spark.read.schema(f"{WINDOW_COUNT_SCHEMA}, batch_id BIGINT").parquet(out)
    return delivered.groupBy("window_start", "word").agg(F.max("n").alias("n"))


def running_word_counts(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Emit each word's total since the stream began whenever it changes.

    Totals are kept in the checkpointed state store; each micro-batch writes
    the updated totals under its batch id.
    """
    counts = (lines.select(F.explode(words("line")).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    return start(writer, checkpoint, trigger)


def read_running_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest total per word (totals only grow, so the latest is the largest)."""
    emitted = spark.read.schema("word STRING, n BIGINT, batch_id BIGINT").parquet(out)
    return emitted.groupBy("word").agg(F.max("n").alias("n"))


def read_trace(spark: SparkSession, out: str) -> DataFrame:
    """For every word occurrence, the word and its count so far (1, 2, ... per word).

    ``out`` is what :func:`running_word_counts` writes. A total that grew from
    ``m`` to ``n`` in a micro-batch stands for the occurrences ``m + 1`` to
    ``n``. They are only spelled out here, in pieces of bounded size, so a
    frequent word costs one row a micro-batch until then.
    """
    emitted = spark.read.schema("word STRING, n BIGINT, batch_id BIGINT").parquet(out)
    before = F.lag("n", 1, 0).over(Window.partitionBy("word").orderBy("n"))
    pieces = (emitted.select("word", "n", before.alias("before")).where("n > before")
                     .select("word", "n", F.explode(F.sequence("before", F.col("n") - 1, F.lit(TRACE_PIECE)))
                                           .alias("low")))
    return pieces.select("word", F.explode(F.sequence(
        F.col("low") + 1, F.least(F.col("low") + TRACE_PIECE, "n"))).alias("n"))


# Reference SQL over the sentences table registered under its own name.

WINDOWED_WORD_COUNTS_SQL = f"""
WITH t AS ({SENTENCE_TOKENS_SQL})
SELECT to_timestamp(CAST(floor(epoch(arrival_ts) / 5) * 5 AS BIGINT)) AS window_start,
       token AS word, count(*) AS n
FROM t GROUP BY window_start, word
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH w AS ({SENTENCE_WORDS_SQL})
SELECT word, count(*) AS n FROM w GROUP BY word
"""

WORD_COUNT_TRACE_SQL = f"""
WITH w AS ({SENTENCE_WORDS_SQL})
SELECT word, row_number() OVER (PARTITION BY word) AS n FROM w
"""
