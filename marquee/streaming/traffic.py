"""Hourly figures of web traffic, kept current while log lines arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.logs import log_field
from marquee.plans.weblogs import TIMED_REQUESTS_SQL, log_instant
from marquee.streaming.spool import start, write_batch_partition

REQUESTS = "hour TIMESTAMP, request STRING, host STRING, failed BOOLEAN, size BIGINT, batch_id BIGINT"
FIGURES = "hour TIMESTAMP, requests BIGINT, visitors BIGINT, errors BIGINT, bytes DECIMAL(38,0), batch_id BIGINT"


def timed_requests(lines: DataFrame) -> DataFrame:
    """Hour, line digest, host, failure and size of every line that parses and has a real time."""
    line = F.col("line")
    size = log_field(line, "size")
    at = F.floor(F.unix_seconds(log_instant(log_field(line, "log_time"))) / 3600) * 3600
    return lines.select(F.timestamp_seconds(at).alias("hour"), F.sha2(line, 256).alias("request"), log_field(line, "host").alias("host"),
                        log_field(line, "status").rlike(r"^5[0-9]{2}\z").alias("failed"),
                        F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint")).alias("size")).where("hour IS NOT NULL")


def live_site_traffic(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit the figures of every hour that new lines fall into, however late they come.

    Equal lines are one request. Requests are kept in ``out`` with the ending
    ``_requests``, so an old hour can be corrected without any state in memory.
    All output is keyed by batch id: a batch that runs again replaces its own.
    """
    kept = f"{out}_requests"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_partition(timed_requests(batch).dropDuplicates(["request"]), kept, batch_id)
        requests = spark.read.schema(REQUESTS).parquet(kept).where(F.col("batch_id") <= batch_id)
        hours = requests.where(F.col("batch_id") == batch_id).select("hour").distinct()
        first, last = hours.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        due = requests.where(F.col("hour").between(F.lit(first), F.lit(last))).join(hours, "hour", "left_semi")
        due = due.drop("batch_id").distinct()
        # Visitors are counted by host first, so that a busy hour does not fill one task.
        hosts = due.groupBy("hour", "host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failed"),
                                                F.sum(F.col("size").cast("decimal(20,0)")).alias("size"))
        figures = hosts.groupBy("hour").agg(
            F.sum("n").alias("requests"), F.count("*").alias("visitors"), F.sum("failed").alias("errors"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("decimal(38,0)").alias("bytes"))
        write_batch_partition(figures, out, batch_id)

    return start(lines.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def read_site_traffic(spark: SparkSession, out: str) -> DataFrame:
    """The latest figures of every hour: ``hour, requests, visitors, errors, bytes``."""
    emitted = spark.read.schema(FIGURES).parquet(out)
    return (emitted.groupBy("hour").agg(F.max(F.struct("batch_id", "requests", "visitors", "errors", "bytes")).alias("last"))
                   .select("hour", "last.requests", "last.visitors", "last.errors", "last.bytes"))


# Reference SQL over the access_log table registered under its own name.

LIVE_SITE_TRAFFIC_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM ({TIMED_REQUESTS_SQL}) WHERE s IS NOT NULL)
SELECT to_timestamp(floor(s / 3600) * 3600) AS hour, count(*) AS requests, count(DISTINCT host) AS visitors,
       count(*) FILTER (regexp_full_match(status, '5[0-9][0-9]')) AS errors,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END), 0) AS DECIMAL(38,0)) AS bytes
FROM q GROUP BY hour
"""
