"""Ratings of movies, kept current while rating files are dropped into a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.aggregates import mean_of
from marquee.plans.loads import RATING_LINES_SQL
from marquee.sources.files import RATING_FIELDS, parse_spaced
from marquee.streaming.spool import start, write_batch_partition

#: Parts, at most, in which the totals of all movies are kept. Every batch runs a task for each and
#: reports it to the driver, however few lines came; a million movies are a few megabytes a part.
STATE_PARTS = 32


def live_movie_ratings(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each movie's number of ratings and their sum whenever new lines change them.

    Both are kept in the checkpointed state store, one small row per movie, and
    can be added up in any order, so it does not matter when a file arrives.
    Lines that do not parse as four integers between white space are ignored.
    A stream that goes on from an older checkpoint keeps the parts it has there.
    """
    conf = lines.sparkSession.conf
    ratings = parse_spaced(lines, RATING_FIELDS, keep=()).where("reason IS NULL")
    totals = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    # A stream takes over the settings of the session at its start.
    parts = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(int(parts), STATE_PARTS))
    try:
        return start(totals.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, trigger)
    finally:
        conf.set("spark.sql.shuffle.partitions", parts)


def read_movie_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The latest figures of each movie: ``movie_id, n, avg_rating``."""
    emitted = spark.read.schema("movie_id BIGINT, n BIGINT, total BIGINT, batch_id BIGINT").parquet(out)
    latest = emitted.groupBy("movie_id").agg(F.max(F.struct("n", "total")).alias("last"))
    return latest.select("movie_id", "last.n", mean_of(F.col("last.total"), F.col("last.n")).alias("avg_rating"))


# Reference SQL over the upload_lines table registered under its own name.

LIVE_MOVIE_RATINGS_SQL = f"""
WITH l AS (SELECT unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS line FROM upload_lines WHERE starts_with(file, 'u.data')),
r AS ({RATING_LINES_SQL.format(lines="l")})
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM r GROUP BY movie_id
"""
