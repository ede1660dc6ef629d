"""Single ratings: which are faulty, and how far each departs from earlier opinion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.aggregates import count_by, mean_of
from marquee.session import ensure_database, job_dir
from marquee.sources.catalog import replace_table
from marquee.sources.files import read_table

RATING = ["user_id", "movie_id", "rating", "rating_time"]
#: Ratings of one movie or user beyond which they are spread over tasks.
STRETCH = 1 << 21


def find_faults(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Each different rating once, with its number of ``copies`` and the names of the rules it breaks.

    ``faults`` is in alphabetical order, and empty for a sound rating.
    """
    rows = count_by(ratings, RATING, name="copies")
    for table, key in ((movies, "movie_id"), (users, "user_id")):
        rows = rows.join(table.select(key).distinct().withColumn(f"_{key}", F.lit(True)), key, "left")
    rules = {
        "movie_missing": F.col("movie_id").isNull(),
        "movie_unknown": F.col("movie_id").isNotNull() & F.col("_movie_id").isNull(),
        "rating_invalid": ~F.col("rating").between(1, 5),
        "rating_missing": F.col("rating").isNull(),
        "time_missing": F.coalesce("rating_time", F.lit(0)) == 0,
        "user_unknown": F.col("_user_id").isNull(),
    }
    faults = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
    return rows.select(*RATING, "copies", faults.alias("faults"))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all stored ratings; sound ones go to table ``sound_ratings``, the others to ``faulty_ratings``."""
    db, path = ensure_database(spark), job_dir(spark, "audit_ratings")
    find_faults(*(read_table(spark, data_dir, name) for name in ("ratings", "movies", "users"))).write.parquet(path)
    audited = spark.read.parquet(path)
    replace_table(audited.where("size(faults) = 0").select(RATING), f"{db}.sound_ratings")
    replace_table(audited.where("size(faults) > 0"), f"{db}.faulty_ratings")
    return audited


def much_rated(ratings: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """For each of ``keys``, its values with more than ``STRETCH`` ratings; all are counted in one read and saved."""
    spark, path = ratings.sparkSession, job_dir(ratings.sparkSession, "much_rated")
    (ratings.select(F.posexplode(F.array(*keys)).alias("key", "id")).groupBy("key", "id").agg(F.count("*").alias("rows"))
            .where(F.col("rows") > STRETCH).select("key", "id").write.parquet(path))
    return [spark.read.parquet(path).where(F.col("key") == i).select(F.col("id").alias(key)) for i, key in enumerate(keys)]


def earlier_opinion(ratings: DataFrame, key: str, name: str, stored: DataFrame, many: DataFrame) -> DataFrame:
    """Add to each rating the number and mean of its ``key``'s ratings before that second.

    A key with very many ratings, one of ``many``, is cut into stretches of time, so that it
    does not fill a task; each stretch starts from the totals of the earlier ones. These come
    from ``stored``, the same ratings as they were read, so that added columns are not computed again.
    """
    spark, path = ratings.sparkSession, job_dir(ratings.sparkSession, f"{key}_stretches")
    steps = F.array(*(F.lit(i / 64) for i in range(1, 64)))
    # Saved, since the borders must not change between two reads.
    (stored.join(F.broadcast(many), key, "left_semi").groupBy(key)
           .agg(F.percentile_approx("rating_time", steps, F.lit(1000)).alias("_borders")).write.parquet(path))
    stretch = F.coalesce(F.size(F.filter("_borders", lambda t: t < F.col("rating_time"))), F.lit(0))

    def cut(part: DataFrame) -> DataFrame:
        return (part.join(F.broadcast(spark.read.parquet(path)), key, "left")
                    .withColumn("_stretch", F.when(F.col("_borders").isNotNull(), stretch).otherwise(0)))

    rows, before = cut(ratings), Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut(stored).where("_borders IS NOT NULL").groupBy(key, "_stretch").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
                          .select(key, "_stretch", F.sum("n").over(before).alias("_n"), F.sum("total").over(before).alias("_total")))
    earlier = Window.partitionBy(key, "_stretch").orderBy("rating_time").rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.drop("_borders").withColumns({"_own_n": F.count("*").over(earlier), "_own_total": F.sum("rating").over(earlier)})
                 .join(F.broadcast(carried), [key, "_stretch"], "left"))
    none = F.lit(0).cast("bigint")
    n, total = F.col("_own_n") + F.coalesce("_n", none), F.coalesce("_own_total", none) + F.coalesce("_total", none)
    return found.select(*ratings.columns, n.alias(f"{name}_n"), mean_of(total, n).alias(f"{name}_avg"))


def with_earlier_opinion(ratings: DataFrame) -> DataFrame:
    """Every complete rating beside the averages that its movie and its user had reached before that second.

    Ratings without a movie, a value or a time are left out. Averages are NULL where nothing came before.
    """
    rows = ratings.select(RATING).where("movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL")
    movies, users = much_rated(rows, ["movie_id", "user_id"])
    by_movie = earlier_opinion(rows, "movie_id", "movie", rows, movies)
    return earlier_opinion(by_movie, "user_id", "user", rows, users)


def ratings_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored ratings beside earlier opinion of the movie and of the user."""
    return with_earlier_opinion(read_table(spark, data_dir, "ratings"))


# Reference SQL over the tables registered under their own names.

AUDIT_RATINGS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, rating_time, count(*) AS copies FROM ratings GROUP BY ALL)
SELECT *, list_filter([
    CASE WHEN movie_id IS NULL THEN 'movie_missing' END,
    CASE WHEN movie_id IS NOT NULL AND NOT EXISTS (FROM movies m WHERE m.movie_id = r.movie_id) THEN 'movie_unknown' END,
    CASE WHEN rating < 1 OR rating > 5 THEN 'rating_invalid' END,
    CASE WHEN rating IS NULL THEN 'rating_missing' END,
    CASE WHEN rating_time IS NULL OR rating_time = 0 THEN 'time_missing' END,
    CASE WHEN NOT EXISTS (FROM users u WHERE u.user_id = r.user_id) THEN 'user_unknown' END], lambda x: x IS NOT NULL) AS faults
FROM r
"""

RATINGS_IN_CONTEXT_SQL = """
SELECT user_id, movie_id, rating, rating_time,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL
WINDOW m AS (PARTITION BY movie_id ORDER BY rating_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rating_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
