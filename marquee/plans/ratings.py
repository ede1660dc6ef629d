"""Rating reports: histograms, popularity, best and worst titles, user history.

Every report aggregates ratings per movie before joining titles, since the
aggregate shrinks the ratings to one row per movie and Catalyst does not move
an aggregate below a join by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_seconds, release_date
from marquee.functions.numbers import zero_padded
from marquee.functions.text import ascii_only
from marquee.operators.aggregates import (count_by, group_to_bag_parts, group_to_bags, merge_partial_means,
                                          rating_stats, sum_and_count)
from marquee.operators.joins import attach_to_bounded, lookup
from marquee.operators.ranking import top_k
from marquee.sources.files import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that name a movie."""
    return ratings.filter(F.col("movie_id").isNotNull())


def ratings_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ratings rows carry each rating value (NULL and out-of-range values included)."""
    return count_by(_ratings(spark, data_dir).select("rating"), ["rating"])


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie with a zero-padded label, least rated first (by number, not label)."""
    counts = count_by(rated(_ratings(spark, data_dir)).select("movie_id"), ["movie_id"])
    return (counts.select("movie_id", "n", zero_padded("n").alias("n_label"))
                  .orderBy("n", "movie_id"))


def most_rated(ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Ratings rows per movie with a catalogue title, most rated first; grouped by id, not title."""
    counts = count_by(rated(ratings).select("movie_id"), ["movie_id"])
    return (lookup(counts, names, "movie_id", ["title"], how="inner")
            .select("movie_id", "title", "n")
            .orderBy(F.col("n").desc(), "movie_id"))


def highest_rated_titles(spark: SparkSession, data_dir: str, more_than: int = 10) -> DataFrame:
    """Movies with more than ``more_than`` ratings rows and a title, best average first."""
    stats = rating_stats(rated(_ratings(spark, data_dir)), "movie_id", count_rows=True)
    kept = stats.filter(F.col("n") > more_than)
    return (lookup(kept, _movies(spark, data_dir), "movie_id", ["title"], how="inner")
            .select("movie_id", "title", "avg_rating", "n")
            .orderBy(F.col("avg_rating").desc_nulls_last(), "movie_id"))


def lowest_rated_titles(spark: SparkSession, data_dir: str, more_than: int = 10,
                        k: int = 10) -> DataFrame:
    """The ``k`` lowest averages among movies rated more than ``more_than`` times, with titles."""
    stats = rating_stats(rated(_ratings(spark, data_dir)), "movie_id", count_rows=True)
    candidates = stats.filter((F.col("n") > more_than) & F.col("avg_rating").isNotNull())
    lowest = top_k(candidates, [F.col("avg_rating").asc(), F.col("movie_id").asc()], k)
    return (attach_to_bounded(lowest, _movies(spark, data_dir), "movie_id", ["title"])
            .select("movie_id", "title", "n", "avg_rating")
            .orderBy("avg_rating", "movie_id"))


def lowest_rated_averages(spark: SparkSession, data_dir: str, more_than: int = 10,
                          k: int = 10) -> DataFrame:
    """As :func:`lowest_rated_titles`, but from summed ``(total, n)`` pairs of non-NULL ratings."""
    pairs = sum_and_count(rated(_ratings(spark, data_dir)), ["movie_id"])
    means = pairs.withColumn("avg_rating", F.col("total").cast("double") / F.col("n"))
    lowest = top_k(means.filter(F.col("n") > more_than),
                   [F.col("avg_rating").asc(), F.col("movie_id").asc()], k)
    return (attach_to_bounded(lowest, _movies(spark, data_dir), "movie_id", ["title"])
            .select("movie_id", "title", "avg_rating")
            .orderBy("avg_rating", "movie_id"))


def popular_bad_titles(spark: SparkSession, data_dir: str, below: float = 2.0) -> DataFrame:
    """Movies averaging below ``below`` (strict), most rated first, no minimum count."""
    stats = rating_stats(rated(_ratings(spark, data_dir)), "movie_id")
    bad = stats.filter(F.col("avg_rating") < below)
    return (lookup(bad, _movies(spark, data_dir), "movie_id", ["title"], how="inner")
            .select("movie_id", "title", "avg_rating", "n")
            .orderBy(F.col("n").desc(), "movie_id"))


def oldest_good_titles(spark: SparkSession, data_dir: str, above: float = 4.0) -> DataFrame:
    """Movies averaging above ``above`` (strict) with release time in epoch seconds, oldest first."""
    stats = rating_stats(rated(_ratings(spark, data_dir)), "movie_id")
    good = stats.filter(F.col("avg_rating") > above)
    movies = _movies(spark, data_dir).select(
        "movie_id", "title",
        epoch_seconds(release_date("release_text")).alias("release_time"))
    return (lookup(good, movies, "movie_id", ["title", "release_time"], how="inner")
            .select("movie_id", "avg_rating", "title", "release_time")
            .orderBy(F.col("release_time").asc_nulls_first(), "movie_id"))


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Every ratings row of one user, with the title reduced to ASCII."""
    mine = _ratings(spark, data_dir).filter(F.col("user_id") == user_id)
    titles = _movies(spark, data_dir).select("movie_id", ascii_only("title").alias("title"))
    return (lookup(mine.select("movie_id", "rating"), titles, "movie_id", ["title"])
            .select("movie_id", "title", "rating"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-NULL ratings per movie in one pass."""
    return (rating_stats(rated(_ratings(spark, data_dir)), "movie_id")
            .select("movie_id", "n", "avg_rating"))


def merged_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie means from per-day ``(sum, count)`` partials added up and divided once."""
    day = F.floor(F.col("rating_time") / F.lit(86400)).alias("day")
    daily = sum_and_count(rated(_ratings(spark, data_dir)).select("movie_id", day, "rating"),
                          ["movie_id", "day"])
    return merge_partial_means(daily, "movie_id").select("movie_id", "total", "n", "avg_rating")


def movie_rating_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ratings as one list of (user_id, rating, rating_time).

    The list is sorted by user, then time, then rating, NULLs first.
    """
    return group_to_bags(rated(_ratings(spark, data_dir)), "movie_id",
                         ["user_id", "rating", "rating_time"],
                         sort_fields=["user_id", "rating_time", "rating"], name="ratings")


def movie_rating_bag_parts(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """The lists of :func:`movie_rating_bags` in parts of at most ``size`` ratings, however popular a movie is."""
    return group_to_bag_parts(rated(_ratings(spark, data_dir)), "movie_id", ["user_id", "rating", "rating_time"],
                              ["user_id", "rating_time", "rating"], size, "ratings")


def movie_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release text parsed as ``d-MMM-yyyy`` into a date and UTC epoch seconds (NULL when invalid)."""
    movies = _movies(spark, data_dir).select("movie_id", "release_text")
    parsed = movies.withColumn("release_date", release_date("release_text"))
    return parsed.withColumn("release_time", epoch_seconds("release_date"))


def ascii_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's title with every character outside U+0000..U+007F deleted."""
    return _movies(spark, data_dir).select("movie_id", ascii_only("title").alias("title_ascii"))


# Reference SQL for the reports above, over tables registered under their own
# names; tests run it on DuckDB and compare rows with the Spark jobs.

RATINGS_BREAKDOWN_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

MOVIE_POPULARITY_SQL = """
SELECT movie_id, count(*) AS n,
       CASE WHEN count(*) < 100000 THEN lpad(CAST(count(*) AS VARCHAR), 5, '0')
            ELSE CAST(count(*) AS VARCHAR) END AS n_label
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

HIGHEST_RATED_TITLES_SQL = """
SELECT s.movie_id, m.title, s.avg_rating, s.n
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n
      FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 10) s
JOIN movies m ON m.movie_id = s.movie_id
"""

LOWEST_RATED_TITLES_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating
           FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
           HAVING count(*) > 10 AND avg(rating) IS NOT NULL
           ORDER BY avg_rating, movie_id LIMIT 10)
SELECT s.movie_id, m.title, s.n, s.avg_rating
FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

LOWEST_RATED_AVERAGES_SQL = """
WITH s AS (SELECT movie_id, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
           FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
           HAVING count(rating) > 10
           ORDER BY avg_rating, movie_id LIMIT 10)
SELECT s.movie_id, m.title, s.avg_rating
FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

POPULAR_BAD_TITLES_SQL = """
SELECT s.movie_id, m.title, s.avg_rating, s.n
FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n
      FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING avg(rating) < 2.0) s
JOIN movies m ON m.movie_id = s.movie_id
"""

OLDEST_GOOD_TITLES_SQL = """
SELECT s.movie_id, s.avg_rating, m.title,
       CAST(epoch(CAST(CASE WHEN regexp_full_match(m.release_text,
                 '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
            THEN try_strptime(m.release_text, '%d-%b-%Y') END AS DATE)) AS BIGINT) AS release_time
FROM (SELECT movie_id, avg(rating) AS avg_rating
      FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING avg(rating) > 4.0) s
JOIN movies m ON m.movie_id = s.movie_id
"""

USER_RATING_HISTORY_SQL = """
SELECT r.movie_id, regexp_replace(m.title, '[^\\x00-\\x7F]', '', 'g') AS title, r.rating
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.user_id = 1
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS n, avg(rating) AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MERGED_RATING_MEANS_SQL = """
WITH p AS (SELECT movie_id, floor(rating_time / 86400) AS d,
                  sum(rating) AS t, count(rating) AS c
           FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id, d)
SELECT movie_id, CAST(sum(t) AS BIGINT) AS total, CAST(sum(c) AS BIGINT) AS n,
       CASE WHEN sum(c) > 0 THEN CAST(sum(t) AS DOUBLE) / sum(c) END AS avg_rating
FROM p GROUP BY movie_id
"""

MOVIE_RATING_BAGS_SQL = """
SELECT movie_id,
       list({'user_id': user_id, 'rating': rating, 'rating_time': rating_time}
            ORDER BY user_id NULLS FIRST, rating_time NULLS FIRST, rating NULLS FIRST) AS ratings
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_RATING_BAG_PARTS_SQL = """
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY movie_id ORDER BY user_id NULLS FIRST, rating_time NULLS FIRST,
                                                      rating NULLS FIRST) - 1) // 10000 AS part
           FROM ratings WHERE movie_id IS NOT NULL)
SELECT movie_id, part, list({'user_id': user_id, 'rating': rating, 'rating_time': rating_time}
                            ORDER BY user_id NULLS FIRST, rating_time NULLS FIRST, rating NULLS FIRST) AS ratings
FROM r GROUP BY movie_id, part
"""

MOVIE_RELEASE_DATES_SQL = """
SELECT movie_id, release_text, d AS release_date, CAST(epoch(d) AS BIGINT) AS release_time
FROM (SELECT movie_id, release_text,
             CAST(CASE WHEN regexp_full_match(release_text,
                  '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                  THEN try_strptime(release_text, '%d-%b-%Y') END AS DATE) AS d
      FROM movies) t
"""

ASCII_MOVIE_TITLES_SQL = """
SELECT movie_id, regexp_replace(title, '[^\\x00-\\x7F]', '', 'g') AS title_ascii FROM movies
"""
