"""What ratings say about titles and groups: similar movies, favourites by sector, errors of predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import attach_to_bounded
from marquee.operators.ranking import top_k
from marquee.operators.recommend import fit_recommender, score_pairs
from marquee.sources.catalog import sql_over_views
from marquee.sources.files import read_table


def latest_scores(ratings: DataFrame) -> DataFrame:
    """One ``score`` per user and movie: the newest rating, then the highest."""
    return (ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL")
                   .groupBy("user_id", "movie_id").agg(F.max(F.struct("rating_time", "rating")).alias("last"))
                   .select("user_id", "movie_id", F.col("last.rating").cast("bigint").alias("score")))


def similar_movies(ratings: DataFrame, movie_id: int, more_than: int = 10) -> DataFrame:
    """Correlation of each movie's scores with those of ``movie_id``, over people who rated both.

    Only ratings by the given movie's raters are looked at, and one row per
    movie leaves the sums, so no pairs of movies are built. Sums are exact
    integers. Movies whose scores, or the given movie's, are all equal have no
    correlation and are left out, as are those with ``more_than`` common raters or fewer.
    """
    given = latest_scores(ratings.where(F.col("movie_id") == movie_id)).select("user_id", F.col("score").alias("given"))
    others = ratings.where(F.col("movie_id") != movie_id).join(given.select("user_id"), "user_id", "left_semi")
    x, y = F.col("given"), F.col("score")
    sums = (latest_scores(others).join(given, "user_id").groupBy("movie_id")
            .agg(F.count("*").alias("n"), *(F.sum(v.cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for name, v in
                                            {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}.items()))
            .where(F.col("n") > more_than))
    spread_x, spread_y, common = (F.expr(f"cast(n * {a} - {b} * {c} as double)") for a, b, c in
                                  (("xx", "x", "x"), ("yy", "y", "y"), ("xy", "x", "y")))
    return (sums.where((spread_x > 0) & (spread_y > 0))
                .select("movie_id", F.col("n").alias("n_common"), (common / F.sqrt(spread_x * spread_y)).alias("similarity")))


def similar_titles(spark: SparkSession, data_dir: str, movie_id: int = 1, more_than: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` movies whose ratings agree most with those of ``movie_id``, with titles."""
    ratings = read_table(spark, data_dir, "ratings")
    order = [F.desc("similarity"), F.col("movie_id")]
    best = top_k(similar_movies(ratings, movie_id, more_than), order, k)
    return (attach_to_bounded(best, read_table(spark, data_dir, "movies"), "movie_id", ["title"])
            .select("movie_id", "title", "n_common", "similarity").orderBy(*order))


def prediction_error(ratings: DataFrame, test_from: int) -> DataFrame:
    """One row: how far predictions are from ratings given from ``test_from`` on, learned from earlier ones.

    Later ratings are scored if their user and movie occur earlier. The
    baseline always predicts the mean earlier rating. Without scored ratings
    both errors are NULL.
    """
    rows = ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL")
    early = F.col("rating_time") < test_from
    train, test = rows.where(early), rows.where(~early)
    counts = rows.agg(F.count_if(early).alias("n_train"), F.count_if(~early).alias("n_test"),
                      F.avg(F.when(early, F.col("rating"))).alias("mean")).first()
    known = test
    for column in ("user_id", "movie_id"):
        known = known.join(train.select(column).distinct(), column, "left_semi")
    if known.isEmpty():
        scored = known.select("rating", F.lit(None).cast("double").alias("prediction"))
    else:
        scored = score_pairs(fit_recommender(train), known.select("user_id", "movie_id", "rating"))

    def error(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.col("rating"), 2)))

    return scored.agg(F.lit(counts.n_train).alias("n_train"), F.lit(counts.n_test).alias("n_test"), F.count("*").alias("n_scored"),
                      error(F.col("prediction").cast("double")).alias("rmse"), error(F.lit(counts.mean).cast("double")).alias("baseline_rmse"))


def recommender_holdout_error(spark: SparkSession, data_dir: str, test_from: int = 1769904000) -> DataFrame:
    """Error of the recommendation model on ratings from February 2026 on."""
    return prediction_error(read_table(spark, data_dir, "ratings"), test_from)


#: Ratings of each movie by members of each sector; other SQL can query it by this name.
SECTOR_AVERAGES_VIEW = "sector_movie_averages"

SECTOR_AVERAGES = """
SELECT o.sector, r.movie_id, count(*) AS n, avg(r.rating) AS avg_rating
FROM stored_ratings r
JOIN stored_users u ON u.user_id = r.user_id
JOIN stored_occupations o ON o.occupation = u.occupation
WHERE r.movie_id IS NOT NULL AND o.sector IS NOT NULL
GROUP BY o.sector, r.movie_id
"""

TOP_TITLES = """
SELECT sector, rank, movie_id, title, avg_rating, n
FROM (SELECT a.sector, a.movie_id, m.title, a.avg_rating, a.n,
             row_number() OVER (PARTITION BY a.sector ORDER BY a.avg_rating DESC, a.movie_id) AS rank
      FROM sector_movie_averages a JOIN stored_movies m ON m.movie_id = a.movie_id
      WHERE a.n > {more_than} AND a.avg_rating IS NOT NULL)
WHERE rank <= {k}
"""


def top_titles_by_sector(spark: SparkSession, data_dir: str, more_than: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` best-rated titles of each occupation sector, as SQL over named views.

    Leaves the averages of all movies in every sector behind as the view
    ``sector_movie_averages``.
    """
    tables = {f"stored_{name}": read_table(spark, data_dir, name) for name in ("ratings", "users", "occupations", "movies")}
    averages = sql_over_views(spark, SECTOR_AVERAGES, **tables)
    return sql_over_views(spark, TOP_TITLES.format(more_than=int(more_than), k=int(k)), **{SECTOR_AVERAGES_VIEW: averages})


# Reference SQL over the tables registered under their own names.

_LATEST = """
SELECT user_id, movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_time DESC NULLS LAST, rating DESC) = 1
"""

SIMILAR_TITLES_SQL = f"""
WITH s AS ({_LATEST}),
c AS (SELECT b.movie_id, count(*) AS n_common, corr(a.rating, b.rating) AS similarity
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id = 1 AND b.movie_id <> 1
      GROUP BY b.movie_id HAVING n_common > 10 AND stddev_pop(a.rating) > 0 AND stddev_pop(b.rating) > 0)
SELECT c.movie_id, m.title, n_common, similarity FROM c LEFT JOIN movies m ON m.movie_id = c.movie_id
ORDER BY similarity DESC, c.movie_id LIMIT 20
"""

TOP_TITLES_BY_SECTOR_SQL = """
WITH a AS (SELECT sector, movie_id, count(*) AS n, avg(rating) AS avg_rating
           FROM ratings JOIN users USING (user_id) JOIN occupations USING (occupation)
           WHERE movie_id IS NOT NULL AND sector IS NOT NULL GROUP BY ALL),
r AS (SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
             movie_id, title, avg_rating, n
      FROM a JOIN movies USING (movie_id) WHERE n > 10 AND avg_rating IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""
