"""Keyed tables: upserts with constraint checks, key-prefix lookups, wide rows, versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.keyed import (constraint_violations, fetch_wide_rows, key_prefix_scan,
                                     latest_versions, to_wide_rows, upsert, valid_rows)
from marquee.session import ensure_database, job_dir
from marquee.sources.files import read_table

POPULATION_KEYS = ["state", "city"]
POPULATION_NOT_NULL = ["state", "city"]
POPULATION_MAX_LEN = {"state": 2}


def population_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that break NOT NULL state/city or CHAR(2) state, one row per broken rule."""
    changes = read_table(spark, data_dir, "population_changes")
    return constraint_violations(changes, "change_id", POPULATION_NOT_NULL, POPULATION_MAX_LEN)


def apply_population_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid changes upserted into the base table; the newest ``seq`` per key wins.

    On equal ``seq`` a change beats the base row, then the larger population
    wins and NULL loses to any number. Invalid changes are never applied.
    """
    valid = valid_rows(changes, POPULATION_NOT_NULL, POPULATION_MAX_LEN)
    cols = ["state", "city", "population", "seq"]
    return upsert(base.select(*cols), valid.select(*cols), POPULATION_KEYS, "seq",
                  tie_break=["population"])


def upsert_population(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change batch to the city population table, writing a new table.

    The base table is left as it is; the result goes to ``out`` (by default
    a fresh folder under the shared folder) and is read back from there.
    """
    target = out or f"{job_dir(spark, 'upsert_population')}/city_population"
    merged = apply_population_changes(read_table(spark, data_dir, "city_population"),
                                      read_table(spark, data_dir, "population_changes"))
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cities_by_state(spark: SparkSession, data_dir: str, state: str = "QA") -> DataFrame:
    """All rows of the city population table whose state equals ``state`` exactly."""
    table = read_table(spark, data_dir, "city_population")
    return key_prefix_scan(table, state=state).select("state", "city", "population", "seq")


def wide_rating_rows(ratings: DataFrame) -> DataFrame:
    """One sparse row per user: movie id to rating, newest rating time winning."""
    return to_wide_rows(ratings, "user_id", "movie_id", "rating", "rating_time", "rating")


def ratings_wide_rows(spark: SparkSession, data_dir: str,
                      table: str = "ratings_wide") -> DataFrame:
    """Fold ratings into wide rows and store them in a table with one map-typed family."""
    db = ensure_database(spark)
    name = f"{db}.{table}"
    wide_rating_rows(read_table(spark, data_dir, "ratings")).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def fetch_rating_rows(spark: SparkSession, data_dir: str,
                      keys: Sequence[str] = ("1", "33")) -> DataFrame:
    """Every cell of the wide rating rows of the given row keys.

    Row keys are user ids in decimal, so canonical decimal keys also become
    a numeric ``user_id IN (...)`` filter that reaches the Parquet scan;
    only the requested users' ratings are read and folded. A key that is not
    a canonical decimal (``'01'``) matches no row.
    """
    ids = [int(k) for k in keys if k.lstrip("-").isdigit() and str(int(k)) == k]
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("user_id").isin(ids))
    return fetch_wide_rows(wide_rating_rows(ratings), keys, "rating", "movie_id", "rating")


def latest_rating_versions(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` newest rating times of each (user, movie) cell, rank 1 the newest."""
    ratings = read_table(spark, data_dir, "ratings")
    kept = latest_versions(ratings, ["user_id", "movie_id"], "rating_time", "rating", n)
    return kept.select("user_id", "movie_id", "rating_time", "rating",
                       F.col("version_rank").cast("int").alias("version_rank"))


# Reference SQL over the tables registered under their own names.

POPULATION_VIOLATIONS_SQL = """
SELECT change_id, 'state_null' AS reason FROM population_changes WHERE state IS NULL
UNION ALL SELECT change_id, 'city_null' FROM population_changes WHERE city IS NULL
UNION ALL SELECT change_id, 'state_too_long' FROM population_changes WHERE length(state) > 2
"""

UPSERT_POPULATION_SQL = """
WITH rows AS (
  SELECT state, city, population, seq, 0 AS src FROM city_population
  UNION ALL
  SELECT state, city, population, seq, 1 AS src FROM population_changes
  WHERE state IS NOT NULL AND city IS NOT NULL AND length(state) <= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, city
            ORDER BY seq DESC, src DESC, population DESC NULLS LAST) AS rk FROM rows)
SELECT state, city, population, seq FROM ranked WHERE rk = 1
"""

CITIES_BY_STATE_SQL = "SELECT state, city, population, seq FROM city_population WHERE state = 'QA'"

RATINGS_WIDE_ROWS_SQL = """
WITH cells AS (
  SELECT user_id, movie_id, rating, row_number() OVER (PARTITION BY user_id, movie_id
         ORDER BY rating_time DESC NULLS LAST, rating DESC) AS rk
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT CAST(user_id AS VARCHAR) AS row_key,
       map_from_entries(list((CAST(movie_id AS VARCHAR), CAST(rating AS VARCHAR)))) AS rating
FROM cells WHERE rk = 1 GROUP BY user_id
"""

FETCH_WIDE_ROWS_SQL = """
WITH cells AS (
  SELECT user_id, movie_id, rating, row_number() OVER (PARTITION BY user_id, movie_id
         ORDER BY rating_time DESC NULLS LAST, rating DESC) AS rk
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT CAST(user_id AS VARCHAR) AS row_key, CAST(movie_id AS VARCHAR) AS movie_id,
       CAST(rating AS VARCHAR) AS rating
FROM cells WHERE rk = 1 AND CAST(user_id AS VARCHAR) IN ('1', '33')
"""

LATEST_RATING_VERSIONS_SQL = """
WITH v AS (SELECT user_id, movie_id, rating_time, max(rating) AS rating FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating_time IS NOT NULL
           GROUP BY user_id, movie_id, rating_time),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, movie_id
                ORDER BY rating_time DESC) AS INTEGER) AS version_rank FROM v)
SELECT user_id, movie_id, rating_time, rating, version_rank FROM r WHERE version_rank <= 1
"""
