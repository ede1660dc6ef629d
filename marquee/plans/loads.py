"""Loading dropped delimited files and maintaining catalog tables.

Dropped files arrive as raw lines with their file name and line number.
Each loader parses them with built-in expressions, writes the lines that
load to a managed table and the others, with a reason, to a quarantine
table; both tables are replaced on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.aggregates import count_by
from marquee.sources.catalog import load_table, partitioned_table, replace_table, switch_table
from marquee.sources.files import (MOVIE_FIELDS, RATING_FIELDS, USER_FIELDS, Field,
                                   parse_delimited, parse_spaced, read_table)
from marquee.session import ensure_database

UPLOADS_DB = "uploads"


def load_lines(lines: DataFrame, sep: str, fields: Sequence[Field], exact: bool,
               table: str, quarantine: str) -> DataFrame:
    """Parse raw lines, replace ``table`` with the loaded rows and ``quarantine`` with the rest."""
    parsed = parse_delimited(lines, sep, fields, exact=exact)
    names = [f.name for f in fields]
    (parsed.filter(F.col("reason").isNull()).select("file", "line_no", *names)
           .write.mode("overwrite").saveAsTable(table))
    (parsed.filter(F.col("reason").isNotNull())
           .select("file", "line_no", F.col("line").alias("text"), "reason")
           .write.mode("overwrite").saveAsTable(quarantine))
    return lines.sparkSession.table(table)


def _upload_lines(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines").filter(F.col("file").startswith(prefix))


def load_rating_files(spark: SparkSession, data_dir: str, prefix: str = "u.data") -> DataFrame:
    """Tab-separated rating files: exactly four integer fields, else quarantined."""
    db = ensure_database(spark, UPLOADS_DB)
    return load_lines(_upload_lines(spark, data_dir, prefix), "\t", RATING_FIELDS, True,
                      f"{db}.ratings", f"{db}.ratings_quarantine")


def merge_rating_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Merge uploaded rating lines into the stored ``table`` and return it.

    Fields are separated by runs of white space. Each user keeps one rating of
    a movie: the newest, then the highest; ratings without a movie or a value
    are dropped. Merging the same lines again changes nothing. Lines that do not
    parse go to ``quarantine`` with a reason. If the merge fails, the stored
    rows stay as they were.
    """
    stored, names = lines.sparkSession.table(table), [f.name for f in RATING_FIELDS]
    parsed = parse_spaced(lines, RATING_FIELDS)
    pool = (stored.select(names).filter("movie_id IS NOT NULL AND rating IS NOT NULL")
                  .unionByName(parsed.filter("reason IS NULL").select(names)))
    merged = (pool.groupBy("user_id", "movie_id").agg(F.max(F.struct("rating_time", "rating")).alias("last"))
                  .select("user_id", "movie_id", "last.rating", "last.rating_time"))
    (parsed.filter("reason IS NOT NULL").select("file", "line_no", F.col("line").alias("text"), "reason")
           .write.mode("overwrite").saveAsTable(quarantine))
    return switch_table(merged, table)


def merge_rating_files(spark: SparkSession, data_dir: str, prefix: str = "u.data") -> DataFrame:
    """Store the ratings table, then bring it up to date with the uploaded rating files."""
    db = ensure_database(spark, UPLOADS_DB)
    switch_table(read_table(spark, data_dir, "ratings").select([f.name for f in RATING_FIELDS]), f"{db}.current_ratings")
    return merge_rating_lines(_upload_lines(spark, data_dir, prefix), f"{db}.current_ratings", f"{db}.merge_quarantine")


def load_user_files(spark: SparkSession, data_dir: str, prefix: str = "u.user") -> DataFrame:
    """Pipe-separated user files: exactly five fields, integer id, integer or empty age."""
    db = ensure_database(spark, UPLOADS_DB)
    return load_lines(_upload_lines(spark, data_dir, prefix), "|", USER_FIELDS, True,
                      f"{db}.users", f"{db}.users_quarantine")


def load_movie_files(spark: SparkSession, data_dir: str, prefix: str = "u.item") -> DataFrame:
    """Pipe-separated movie files: the leading five fields; genre flags after them are ignored."""
    db = ensure_database(spark, UPLOADS_DB)
    return load_lines(_upload_lines(spark, data_dir, prefix), "|", MOVIE_FIELDS, False,
                      f"{db}.movies", f"{db}.movies_quarantine")


def movie_names_table(spark: SparkSession, data_dir: str, table: str = "names") -> DataFrame:
    """Drop and recreate the managed names table (movie id and title) that reports join to."""
    db = ensure_database(spark)
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return replace_table(movies, f"{db}.{table}")


def rating_month(rating_time: str = "rating_time"):
    """UTC month of an epoch-seconds column as ``yyyy-MM`` text.

    The day is taken from whole days since the epoch, so the label does not
    depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col(rating_time) / F.lit(86400)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def ratings_by_month_table(spark: SparkSession, data_dir: str,
                           table: str = "ratings_by_month") -> DataFrame:
    """Write ratings partitioned by UTC month of the rating time; count rows per partition.

    The count reads only the partition column, which comes from folder
    names, so no data column is decoded.
    """
    db = ensure_database(spark)
    ratings = read_table(spark, data_dir, "ratings")
    written = partitioned_table(ratings.withColumn("rating_month", rating_month()),
                                f"{db}.{table}", ["rating_month"])
    return count_by(written.select("rating_month"), ["rating_month"])


RATINGS_TEXT_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating INT, rating_time BIGINT"
NAMES_TEXT_SCHEMA = "movie_id BIGINT, title STRING"


def most_rated_titles(spark: SparkSession, ratings_path: str, names_path: str) -> DataFrame:
    """Load the ratings and names text files into managed tables, then count ratings per titled movie.

    Both hold one record a line, as :func:`marquee.sources.files.write_records`
    writes them: ratings tab-separated and names ``\\x01``-separated. Both tables are replaced on every run.
    """
    from marquee.plans.ratings import most_rated

    db = ensure_database(spark)
    ratings = load_table(spark, ratings_path, f"{db}.ratings_text", RATINGS_TEXT_SCHEMA, "\t")
    names = load_table(spark, names_path, f"{db}.names_text", NAMES_TEXT_SCHEMA, "\x01")
    return most_rated(ratings, names)


# Reference SQL over the tables registered under their own names.

MOVIE_NAMES_TABLE_SQL = "SELECT movie_id, title FROM movies"

RATINGS_BY_MONTH_TABLE_SQL = """
SELECT strftime(make_timestamp(rating_time * 1000000), '%Y-%m') AS rating_month, count(*) AS n
FROM ratings GROUP BY rating_month
"""

MOST_RATED_TITLES_SQL = """
SELECT c.movie_id, m.title, c.n
FROM (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) c
JOIN movies m ON m.movie_id = c.movie_id
"""


RATING_LINES_SQL = r"""
SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
       TRY_CAST(f[3] AS INTEGER) AS rating, TRY_CAST(f[4] AS BIGINT) AS rating_time
FROM (SELECT regexp_extract_all(regexp_replace(line, '^\x{{FEFF}}+', ''), '[^ \t\n\r\f\x0B]+') AS f FROM {lines})
WHERE len(f) = 4 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '-?[0-9]+'))) = 0
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

MERGE_RATING_FILES_SQL = f"""
WITH l AS (SELECT line FROM upload_lines WHERE starts_with(file, 'u.data')),
pool AS ({RATING_LINES_SQL.format(lines="l")} UNION ALL
         SELECT user_id, movie_id, rating, rating_time FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT user_id, movie_id, rating, rating_time FROM pool
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rating_time DESC NULLS LAST, rating DESC) = 1
"""


def _loader_sql(prefix: str, sep_code: int, fields: Sequence[Field], exact: bool) -> str:
    """SQL form of a loader's accepted rows, used as its reference in tests."""
    def is_int(i: int, f: Field) -> str:
        sql_type = "INTEGER" if f.type_name == "int" else "BIGINT"
        check = (f"(regexp_full_match(f[{i}], '-?[0-9]+') "
                 f"AND TRY_CAST(f[{i}] AS {sql_type}) IS NOT NULL)")
        return f"(f[{i}] = '' OR {check})" if f.kind == "integer_or_empty" else check

    conds = [f"len(f) {'=' if exact else '>='} {len(fields)}"]
    cols = []
    for i, f in enumerate(fields, start=1):
        if f.kind == "text":
            cols.append(f"CASE WHEN f[{i}] <> '' THEN f[{i}] END AS {f.name}")
            continue
        conds.append(is_int(i, f))
        sql_type = "INTEGER" if f.type_name == "int" else "BIGINT"
        cols.append(f"TRY_CAST(CASE WHEN f[{i}] <> '' THEN f[{i}] END AS {sql_type}) AS {f.name}")
    return f"""
WITH c AS (
  SELECT file, line_no,
         CASE WHEN starts_with(l1, chr(65279)) THEN substr(l1, 2) ELSE l1 END AS l
  FROM (SELECT file, line_no,
               CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                    ELSE line END AS l1
        FROM upload_lines WHERE starts_with(file, '{prefix}')) t),
p AS (SELECT file, line_no, string_split(l, chr({sep_code})) AS f FROM c WHERE l <> '')
SELECT file, line_no, {', '.join(cols)}
FROM p WHERE {' AND '.join(conds)}
"""


LOAD_RATING_FILES_SQL = _loader_sql("u.data", 9, RATING_FIELDS, True)
LOAD_USER_FILES_SQL = _loader_sql("u.user", 124, USER_FIELDS, True)
LOAD_MOVIE_FILES_SQL = _loader_sql("u.item", 124, MOVIE_FIELDS, False)
