"""Web access logs: parsing, request URLs and hit counts over a whole log table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.logs import log_field, parsed_log_columns, request_url
from marquee.operators.aggregates import count_by
from marquee.operators.windows import pane_counts, sliding_counts, top_of_sliding_windows
from marquee.sources.files import read_table


def parse_access_log(log: DataFrame) -> DataFrame:
    """Combined-format fields of each line; all NULL for a line that does not parse."""
    return log.select("arrival_ts", "line", *parsed_log_columns("line"))


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log row with its eight parsed fields."""
    return parse_access_log(read_table(spark, data_dir, "access_log"))


def with_request_url(log: DataFrame) -> DataFrame:
    """Add ``url``: the request's second token, NULL when there is none or the line does not parse."""
    return log.withColumn("url", request_url("line"))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival time and requested URL of every access-log row."""
    log = read_table(spark, data_dir, "access_log").select("arrival_ts", "line")
    return with_request_url(log).select("arrival_ts", "url")


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL over the whole log (NULL URL its own row), most requested first."""
    urls = with_request_url(read_table(spark, data_dir, "access_log").select("line"))
    return (count_by(urls.select("url"), ["url"])
            .orderBy(F.col("n").desc(), F.col("url").asc_nulls_last()))


def url_hit_counts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL and status class (``2xx``, ``4xx``, ``other``), to tell errors from hits.

    Both are NULL for a line that does not parse.
    """
    status = log_field(F.col("line"), "status")
    classes = (F.when(status.rlike(r"^[1-5][0-9]{2}\z"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
                .when(status.isNotNull(), F.lit("other")))
    log = with_request_url(read_table(spark, data_dir, "access_log").select("line"))
    return count_by(log.select("url", classes.alias("status_class")), ["url", "status_class"])


def sliding_url_counts_table(log: DataFrame, size: int = 300, slide: int = 1) -> DataFrame:
    """Requests per URL in every window ``[end - size, end)`` over a log table's arrival time."""
    urls = with_request_url(log.select("arrival_ts", "line"))
    return sliding_counts(urls, "url", "arrival_ts", size, slide).select("window_end", "url", "n")


def top_urls_table(log: DataFrame, size: int = 300, slide: int = 1, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs of each sliding window over a log table."""
    urls = with_request_url(log.select("arrival_ts", "line"))
    return top_of_sliding_windows(pane_counts(urls, "url", "arrival_ts", slide), "url", size, slide, k)


def url_window_counts(spark: SparkSession, data_dir: str, size: int = 300,
                      slide: int = 1) -> DataFrame:
    """Requests per URL in every 300-second window sliding by a second, over the whole log table."""
    return sliding_url_counts_table(read_table(spark, data_dir, "access_log"), size, slide)


def url_window_top(spark: SparkSession, data_dir: str, size: int = 300, slide: int = 1,
                   k: int = 10) -> DataFrame:
    """Top ``k`` URLs of every sliding window with rows, over the whole log table."""
    return top_urls_table(read_table(spark, data_dir, "access_log"), size, slide, k)


LOG_TIME_PATTERN = (r"^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")


def log_instant(text: Column) -> Column:
    """The instant of a log time such as ``22/Jun/2021:06:43:52 +0000``; NULL if it is not a real time."""
    return F.when(text.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss xx")))


def group_visits(requests: DataFrame, gap: int = 1800, block: int = 6 * 3600) -> DataFrame:
    """Visits ``(host, visit_start, visit_end, n)`` of requests ``(host, at)``.

    A visit ends when more than ``gap`` seconds pass without a request.
    Requests are first counted by second and grouped within blocks of time;
    then the pieces of a visit are joined across blocks. A host's pieces are
    as many as gaps and blocks fit into the log, however busy it is, so no
    task holds all its requests. Requests without a host or a time are left out.
    """
    seconds = (requests.where("host IS NOT NULL AND at IS NOT NULL")
                       .groupBy("host", F.unix_seconds("at").alias("start")).agg(F.count("*").alias("n"))
                       .withColumns({"end": F.col("start"), "block": F.floor(F.col("start") / block)}))

    def joined(pieces: DataFrame, *keys: str) -> DataFrame:
        """Join pieces of a key that are at most a gap apart."""
        order = Window.partitionBy(*keys).orderBy("start")
        new = F.coalesce(F.col("start") - F.lag("end").over(order) > gap, F.lit(True))
        return (pieces.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(order))
                      .groupBy(*keys, "visit").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")))

    return joined(joined(seconds, "host", "block"), "host").select(
        "host", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"), "n")


def visitor_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of every host in the access log, by the time in the line, whenever it arrived."""
    line = F.col("line")
    requests = read_table(spark, data_dir, "access_log").select(
        log_field(line, "host").alias("host"), log_instant(log_field(line, "log_time")).alias("at"))
    return group_visits(requests, gap)


def page_requests(log: DataFrame) -> DataFrame:
    """Requests of each movie's page, ``/films/<id>`` with or without a query: ``movie_id, n_requests``."""
    page = F.substring_index("url", "?", 1)
    number = F.regexp_extract(page, r"^/films/(-?[0-9]+)\z", 1).try_cast("bigint")
    # Only the plain decimal form counts, so 07 is not 7.
    pages = with_request_url(log.select("line")).select(page.alias("page"), number.alias("movie_id"))
    return (pages.where(F.col("page") == F.concat(F.lit("/films/"), F.col("movie_id").cast("string")))
                 .groupBy("movie_id").agg(F.count("*").alias("n_requests")))


def movie_requests_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each movie's page was requested and how often the movie was rated, 0 if never."""
    requests = page_requests(read_table(spark, data_dir, "access_log"))
    ratings = count_by(read_table(spark, data_dir, "ratings").select("movie_id"), ["movie_id"], name="n_ratings")
    return (read_table(spark, data_dir, "movies").select("movie_id", "title")
            .join(requests, "movie_id", "left").join(ratings, "movie_id", "left").fillna(0, ["n_requests", "n_ratings"]))


# Reference SQL over the tables registered under their own names. The pattern is
# the combined log format; DuckDB's RE2 has no possessive or Unicode \s switches,
# so it spells white space as [\s\x{0B}] and non-blanks as its complement.

_LOG_RE = (r"^(\S+)\s+(\S+)\s+(\S+)\s+\[(.+)\]\s+\"(.+)\"\s+([0-9]+)\s+(\S+)"
           r"\s+\"(.*)\"\s+\"(.*)\"\s*$")


def _group(i: int) -> str:
    return (f"CASE WHEN regexp_matches(line, '{_LOG_RE}', 's') "
            f"THEN regexp_extract(line, '{_LOG_RE}', {i}, 's') END")


PARSED_ACCESS_LOG_SQL = f"""
SELECT arrival_ts, line, {_group(1)} AS host, {_group(3)} AS remote_user,
       {_group(4)} AS log_time, {_group(5)} AS request,
       TRY_CAST({_group(6)} AS INTEGER) AS status,
       CASE WHEN regexp_full_match({_group(7)}, '[0-9]+')
            THEN TRY_CAST({_group(7)} AS BIGINT) END AS size,
       {_group(8)} AS referer, {_group(9)} AS agent
FROM access_log
"""

URL_OF_LINE_SQL = f"list_extract(regexp_extract_all({_group(5)}, '\\S+'), 2)"

REQUEST_URLS_SQL = f"SELECT arrival_ts, {URL_OF_LINE_SQL} AS url FROM access_log"

VISITOR_SESSIONS_SQL = f"""
WITH p AS (SELECT {_group(1)} AS host, {_group(4)} AS t FROM access_log),
q AS (SELECT host, epoch(try_strptime(t[:20], '%d/%b/%Y:%H:%M:%S'))
             - (CASE t[22] WHEN '-' THEN -1 ELSE 1 END) * (CAST(t[23:24] AS BIGINT) * 3600 + CAST(t[25:26] AS BIGINT) * 60) AS s
      FROM p WHERE regexp_full_match(t, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}(:[0-9]{{2}}){{3}} [+-][0-9]{{4}}')),
v AS (SELECT host, s, coalesce(s - lag(s) OVER w > 1800, true) AS new FROM q WHERE s IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY s)),
n AS (SELECT host, s, sum(new::INT) OVER (PARTITION BY host ORDER BY s) AS visit FROM v)
SELECT host, to_timestamp(min(s)) AS visit_start, to_timestamp(max(s)) AS visit_end, count(*) AS n FROM n GROUP BY host, visit
"""

URL_HIT_COUNTS_SQL = f"SELECT {URL_OF_LINE_SQL} AS url, count(*) AS n FROM access_log GROUP BY url"

URL_HIT_COUNTS_BY_STATUS_SQL = f"""
SELECT {URL_OF_LINE_SQL} AS url,
       CASE WHEN regexp_full_match({_group(6)}, '[1-5][0-9][0-9]') THEN {_group(6)}[1] || 'xx'
            WHEN {_group(6)} IS NOT NULL THEN 'other' END AS status_class, count(*) AS n
FROM access_log GROUP BY ALL
"""

MOVIE_REQUESTS_AND_RATINGS_SQL = f"""
WITH p AS (SELECT split_part({URL_OF_LINE_SQL}, '?', 1) AS page, count(*) AS n FROM access_log GROUP BY page),
r AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(p.n, 0) AS n_requests, coalesce(r.n, 0) AS n_ratings
FROM movies m LEFT JOIN p ON p.page = '/films/' || m.movie_id LEFT JOIN r ON r.movie_id = m.movie_id
"""

#: Host, UTC seconds, status and size of each line that parses and has a real time.
TIMED_REQUESTS_SQL = f"""
WITH p AS (SELECT line, {_group(1)} AS host, {_group(4)} AS t, {_group(6)} AS status, {_group(7)} AS size FROM access_log)
SELECT line, host, status, size, epoch(try_strptime(t[:20], '%d/%b/%Y:%H:%M:%S'))
       - (CASE t[22] WHEN '-' THEN -1 ELSE 1 END) * (CAST(t[23:24] AS BIGINT) * 3600 + CAST(t[25:26] AS BIGINT) * 60) AS s
FROM p WHERE regexp_full_match(t, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}(:[0-9]{{2}}){{3}} [+-][0-9]{{4}}')
"""
