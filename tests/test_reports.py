"""Batch jobs compared with their reference SQL, plus the order and sum laws of each report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import keyed, loads, opinions, ratings, tastes, text, weblogs
from tests.conftest import assert_matches_sql, data_dirs

ORACLES = [
    (ratings.ratings_breakdown, ratings.RATINGS_BREAKDOWN_SQL),
    (ratings.movie_popularity, ratings.MOVIE_POPULARITY_SQL),
    (ratings.highest_rated_titles, ratings.HIGHEST_RATED_TITLES_SQL),
    (ratings.lowest_rated_titles, ratings.LOWEST_RATED_TITLES_SQL),
    (ratings.lowest_rated_averages, ratings.LOWEST_RATED_AVERAGES_SQL),
    (ratings.popular_bad_titles, ratings.POPULAR_BAD_TITLES_SQL),
    (ratings.oldest_good_titles, ratings.OLDEST_GOOD_TITLES_SQL),
    (ratings.user_rating_history, ratings.USER_RATING_HISTORY_SQL),
    (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    (ratings.merged_rating_means, ratings.MERGED_RATING_MEANS_SQL),
    (ratings.movie_rating_bags, ratings.MOVIE_RATING_BAGS_SQL),
    (ratings.movie_release_dates, ratings.MOVIE_RELEASE_DATES_SQL),
    (ratings.ascii_movie_titles, ratings.ASCII_MOVIE_TITLES_SQL),
    (weblogs.url_hit_counts_by_status, weblogs.URL_HIT_COUNTS_BY_STATUS_SQL),
    (keyed.population_violations, keyed.POPULATION_VIOLATIONS_SQL),
    (keyed.upsert_population, keyed.UPSERT_POPULATION_SQL),
    (keyed.cities_by_state, keyed.CITIES_BY_STATE_SQL),
    (keyed.ratings_wide_rows, keyed.RATINGS_WIDE_ROWS_SQL),
    (keyed.fetch_rating_rows, keyed.FETCH_WIDE_ROWS_SQL),
    (keyed.latest_rating_versions, keyed.LATEST_RATING_VERSIONS_SQL),
    (loads.load_rating_files, loads.LOAD_RATING_FILES_SQL),
    (loads.load_user_files, loads.LOAD_USER_FILES_SQL),
    (loads.load_movie_files, loads.LOAD_MOVIE_FILES_SQL),
    (loads.movie_names_table, loads.MOVIE_NAMES_TABLE_SQL),
    (loads.ratings_by_month_table, loads.RATINGS_BY_MONTH_TABLE_SQL),
    (weblogs.parsed_access_log, weblogs.PARSED_ACCESS_LOG_SQL),
    (weblogs.request_urls, weblogs.REQUEST_URLS_SQL),
    (weblogs.url_hit_counts, weblogs.URL_HIT_COUNTS_SQL),
    (ratings.movie_rating_bag_parts, ratings.MOVIE_RATING_BAG_PARTS_SQL),
    (loads.merge_rating_files, loads.MERGE_RATING_FILES_SQL),
    (weblogs.visitor_sessions, weblogs.VISITOR_SESSIONS_SQL),
    (weblogs.movie_requests_and_ratings, weblogs.MOVIE_REQUESTS_AND_RATINGS_SQL),
    (opinions.audit_ratings, opinions.AUDIT_RATINGS_SQL),
    (opinions.ratings_in_context, opinions.RATINGS_IN_CONTEXT_SQL),
    (tastes.similar_titles, tastes.SIMILAR_TITLES_SQL),
    (tastes.top_titles_by_sector, tastes.TOP_TITLES_BY_SECTOR_SQL),
    (text.sentence_words, text.SENTENCE_WORDS_SQL),
    (text.sentence_tokens, text.SENTENCE_TOKENS_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _ordered(df, cols):
    rows = df.collect()
    assert rows, "result must not be empty"
    return rows


def test_popularity_sorted_by_number_and_sums_to_rated_rows(spark, sf_dir):
    rows = _ordered(ratings.movie_popularity(spark, sf_dir), ["n"])
    assert [(r.n, r.movie_id) for r in rows] == sorted((r.n, r.movie_id) for r in rows)
    total = ratings.rated(spark.read.parquet(f"{sf_dir}/ratings.parquet")).count()
    assert sum(r.n for r in rows) == total
    assert all(r.n_label == (f"{r.n:05d}") for r in rows)


def test_highest_rated_sorted_best_first(spark, sf_dir):
    rows = _ordered(ratings.highest_rated_titles(spark, sf_dir), [])
    keys = [(-(r.avg_rating if r.avg_rating is not None else -1e9), r.movie_id) for r in rows]
    assert keys == sorted(keys)
    assert all(r.n > 10 for r in rows)


def test_lowest_rated_top_k_is_sorted_and_bounded(spark, sf_dir):
    rows = _ordered(ratings.lowest_rated_titles(spark, sf_dir), [])
    assert len(rows) == 10
    assert [(r.avg_rating, r.movie_id) for r in rows] == sorted((r.avg_rating, r.movie_id)
                                                               for r in rows)


def test_one_pass_and_merged_means_agree(spark, sf_dir):
    one = {r.movie_id: (r.n, r.avg_rating) for r in ratings.movie_rating_stats(spark, sf_dir).collect()}
    merged = {r.movie_id: (r.n, r.avg_rating)
              for r in ratings.merged_rating_means(spark, sf_dir).collect()}
    assert one.keys() == merged.keys()
    for key, (n, avg) in one.items():
        assert merged[key][0] == n
        assert (avg is None and merged[key][1] is None) or abs(avg - merged[key][1]) < 1e-12


def test_bags_hold_every_rated_row(spark, sf_dir):
    bags = ratings.movie_rating_bags(spark, sf_dir)
    total = bags.select(F.sum(F.size("ratings"))).first()[0]
    assert total == ratings.rated(spark.read.parquet(f"{sf_dir}/ratings.parquet")).count()


def test_url_hits_sum_to_log_rows_and_sort(spark, sf_dir):
    rows = _ordered(weblogs.url_hit_counts(spark, sf_dir), [])
    assert sum(r.n for r in rows) == spark.read.parquet(f"{sf_dir}/access_log.parquet").count()
    assert [r.url for r in rows].count(None) == 1
    assert rows[-1].n <= rows[0].n


def test_oldest_good_titles_sort_null_release_first(spark, sf_dir):
    rows = _ordered(ratings.oldest_good_titles(spark, sf_dir), [])
    keys = [(r.release_time is not None, r.release_time or 0, r.movie_id) for r in rows]
    assert keys == sorted(keys)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fetch_unknown_and_non_canonical_keys(spark, sf_dir):
    assert keyed.fetch_rating_rows(spark, sf_dir, keys=("01", "-5", "999999999")).count() == 0
