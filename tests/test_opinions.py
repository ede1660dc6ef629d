"""Faulty ratings, earlier opinion and page requests on hand-made rows."""

from __future__ import annotations

from marquee.plans import opinions, weblogs
from tests.conftest import rows_of

RATINGS = "user_id BIGINT, movie_id BIGINT, rating INT, rating_time BIGINT"


def test_faults_of_ratings(spark):
    rows = [(1, 1, 3, 9), (1, 1, 3, 9), (1, None, 6, 0), (2, 5, None, None)]
    movies, users = spark.createDataFrame([(1,)], "movie_id BIGINT"), spark.createDataFrame([(1,)], "user_id BIGINT")
    found = opinions.find_faults(spark.createDataFrame(rows, RATINGS), movies, users)
    assert rows_of(found) == [(1, 1, 3, 9, 2, ()), (1, None, 6, 0, 1, ("movie_missing", "rating_invalid", "time_missing")),
                              (2, 5, None, None, 1, ("movie_unknown", "rating_missing", "time_missing", "user_unknown"))]


def test_ratings_of_the_same_second_are_not_earlier(spark):
    rows = [(1, 7, 5, 10), (1, 7, 5, 10), (2, 7, 2, 10), (2, 7, 1, 11), (1, 8, 3, 12), (1, None, 3, 1), (1, 7, None, 1)]
    found = opinions.with_earlier_opinion(spark.createDataFrame(rows, RATINGS))
    assert rows_of(found) == [(1, 7, 5, 10, 0, None, 0, None), (1, 7, 5, 10, 0, None, 0, None), (1, 8, 3, 12, 0, None, 2, 5.0),
                              (2, 7, 1, 11, 3, 4.0, 1, 2.0), (2, 7, 2, 10, 0, None, 0, None)]


def test_a_movie_or_user_with_very_many_ratings_is_cut_by_time(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 3, i % 2, i % 5, i * i % 150) for i in range(300)], RATINGS)
    whole = opinions.with_earlier_opinion(rows)
    # A rating is shuffled for its movie and for its user, and not saved or joined again on the way.
    assert "SortMergeJoin" not in whole._jdf.queryExecution().executedPlan().toString()
    expected = rows_of(whole)
    monkeypatch.setattr(opinions, "STRETCH", 20)
    assert rows_of(opinions.with_earlier_opinion(rows)) == expected


def test_ratings_are_read_once_for_all_counts_and_not_worked_out_again(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(None if i % 3 == 2 else i % 3, i % 2, i % 5, i * i % 150) for i in range(300)]
    ratings = spark.createDataFrame(rows + rows[:9], RATINGS).mapInArrow(noted, RATINGS)
    expected = rows_of(opinions.with_earlier_opinion(ratings))
    assert read.value == 2 * 309  # to count both keys, and for the result
    monkeypatch.setattr(opinions, "STRETCH", 20)
    read.value = 0
    assert rows_of(opinions.with_earlier_opinion(ratings)) == expected
    assert read.value == 6 * 309  # besides, for each key the borders and the totals of its stretches


def test_only_the_plain_page_of_a_movie_counts(spark):
    urls = ["/films/7", "/films/7?x=1?y", "/films/07", "/Films/7", "/films/7/", "/films/7/rate", "/films/", "/films/99999999999999999999"]
    # Log lines made up for this test.
    lines = [(f'h - - [t] "GET {u} HTTP/1.1" 200 5 "-" "a"',) for u in urls] + [(None,), ("",)]
    assert rows_of(weblogs.page_requests(spark.createDataFrame(lines, "line STRING"))) == [(7, 2)]
