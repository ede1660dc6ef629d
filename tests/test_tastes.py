"""Merged rating files, visits, similar titles, sector reports and prediction errors on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.aggregates import group_to_bag_parts
from marquee.operators.ordered import ordered_parts, preceding
from marquee.plans import loads, tastes, weblogs
from tests.conftest import rows_of

RATINGS = "user_id BIGINT, movie_id BIGINT, rating INT, rating_time BIGINT"


def test_visits_split_at_gaps_and_not_at_blocks(spark):
    seconds = {"a": [0, 0, 1800, 3601], "b": list(range(5, 90_000, 900)), "c": [21_599, 21_600]}
    rows = [(h, s) for h, times in seconds.items() for s in times] + [(None, 1), ("d", None)]
    requests = spark.createDataFrame(rows, "host STRING, s BIGINT").select("host", F.timestamp_seconds("s").alias("at"))
    visits = weblogs.group_visits(requests).select("host", F.unix_seconds("visit_start"), F.unix_seconds("visit_end"), "n")
    assert rows_of(visits) == [("a", 0, 1800, 3), ("a", 3601, 3601, 1), ("b", 5, 89_105, 100), ("c", 21_599, 21_600, 2)]


def test_log_instants(spark):
    texts = ["22/Jun/2021:06:43:52 +0100", "31/Feb/2021:06:43:52 +0000", "22/jun/2021:06:43:52 +0000", "22/Jun/2021:24:00:00 +0000",
             "2/Jun/2021:06:43:52 +0000", "22/Jun/2021:06:43:52", "29/Feb/2020:00:00:00 -0030"]
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    found = [r[0] for r in frame.select(F.unix_seconds(weblogs.log_instant(F.col("t")))).collect()]
    assert found == [1624340632, None, None, None, None, None, 1582936200]


def test_similar_movies(spark):
    scores = {1: [1, 2, 3, 4], 2: [2, 3, 4, 5], 3: [4, 3, 2, 1], 4: [3, 3, 3, 3], 5: [1, 2, 3], 6: [1, 1, 2, 4]}
    rows = [(u, m, r, 5) for m, values in scores.items() for u, r in enumerate(values)]
    rows += [(0, 2, 5, 4), (0, 2, 1, None), (9, 2, 1, 1), (0, None, 1, 1), (0, 3, None, 9), (1, 1, 2, 5)]
    found = {r.movie_id: (r.n_common, r.similarity) for r in tastes.similar_movies(spark.createDataFrame(rows, RATINGS), 1, 3).collect()}
    assert found == {2: (4, pytest.approx(1)), 3: (4, pytest.approx(-1)), 6: (4, pytest.approx(0.9128709))}
    assert tastes.similar_movies(spark.createDataFrame(rows, RATINGS), 4, 1).count() == 0


def test_prediction_error_without_scored_rows(spark):
    rows = spark.createDataFrame([(1, 1, 4, 10), (1, 1, 4, 10), (2, 1, 2, 20), (1, 2, 3, 20), (1, None, 1, 5), (1, 1, 1, None)], RATINGS)
    assert rows_of(tastes.prediction_error(rows, 20)) == [(2, 2, 0, None, None)]
    assert rows_of(tastes.prediction_error(rows.limit(0), 20)) == [(0, 0, 0, None, None)]


def test_prediction_error_beats_the_mean(spark, sf_dir):
    row = tastes.recommender_holdout_error(spark, sf_dir).first()
    assert 0 < row.n_scored <= row.n_test and row.rmse < row.baseline_rmse


def test_sector_averages_stay_as_a_view(spark, sf_dir):
    assert tastes.top_titles_by_sector(spark, sf_dir).count() > 0
    assert spark.sql("SELECT count(DISTINCT sector) FROM sector_movie_averages").first()[0] > 1


@pytest.fixture
def many_ranges(spark):
    """Keep Spark from putting small ranges together."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


@pytest.mark.usefixtures("many_ranges")
def test_totals_before_each_row_do_not_depend_on_ranges(spark):
    rows = [(k, i // 3, i) for k, n in (("a", 200), ("b", 1), (None, 40)) for i in range(n)]
    frame = spark.createDataFrame(rows, "k STRING, t INT, v BIGINT").repartition(5)
    parts = ordered_parts(frame, ["k"], ["t", "v"])
    assert parts.select("_part").distinct().count() > 1
    found = preceding(parts, ["k"], ["t", "v"], {"before": F.col("v")}, F.sum, lambda a, b: a + b)
    assert rows_of(found.select("k", "v", "before")) == sorted(
        [(k, v, v * (v - 1) // 2 if v else None) for k, _, v in rows], key=repr)


@pytest.mark.usefixtures("many_ranges")
def test_bag_parts_join_to_the_whole_list(spark):
    frame = spark.createDataFrame([(1, i % 7, i) for i in range(50)] + [(2, None, 1)], "k INT, a INT, b INT")
    parts = group_to_bag_parts(frame, "k", ["b", "a"], ["a", "b"], 8).orderBy("k", "part").collect()
    assert max(len(r.bag) for r in parts) == 8 and [r.part for r in parts] == [0, 1, 2, 3, 4, 5, 6, 0]
    assert [tuple(x) for r in parts for x in r.bag] == [(i, i % 7) for i in sorted(range(50), key=lambda i: (i % 7, i))] + [(1, None)]
