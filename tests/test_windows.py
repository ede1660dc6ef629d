"""Sliding-window counts against Spark's own window(), and top-k per window."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.windows import (pane_counts, sliding_counts, top_of_sliding_windows, top_per_window,
                                       tumbling_counts)
from marquee.plans.weblogs import sliding_url_counts_table, with_request_url
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s)) for k, s in rows],
                                 "key STRING, ts TIMESTAMP")


def _builtin(events, size, slide):
    w = F.window("ts", f"{size} seconds", f"{slide} seconds")
    return (events.groupBy(w.alias("w"), "key").count()
                  .select(F.col("w.end").alias("window_end"), "key",
                          F.col("count").alias("n")))


def test_window_edges(spark):
    ev = _events(spark, [("u", 0), ("u", 299), ("u", 300)])
    got = {(r.window_end, r.n) for r in sliding_counts(ev, "key", "ts", 300, 1).collect()}
    end = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert (end(300), 2) in got
    assert (end(301), 2) in got
    assert (end(1), 1) in got and (end(600), 1) in got and (end(601), 0) not in got
    assert all(n > 0 for _, n in got)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.floats(0, 4000)),
                min_size=1, max_size=30),
       st.sampled_from([(300, 1), (10, 5), (6, 2)]))
def test_delta_windows_equal_builtin_windows(spark, rows, shape):
    size, slide = shape
    ev = spark.createDataFrame(
        [(k, T0 + dt.timedelta(seconds=round(s, 3))) for k, s in rows], "key STRING, ts TIMESTAMP")
    mine = sliding_counts(ev, "key", "ts", size, slide, block_panes=50)
    assert rows_of(mine) == rows_of(_builtin(ev, size, slide))


def test_tumbling_and_top_per_window(spark):
    ev = _events(spark, [("a", 0), ("a", 1), ("b", 2), ("c", 7), ("c", 8), (None, 9)])
    got = rows_of(tumbling_counts(ev, "key", "ts", 5).select(
        F.unix_seconds("window_start").alias("s"), "key", "n"))
    base = int(T0.timestamp())
    assert got == sorted([(base, "a", 2), (base, "b", 1), (base + 5, "c", 2),
                          (base + 5, None, 1)], key=repr)
    counts = tumbling_counts(ev, "key", "ts", 5)
    top = rows_of(top_per_window(counts, "window_start", "key", 1).select("key", "rank"))
    assert top == [("a", 1), ("c", 1)]


def test_log_table_sliding_counts_match_builtin(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/access_log.parquet")
    mine = sliding_url_counts_table(log, 60, 1)
    assert mine.filter(F.col("n") <= 0).count() == 0
    ev = with_request_url(log).select(F.col("url").alias("key"), F.col("arrival_ts").alias("ts"))
    assert rows_of(mine) == rows_of(_builtin(ev, 60, 1).withColumnRenamed("key", "url"))


def test_top_of_sliding_windows_shuffles_no_row_per_window(spark, monkeypatch):
    monkeypatch.setattr("marquee.operators.windows.KEYS_AT_A_TIME", 3)
    keys = ["b", "a", None, "é", "z", "\U0001F600", "\uffee", ""]
    events = _events(spark, [(keys[i * i % 8 if i % 3 else i % 8], i * 7 % 900) for i in range(400)])
    for size, slide, k in ((300, 1, 3), (60, 5, 20)):
        best = top_of_sliding_windows(pane_counts(events, "key", "ts", slide), "key", size, slide, k)
        assert rows_of(best) == rows_of(top_per_window(sliding_counts(events, "key", "ts", size, slide), "window_end", "key", k))
        plan = best._jdf.queryExecution().optimizedPlan().toString()
        assert "sequence(" not in plan and "Window" not in plan.replace("window_end", "")
