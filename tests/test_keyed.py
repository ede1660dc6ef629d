"""Keyed upserts, constraint checks, wide rows and versions on hand-made rows."""

from __future__ import annotations
from marquee.plans.keyed import apply_population_changes
from tests.conftest import rows_of

BASE = "state STRING, city STRING, population BIGINT, seq BIGINT"
CHANGES = "change_id BIGINT, state STRING, city STRING, population BIGINT, seq BIGINT"


def test_newest_write_wins_and_replay_changes_nothing(spark):
    base = spark.createDataFrame([("QA", "Doha", 10, 1), ("QA", "Wakra", 5, 1)], BASE)
    changes = spark.createDataFrame([
        (1, "QA", "Doha", 11, 2), (2, "QA", "Doha", 12, 3),
        (3, "QA", "Doha", 12, 3),                       # replayed change, new id
        (4, "QA", "Lusail", None, 4), (5, "QA", "Lusail", 7, 4),   # same seq: number beats NULL
        (6, None, "Nowhere", 1, 9), (7, "NYC", "Big", 1, 9), (8, "qa", "Doha", 99, 9),
    ], CHANGES)
    once = apply_population_changes(base, changes)
    expected = [("QA", "Doha", 12, 3), ("QA", "Lusail", 7, 4), ("QA", "Wakra", 5, 1),
                ("qa", "Doha", 99, 9)]
    assert rows_of(once) == expected
    twice = apply_population_changes(once, changes)
    assert rows_of(twice) == expected


def test_change_beats_base_on_equal_seq(spark):
    base = spark.createDataFrame([("QA", "Doha", 50, 5)], BASE)
    changes = spark.createDataFrame([(1, "QA", "Doha", None, 5)], CHANGES)
    assert rows_of(apply_population_changes(base, changes)) == [("QA", "Doha", None, 5)]
