"""Round trips through text folders, catalog tables, an embedded database and documents."""

from __future__ import annotations

import datetime as dt

import pytest
from marquee.plans.loads import load_lines
from marquee.session import ensure_database
from marquee.sources.files import (RATING_FIELDS, USER_FIELDS, parse_records
                                   )
from tests.conftest import rows_of
# Titles made up for the test: separators, quotes, line breaks, blanks and accents.
ODD_TITLES = [(1, "Kid, The", dt.date(1921, 2, 6)), (2, '"Quoted" start', None),
              (3, "two\nlines\r\nhere", dt.date(1930, 1, 1)), (4, "", None), (5, None, None),
              (6, "  padded  ", dt.date(1999, 12, 31)), (7, "Café 東京", dt.date(1950, 5, 5)),
              (8, "\\N", None), (9, "\\\\n\\s\\", None), (10, "a\rb\x01c\\,", None), (11, "\r", None)]


def test_only_fields_with_a_backslash_are_taken_apart(spark):
    # Records made up for the test: escapes, NULL, blanks around a number, an empty line end.
    lines = spark.createDataFrame([("7|a\\sb",), ("\\N|\\N",), (" 8 |\\\\n\\n",), ("\\n9|",), (None,)], "value STRING")
    found = parse_records(lines, "n BIGINT, t STRING", "|")
    assert rows_of(found) == sorted([(7, "a|b"), (None, None), (8, "\\n\n"), (9, ""), (None, None)], key=repr)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transform(") == plan.count("THEN array_join(transform(") == plan.count("Contains(") == 2


def test_loaders_on_made_up_lines(spark):
    # Raw upload lines made up for the test: BOM, carriage return, header, bad numbers.
    lines = spark.createDataFrame([
        ("u.data.1", 1, "﻿1\t2\t3\t100\r"), ("u.data.1", 2, ""), ("u.data.1", 3, "\r"),
        ("u.data.1", 4, "1\t2\t3"), ("u.data.1", 5, "1\t 2\t3\t4"), ("u.data.1", 6, "1\t2\t1.5e3\t4"),
        ("u.data.1", 7, "-1\t2\t6\t0"), ("u.data.1", 8, "1\t2\t3\t4\t"),
        ("u.data.1", 9, "user_id\tmovie_id\trating\ttime")], "file STRING, line_no BIGINT, line STRING")
    db = ensure_database(spark, "uploads_test")
    loaded = load_lines(lines, "\t", RATING_FIELDS, True, f"{db}.r", f"{db}.rq")
    assert rows_of(loaded.select("line_no", "user_id", "rating")) == [(1, 1, 3), (7, -1, 6)]
    reasons = {r.line_no: r.reason for r in spark.table(f"{db}.rq").collect()}
    assert reasons == {4: "field_count", 5: "bad_movie_id", 6: "bad_rating",
                       8: "field_count", 9: "bad_user_id"}
    users = spark.createDataFrame([("u.user", 1, "7||M|x|05201"), ("u.user", 2, "8|abc|M|x|z"),
                                   ("u.user", 3, "9|20|||")], "file STRING, line_no BIGINT, line STRING")
    got = rows_of(load_lines(users, "|", USER_FIELDS, True, f"{db}.u", f"{db}.uq").drop("file"))
    assert got == [(1, 7, None, "M", "x", "05201"), (3, 9, 20, None, None, None)]
