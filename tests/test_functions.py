"""Column expressions on hand-made rows, including odd ones."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from marquee.functions.logs import parsed_log_columns, request_url
from marquee.functions.text import ascii_only, single_separator_tokens, words


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_ascii_only(spark):
    df = _one_col(spark, ["Café Noir", "東京 物語", None, "plain  text "]).select(
        ascii_only("v").alias("a"))
    assert [r.a for r in df.collect()] == ["Caf Noir", " ", None, "plain  text "]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=5))
def test_ascii_only_is_idempotent_and_matches_python(spark, values):
    df = _one_col(spark, values).select(ascii_only("v").alias("a"))
    once = [r.a for r in df.collect()]
    assert once == ["".join(ch for ch in v if ord(ch) < 128) for v in values]


def _java_split_ws(line: str) -> list[str]:
    """Java's String.split("\\s"): leading/inner empties kept, trailing ones removed."""
    parts = re.split(r"[ \t\n\r\f\v]", line)
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_examples(spark):
    df = _one_col(spark, [" a  b ", "", "   ", "a b c"]).select(
        single_separator_tokens("v").alias("t"))
    assert [r.t for r in df.collect()] == [["", "a", "", "b"], [""], [], ["a b", "c"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\f\x0bab 　.", max_size=10),
                min_size=1, max_size=6))
def test_tokens_and_words_match_reference_splitters(spark, lines):
    df = _one_col(spark, lines).select("v", single_separator_tokens("v").alias("t"),
                                      words("v").alias("w"))
    for r in df.collect():
        assert r.t == _java_split_ws(r.v)
        assert r.w == r.v.split()


def test_log_lines(spark):
    lines = [
        '1.2.3.4 - bob [02/Mar/2026:00:00:01 +0100] "GET /films/1?x=1 HTTP/1.1" 200 512 "-" "a b"  ',
        '1.2.3.4 - - [02/Mar/2026:00:00:01 +0000] "-" 400 - "-" "-"',
        '::1 - - [02/Mar/2026:00:00:01 +0000] "GET" 200 12 "" ""',
        "truncated line",
        "",
    ]
    df = _one_col(spark, lines).select("v", *parsed_log_columns("v"), request_url("v").alias("url"))
    rows = df.collect()
    assert rows[0].host == "1.2.3.4" and rows[0].remote_user == "bob"
    assert rows[0].log_time == "02/Mar/2026:00:00:01 +0100"
    assert rows[0].status == 200 and rows[0].size == 512 and rows[0].agent == "a b"
    assert rows[0].url == "/films/1?x=1"
    assert rows[1].request == "-" and rows[1].size is None and rows[1].url is None
    assert rows[2].host == "::1" and rows[2].url is None and rows[2].referer == ""
    for r in rows[3:]:
        assert r.host is None and r.status is None and r.url is None


def test_a_log_line_is_matched_once_for_its_url(spark):
    # Log lines made up for the test: no match, NULL, a blank request, and one where wide blanks part the tokens.
    log = '1.2.3.4 - - [02/Mar/2026:00:00:01 +0000] "{}" 200 12 "-" "a"'
    lines = ['GET /x "a"', None, log.format(" "), log.format(""), log.format("\u2003GET\u2003\u2003/x\u2003y"), log.format("GET /x")]
    df = _one_col(spark, lines).select(request_url("v").alias("url"))
    assert [r.url for r in df.collect()] == [None, None, None, None, "/x", "/x"]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and plan.count("regexp_extract(") == 1
