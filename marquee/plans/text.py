"""Text feeds split into words and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import single_separator_tokens, words
from marquee.sources.files import read_table


def explode_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace-delimited word of each line; blank lines give none."""
    return lines.select(*keep, F.explode(words(line_col)).alias("word"))


def explode_tokens(lines: DataFrame, line_col: str = "line",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per single-separator token with its 0-based index in the line."""
    return lines.select(*keep, F.posexplode(single_separator_tokens(line_col))
                        .alias("token_index", "token"))


def sentence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of the sentence feed with the line's arrival time and feed."""
    lines = read_table(spark, data_dir, "sentences")
    return explode_words(lines, keep=("arrival_ts", "feed"))


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-separator token of the sentence feed with its index in the line."""
    lines = read_table(spark, data_dir, "sentences")
    tokens = explode_tokens(lines, keep=("arrival_ts", "feed"))
    return tokens.select("arrival_ts", "feed", F.col("token_index").cast("int"), "token")


# Reference SQL over the tables registered under their own names. DuckDB's \s
# is ASCII-only, so the Unicode white space set is spelled out.

_UNICODE_SPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                  r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

SENTENCE_WORDS_SQL = f"""
SELECT arrival_ts, feed, unnest(regexp_extract_all(line, '[^{_UNICODE_SPACE}]+')) AS word
FROM sentences
"""

_SEP = r"[ \t\n\r\f\x{0B}]"

SENTENCE_TOKENS_SQL = f"""
WITH t AS (
  SELECT arrival_ts, feed,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '{_SEP}+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split_regex(regexp_replace(line, '{_SEP}+$', ''), '{_SEP}') END AS toks
  FROM sentences)
SELECT arrival_ts, feed, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_index,
       unnest(toks) AS token
FROM t
"""
