"""Parquet tables and delimited text files.

Delimited lines are parsed with built-in expressions (``split``, pattern
checks, ``try_cast``) rather than a Python parser, so parsing stays inside
whole-stage code generation and every rejected line keeps a reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.numbers import strict_integer


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Field:
    """One positional field of a delimited line.

    ``kind`` is ``"integer"`` (required), ``"integer_or_empty"`` (empty gives
    NULL) or ``"text"`` (kept verbatim; empty gives NULL).
    """

    name: str
    kind: str = "text"
    type_name: str = "string"


RATING_FIELDS = [Field("user_id", "integer", "bigint"), Field("movie_id", "integer", "bigint"),
                 Field("rating", "integer", "int"), Field("rating_time", "integer", "bigint")]
USER_FIELDS = [Field("user_id", "integer", "bigint"), Field("age", "integer_or_empty", "int"),
               Field("gender"), Field("occupation"), Field("zip")]
MOVIE_FIELDS = [Field("movie_id", "integer", "bigint"), Field("title"), Field("release_text"),
                Field("video_release"), Field("url")]


#: A field between runs of white space.
FIELD_PATTERN = r"[^ \t\n\r\f\x0B]+"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\\r\\z", ""), "^\\x{FEFF}", "")


def parse_delimited(lines: DataFrame, sep: str, fields: Sequence[Field], exact: bool = True,
                    line_col: str = "line", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Split delimited lines into typed fields with a rejection reason.

    Lines that are empty after :func:`clean_line` are dropped. The result
    has ``keep`` columns, the typed fields, the original ``line`` and
    ``reason`` (NULL for a line that loads). ``exact`` demands exactly
    ``len(fields)`` parts; otherwise extra parts are ignored.
    """
    cleaned = clean_line(F.col(line_col))
    split_re = "\\x{%04X}" % ord(sep) if len(sep) == 1 else sep
    staged = (lines.select(*keep, F.col(line_col).alias("line"), cleaned.alias("_clean"))
                   .filter(F.col("_clean") != "")
                   .withColumn("_parts", F.split("_clean", split_re, -1)))
    return _typed_fields(staged, fields, exact, keep)


def parse_spaced(lines: DataFrame, fields: Sequence[Field], line_col: str = "line",
                 keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Like :func:`parse_delimited`, for fields that runs of white space separate.

    White space before the first and after the last field does not matter, and
    byte-order marks at the start of a line are dropped. Lines without any
    field are dropped too.
    """
    parts = F.regexp_extract_all(F.regexp_replace(F.col(line_col), "^\\x{FEFF}+", ""), F.lit(FIELD_PATTERN), 0)
    staged = (lines.select(*keep, F.col(line_col).alias("line"), parts.alias("_parts"))
                   .filter(F.size("_parts") > 0))
    return _typed_fields(staged, fields, True, keep)


def _typed_fields(staged: DataFrame, fields: Sequence[Field], exact: bool, keep: Sequence[str]) -> DataFrame:
    n = F.size("_parts")
    count_ok = (n == len(fields)) if exact else (n >= len(fields))
    typed, problems = [], [F.when(~count_ok, F.lit("field_count"))]
    for i, f in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        if f.kind == "text":
            typed.append(F.when(raw != "", raw).alias(f.name))
            continue
        value = strict_integer(raw, f.type_name)
        bad = value.isNull() if f.kind == "integer" else (value.isNull() & (raw != ""))
        typed.append(value.alias(f.name))
        problems.append(F.when(bad, F.lit(f"bad_{f.name}")))
    return staged.select(*keep, *typed, "line", F.coalesce(*problems).alias("reason"))


def _escaped(value: Column, sep: str) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for raw, code in (("\n", "n"), ("\r", "r"), (sep, "s")):
        text = F.replace(text, F.lit(raw), F.lit("\\" + code))
    return F.coalesce(text, F.lit("\\N"))


def _unescaped(field: Column, sep: str) -> Column:
    def plain(part: Column) -> Column:
        for raw, code in (("\n", "n"), ("\r", "r"), (sep, "s")):
            part = F.replace(part, F.lit("\\" + code), F.lit(raw))
        return part

    parts = F.transform(F.split(field, r"\\\\", -1), plain)
    # Most fields hold no backslash and are taken as they are.
    text = F.when(F.contains(field, F.lit("\\")), F.array_join(parts, "\\")).otherwise(field)
    return F.when(field != "\\N", text)


def write_records(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace ``path`` with text files that hold one row a line and read back without loss.

    A backslash is written as ``\\\\``, a line feed as ``\\n``, a carriage
    return as ``\\r``, a separator inside a value as ``\\s`` and NULL as
    ``\\N``. Empty text stays empty, and large files can be read in parallel.
    """
    line = F.concat_ws(sep, *(_escaped(F.col(c), sep) for c in df.columns))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def parse_records(lines: DataFrame, schema: str, sep: str = ",") -> DataFrame:
    """Typed rows of the lines (column ``value``) that :func:`write_records` wrote.

    A line with too few fields or a value of the wrong type fails the read.
    """
    fields = F.split("value", re.escape(sep), -1)
    return lines.select(*(_unescaped(fields[i], sep).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(StructType.fromDDL(schema))))


def read_records(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read text written by :func:`write_records` by position into ``schema``."""
    return parse_records(spark.read.text(path), schema, sep)
