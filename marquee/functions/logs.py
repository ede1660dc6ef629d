"""Combined-format web log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whole line: host ident user [time] "request" status size "referer" "agent",
# blanks being runs of Unicode white space and every group greedy.
COMBINED_LOG_PATTERN = (
    r"(?sU)^(\S+)\s+(\S+)\s+(\S+)\s+\[(.+)\]\s+\"(.+)\"\s+([0-9]+)\s+(\S+)"
    r"\s+\"(.*)\"\s+\"(.*)\"\s*\z"
)

LOG_FIELDS = ["host", "ident", "remote_user", "log_time", "request",
              "status", "size", "referer", "agent"]


def log_field(line: Column, name: str) -> Column:
    """One captured group of the combined format, NULL when the line does not parse."""
    group = LOG_FIELDS.index(name) + 1
    return F.when(line.rlike(COMBINED_LOG_PATTERN),
                  F.regexp_extract(line, COMBINED_LOG_PATTERN, group))


def parsed_log_columns(line: Column | str) -> list[Column]:
    """host, remote_user, log_time, request, status INT, size BIGINT, referer, agent."""
    c = F.col(line) if isinstance(line, str) else line
    size = log_field(c, "size")
    return [
        log_field(c, "host").alias("host"),
        log_field(c, "remote_user").alias("remote_user"),
        log_field(c, "log_time").alias("log_time"),
        log_field(c, "request").alias("request"),
        log_field(c, "status").try_cast("int").alias("status"),
        F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint")).alias("size"),
        log_field(c, "referer").alias("referer"),
        log_field(c, "agent").alias("agent"),
    ]


def request_url(line: Column | str) -> Column:
    """Second non-blank token of the request; NULL for '-', a bare method or no parse."""
    c = F.col(line) if isinstance(line, str) else line
    # A line that does not parse gives an empty request, which has no tokens; so one match of the line is enough.
    request = F.regexp_extract(c, COMBINED_LOG_PATTERN, LOG_FIELDS.index("request") + 1)
    return F.get(F.regexp_extract_all(request, F.lit(r"(?U)\S+"), 0), 1)
