"""Allow or block URLs by pattern rules that are indexed by their rarest token.

Each rule names literal tokens that every URL it fits must contain. It is
filed under the one that is rarest among the URLs. A URL's tokens fetch the
rules filed under them, and only those run their regular expression. Rules are
literals of the query, so rows are neither shuffled nor sent to Python.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.files import read_table


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path; every match contains all ``tokens`` whole.

    Of several rules that fit, the one of the highest ``rank`` decides.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for ``host/path``: the host with its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    closed = path.split("/")[:-1]
    tokens = tuple(t for part in [host, *closed] for t in re.findall("[a-z0-9]+", part.lower()))
    return Rule(site, verdict, rf"^([^/]*\.)?{re.escape(host + slash + path)}", tokens, len(site))


def word_rule(verdict: str, *words: str) -> Rule:
    """A rule for hosts that hold the words in this order, joined by dots or hyphens."""
    name = "-".join(words)
    return Rule(name, verdict, rf"^([^/]*[.\-])?{'[.-]'.join(words)}([.\-:/]|$)", words)


#: Sites decided by name: the longest one that fits wins.
SITE_RULES = [site_rule("allow", "com/"), site_rule("block", "example.com/en/"),
              site_rule("allow", "www.example.com/en/"), site_rule("block", "net/es/"),
              site_rule("block", "net/fr/")]
#: Advertising, gambling and pill shops, decided by words in the host.
WORD_RULES = [word_rule("block", *words.split()) for words in (
    "ads track", "ad server", "click track", "free bets", "online casino", "cheap pills",
    "cheap meds", "free porn", "payday loans")]


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path; both empty without ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _tokens(site: Column) -> Column:
    lower = F.translate(site, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.split(lower, "[^a-z0-9]+"))


def file_rules(urls: DataFrame, rules: Sequence[Rule], url_col: str) -> dict[str, list[Rule]]:
    """File each rule under that of its tokens which the fewest URLs hold."""
    literals = sorted({t for rule in rules for t in rule.tokens})
    token = F.explode(_tokens(F.concat(*host_and_path(url_col)))).alias("token")
    counts = dict(urls.select(token).where(F.col("token").isin(literals))
                      .groupBy("token").count().collect())
    filed = defaultdict(list)
    for rule in rules:
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(rule)
    return dict(filed)


def judge_urls(urls: DataFrame, url_col: str = "url", site_rules: Sequence[Rule] = tuple(SITE_RULES),
               word_rules: Sequence[Rule] = tuple(WORD_RULES), default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``word_rule`` and ``verdict``.

    The longest site rule that fits decides and is named in ``rule``; failing
    that, a word rule, named in ``word_rule``; else the ``default`` holds.

    NULL URLs and URLs without ``://`` have an empty host and path, fit no
    rule and get the default. Repeated rows are judged alike. Columns named
    like an added column are replaced.
    """
    rules = [*site_rules, *word_rules]
    filed = file_rules(urls, rules, url_col) if rules else {}
    host, path = host_and_path(url_col)
    row = urls.withColumns({"host": host, "path": path})
    if not rules:
        none = F.lit(None).cast("string")
        return row.withColumns({"rule": none, "word_rule": none, "verdict": F.lit(default)})
    sites = set(site_rules)

    def literal(rule: Rule) -> Column:
        return F.struct(F.lit(rule in sites).alias("site"), F.lit(rule.rank).alias("rank"),
                        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"),
                        F.lit(rule.pattern).alias("pattern"))

    index = F.create_map(*(x for token, found in filed.items()
                           for x in (F.lit(token), F.array(*map(literal, found)))))
    site = F.concat("host", "path")
    known = F.filter(_tokens(site), lambda t: t.isin(list(filed)))
    fetched = F.flatten(F.transform(known, lambda t: F.element_at(index, t)))
    best = F.array_max(F.filter(fetched, lambda r: F.regexp_like(site, r["pattern"])))
    return (row.withColumn("_best", best)
               .withColumns({"rule": F.when(F.col("_best.site"), F.col("_best.name")),
                             "word_rule": F.when(~F.col("_best.site"), F.col("_best.name")),
                             "verdict": F.coalesce("_best.verdict", F.lit(default))})
               .drop("_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "word_rule")
