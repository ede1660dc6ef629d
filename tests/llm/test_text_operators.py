"""Operators that read one text at a time, against plain Python."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.byte_pairs import decode, encode
from marquee.llm.decontaminate import find_benchmark_passages
from marquee.llm.line_quality import judge_lines
from marquee.llm.page_text import extract_text, visible_text
from marquee.llm.url_rules import SITE_RULES, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_tokens_equal_the_library_and_decode_to_the_text(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in decode(encode(odd_docs, path), path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids) and row.decoded == (row.text or "")
    assert encode(no_docs, path).count() == 0


def hits(text: str, items: list[tuple[str | None, str | None]], window: int):
    words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
    for name, item in items:
        item = ALPHANUMERIC.findall(lower(item or ""))
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.update([name] if name is not None else [])
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, odd_docs, no_docs, odd_texts, index_bytes):
    items = [("b", odd_texts[10][100:400]), ("a", odd_texts[10][200:330]), ("a", odd_texts[10][200:330]),
             ("short", "ONE two"), (None, "no id here"), ("none", None), ("blank", " - "), ("absent", "x y z")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for row in find_benchmark_passages(odd_docs, benchmark, index_bytes=index_bytes).collect():
        assert (row.n_words, sum(s.end - s.start for s in row.hit_spans), row.item_ids) == hits(
            row.text or "", items, 10)
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert find_benchmark_passages(odd_docs, benchmark.limit(0)).where("size(hit_spans) > 0").count() == 0


def test_line_measures(odd_docs, no_docs):
    for row in judge_lines(odd_docs).collect():
        text = row.text or ""
        words, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) for k in range(8) if runs[tuple(words[i:i + 8])] > 1}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.kept == (not row.base_failed)
    assert judge_lines(no_docs).count() == 0


def test_frequent_lines_go_and_thin_documents_are_rejected(spark):
    rng = np.random.default_rng(3)
    own = [" ".join(f"w{x}" for x in rng.integers(0, 10_000, 30)) for _ in range(60)]
    menu = "".join(f"menu entry {i} of this site\n" for i in range(3))
    rows = [(i, menu + text if i < 45 else text, "a") for i, text in enumerate(own)]
    rows += [(100 + i, menu + " ".join(text.split()[:4]), "a") for i, text in enumerate(own[:10])]
    rows += [(200 + i, own[0] + f" copy{i}\n{own[1]}", "b") for i in range(40)]
    judged = {r.doc_id: r for r in judge_lines(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    assert all(judged[i].clean_text == own[i] and judged[i].kept for i in range(60))
    assert not any(judged[100 + i].kept or judged[100 + i].base_failed for i in range(10))
    assert all(judged[200 + i].kept for i in range(40))


def test_each_page_counts_once_beside_long_menus(spark):
    rng = np.random.default_rng(5)
    words = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10_000, n))
    menu = "\n".join(words(10) for _ in range(30))
    rows = [(i, f"{menu}\n{words(10)}", "a") for i in range(100)]
    notice = words(12)
    rows += [(1000 + i, "\n".join([words(20), words(20), *[notice] * (i < 28)]), "b") for i in range(400)]
    judged = judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.n_frequent_words == (300 if r.doc_id < 1000 else 12 * (r.doc_id < 1028)) for r in judged)
    assert not any(r.kept for r in judged if r.doc_id < 1000)


def test_visible_text():
    page = """<html><head><title>no</title><style>p{}</style><body><h1>Top &amp; tail</h1><p>one <b>two</b>
      <br>three<p>next<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><table><tr><th>k<th>value
      <tr><td>long key<td>1</table><div hidden>no</div><p style="Display: none">no</p><pre>a
   b</pre><script>no()</script>end"""
    assert visible_text(page).split("\n") == [
        "Top & tail", "", "one two", "three", "", "next", "", "- a", "- b", "  3. x", "  4. y", "- c", "",
        "k         value", "long key  1", "", "a", "   b", "", "end"]
    assert visible_text("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize(("page", "text"), [
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head><meta charset=utf-8><style>p{}</style>\n Hello <b>you</b>", "Hello you"),
    ("<html><head><html><head><title>T</title><script>no()</script><img src=x>Hello", "Hello"),
    ("<head><title>T</title>\n<link href=x></head>\n<div>Hello</div>", "Hello")])
def test_a_head_ends_where_the_page_begins(page, text):
    assert visible_text(page) == text


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "</td></table>x<td>y"), (4, "<br>")],
                                  "page_id long, html string").withColumn("visible_text", F.lit(0))
    found = extract_text(pages).orderBy("page_id", "html").collect()
    assert [r.visible_text for r in found] == ["", "", "<p", "xy", ""]
    assert extract_text(pages.limit(0)).count() == 0


def test_urls(spark):
    urls = ["https://WWW.Example.com/en/1?x#y", "http://example.com/en/", "http://a.b.example.com/en/x",
            "http://example.com/EN/", "http://example.com", "ftp://x.net/fr/1", "http://net/es/",
            "http://x.net/de/", "http://free-bets.example.org/en/", "http://notexample.com/en/",
            "http://a.org/?u=http://example.com/en/", "no scheme", "", None, "://", "http://x.org/ads-track"]
    rules = [(r.name.partition("/"), r.verdict) for r in SITE_RULES]
    frame = spark.createDataFrame([(u,) for u in urls * 2], "url string").withColumn("rule", F.lit(1))
    for row in judge_urls(frame).collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len("".join(site)), "".join(site), verdict) for site, verdict in rules
                if ("." + lower(host)).endswith("." + site[0]) and path.startswith(site[1] + site[2])]
        name, verdict = max(fits)[1:] if fits else (None, "block" if "free-bets" in host else "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (lower(host), path, name, verdict)
    assert judge_urls(frame.limit(0)).count() == 0


def test_pages_with_endless_numbers_and_nesting_take_no_time():
    began = time.perf_counter()
    assert visible_text("<ol start=" + "9" * 5000 + "><li>a</ol>") == "1. a"
    assert visible_text("<ul><li>" * 50_000 + "x").endswith("- x")
    assert visible_text("<div><i>" * 20_000 + "</b></p>" * 20_000 + "x") == "x"
    assert time.perf_counter() - began < 6
