"""Find stretches of words that repeat with a period, by compressing texts into a grammar.

Pairs of neighbouring symbols that occur often are replaced by new symbols, again
and again (Re-Pair), over all texts of a block at once but never across two texts.
What is left is joined in a balanced way, so that each text becomes one tree. A run
lies inside a smallest subtree, where it crosses the boundary between the two
halves. So it is enough to look at the boundary of every symbol once and to copy
what is found there to all places that the symbol derives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.texts import TextBlock, Words, gather_ranges, lists, map_blocks, mix, sums_by_text

MIN_WORDS, MIN_PERIODS = 6, 4

RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"

#: Replacing frequent pairs ends when less than this share of the symbols goes in a round.
LEAST_GAIN = 1 / 64

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Symbols:
    """Neighbouring symbols of a block: names, texts, first words and ends."""

    name: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def join(self, left: np.ndarray, name: np.ndarray) -> Symbols:
        """Replace the symbols at ``left`` and the ones after them by single symbols."""
        kept = np.ones(len(self.name), bool)
        kept[left + 1] = False
        names, end = self.name.copy(), self.end.copy()
        names[left], end[left] = name, self.end[left + 1]
        return Symbols(names[kept], self.text[kept], self.start[kept], end[kept])


def frequent_pairs(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where to replace pairs: those that repeat and are more frequent than the pairs they overlap.

    Pairs are counted by two parts of their hash; the smaller count is at most
    too large where both parts collide, which costs a symbol and no run.
    """
    bits = np.uint64(max(10, int(len(pairs)).bit_length() + 1))
    counts = []
    for shift in (np.uint64(0), np.uint64(64) - bits):
        slot = ((pairs >> shift) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        counts.append(np.bincount(slot[inside], minlength=1 << int(bits))[slot])
    count = np.where(inside, np.minimum(*counts), 0)
    rank = np.where(count > 1, (count.astype(np.uint64) << np.uint64(32)) | (pairs >> np.uint64(32)), np.uint64(0))
    # Neighbours of one rank are a repeated symbol; every second pair of them is taken.
    new = np.ones(len(rank) + 1, bool)
    new[1:-1] = rank[1:] != rank[:-1]
    first = np.flatnonzero(new[:-1])
    last = np.flatnonzero(new[1:])
    edge = np.zeros(len(rank) + 2, np.uint64)
    edge[1:-1] = rank
    top = (rank[first] > 0) & (edge[first] < rank[first]) & (edge[last + 2] < rank[first])
    first, last = first[top], last[top]
    taken = (last - first) // 2 + 1
    return np.repeat(first, taken) + 2 * gather_ranges(np.zeros(len(taken), np.int64), taken)


def derive(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compress the texts to one symbol each; yields names, starts, boundaries and ends of new symbols."""
    at = np.arange(len(words.hash))
    now = Symbols(words.hash, words.text_of(), at, at + 1)
    frequent = True
    while len(now.name) > 1:
        inside = now.text[1:] == now.text[:-1]
        if not inside.any():
            return
        pairs = mix(now.name[:-1] * _ODD + now.name[1:])
        if frequent:
            left = frequent_pairs(pairs, inside)
            frequent = len(left) > LEAST_GAIN * len(now.name)
        if not frequent:
            first = np.searchsorted(now.text, now.text)
            left = np.flatnonzero(inside & ((np.arange(len(first)) - first)[:-1] % 2 == 0))
        yield pairs[left], now.start[left], now.start[left + 1], now.end[left + 1]
        now = now.join(left, pairs[left])


class Stretches:
    """Compares stretches of words by polynomial hashes of their ranges."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, _ODD)
        powers[:1] = 1
        np.multiply.accumulate(powers, out=powers)
        self.powers, self.sums = powers, np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[:-1], out=self.sums[1:])

    def repeated(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from ``start`` on come once more right after."""
        middle, sums = start + period, self.sums
        return ((sums[middle] - sums[start]) * self.powers[period]
                == sums[middle + period] - sums[middle])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches share from their beginning on."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return len(a)


def runs_across(codes: np.ndarray, stretches: Stretches, pairs: np.ndarray, low: np.ndarray, middle: np.ndarray,
                high: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Runs inside ``low:high`` that cross ``middle``: rows of symbol, start, end and smallest period.

    At least half of a run lies on one side of the boundary, so two or more
    periods do. There the period shows as a repetition next to the boundary.
    """
    most = (high - low) // min_periods
    found = []
    for side in (0, 1):
        room = (high - middle if side == 0 else middle - low)
        periods = np.minimum(most, room // 2)
        symbol = np.repeat(np.arange(len(low)), periods)
        period = gather_ranges(np.ones(len(low), np.int64), periods)
        at = middle[symbol]
        a, b = (at, at + period) if side == 0 else (at - 2, at - 2 - period)
        fits = (b + 1 < high[symbol]) & (b >= low[symbol]) & (a >= 0)
        symbol, period, at, a, b = (x[fits] for x in (symbol, period, at, a, b))
        alike = pairs[a] == pairs[b]
        symbol, period, at = symbol[alike], period[alike], at[alike]
        start = at if side == 0 else at - 2 * period
        same = stretches.repeated(start, period)
        found.append(np.stack([symbol[same], period[same], start[same]]))
    symbol, period, start = np.concatenate(found, axis=1)
    order = np.lexsort((period, symbol))
    symbol, period, start = symbol[order], period[order], start[order]
    runs, bounds = [], np.append(np.flatnonzero(np.diff(symbol, prepend=-1)), len(symbol))
    for i, j in zip(bounds[:-1], bounds[1:]):
        s, p, x = symbol[i], period[i:j], start[i:j]
        lo, hi = low[s], high[s]
        while len(p):
            q, at = p[0], x[0]
            end = at + q + _equal_words(codes[at:hi - q], codes[at + q:hi])
            begin = at - _equal_words(codes[lo:at][::-1], codes[lo + q:at + q][::-1])
            if end - begin >= max(min_words, min_periods * q):
                runs.append((s, begin, end, q))
            # A longer period that shows inside this run belongs to the same run.
            other = (x < begin) | (x + 2 * p > end)
            other[0] = False
            p, x = p[other], x[other]
    return np.array(runs, np.int64).reshape(-1, 4).T


def periodic_runs(words: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all maximal runs in a block, by start and period."""
    found = [np.zeros((3, 0), np.int64)]
    if len(words.hash) >= min_words:
        stretches = Stretches(words.hash)
        pairs = mix(words.hash[:-1] * _ODD + words.hash[1:])
        for name, low, middle, high in derive(words):
            long = high - low >= min_words
            name, low, middle, high = name[long], low[long], middle[long], high[long]
            _, one, which = np.unique(name, return_index=True, return_inverse=True)
            symbol, start, end, period = runs_across(
                words.hash, stretches, pairs, low[one], middle[one], high[one], min_words, min_periods)
            if len(symbol):
                # Copy the runs of a symbol to every place where it stands.
                places = np.argsort(which, kind="stable")
                first = np.searchsorted(which[places], np.arange(len(one) + 1))
                n = first[symbol + 1] - first[symbol]
                shift = low[places[gather_ranges(first[symbol], n)]] - np.repeat(low[one][symbol], n)
                found.append(np.stack([np.repeat(start, n) + shift, np.repeat(end, n) + shift, np.repeat(period, n)]))
    start, end, period = np.concatenate(found, axis=1)
    # Runs cut off by the edges of a symbol lie inside the whole run of the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words.hash) + 1) + end
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(block: TextBlock, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    data = block.data.copy()
    edge = np.zeros(len(data) + 1, np.int8)
    text = words.text_of()[kept]
    first = np.ones(len(text), bool)
    first[1:] = text[1:] != text[:-1]
    start, end = words.start[kept], words.end[kept]
    length = end - start + ~first
    size = sums_by_text(length, np.searchsorted(text, np.arange(len(block) + 1)))
    # Each word but the first brings the space before it along.
    data[start[~first] - 1] = 0x20
    edge[start - ~first] += 1
    edge[end] -= 1
    out = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.zeros(len(block) + 1, np.int64)
    np.cumsum(size, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(
        len(block), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def find_periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS,
                       min_periods: int = MIN_PERIODS) -> DataFrame:
    """Add the periodic runs of each text, and the text with each run cut down to its first period.

    Words are separated by spaces and ASCII controls from tab to carriage
    return. A run is a longest stretch of at least ``min_words`` words and
    ``min_periods`` (4 or more) of its smallest period. Adds ``n_words``,
    ``runs`` (first word, length and period in words, by start and period) and
    ``collapsed_text``: the words left, joined by single spaces. Rows are not
    shuffled, and each is handled on its own.

    NULL, empty and blank texts have no words, no runs and an empty collapsed
    text. Columns of ``docs`` named like an added column are replaced.
    """
    if min_periods < 4:
        raise ValueError("runs are found by 4 or more periods")

    def compute(block: TextBlock, rows: pa.RecordBatch) -> list[pa.Array]:
        words = block.words()
        start, end, period = periodic_runs(words, min_words, min_periods)
        edge = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, end, -1)
        bounds = np.searchsorted(start, words.bounds)
        runs = pa.StructArray.from_arrays(
            [pa.array(start - np.repeat(words.bounds[:-1], np.diff(bounds))), pa.array(end - start), pa.array(period)],
            ["start", "length", "period"])
        return [pa.array(np.diff(words.bounds)), lists(bounds, runs),
                _joined(block, words, np.cumsum(edge[:-1]) == 0)]

    return map_blocks(docs, text_col, RUNS, compute)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of runs and collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return (find_periodic_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "run.*",
                    F.expr("run.length * 1000 div run.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
