"""Words, n-grams and hashes of many texts at once, for operators that run on Arrow batches.

Spark hands a task its rows as Arrow batches. A :class:`TextBlock` views the
texts of some of those rows as one byte buffer, so that splitting, hashing and
counting are a few NumPy calls a block instead of Python work a word. A block
holds about ``BLOCK_BYTES`` of text (one text, if that alone is longer), which
bounds a task's memory.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
#: For operators that take much memory for each byte of text.
SMALL_BLOCK = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finishing steps of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def byte_codes(lower: bool) -> np.ndarray:
    """A 64-bit code for every byte; ``lower`` gives A-Z the codes of a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes that separate words: space and the ASCII controls from tab to carriage return.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of alphanumeric words: digits, letters and everything outside ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each range of a sequence of 64-bit codes; equal ranges get equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(codes) + 1)[start])


def repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in their text more than once, and which are there earlier."""
    key = mix(hashes ^ mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    often, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often | later, later


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and ``bounds[d]:bounds[d + 1]`` for text ``d``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def run_starts(self, k: int) -> np.ndarray:
        """The first word of every run of ``k`` words inside one text."""
        if len(self.hash) < k:
            return np.zeros(0, np.int64)
        text = self.text_of()
        return np.flatnonzero(text[:len(text) - k + 1] == text[k - 1:])

    def run_hashes(self, first: np.ndarray, k: int) -> np.ndarray:
        """Hashes of the runs of ``k`` words that start at ``first``."""
        total = np.zeros(len(first), np.uint64)
        for j in range(k):
            total = total * _BASE + self.hash[first + j]
        return mix(total)


def true_runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs of true values that do not cross ``bounds``."""
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(inside))]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


class TextBlock:
    """Some texts as one buffer of UTF-8 bytes; text ``d`` is ``data[offsets[d]:offsets[d + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, texts: list[str | None]) -> TextBlock:
        return cls(*_buffers(pa.array(texts, pa.string())))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes."""
        return range_hashes(byte_codes(lower)[self.data], start, end)

    def words(self, letters: np.ndarray | None = None, lower: bool = False) -> Words:
        """Words are runs of the bytes in ``letters``, by default of all that are no spaces."""
        inside = ~SPACES[self.data] if letters is None else letters[self.data]
        start, end = true_runs(inside, self.offsets)
        return Words(start, end, self.span_hashes(start, end, lower),
                     np.searchsorted(start, self.offsets))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a column of texts into blocks: first row, last row + 1, block. NULL counts as empty."""
    data, offsets = _buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, TextBlock(data[offsets[first]:offsets[last]],
                                     offsets[first:last + 1] - offsets[first])
        first = last


def ship_package() -> None:
    """Pickle this package's functions by value, so that workers need not have it on their path."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.rpartition(".")[0]])


def give_back_memory() -> None:
    """Return freed memory to the system, since Python workers live on, idle, after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_blocks(rows: DataFrame, text_col: str, schema: str,
               compute: Callable[[TextBlock, pa.RecordBatch], list[pa.Array]],
               limit: int = BLOCK_BYTES) -> DataFrame:
    """Keep every row and column and add the columns that ``compute`` makes of each block of texts.

    ``compute`` gets a block and its rows and returns one array for each field
    of ``schema``. New columns replace older ones of the same name, which
    ``compute`` still sees. ``limit`` is the size of a block in bytes.
    """
    ship_package()
    added = StructType.fromDDL(schema)
    column = rows.columns.index(text_col)
    kept = [i for i, name in enumerate(rows.columns) if name not in added.names]
    fields = [*(rows.schema.fields[i] for i in kept), *added.fields]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal compute
        for batch in batches:
            for first, last, block in blocks(batch.column(column), limit):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), *compute(block, part)], names)
        # A worker keeps the function until its next task, and what it has loaded with it.
        compute = None
        give_back_memory()

    return rows.mapInArrow(run, StructType(fields))


def lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    """An array of lists: list ``d`` is ``values[bounds[d]:bounds[d + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values of each text, where text ``d`` has ``values[bounds[d]:bounds[d + 1]]``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices ``start[i] ... start[i] + length[i] - 1`` of all ranges, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


def member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the ordered array, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def text_key(text: str | Column) -> Column:
    """A 128-bit key of a text as two longs; NULL and empty text share one.

    Work that depends on nothing but a text is keyed by it: copies are then
    handled once, and rows with a missing or repeated id need no special case.
    """
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def fold_of(doc_id: str | Column, folds: int = 5) -> Column:
    """The fold of a row: the CRC-32 of its id, written as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def small_enough(rows: DataFrame, row_bytes: int, limit: int = 16 << 20) -> DataFrame:
    """Mark saved rows for broadcast if they take at most ``limit`` bytes; else leave the join as it is."""
    return F.broadcast(rows) if rows.count() * row_bytes <= limit else rows


def join_frequent(rows: DataFrame, other: DataFrame, on: list[str], frequent: DataFrame) -> DataFrame:
    """Inner join in which the rows of ``frequent`` keys stay where they are, so that none fills a task.

    These keys must be few, with few rows in ``other``, since those are broadcast.
    """
    few = F.broadcast(frequent.select(*on))
    return (rows.join(F.broadcast(other.join(few, on, "left_semi")), on)
                .unionByName(rows.join(few, on, "left_anti").join(other, on)))
