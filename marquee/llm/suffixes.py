"""Suffix arrays and common prefixes of many byte strings in NumPy."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of several strings in order; equal ones are ordered by position.

    Suffixes are ranked by their first few bytes, then each group of equal
    rank is refined by the ranks found ``h`` bytes further on, which doubles
    ``h``; groups of one need no more work. A suffix ends with its string.

    With ``depth``, suffixes are ordered by their first ``depth`` bytes only,
    and those that are shorter not at all. There is no ``order`` then, but
    ``repeated`` tells which suffixes start with the same ``depth`` bytes as another.
    """

    def __init__(self, strings: list[bytes], depth: int | None = None):
        joined = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        self.length = np.fromiter(map(len, strings), np.int64, len(strings))
        self.start = np.cumsum(self.length + 1) - self.length - 1
        #: Bytes as small numbers from 1 on; 0 ends a string.
        self.text = (np.cumsum(np.bincount(joined, minlength=256) > 0)).astype(np.int16)[joined]
        self.text[self.start + self.length] = 0
        self.left = (np.repeat(self.start + self.length, self.length + 1)
                     - np.arange(len(joined))).astype(np.int32)
        if depth is None:
            self._sort()
        else:
            self._sort_to(depth)

    def _first_bytes(self) -> tuple[int, int, int]:
        """Bits of a position, bits of a byte, and how many bytes fit beside a position."""
        width = max(len(self.text).bit_length(), 1)
        if 3 * width > 63:
            raise ValueError(f"{len(self.text)} bytes are too many for one suffix array")
        symbol = int(self.text.max(initial=1)).bit_length()
        return width, symbol, (63 - width) // symbol

    def _sort_to(self, depth: int) -> None:
        width, symbol, h = self._first_bytes()
        n, h, mask = len(self.text), min(h, depth), (1 << width) - 1
        key = np.zeros(max(n - h + 1, 0), np.int64)
        for j in range(h):
            key <<= symbol
            key |= self.text[j:j + len(key)]
        # The rank of a suffix by h bytes is only looked up if it has so many.
        suffix = np.flatnonzero(self.left[:len(key)] >= h)
        key = key[suffix] << width | suffix
        at, rank = np.arange(len(suffix), dtype=np.int32), np.empty(n, np.int32)
        self.repeated = np.zeros(n, bool)
        while len(at):
            key.sort()
            suffix = key & mask
            key >>= width
            new = np.ones(len(at) + 1, bool)
            np.not_equal(key[1:], key[:-1], out=new[1:-1])
            group = np.maximum.accumulate(np.where(new[:-1], at, 0))
            rank[suffix] = group
            several = ~(new[:-1] & new[1:])
            if h == depth:
                self.repeated[suffix[several]] = True
                break
            step = min(h, depth - h)
            h += step
            open_ = np.flatnonzero(several & (self.left[suffix] >= h))
            at, suffix = at[open_], suffix[open_]
            key = (group[open_].astype(np.int64) << width | rank[suffix + step]) << width | suffix

    def _sort(self) -> None:
        n = len(self.text)
        width, symbol, h = self._first_bytes()
        padded = np.concatenate([self.text, np.zeros(h, np.int16)]).astype(np.int64)
        key, inside = padded[:n].copy(), padded[:n] != 0
        for j in range(1, h):
            key = key << symbol | np.where(inside, padded[j:n + j], 0)
            inside &= padded[j:n + j] != 0
        mask, at = (1 << width) - 1, np.arange(n)
        suffix = at.astype(np.int32)
        self.rank = np.empty(n, np.int32)
        while True:
            packed = np.sort(key << width | np.arange(len(at)))
            suffix, key = suffix[packed & mask], packed >> width
            new = np.ones(len(at), bool)
            new[1:] = key[1:] != key[:-1]
            rank = np.maximum.accumulate(np.where(new, at, 0)).astype(np.int32)
            self.rank[suffix] = rank
            open_ = ~(new & np.append(new[1:], True)) & (self.left[suffix] >= h)
            at, suffix, rank = at[open_], suffix[open_], rank[open_]
            if not len(at):
                break
            key = rank.astype(np.int64) << width | self.rank[suffix + np.minimum(h, self.left[suffix])]
            h *= 2
        self.order = (np.sort(self.rank.astype(np.int64) << width | np.arange(n)) & mask).astype(np.int32)

    def common_prefixes(self, least: int = 0) -> np.ndarray:
        """For each place in the order, the bytes its suffix shares with the one before it.

        A suffix shares at most one byte less than the suffix that starts a
        byte earlier, so each comparison starts there. All strings are walked
        side by side, one byte a step. Suffixes of fewer than ``least`` bytes
        are left out and have 0.
        """
        n, width = len(self.text), 32
        text = np.concatenate([self.text, np.zeros(width, np.int16)])
        place = np.empty(n, np.int32)
        place[self.order] = np.arange(n, dtype=np.int32)
        shared = np.zeros(n + 1, np.int32)
        steps = self.length - least + 1
        lanes = np.argsort(-steps, kind="stable")
        start, known, window = self.start[lanes], np.zeros(len(lanes), np.int64), np.arange(width)
        alive = np.searchsorted(-steps[lanes], -np.arange(max(int(steps.max(initial=0)), 0)), "left")
        for step, m in enumerate(alive):
            one = start[:m] + step
            at = place[one]
            other = self.order[at - 1]
            found = np.where(at > 0, np.maximum(known[:m] - 1, 0), 0)
            following = text[one + found]
            todo = np.flatnonzero((at > 0) & (following != 0) & (following == text[other + found]))
            while len(todo):
                a = text[(one[todo] + found[todo])[:, None] + window]
                same = (a == text[(other[todo] + found[todo])[:, None] + window]) & (a != 0)
                run = np.where(same.all(axis=1), width, same.argmin(axis=1))
                found[todo] += run
                todo = todo[run == width]
            known[:m] = found
            shared[at] = found
        return shared
