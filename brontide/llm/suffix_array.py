"""A suffix array over word ids, with vectorized binary search for all suffixes of query texts.

Suffixes that share a prefix form a contiguous range. A match is extended by binary-searching that
range on the rank of the suffix that follows the prefix. Each search can therefore double the match
length, so even long or repetitive texts need only a logarithmic number of searches.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from brontide.llm.batches import run_start_mask


@dataclass(frozen=True)
class Matches:
    """The longest match ``length`` and the range of matching suffixes for each pattern."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class _Level:
    """Matching n-grams of ``width`` symbols: query offsets (``starts``) and ranges (``edges``)."""

    width: int
    starts: np.ndarray
    edges: np.ndarray

    @classmethod
    def of_filled(cls, width: int, starts: np.ndarray, ranges: np.ndarray) -> Self:
        """Build a level from the n-grams with a non-empty suffix range."""
        non_empty = ranges[0] < ranges[1]
        return cls(width, starts[non_empty], ranges[:, non_empty].astype(np.int32))

    def look_up(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and suffix ranges of spans starting with an n-gram in this level."""
        candidates = np.flatnonzero(starts + self.width <= ends)
        idx = np.minimum(
            np.searchsorted(self.starts, starts[candidates]), len(self.starts) - 1
        )
        found = self.starts[idx] == starts[candidates]
        return candidates[found], self.edges[:, idx[found]]


class SuffixArray:
    """The suffixes of ``text``, sorted by their first ``depth`` symbols.

    Symbols must be positive. A 0 sentinel terminates each document, including the last.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.text, self.depth = text, depth
        self.positions = _sort_suffixes(text, depth)
        self._ranks = np.empty(len(text), np.int32)
        self._ranks[self.positions] = np.arange(len(text))

    def search(self, symbols: np.ndarray, ends: np.ndarray) -> Matches:
        """Match up to ``depth`` symbols of each ``symbols[i:ends[i]]``. Symbols must be nonzero."""
        starts = np.arange(len(symbols))
        limits = np.minimum(ends, starts + self.depth)
        lengths = np.zeros_like(starts)
        ranges = np.zeros((2, len(starts)), np.int64)
        for level in reversed(self._levels(symbols, limits)):
            active, next_ranges = level.look_up(starts + lengths, limits)
            has_prefix = lengths[active] > 0
            idx = active[has_prefix]
            next_ranges[:, has_prefix] = self._narrow(
                ranges[:, idx], lengths[idx], next_ranges[:, has_prefix]
            )
            found = next_ranges[0] < next_ranges[1]
            ranges[:, active[found]] = next_ranges[:, found]
            lengths[active[found]] += level.width
        return Matches(lengths, *ranges)

    def first_places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum text position in each range, using sparse table range queries."""
        result = np.zeros_like(low)
        span_min = self.positions
        width = 1
        while len(active := np.flatnonzero(high - low >= width)):
            result[active] = np.minimum(
                span_min[low[active]], span_min[high[active] - width]
            )
            span_min = np.minimum(span_min[:-width], span_min[width:])
            width = 2 * width
        return result

    def _levels(self, symbols: np.ndarray, limits: np.ndarray) -> list[_Level]:
        """Build levels of matching n-grams, doubling the width from 1 until nothing matches."""
        ranges = np.searchsorted(self.text[self.positions], [symbols, symbols + 1])
        levels = [_Level.of_filled(1, np.arange(len(symbols)), ranges)]
        while len((prev := levels[-1]).starts):
            active, next_ranges = prev.look_up(
                prev.starts + prev.width, limits[prev.starts]
            )
            ranges = self._narrow(
                prev.edges[:, active], np.full(len(active), prev.width), next_ranges
            )
            levels.append(_Level.of_filled(2 * prev.width, prev.starts[active], ranges))
        return levels[:-1]

    def _narrow(
        self, ranges: np.ndarray, offset: np.ndarray, next_ranges: np.ndarray
    ) -> np.ndarray:
        """Narrow ``ranges`` to suffixes whose remainder from ``offset`` ranks in ``next_ranges``.

        The suffixes in each range must share their first ``offset`` symbols.
        """
        low, high = np.tile(ranges.astype(np.int64), 2)
        offset = np.tile(offset, 2)
        target_ranks = next_ranges.ravel()
        active = np.arange(len(low))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = (
                self._ranks[self.positions[middle] + offset[active]]
                < target_ranks[active]
            )
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low.reshape(next_ranges.shape)


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by Larsson-Sadakane prefix doubling, re-sorting only those still tied."""
    size = len(text)
    symbol_bits = int(text.max(initial=1)).bit_length()
    sorted_depth = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(sorted_depth):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    positions, tied = np.arange(size), np.arange(size)
    # A suffix's rank is its group's start index plus one; rank 0 means past the end of the text.
    rank = np.zeros(size + 1, np.int64)
    while True:
        order = np.argsort(keys)
        positions[tied] = suffixes = positions[tied][order]
        is_first = run_start_mask(keys[order])
        if sorted_depth >= depth or is_first.all():
            return positions
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied + 1, 0))
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + sorted_depth, size)]
        sorted_depth *= 2
