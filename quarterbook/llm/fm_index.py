"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorized batch queries."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from quarterbook.llm.texts import to_offsets

SAMPLE_RATE = 16


class RankedBits:
    """A bit vector packed into 64-bit words, with constant-time rank queries (set bits before a position)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = to_offsets(np.bitwise_count(words))

    @classmethod
    def pack(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8")
        )

    @property
    def ones(self) -> int:
        return self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


@dataclass(frozen=True)
class FmIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled at every 16th text position.

    The tree is stored level by level, lowest bit first (the wavelet matrix of Claude and Navarro, 2012). Its leaves
    are therefore in symbol order, so descending from a row yields the count of smaller symbols plus the symbol's rank
    before that row. This sum is the LF mapping, which both backward search and locate apply repeatedly.
    """

    length: int
    levels: list[RankedBits]
    sampled: RankedBits
    samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> Self:
        """Build an index over a sequence of positive integer symbols."""
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        bwt, levels = text[suffixes - 1], []
        for level in range(max(int(text.max()), 1).bit_length()):
            bits = (bwt & (1 << level)) != 0
            levels.append(RankedBits.pack(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        is_sampled = suffixes % SAMPLE_RATE == 0
        return cls(
            len(text),
            levels,
            RankedBits.pack(is_sampled),
            suffixes[is_sampled].astype("<i4"),
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each query `symbols[start:start + length]`, returning its first suffix array
        row and match count. Symbol 0 represents an out-of-vocabulary symbol."""
        bounds = np.tile([[0], [self.length]], len(starts))
        active_queries = np.flatnonzero(lengths)
        matched_length = 0
        while len(active_queries):
            matched_length += 1
            query_symbols = symbols[
                starts[active_queries] + lengths[active_queries] - matched_length
            ]
            rows = bounds[:, active_queries] * (query_symbols > 0)
            for bit_index, level in enumerate(self.levels):
                rows = self._descend(
                    level, rows, (query_symbols & (1 << bit_index)) != 0
                )
            bounds[:, active_queries] = rows
            active_queries = active_queries[
                (rows[0] < rows[1]) & (lengths[active_queries] > matched_length)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending_indices = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self.sampled.at(rows)
            positions[pending_indices[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending_indices = pending_indices[~is_sampled]
            for level in self.levels if len(rows) else ():
                rows = self._descend(level, rows, level.at(rows))
        return positions

    def _descend(
        self, level: RankedBits, rows: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones_before = level.rank(rows)
        return np.where(
            bits, self.length - level.ones + ones_before, rows - ones_before
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end in a unique 0 sentinel."""
    bits_per_symbol = max(int(text.max()), 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + len(text)]

    order = np.arange(len(text))
    tied_rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    while len(tied_rows):
        sort_indices = np.argsort(keys)
        suffixes = order[tied_rows] = order[tied_rows][sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
