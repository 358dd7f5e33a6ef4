"""An FM-index (Ferragina and Manzini, FOCS 2000) over a sequence of integer symbols, with vectorized queries.

Its *rows* are the sorted suffixes of the sequence. The symbols that precede them (the Burrows-Wheeler transform)
are stored in a wavelet matrix: a pointerless wavelet tree with one bit vector per level.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cartloom.llm import arrays


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._ones_before = arrays.offsets(np.bitwise_count(words))
        self.ones = self._ones_before[-1]

    @staticmethod
    def pack(bits: np.ndarray) -> np.ndarray:
        """Pack ``bits`` into 64-bit words, padded so that the position one past the end can be queried."""
        packed = np.packbits(bits, bitorder="little")
        return np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8")

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        index = positions >> 6
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        word = self._words[index]
        return (word & mask) > 0, self._ones_before[index] + np.bitwise_count(
            word & (mask - np.uint64(1))
        )


@dataclass
class FmIndex:
    """``levels`` holds the wavelet matrix. ``sampled`` marks the rows whose suffix array values are in ``samples``."""

    length: int
    levels: np.ndarray
    sampled: np.ndarray
    samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, sample_every: int = 16) -> FmIndex:
        """Build an index over ``symbols``, which must end with a unique sentinel."""
        suffixes = build_suffix_array(symbols)
        bwt, levels = symbols[suffixes - 1], []
        for level in range(max(1, int(symbols.max()).bit_length())):
            bits = (bwt & (1 << level)) > 0
            levels.append(RankedBits.pack(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        sampled = suffixes % sample_every == 0
        return cls(
            len(symbols),
            np.stack(levels),
            RankedBits.pack(sampled),
            suffixes[sampled].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> FmIndex:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            length=self.length,
            levels=self.levels,
            sampled=self.sampled,
            samples=self.samples,
        )
        return buffer.getvalue()

    def search(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row that starts with each phrase and the number of such rows, using backward search.

        Phrases are concatenated in ``symbols``. A negative value denotes a symbol absent from the indexed sequence.
        """
        ends = np.cumsum(lengths)
        start = np.zeros(len(lengths), np.int64)
        stop = np.full(len(lengths), self.length, np.int64)
        stop[arrays.parent_indices(lengths)[symbols < 0]] = 0
        for num_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((start < stop) & (lengths > num_matched))
            next_symbols = symbols[ends[active] - 1 - num_matched]
            start[active], stop[active] = self._step_back(
                start[active], next_symbols
            ), self._step_back(stop[active], next_symbols)
        return start, stop - start

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's start position in the sequence by stepping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        sampled = RankedBits(self.sampled)
        while len(rows):
            is_sampled, sample_indices = sampled.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

    @cached_property
    def _tree(self) -> list[RankedBits]:
        return [RankedBits(words) for words in self.levels]

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return where ``rows`` would sort with ``symbols`` prepended, defaulting to their BWT symbols (LF mapping).

        The tree splits on the least significant bit first, so its leaves are in symbol order, like the rows. The
        final position of the descent therefore equals the symbol's rank plus the count of smaller symbols.
        """
        for level, bits in enumerate(self._tree):
            row_bits, ones = bits.read(rows)
            zeros = self.length - bits.ones
            rows = np.where(
                row_bits if symbols is None else symbols & (1 << level),
                zeros + ones,
                rows - ones,
            )
        return rows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    length = len(symbols)
    alphabet_size = int(symbols.max()) + 1
    prefix_length = max(1, 62 // alphabet_size.bit_length())
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys *= alphabet_size
        keys[: max(length - offset, 0)] += symbols[offset:]

    suffixes = np.arange(length, dtype=np.int32)
    rank = np.empty(length, np.int32)
    tied = suffixes.copy()
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        is_run_start = arrays.run_starts(keys[order])
        rank[reordered] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * length
            + rank[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes
