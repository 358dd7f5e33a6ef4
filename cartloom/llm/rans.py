"""Static range asymmetric numeral systems (Duda, 2013) with interleaved coders (Giesen, 2014).

Symbol ``i`` belongs to lane ``i % num_lanes``. Each lane has a 64-bit state and emits 32-bit words to a shared
stream on renormalization, so each step encodes one symbol per lane with a few vectorized operations.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from cartloom.llm import arrays

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Symbol frequencies quantized to ``2 ** bits`` slots. Symbols with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        offsets = arrays.offsets(frequencies)
        self.bits = int(offsets[-1]).bit_length() - 1
        if not 0 < self.bits < 31 or offsets[-1] != 1 << self.bits:
            raise ValueError(
                "The frequencies must add up to a power of two below 2**31."
            )
        self.starts = offsets[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate slots in proportion to ``counts``, with at least one for each observed symbol."""
        num_slots = 1 << max(16, (len(counts) - 1).bit_length() + 4)
        observed = counts > 0
        frequencies = (
            counts / max(counts.sum(), 1) * (num_slots - observed.sum())
        ).astype(np.int64) + observed
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_at(self) -> np.ndarray:
        """Lookup table from slot to symbol."""
        return arrays.parent_indices(self.frequencies.astype(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``symbols`` and return the final lane states (the decoder's initial states) and the word stream."""
    num_lanes = max(1, len(symbols) // _SYMBOLS_PER_LANE)
    states = np.full(num_lanes, _STATE_LOWER_BOUND)
    word_chunks = [np.empty(0, np.uint32)]
    bits = np.uint64(table.bits)
    renorm_shift = np.uint64(63 - table.bits)
    for start in reversed(range(0, len(symbols), num_lanes)):
        step_symbols = symbols[start : start + num_lanes].astype(np.intp)
        state = states[: len(step_symbols)]
        frequency = table.frequencies[step_symbols]
        if not frequency.all():
            raise ValueError("A symbol is missing from the frequency table.")
        renorm_lanes = np.flatnonzero(state >= frequency << renorm_shift)
        word_chunks.append(state[renorm_lanes].astype(np.uint32))
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << bits) + remainder + table.starts[step_symbols]
    return states, np.concatenate(word_chunks[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``count`` symbols from the ``states`` and ``words`` produced by ``encode``."""
    states = states.astype(np.uint64)
    symbols = np.empty(count, np.int32)
    offset = 0
    bits = np.uint64(table.bits)
    slot_mask = np.uint64((1 << table.bits) - 1)
    for start in range(0, count, len(states)):
        state = states[: count - start]
        slot = state & slot_mask
        symbols[start : start + len(state)] = step_symbols = table.symbol_at[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[step_symbols] * (state >> bits)
            + slot
            - table.starts[step_symbols]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
            offset : offset + len(renorm_lanes)
        ]
        offset += len(renorm_lanes)
    if offset != len(words) or (states != _STATE_LOWER_BOUND).any():
        raise ValueError("The words do not decode under this frequency table.")
    return symbols
