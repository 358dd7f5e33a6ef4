"""Vectorized word splitting for Arrow text arrays, using the byte translation tables in ``words``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartloom.llm import arrays


class Words(NamedTuple):
    """Dictionary-encoded words of a batch: the vocabulary, each word's index into it, and the word count per text."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply the byte ``translation_table`` to ``texts`` and split on spaces. Nulls produce no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, lengths = arrays.from_binaries(padded)
    translated = data.tobytes().translate(translation_table)
    starts, ends = word_bounds(translated)
    words = arrays.to_binaries(
        np.frombuffer(translated.translate(None, b" "), np.uint8), ends - starts
    )
    encoded = words.dictionary_encode()
    counts = np.diff(np.searchsorted(starts, arrays.offsets(lengths)))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) offsets of each run of non-space bytes."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != 32, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def find_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each of the distinct ``words`` in a much larger ``vocabulary``, or -1 if not found."""
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    vocabulary_indices = np.full(len(words), -1)
    vocabulary_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
        word_indices >= 0
    )
    return vocabulary_indices
