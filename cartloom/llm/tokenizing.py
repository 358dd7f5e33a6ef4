"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartloom.llm import arrays
from cartloom.llm.word_arrays import find_vocabulary_indices, split_words
from cartloom.llm.words import WHITESPACE_TRANSLATION_TABLE

# Tokenizer steps that never operate across whitespace boundaries.
_WORD_LOCAL_STEPS = {
    "NFC",
    "NFD",
    "Lowercase",
    "StripAccents",
    "Whitespace",
    "WhitespaceSplit",
    "Punctuation",
    "Digits",
}
# Pre-tokenization pattern used by tokenizers with end-of-word suffixes. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 2000


class Encoder:
    """Batch encoder that produces exactly the tokenizer's ids, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then tokenized once and cached, which is many times faster than tokenizing the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.by_word = _drops_white_space(json.loads(definition))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text. Nulls are treated as empty."""
        if not self.by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                itertools.chain.from_iterable(encoding.ids for encoding in encodings),
                np.int32,
            )
            return ids, np.array([len(encoding) for encoding in encodings], np.int64)
        words = split_words(texts, WHITESPACE_TRANSLATION_TABLE)
        ids = self._look_up(words.vocabulary).take(words.codes)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[arrays.offsets(words.counts)]
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return token ids for distinct ``words``. A full cache just stops growing, as frequent words appear early."""
        indices = find_vocabulary_indices(self._known_words, words)
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))

        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._tokenize, chunks)])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _tokenize(self, words: pa.BinaryArray) -> pa.ListArray:
        decoded_words = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return arrays.to_lists(np.array(encoding.ids, np.int32), counts)


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder for a JSON tokenizer definition, reusing its word cache across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _drops_white_space(definition: dict) -> bool:
    """Return whether the tokenizer is known to split on whitespace, discard it, and encode each word independently."""
    steps = [
        *_flatten_steps(definition["normalizer"], "normalizers"),
        *_flatten_steps(definition["pre_tokenizer"], "pretokenizers"),
    ]
    if definition["model"].get("dropout") or any(
        token["content"].split() != [token["content"]]
        for token in definition["added_tokens"]
    ):
        return False
    for step in steps:
        if step == _WORD_SPLIT_STEP or step["type"].startswith("Whitespace"):
            return all(other_step["type"] != "Metaspace" for other_step in steps)
        if step != _COLLAPSE_WHITESPACE_STEP and step["type"] not in _WORD_LOCAL_STEPS:
            return False
    return False


def _flatten_steps(stage: dict | None, steps_key: str) -> list[dict]:
    if stage is None:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]
