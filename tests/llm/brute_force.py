"""Brute-force reference implementations of the corpus reports, computed on Python rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import xxhash
from tokenizers import Tokenizer


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input shorter than ``ngram_size`` yields a single shorter n-gram."""
    return [
        tuple(words[start : start + ngram_size])
        for start in range(max(len(words) - ngram_size + 1, bool(words)))
    ]


def connected_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def fingerprint(text: str | None, ngram_size: int = 4) -> int:
    hashes = [
        xxhash.xxh64(" ".join(ngram).encode(), seed=42).intdigest()
        for ngram in word_ngrams(tokenize_whitespace(text), ngram_size)
    ]
    hash_bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(hashes)))
            for bit in range(64)
        ),
        2,
    )


def simhash_groups(docs: list[dict], max_distance: int = 4) -> list[tuple]:
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    pairs = itertools.combinations(range(len(docs)), 2)
    component_ids = connected_component_ids(
        ids,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), component_ids))


def source_targets(docs: list[dict]) -> dict[str | None, tuple[int, float]]:
    """Return each source's size and target size, using weights 1, 2, 3 and a 3x upsampling cap."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(tokenize_whitespace(doc["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([1, 2, 3]),
        )
    )
    targets, budget = {}, sum(sizes.values())
    while weights:
        shares = {
            source: Fraction(budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        allocated = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
        targets, budget = targets | allocated, budget - sum(allocated.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }
    return {
        source: (sizes[source], float(target)) for source, target in targets.items()
    }


def embedding_groups(rows: list[dict], threshold: float = 0.9) -> list[tuple]:
    def is_valid_vector(vector: list | None) -> bool:
        return (
            bool(vector)
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )

    ids, edges = [row["vec_id"] for row in rows], []
    valid_vectors = {
        index: row["embedding"]
        for index, row in enumerate(rows)
        if is_valid_vector(row["embedding"])
    }
    for dim in {len(vector) for vector in valid_vectors.values()}:
        indices = [
            index for index, vector in valid_vectors.items() if len(vector) == dim
        ]
        normalized = np.array(
            [
                np.array(valid_vectors[index]) / math.hypot(*valid_vectors[index])
                for index in indices
            ]
        )
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(normalized @ normalized.T >= threshold, 1))
        ]
    degrees = Counter(itertools.chain(*edges))
    component_ids = connected_component_ids(ids, edges)
    return [
        (ids[i], degrees[i], component_ids[i], ids[i] == component_ids[i])
        for i in range(len(rows))
    ]


def tokenize_documents(
    docs: list[dict], tokenizer_path: str, eos_id: int = 1
) -> list[list[int]]:
    texts = [doc["text"] or "" for doc in docs]
    return [
        [*encoding.ids, eos_id]
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, False, False
        )
    ]


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def find_contamination(
    docs: list[dict], items: list[dict], ngram_size: int = 10
) -> list[tuple[set[int], set[str]]]:
    """Return the contaminated word positions and matching benchmark item ids for each document."""
    ngram_index, results = {}, []
    for item in items:
        for ngram in word_ngrams(tokenize_alphanumeric(item["text"]), ngram_size):
            ngram_index.setdefault(ngram, set()).add(item["item_id"])
    lengths = {len(ngram) for ngram in ngram_index}
    for doc in docs:
        words = tokenize_alphanumeric(doc["text"])
        positions = set()
        item_ids = set()
        for start, length in itertools.product(range(len(words)), lengths):
            ngram = tuple(words[start : start + length])
            if ngram in ngram_index:
                positions.update(range(start, start + len(ngram)))
                item_ids.update(
                    str(item_id)
                    for item_id in ngram_index[ngram]
                    if item_id is not None
                )
        results.append((positions, item_ids))
    return results


def base_license_phrases(docs: list[dict]) -> list[tuple]:
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    phrases = {label: phrase.split() for label, phrase in phrases.items()}
    results = []
    for doc in docs:
        words = tokenize_alphanumeric(doc["text"])
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        ]
        first_last_offsets = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        results.append(
            (
                doc["doc_id"],
                len(words),
                len(matches),
                *first_last_offsets,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    return results
