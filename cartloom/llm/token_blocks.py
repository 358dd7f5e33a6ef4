"""Block format for token files. Each block holds whole documents whose token ids are entropy-coded together.

All numbers are little-endian. Each block can be decoded independently, given the shared frequency table.

======================  ==========================================================================
``CLT1``                4 bytes
header                  5 x uint32: document, lane and word counts, table CRC-32, token id CRC-32
document ids            int64 each; 0 where the id is null
lane states             uint64 each
document lengths        uint32 each, in tokens
encoded words           uint32 each
id validity flags       1 byte per document
checksum                CRC-32 of everything above
======================  ==========================================================================
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartloom.llm import rans

_MAGIC = b"CLT1"
_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")
_SECTION_TYPES = ("<i8", "<u8", "<u4", "<u4", "?")


class DamagedBlock(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class Block(NamedTuple):
    """A decoded block: document ids, per-document token counts and the concatenated tokens."""

    doc_ids: pa.Int64Array
    lengths: np.ndarray
    tokens: np.ndarray


def checksum(values: np.ndarray) -> int:
    """Compute the CRC-32 of ``values`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(values.astype("<u4"))


def pack(block: Block, table: rans.FrequencyTable) -> bytes:
    """Serialize ``block`` to bytes."""
    states, words = rans.encode(block.tokens, table)
    counts = len(block.lengths), len(states), len(words)
    sections = (
        block.doc_ids.fill_null(0),
        states,
        block.lengths,
        words,
        block.doc_ids.is_valid(),
    )
    content = _HEADER.pack(
        _MAGIC, *counts, checksum(table.frequencies), checksum(block.tokens)
    ) + b"".join(
        np.asarray(section).astype(dtype).tobytes()
        for section, dtype in zip(sections, _SECTION_TYPES)
    )
    return content + _CHECKSUM.pack(zlib.crc32(content))


def unpack(data: bytes, table: rans.FrequencyTable) -> Block:
    """Deserialize a block produced by ``pack``, verifying checksums before and after decoding."""
    content = memoryview(data)[: -_CHECKSUM.size]
    if not data.startswith(_MAGIC) or data[len(content) :] != _CHECKSUM.pack(
        zlib.crc32(content)
    ):
        raise DamagedBlock("The block's bytes do not match their checksum.")
    _, num_docs, num_lanes, num_words, table_checksum, token_checksum = (
        _HEADER.unpack_from(content)
    )
    if table_checksum != checksum(table.frequencies):
        raise DamagedBlock("The block was coded with another frequency table.")

    sections, offset = [], _HEADER.size
    for dtype, count in zip(
        _SECTION_TYPES, (num_docs, num_lanes, num_docs, num_words, num_docs)
    ):
        sections.append(np.frombuffer(content, dtype, count, offset))
        offset += sections[-1].nbytes
    doc_ids, states, lengths, words, has_id = sections
    tokens = rans.decode(states, words, int(lengths.sum()), table)
    if token_checksum != checksum(tokens):
        raise DamagedBlock("The decoded ids do not match their checksum.")
    return Block(pa.array(doc_ids, mask=~has_id), lengths.astype(np.int64), tokens)
