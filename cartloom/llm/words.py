"""Word tokenization rules, as Spark expressions and byte translation tables.

An *alphanumeric token* is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The rule
needs no Unicode tables, so results are consistent across JVM and Python versions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

_PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes that map to a space are word delimiters; all other bytes are normalized to their mapped value.
ALNUM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
WHITESPACE_TRANSLATION_TABLE = bytes(
    32 if bytes([code]).isspace() else code for code in range(256)
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_alphanumeric(text: Column) -> Column:
    """Return the alphanumeric tokens of ``text`` in order, or an empty array for null."""
    return regexp_extract_all(
        lower_ascii(coalesce(text, lit(""))), lit(_PLAIN_WORD_PATTERN), 0
    )


def count_spaced_words(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(_WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )
