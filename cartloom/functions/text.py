"""Unicode-aware case conversion, normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    java_method,
    lit,
    regexp_extract_all,
)


def lower(text: Column) -> Column:
    """Lowercase ``text`` using Unicode rules, regardless of the JVM locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper(text: Column) -> Column:
    """Uppercase ``text`` using Unicode rules, regardless of the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def fold(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC and lowercase it. Null becomes an empty string.

    Spark has no normalization function but bundles ICU, so this runs entirely in the JVM.
    """
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(text, lit("")),
        lit(False),
    )
    return lower(normalized)


def words(text: Column) -> Column:
    """Tokenize normalized, lowercased ``text`` into maximal sequences of letters, preserving order."""
    return regexp_extract_all(fold(text), lit(r"\p{L}+"), 0)
