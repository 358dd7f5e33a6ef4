"""Expressions on raw CSV text, mostly strict validation for errors that Spark's permissive reader ignores."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType

from cartloom.functions.text import lower
from cartloom.schemas import DOUBLE, INT, TEXT, TIMESTAMP

# Possessive quantifiers keep matching linear and avoid stack overflows on long comment fields.
_FIELD_AND_COMMA = r'((?:[^",]++|"[^"]*+")*+),'

# The only formats that an extract may use for each data type.
_TYPE_PATTERNS = {
    INT: r"-?[0-9]+",
    DOUBLE: r"-?[0-9]+(\.[0-9]+)?",
    TIMESTAMP: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Readers also accept timestamps with a T separator, without seconds, or with fractional seconds.
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"


class QuoteTransition(NamedTuple):
    """How a line changes the CSV parser's quote state.

    For a line that starts outside quotes, ``opens`` is true if it ends inside them. For one that starts inside quotes,
    ``continues`` is true if it belongs to the current record, and ``stays`` is true if it ends inside quotes.
    """

    opens: Column
    stays: Column
    continues: Column


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing carriage return left by a Windows (CRLF) line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def quotes_by_parity(line: Column) -> QuoteTransition:
    """Compute the transition with every quote toggling the quote state. Validation uses this to detect stray quotes."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    is_odd = quote_count.bitwiseAND(1) == 1
    return QuoteTransition(is_odd, ~is_odd, lit(True))


def field_quote_transition(line: Column, escape: str = '"') -> QuoteTransition:
    """Compute the transition when only a leading quote opens a field, so a mid-field inch mark is literal text.

    An unterminated field is detected when the next quote is not at the end of a field, or when the line containing
    it is well-formed only as a standalone record. That line then starts a new record.
    """
    body_pattern = _quoted_text_pattern(escape)

    def ends_inside_quotes(text: Column) -> Column:
        return text.rlike(
            rf'\A(?:(?:"{body_pattern}"|(?!"))[^,]*+,)*+"{body_pattern}\z'
        )

    def is_well_formed(text: Column) -> Column:
        return text.rlike(
            rf'\A(?:(?:"{body_pattern}"|[^",]*+),)*+(?:"{body_pattern}"?|[^",]*+)\z'
        )

    has_quote = line.contains('"')
    prefixed_line = concat(lit('"'), line)
    opens = has_quote & ends_inside_quotes(line)
    is_continuation = line.rlike(rf'\A{body_pattern}(?:",|"?\z)') & (
        is_well_formed(prefixed_line) | ~is_well_formed(line)
    )
    return QuoteTransition(
        opens,
        ~has_quote
        | when(is_continuation, ends_inside_quotes(prefixed_line)).otherwise(opens),
        ~has_quote | is_continuation,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, or return null if invalid. The format check stops Spark from reading a number as a year."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_header(header: Column) -> Column:
    """Parse a header into lowercase column names, stripping quotes, surrounding spaces and any byte-order mark."""
    names = split(translate(header, '\ufeff\r"', ""), ",", -1)
    return transform(names, lambda name: lower(trim(name)))


def split_fields(record: Column) -> Column:
    """Split a record with balanced quotes into fields, preserving their enclosing quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, ",", -1)
    )


def split_fields_lenient(record: Column, escape: str = '"') -> Column:
    """Split like ``split_fields``, but match the readers: a field is quoted only if it starts with a quote."""
    return regexp_extract_all(
        concat(record, lit(",")),
        lit(f'((?:"{_quoted_text_pattern(escape)}")?+[^,]*+),'),
        1,
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes, unescape doubled quotes and convert an empty value to null."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(is_quoted, unescaped).otherwise(field), lit(""))


def is_parseable(value: Column, data_type: DataType) -> Column:
    """Check whether ``value`` is null or a valid ``data_type`` value in the expected format."""
    if data_type == TEXT:
        return lit(True)
    return value.isNull() | (
        value.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
        & value.try_cast(data_type).isNotNull()
    )


def _quoted_text_pattern(escape: str) -> str:
    """Build a regex that matches the contents of a quoted field."""
    escape_pattern = rf"\x{{{ord(escape):x}}}"
    return (
        '(?:[^"]++|"")*+'
        if escape == '"'
        else f'(?:[^"{escape_pattern}]++|{escape_pattern}["{escape_pattern}]?+|"")*+'
    )
