"""Tests that column expressions match their plain Python equivalents. The garbled text is synthetic."""

import csv
import datetime as dt
import io
import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from pyspark.sql.functions import col, lit, transform

from cartloom.functions.amounts import is_finite, to_cents
from cartloom.functions.csv_fields import split_fields, unquote
from cartloom.functions.text import words
from cartloom.functions.times import hour_start, hours_between, month_start
from tests.building import parse_timestamp


def evaluate(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\n\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(["x", '",' * 100_000, "", ""])

    def to_csv(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = evaluate(
        spark,
        lambda text: transform(split_fields(text), unquote),
        "string",
        map(to_csv, records),
    )
    assert parsed == [[field or None for field in fields] for fields in records]


def test_words_extracts_letter_sequences_after_nfc_normalization_and_lowercasing(spark):
    rng = random.Random(1)
    alphabet = "aEIç\u0301\u0303\u0130ßЖ漢\U0001d49c\U0001f600 _-'3\n"
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(500)]
    normalized = [unicodedata.normalize("NFC", text).lower() for text in texts]
    expected = [
        ["".join(chars) for is_letter, chars in groupby(text, str.isalpha) if is_letter]
        for text in normalized
    ]
    assert evaluate(spark, words, "string", [*texts, None]) == [*expected, []]


def test_to_cents_rounds_decimal_representation_half_up(spark):
    amounts = [
        whole + thousandths / 1000
        for whole in (0, 1, 2, 1234, 999_999_998)
        for thousandths in range(5, 1000, 10)
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert evaluate(spark, to_cents, "double", amounts) == expected


def test_is_finite_rejects_nan_and_infinity(spark):
    amounts = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, is_finite, "double", amounts) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    timestamps = [
        parse_timestamp("2017-10-15 00:30:00.5"),
        parse_timestamp("1969-12-31 23:59:59"),
    ]
    origin = lit("2017-10-14").cast("timestamp_ntz")

    def evaluate_on_timestamps(column_fn):
        return evaluate(spark, column_fn, "timestamp_ntz", timestamps)

    assert evaluate_on_timestamps(hour_start) == [
        parse_timestamp("2017-10-15 00:00"),
        parse_timestamp("1969-12-31 23:00"),
    ]
    assert evaluate_on_timestamps(month_start) == [
        dt.date(2017, 10, 1),
        dt.date(1969, 12, 1),
    ]
    expected_hours = [
        (ts - parse_timestamp("2017-10-14")).total_seconds() / 3600 for ts in timestamps
    ]
    assert (
        evaluate_on_timestamps(lambda ts: hours_between(origin, ts)) == expected_hours
    )
