"""Tests for parsing and validating raw CSV extracts. All malformed data here is synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index, translate

from cartloom.catalog.queries import category_translation
from cartloom.plans.ingest import ingest
from cartloom.plans.queries import warehouse_full_refresh
from cartloom.quality.extract_files import check_records, quarantine_extracts
from cartloom.quality.tables import quarantine_orders
from cartloom.schemas import CUSTOMERS, EXTRACTS, LINES, ORDERS, PRODUCTS, REVIEWS
from cartloom.sources.extracts import CsvFiles, CsvFormat, LandedLines
from cartloom.sources.landed_lines import assemble_records, data_lines
from cartloom.sources.queries import scan_order_reviews
from cartloom.sources.store import read_table
from cartloom.sources.tables import Shop
from tests.building import (
    parse_timestamp,
    make_landed_lines,
    make_dataframe,
    read_shop,
    write_shop,
)
from tests.comparing import assert_same_rows
from tests.small_shop import TABLES

MULTILINE = CsvFormat(multiline=True)
MULTILINE_COMMENT_CSV = 'header\r\nr1,o1,5,,"one, ""two""\r\n\r\nthree\\",2018-01-02,2018-01-03 04:05:06\r\n'


@pytest.fixture(params=["files", "landed lines"])
def read(request, spark, tmp_path):
    """Return a function that parses one file's content, parametrized over both extract sources."""

    def read_content(dataset, content, csv_format=CsvFormat()):
        if request.param == "files":
            (tmp_path / f"{dataset.name}.csv").write_bytes(content.encode())
            return CsvFiles(spark, str(tmp_path), csv_format).read(dataset)
        return LandedLines(
            make_dataframe(spark, LINES, make_landed_lines(dataset.name, "f", content)),
            csv_format,
        ).read(dataset)

    return read_content


def test_maps_columns_by_position_and_preserves_text(read):
    content = '\ufeffb,a\r\nc1,u1,00123," Rio, ""Sul"" ",sp,extra\r\n\r\n   \r\n#c2,""\r\nc3,,,x'
    expected = [
        ("c1", "u1", "00123", ' Rio, "Sul" ', "sp"),
        ("#c2", None, None, None, None),
        ("c3", None, None, "x", None),
    ]
    assert_same_rows(read(CUSTOMERS, content), expected)


def test_maps_columns_by_header_name(read):
    header = '\ufeff"CUSTOMER_CITY",note, customer_id ,customer_state\r\n'
    content = header + '" Rio,\r\n""Sul"" ",x,c1,sp,extra\r\n\r\n,,c2\r\n'
    expected = [
        ("c1", None, None, ' Rio,\n"Sul" ', "sp"),
        ("c2", None, None, None, None),
    ]
    assert_same_rows(
        read(CUSTOMERS, content, CsvFormat(multiline=True, by_name=True)), expected
    )


def test_large_multiline_file_is_split_across_partitions(
    spark, configure, many_partitions, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    header, record = MULTILINE_COMMENT_CSV.split("\n", 1)
    (tmp_path / "order_reviews_small.csv").write_bytes(MULTILINE_COMMENT_CSV.encode())
    records = "".join(record.replace("r1", f"r{i}") for i in range(500))
    (tmp_path / "order_reviews_large.csv").write_bytes(f"{header}\n{records}".encode())

    reviews_df = CsvFiles(spark, str(tmp_path), MULTILINE).read(REVIEWS)
    assert_same_rows(
        reviews_df,
        spark.read.csv(
            str(tmp_path), REVIEWS.schema, escape='"', header=True, multiLine=True
        ),
    )
    partition_sizes = [
        row["count"]
        for row in reviews_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 501 and max(partition_sizes) < 150


def test_unparseable_number_nulls_only_its_field(read):
    content = "header\np1,toys,4.0,3 un,99999999999,+7,-0,2147483647,2147483648\n"
    assert_same_rows(
        read(PRODUCTS, content),
        [("p1", "toys", None, None, None, 7, 0, 2147483647, None)],
    )


def test_timestamps_are_parsed_without_time_zone(read):
    content = "header\no1,c1,s,2017-10-15 00:30:00,2017-10-15,2018-02-30 10:15:00,0000-00-00 00:00:00,soon\n"
    expected = [
        (
            "o1",
            "c1",
            "s",
            parse_timestamp("2017-10-15 00:30"),
            parse_timestamp("2017-10-15"),
            None,
            None,
            None,
        )
    ]
    assert_same_rows(read(ORDERS, content), expected)


@pytest.mark.parametrize(
    "csv_format", [CsvFormat(), MULTILINE], ids=["by line", "multiline"]
)
def test_integer_is_not_parsed_as_timestamp(read, csv_format):
    content = "header\no1,c1,s,1234,-1234,99999,0000,2018-01-02 03:04:05.250000\n"
    expected = [
        (
            "o1",
            "c1",
            "s",
            None,
            None,
            None,
            None,
            parse_timestamp("2018-01-02 03:04:05.250"),
        )
    ]
    assert_same_rows(read(ORDERS, content, csv_format), expected)


def test_single_line_mode_splits_record_at_embedded_newline(read):
    expected = [
        ("r1", "o1", 5, None, 'one, "two"', None, None),
        ('three\\"', "2018-01-02", None, None, None, None, None),
    ]
    assert_same_rows(read(REVIEWS, MULTILINE_COMMENT_CSV), expected)


def test_multiline_mode_preserves_embedded_newlines(read):
    expected = [
        (
            "r1",
            "o1",
            5,
            None,
            'one, "two"\n\nthree\\',
            parse_timestamp("2018-01-02"),
            parse_timestamp("2018-01-03 04:05:06"),
        )
    ]
    assert_same_rows(read(REVIEWS, MULTILINE_COMMENT_CSV, MULTILINE), expected)


def test_multiline_mode_skips_empty_lines_but_keeps_whitespace_lines(read):
    assert_same_rows(
        read(CUSTOMERS, "header\n\n  \nc1\n", MULTILINE).select("customer_id"),
        [("  ",), ("c1",)],
    )


def test_long_comment_is_not_truncated(read):
    comment = "word, " * 50_000 + "\nend"
    assert (
        read(REVIEWS, f'header\nr1,o1,5,,"{comment}",,\n', MULTILINE)
        .first()
        .review_comment_message
        == comment
    )


def test_keep_empty_text_distinguishes_quoted_empty_string_from_null(read):
    result_df = read(CUSTOMERS, 'header\nc1,"",,"",\n', CsvFormat(keep_empty_text=True))
    assert_same_rows(result_df, [("c1", "", None, "", None)])


def test_missing_extract_raises_error_with_dataset_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders"):
        CsvFiles(spark, str(tmp_path)).read(ORDERS)


def write_files(data_dir, output_dir):
    """Reconstruct the original CSV files from the landed lines in ``data_dir``."""
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_shop(data_dir)["extract_lines"], key=lambda line: line["line_no"]
    ):
        lines_by_file[line["file_name"]].append(line["line_text"] + "\n")
    for file_name, lines in lines_by_file.items():
        (output_dir / file_name).write_bytes("".join(lines).encode())


def test_ingest_assigns_line_numbers_across_input_splits(
    spark, configure, medium_shop, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_files(medium_shop, tmp_path)
    extracts = CsvFiles(spark, str(tmp_path), MULTILINE)
    assert ingest(extracts, f"{tmp_path}/tables") == [
        dataset.table for dataset in (*EXTRACTS, LINES)
    ]

    ingested = Shop(spark, f"{tmp_path}/tables")
    # Spark's text reader drops a file's byte-order mark.
    expected_df = Shop(spark, medium_shop).lines.withColumn(
        "line_text", translate("line_text", "\ufeff", "")
    )
    assert_same_rows(
        ingested.lines.withColumn("file_name", substring_index("file_name", "/", -1)),
        expected_df,
    )
    assert_same_rows(ingested.reviews, extracts.read(REVIEWS))


def test_csv_files_and_landed_lines_return_same_rows(spark, medium_shop, tmp_path):
    write_files(medium_shop, tmp_path)
    lines_df = Shop(spark, medium_shop).lines
    for dataset in EXTRACTS:
        csv_format = CsvFormat(multiline=dataset is REVIEWS)
        csv_df = CsvFiles(spark, str(tmp_path), csv_format).read(dataset)
        assert_same_rows(LandedLines(lines_df, csv_format).read(dataset), csv_df)
    assert_same_rows(
        scan_order_reviews(spark, medium_shop), scan_order_reviews(spark, str(tmp_path))
    )


def test_translation_lookup_accepts_csv_with_bom(spark, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_bytes(
        "\ufefflocal,english\r\nunused,x\r\ntoys,playthings".encode()
    )
    result_df = category_translation(
        spark, write_shop(tmp_path / "tables", TABLES), str(lookup_path)
    )
    expected = [
        ("p1", "toys", "playthings", True),
        ("p2", "audio", "audio", False),
        ("p3", None, None, False),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_records_are_assembled_across_block_boundaries(
    spark, many_partitions, block_lines
):
    rng, landed_lines, expected = random.Random(block_lines), [], []
    for file_name in "abcdef":
        texts = rng.choices(["", "x,y", 'x,"y', '"a""b"', '"', " "], k=40)
        line_numbers = sorted(rng.sample(range(2, 70), len(texts)))
        landed_lines += [
            dict(dataset="d", file_name=file_name, line_no=n, line_text=t)
            for n, t in zip(line_numbers, texts)
        ]
        pending = []
        for line_no, text in zip(line_numbers, texts):
            pending.append((line_no, text))
            record = "\n".join(text for _, text in pending)
            if record.count('"') % 2 == 0:
                expected += [(file_name, pending[0][0], None, record)] if record else []
                pending = []
        expected += (
            [(file_name, pending[0][0], "open_quote", record)] if pending else []
        )

    fragments = defaultdict(list)
    lines_df = data_lines(make_dataframe(spark, LINES, landed_lines))
    for row in (
        assemble_records(lines_df, block_lines=block_lines).orderBy("piece").collect()
    ):
        fragments[row.file_name, row.line_no, row.flaw].append(row.text)
    assert any(error for _, _, error, _ in expected)
    assert_same_rows(
        [(*record_key, "\n".join(texts)) for record_key, texts in fragments.items()],
        expected,
    )


def test_long_record_stays_fragmented_only_on_field_count_mismatch(spark):
    content = 'header\n"a\nb,,\nc",x,"\nd\ne"\nc1,u1,1,"a,\nb\nc\nd\ne",sp\n'
    lines_df = data_lines(
        make_dataframe(spark, LINES, make_landed_lines("customers", "f", content))
    )
    checked_df = check_records(
        assemble_records(lines_df, block_lines=2, fields=5), CUSTOMERS
    )
    fragments = [
        (2, "field_count", i, text, None)
        for i, text in enumerate(['"a\nb,,', 'c",x,"\nd', 'e"'])
    ]
    result_df = checked_df.select(
        "line_no", "reason", "piece", "raw_text", "row.customer_city"
    )
    assert_same_rows(result_df, [*fragments, (7, None, 0, None, "a,\nb\nc\nd\ne")])


def test_unclosed_quote_does_not_consume_subsequent_rows(read):
    content = 'header\nr1,o1,5,,"cut\nr2,o2,4\nr3,o3,3,,"two\nlines"\nr4,o4,2,,"cut\nr5,o5,1\n'
    expected = [
        ("r1", "cut"),
        ("r2", None),
        ("r3", "two\nlines"),
        ("r4", "cut"),
        ("r5", None),
    ]
    assert_same_rows(
        read(REVIEWS, content, MULTILINE).select("review_id", "review_comment_message"),
        expected,
    )


@pytest.mark.parametrize("third", ["one line", "two\nlines"])
def test_quote_inside_unquoted_field_is_literal(read, third):
    messages = ['tv 32" ok', "fine", third, 'tv 40"', "good"]
    fields = [f'"{message}"' if message is third else message for message in messages]
    content = "header\n" + "".join(f"r,o,5,,{field},,\n" for field in fields)
    assert_same_rows(
        read(REVIEWS, content, MULTILINE).select("review_comment_message"),
        zip(messages),
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_supports_backslash_escaped_quotes(read, multiline):
    whitespace = "\n" if multiline else " "
    content = f'header\nc1,u1,1,"say \\",{whitespace}\\"hi\\\\",sp\nc2\n'
    expected = [
        ("c1", "u1", "1", f'say ",{whitespace}"hi\\', "sp"),
        ("c2", None, None, None, None),
    ]
    assert_same_rows(
        read(CUSTOMERS, content, CsvFormat(multiline, escape="\\")), expected
    )


@pytest.mark.parametrize("block_lines", [1, 4, 1000])
def test_malformed_quotes_across_block_boundaries_do_not_drop_valid_records(
    spark, many_partitions, block_lines
):
    well_formed = [
        "{},plain",
        '{},"a, b",c',
        '{},"",x',
        '"{}","a\n\nb ""c""",d',
        '{},"a\n""\n","b\nc"',
        '{},", x"',
    ]
    malformed = [
        '{},tv 32" ok,x',
        '{},a"b"c"d,x',
        '{},"never closed,x',
        '{},"a"b,c',
        '{}, "late',
    ]
    rng = random.Random(block_lines)
    templates = rng.choices(well_formed + malformed, k=400)
    content = "\n".join(
        ["header", *(template.format(i) for i, template in enumerate(templates))]
    )
    lines_df = data_lines(
        make_dataframe(spark, LINES, make_landed_lines("d", "f", content))
    )
    rows = (
        assemble_records(lines_df, MULTILINE.quoting, block_lines)
        .orderBy("line_no", "piece")
        .collect()
    )
    actual = [
        text
        for row in rows
        for text in (row.text.split("\n") if row.flaw else [row.text])
    ]
    assert actual == [template.format(i) for i, template in enumerate(templates)]


def test_refresh_counts_customers_with_quote_in_city_name(spark, tmp_path):
    cities = ['d"Oeste', "Rio", 'Olho d"Agua', "Sul"]
    customers = "".join(f"c{i},u{i},1,{city},sp\n" for i, city in enumerate(cities))
    orders = "".join(f"o{i},c{i},delivered,2018-01-01\n" for i in range(4))
    lines = make_landed_lines(
        "customers", "c", f"header\n{customers}"
    ) + make_landed_lines("orders", "o", f"header\n{orders}")
    totals_df = warehouse_full_refresh(
        spark, write_shop(tmp_path, {"extract_lines": lines})
    )
    assert_same_rows(
        totals_df, [("sales", 0, 0.0), ("review", 0, 0.0), ("churn", 1, 4.0)]
    )


def test_quarantine_routes_each_record_to_one_table_and_is_idempotent(spark, tmp_path):
    errors_by_record = {
        '"r1",o1,"-5",,"a,\n""b""",2018-01-02,': None,
        "r2,o2,+5,,,2018-02-30,": ("bad_value", "review_score"),
        "r3,o3,5,,,2018-01-02 ,": ("bad_value", "review_creation_date"),
        'r4,o4,"5\n",,,,': ("bad_value", "review_score"),
        "r5,o5,5,,,,2018-01-02 24:00:00": ("bad_value", "review_answer_timestamp"),
        " ": ("field_count", None),
        'r6,o6,5,,"never\nclosed,,': ("open_quote", None),
    }
    lines_df = make_dataframe(
        spark,
        LINES,
        make_landed_lines(
            "order_reviews", "f", "header\n\n" + "\n".join(errors_by_record)
        ),
    )
    for _ in range(2):
        errors_df = quarantine_extracts(lines_df, str(tmp_path))

    assert sorted(row.line_no for row in errors_df.collect()) == [5, 6, 7, 9, 10, 11]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/quarantine").select(
            "raw_text", "reason", "bad_column"
        ),
        [(text, *error) for text, error in errors_by_record.items() if error],
    )
    valid_rows = [
        ("r1", "o1", -5, None, 'a,\n"b"', parse_timestamp("2018-01-02"), None)
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/order_reviews"), valid_rows)
    assert read_table(spark, f"{tmp_path}/shop_orders").schema == ORDERS.schema


def test_every_order_row_is_either_valid_or_quarantined(spark, odd_shop, tmp_path):
    orders_df = Shop(spark, odd_shop).orders
    quarantine_orders(orders_df, str(tmp_path))
    valid_df, quarantined_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("checked", "quarantine")
    )
    assert (
        not valid_df.isEmpty()
        and quarantined_df.filter("size(broken_rules) = 0").isEmpty()
    )
    assert_same_rows(valid_df.union(quarantined_df.drop("broken_rules")), orders_df)
