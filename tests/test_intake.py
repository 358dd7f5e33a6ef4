"""Tests for streaming ingestion of multiline and column-reordered CSVs. Files and malformed quotes are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from cartloom.schemas import ITEMS, REVIEWS
from cartloom.sources import files
from cartloom.sources.extracts import CsvFiles, CsvFormat
from cartloom.streaming.intake import CsvIntake
from cartloom.streaming.job import await_all, csv_stream
from cartloom.streaming.sales import ItemLoad
from tests.comparing import assert_same_rows

MULTILINE = CsvFormat(multiline=True)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_unclosed_quote_does_not_drop_other_records(spark, tmp_path, landing):
    lines = [
        "header",
        'r1,o1,5,,tv 32" ok',
        'r2,o2,4,,"two',
        'lines"',
        'r3,o3,3,,"never closed',
        "r4,o4,2,,fine",
    ]
    (landing / "reviews [1] 50%.csv").write_text("\n".join(lines))
    (landing / "empty.csv").touch()
    intake = CsvIntake(spark, f"{tmp_path}/intake", REVIEWS, MULTILINE)
    await_all([intake.start(str(landing), files_per_batch=1)])
    expected = [
        ("r1", 'tv 32" ok'),
        ("r2", "two\nlines"),
        ("r3", "never closed"),
        ("r4", "fine"),
    ]
    assert_same_rows(
        intake.read().select("review_id", "review_comment_message"), expected
    )


@pytest.mark.parametrize("renamed", [False, True])
def test_batch_is_written_exactly_once_on_failure_around_rename(
    spark, tmp_path, landing, monkeypatch, renamed
):
    original_rename = files.rename

    def failing_rename(*args):
        if renamed:
            original_rename(*args)
        raise RuntimeError("killed by the test")

    (landing / "1.csv").write_text("header\no1\no1\n")
    intake = CsvIntake(spark, f"{tmp_path}/intake", ITEMS, MULTILINE)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed by the test"
    ):
        patch.setattr(files, "rename", failing_rename)
        await_all([intake.start(str(landing))])
    assert intake.read().count() == (2 if renamed else 0)
    await_all([intake.start(str(landing))])
    assert_same_rows(intake.read().select("order_id"), [("o1",), ("o1",)])


def test_downstream_job_consumes_intake_and_stops_on_intake_failure(
    spark, tmp_path, landing, monkeypatch
):
    intake = CsvIntake(
        spark, f"{tmp_path}/intake", ITEMS, CsvFormat(by_name=True), every="1 second"
    )
    job = ItemLoad(spark, f"{tmp_path}/job", every="1 second", state_partitions=2)
    queries = [intake.start(str(landing)), job.start(intake.stream())]
    try:
        (tmp_path / "swapped.csv").write_text("price,order_id\n7.5,o1\n")
        (landing / "1.csv").hardlink_to(tmp_path / "swapped.csv")
        for query in queries:
            query.processAllAvailable()
        assert_same_rows(job.read().select("order_id", "price"), [("o1", 7.5)])

        monkeypatch.delattr(files, "rename")
        (landing / "2.csv").hardlink_to(tmp_path / "swapped.csv")
        with pytest.raises(StreamingQueryException, match="rename"):
            await_all(queries)
        assert not any(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize("csv_format", [MULTILINE, CsvFormat(by_name=True)])
def test_csv_stream_rejects_unsupported_formats(spark, landing, csv_format):
    with pytest.raises(ValueError, match="CsvIntake"):
        csv_stream(spark, str(landing), ITEMS, csv_format=csv_format)


def test_glob_characters_in_file_names_are_treated_literally(spark, landing):
    (landing / "order_items[1].csv").write_text("header\no1\n")
    (landing / "order_items1.csv").write_text("header\no2\n")
    assert_same_rows(
        CsvFiles(spark, str(landing)).read(ITEMS).select("order_id"), [("o1",), ("o2",)]
    )
