"""End-to-end CLI tests, from arguments and environment variables to output tables."""

from pathlib import Path

import pytest

from cartloom.cli import STREAMS, main
from cartloom.registry import discover_queries
from cartloom.settings import (
    INPUT_ENV_VAR,
    PASSWORD_ENV_VAR,
    USER_ENV_VAR,
    WAREHOUSE_ENV_VAR,
    Settings,
)
from cartloom.sources.store import read_table
from cartloom.sources.tables import Shop
from cartloom.streaming.sales import LiveSalesMart
from tests.building import write_shop
from tests.comparing import assert_same_rows
from tests.small_shop import EXPECTED_MARTS, TABLES, write_extracts


def run(command):
    main(command.split())


def test_mart_job_reads_settings_from_environment(spark, tmp_path, monkeypatch):
    monkeypatch.setenv(INPUT_ENV_VAR, write_extracts(tmp_path / "in"))
    monkeypatch.setenv(WAREHOUSE_ENV_VAR, f"{tmp_path}/out")
    run("review-mart --table scores")
    run("churn-mart --as-of 2019-01-01 --lookback-days 10")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/scores"), EXPECTED_MARTS["review"]
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/churn_retention_summary"),
        [(5, "churned"), (2, "retained")],
    )


def test_refresh_builds_selected_mart_with_custom_file_globs(spark, tmp_path):
    input_dir = write_extracts(tmp_path / "in", name="export_{}_2018.csv")
    file_args = "--files orders=*_orders_* --files order_items=*_items_*"
    run(
        f"refresh --only sales --input {input_dir} {file_args} --warehouse {tmp_path}/out --run-dir {tmp_path}/run"
    )
    assert [path.name for path in (tmp_path / "out").iterdir()] == [
        "sales_freight_mart"
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/sales_freight_mart"), EXPECTED_MARTS["sales"]
    )


def test_supports_file_glob_template_and_case_insensitive_table_names(spark, tmp_path):
    input_dir = write_extracts(tmp_path / "in", name="export_{}_2018.csv")
    common_args = f"--input {input_dir} --files *_{{dataset}}_*.csv --escape \\ --warehouse {tmp_path}/out"
    run(f"review-mart {common_args} --table Public.Review_Scores")
    run(f"compare review {common_args} --table public.REVIEW_SCORES")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/public.review_scores"),
        EXPECTED_MARTS["review"],
    )


def test_compare_fails_only_when_published_table_differs(spark, tmp_path):
    common_args = f"--input {write_extracts(tmp_path / 'in')} --warehouse {tmp_path}/out --table old.churn"
    run(f"churn-mart {common_args}")
    run(f"compare churn {common_args} --by-name")
    with pytest.raises(SystemExit, match="old.churn differs"):
        run(f"compare churn {common_args} --as-of 2019-01-01")
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out/old.churn"), EXPECTED_MARTS["churn"]
    )


def test_queries_on_ingested_extracts_write_tables_and_results(spark, tmp_path):
    run(f"ingest --input {write_extracts(tmp_path / 'in')} --output {tmp_path}/tables")
    for name in ("order_fact", "extract_header_check"):
        run(f"query {name} --data {tmp_path}/tables --output {tmp_path}/out")
    assert (
        read_table(spark, f"{tmp_path}/out/results/extract_header_check")
        .filter("verdict = 'ok'")
        .count()
        == 5
    )
    assert read_table(spark, f"{tmp_path}/out/order_fact").count() == 9
    assert read_table(spark, f"{tmp_path}/out/results/order_fact").count() == 9


def test_stream_reads_csv_files_from_landing_dir(spark, tmp_path):
    write_extracts(tmp_path / "landing" / "order_items", ["order_items"])
    data_dir = write_shop(tmp_path / "in", TABLES)
    run(
        f"stream sales-mart --landing {tmp_path}/landing --data {data_dir} --output {tmp_path}/out"
    )
    assert_same_rows(
        LiveSalesMart(spark, f"{tmp_path}/out").read(), EXPECTED_MARTS["sales"]
    )


def test_stream_ingests_multiline_csv_files(spark, tmp_path):
    write_extracts(tmp_path / "landing" / "order_items", ["order_items"])
    data_dir = write_shop(tmp_path / "in", TABLES)
    run(
        f"stream sales-mart --multiline --landing {tmp_path}/landing --data {data_dir} --output {tmp_path}/out"
    )
    assert_same_rows(
        LiveSalesMart(spark, f"{tmp_path}/out").read(), EXPECTED_MARTS["sales"]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_is_wired_to_its_inputs(spark, medium_shop, tmp_path, name):
    stream_cls, input_datasets, _ = STREAMS[name]
    for dataset in input_datasets:
        Shop(spark, medium_shop).read(dataset).write.parquet(
            f"{tmp_path}/landing/{dataset.name}"
        )
    run(
        f"stream {name} --parquet --landing {tmp_path}/landing --data {medium_shop} --output {tmp_path}/out"
    )
    assert not stream_cls(spark, f"{tmp_path}/out").read().isEmpty()


def test_list_prints_one_line_per_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_readme_documents_every_query_and_stream():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name
        for name in (*discover_queries(), *STREAMS)
        if f"- `{name}`: " not in readme
    ] == []


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("sales-mart --input somewhere", WAREHOUSE_ENV_VAR),
        ("sales-mart --files invoices=*", "DATASET=GLOB"),
        ("churn-mart --lookback-days -1", "0 or more"),
        ("query order_funnel --data somewhere --months 2018-01", "takes no months"),
        ("stream sales-mart --landing here --output there", "needs --data"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(
    capsys, monkeypatch, command, complaint
):
    monkeypatch.delenv(WAREHOUSE_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err


def test_settings_read_credentials_from_environment_and_hide_password(monkeypatch):
    # Dummy credentials for testing only.
    monkeypatch.setenv(USER_ENV_VAR, "loader")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-real")
    settings = Settings.from_environment("in", "out")
    assert (settings.user, settings.password) == (
        "loader",
        "not-real",
    ) and "not-real" not in repr(settings)
