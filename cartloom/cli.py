"""Command-line interface: one command per mart, plus refresh, compare, ingest, query, stream and list."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartloom.customers.churn import ChurnRule
from cartloom.plans.ingest import ingest
from cartloom.plans.marts import MARTS, compare_mart, run_mart
from cartloom.plans.refresh import refresh
from cartloom.quality.differences import count_outcomes
from cartloom.registry import discover_queries
from cartloom.schemas import (
    CHANGES,
    CUSTOMERS,
    DATASETS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
)
from cartloom.session import build_session, materialize
from cartloom.settings import INPUT_ENV_VAR, WAREHOUSE_ENV_VAR, Settings, SettingsError
from cartloom.sources.extracts import CsvFiles, CsvFormat
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop
from cartloom.streaming.changes import HourlyStatusCounts, OverdueAlerts
from cartloom.streaming.customers import ActivitySessions, LiveChurnStatus
from cartloom.streaming.intake import CsvIntake
from cartloom.streaming.job import await_all, csv_stream, parquet_stream
from cartloom.streaming.reviews import DeliveryReviews, LiveCategoryScores
from cartloom.streaming.sales import ItemLoad, LiveSalesMart

# Maps each streaming job name to (job class, streaming datasets, static datasets).
STREAMS = {
    "item-load": (ItemLoad, [ITEMS], []),
    "sales-mart": (LiveSalesMart, [ITEMS], [ORDERS]),
    "category-scores": (LiveCategoryScores, [REVIEWS], [ITEMS, PRODUCTS]),
    "delivery-reviews": (DeliveryReviews, [ORDERS, REVIEWS], []),
    "churn-status": (LiveChurnStatus, [ORDERS], [CUSTOMERS]),
    "activity-spells": (ActivitySessions, [ORDERS], [CUSTOMERS]),
    "status-counts": (HourlyStatusCounts, [CHANGES], []),
    "overdue-orders": (OverdueAlerts, [CHANGES], []),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except (SettingsError, FileNotFoundError) as error:
        parser.error(str(error))


def _run_mart(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    run_mart(
        _get_session(options),
        dataclasses.replace(options.mart, table=options.table),
        settings,
        _build_churn_rule(options),
    )


def _run_refresh(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    spark = _get_session(options)
    marts = [MARTS[name] for name in dict.fromkeys(options.only or MARTS)]
    source = settings.open_extracts(spark)
    warehouse = settings.open_warehouse(spark)
    refresh(
        spark, source, warehouse, options.run_dir, marts, _build_churn_rule(options)
    ).show()


def _run_compare(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    mart = MARTS[options.name]
    published_mart = dataclasses.replace(mart, table=options.table or mart.table)
    comparison = materialize(
        compare_mart(
            _get_session(options), published_mart, settings, _build_churn_rule(options)
        )
    )
    comparison.agg(*count_outcomes()).show()
    mismatches = comparison.filter("outcome <> 'same'")
    if not mismatches.isEmpty():
        mismatches.show()
        raise SystemExit(f"{published_mart.table} differs from its rebuild.")


def _run_ingest(options: argparse.Namespace) -> None:
    extracts = CsvFiles(
        _get_session(options),
        options.input,
        _build_csv_format(options),
        dict(options.files),
    )
    print("Stored", ", ".join(ingest(extracts, options.output)))


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in ("train_before", "months", "lookup_csv")
        if (value := getattr(options, name))
    }
    if _build_churn_rule(options) != ChurnRule():
        kwargs["rule"] = _build_churn_rule(options)
    if unsupported_args := kwargs.keys() - query_params.keys():
        raise SettingsError(
            f"{options.name} takes no {', '.join(sorted(unsupported_args))}."
        )
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output

    result = query(_get_session(options), options.data, **kwargs)
    if options.output:
        result = replace_table(result, f"{options.output}/results/{options.name}")
    result.show()


def _run_stream(options: argparse.Namespace) -> None:
    job_class, streaming_datasets, static_datasets = STREAMS[options.name]
    if static_datasets and not options.data:
        raise SettingsError(
            f"{options.name} needs --data for {', '.join(dataset.table for dataset in static_datasets)}."
        )
    spark = _get_session(options)
    static_tables = [
        Shop(spark, options.data).read(dataset) for dataset in static_datasets
    ]
    csv_format = _build_csv_format(options)
    files_per_batch = options.files_per_batch
    input_streams = []
    intake_queries = []
    for dataset in streaming_datasets:
        landing_dir = f"{options.landing}/{dataset.name}"
        if options.parquet:
            input_streams.append(
                parquet_stream(spark, landing_dir, dataset, files_per_batch)
            )
        elif csv_format.needs_whole_files:
            intake = CsvIntake(
                spark,
                f"{options.output}/intake/{dataset.name}",
                dataset,
                csv_format,
                options.every,
            )
            intake_queries.append(intake.start(landing_dir, files_per_batch))
            input_streams.append(intake.stream(files_per_batch))
        else:
            input_streams.append(
                csv_stream(spark, landing_dir, dataset, files_per_batch, csv_format)
            )
    if not options.every:
        # Without a trigger interval, the job only processes data available at startup, so intake must finish first.
        await_all(intake_queries)
    job = job_class(spark, options.output, options.every, options.state_partitions)
    await_all([*intake_queries, job.start(*input_streams, *static_tables)])
    job.read().show()


def _run_list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"cartloom {options.command}"
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings.from_environment(
        options.input,
        options.warehouse,
        connections=options.connections,
        csv_format=_build_csv_format(options),
        patterns=dict(options.files),
    )


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(options.multiline, by_name=options.by_name, escape=options.escape)


def _build_churn_rule(options: argparse.Namespace) -> ChurnRule:
    return ChurnRule(options.as_of, options.lookback_days)


def _parse_file_patterns(text: str) -> list[tuple[str, str]]:
    dataset_name, _, pattern = text.partition("=")
    valid_names = [dataset.name for dataset in DATASETS]
    if dataset_name in valid_names and pattern:
        return [(dataset_name, pattern)]
    if "{dataset}" in text:
        return [(name, text.replace("{dataset}", name)) for name in valid_names]
    raise argparse.ArgumentTypeError(
        f"expected a glob with {{dataset}}, or DATASET=GLOB for {', '.join(valid_names)}"
    )


def _parse_days(text: str) -> int:
    if not text.isdigit():
        raise argparse.ArgumentTypeError("expected a number of days, 0 or more")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartloom", description="Marketplace analytics on Spark."
    )
    parser.set_defaults(
        as_of=ChurnRule.as_of, lookback_days=ChurnRule.lookback_days, by_name=False
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--multiline",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )
    csv_parser.add_argument(
        "--escape",
        choices=['"', "\\"],
        default='"',
        help="what precedes a quote inside a quoted field",
    )

    extract_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    extract_parser.add_argument(
        "--by-name",
        action="store_true",
        help="bind fields by each file's header, not by position",
    )
    extract_parser.add_argument(
        "--files",
        type=_parse_file_patterns,
        action="extend",
        default=[],
        metavar="DATASET=GLOB",
        help="the files of a dataset, if they are not called DATASET*; or one glob with {dataset} for all",
    )

    publish_parser = argparse.ArgumentParser(add_help=False, parents=[extract_parser])
    publish_parser.add_argument(
        "--input", help=f"folder with the extracts (default: ${INPUT_ENV_VAR})"
    )
    publish_parser.add_argument(
        "--warehouse", help=f"JDBC URL or folder (default: ${WAREHOUSE_ENV_VAR})"
    )
    publish_parser.add_argument(
        "--connections",
        type=int,
        default=Settings.connections,
        help="default: %(default)s",
    )

    churn_parser = argparse.ArgumentParser(add_help=False)
    churn_parser.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        default=ChurnRule.as_of,
        help="default: %(default)s",
    )
    churn_parser.add_argument(
        "--lookback-days",
        type=_parse_days,
        default=ChurnRule.lookback_days,
        help="default: %(default)s",
    )

    for name, mart in MARTS.items():
        parents = (
            [publish_parser, churn_parser] if name == "churn" else [publish_parser]
        )
        subparser = subparsers.add_parser(
            f"{name}-mart", parents=parents, help=f"publish the table {mart.table}"
        )
        subparser.add_argument(
            "--table", default=mart.table, help="default: %(default)s"
        )
        subparser.set_defaults(run=_run_mart, mart=mart)

    subparser = subparsers.add_parser(
        "refresh",
        parents=[publish_parser, churn_parser],
        help="publish all marts, resumably",
    )
    subparser.add_argument(
        "--run-dir",
        required=True,
        help="records finished marts; reuse it to resume a run",
    )
    subparser.add_argument(
        "--only", choices=MARTS, action="append", help="publish just this mart"
    )
    subparser.set_defaults(run=_run_refresh)

    subparser = subparsers.add_parser(
        "compare",
        parents=[publish_parser, churn_parser],
        help="check a table against its rebuild",
    )
    subparser.add_argument("name", choices=MARTS)
    subparser.add_argument("--table", help="default: the mart's own table")
    subparser.set_defaults(run=_run_compare)

    subparser = subparsers.add_parser(
        "ingest",
        parents=[extract_parser],
        help="store CSV extracts as tables for the queries",
    )
    subparser.add_argument("--input", required=True, help="folder with the extracts")
    subparser.add_argument("--output", required=True, help="folder for the tables")
    subparser.set_defaults(run=_run_ingest)

    subparser = subparsers.add_parser(
        "query", parents=[churn_parser], help="run a report, check or model"
    )
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    subparser.add_argument("--data", required=True, help="folder with the input tables")
    subparser.add_argument(
        "--output",
        help="folder for the result, and for any tables and models of the query",
    )
    subparser.add_argument(
        "--train-before",
        type=dt.date.fromisoformat,
        help="models: the first day not learned from",
    )
    subparser.add_argument(
        "--months",
        nargs="+",
        help="sales_month_backfill: rebuild these months (yyyy-MM)",
    )
    subparser.add_argument(
        "--lookup-csv", help="category_translation: read the lookup from this file"
    )
    subparser.set_defaults(run=_run_query)

    subparser = subparsers.add_parser(
        "stream", parents=[csv_parser], help="run a streaming job"
    )
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder per streamed dataset",
    )
    subparser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    subparser.add_argument("--data", help="folder with the fixed tables")
    subparser.add_argument(
        "--parquet", action="store_true", help="the landing files are Parquet, not CSV"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, help="default: all files that have landed"
    )
    subparser.add_argument(
        "--state-partitions",
        type=int,
        help="about the number of cores; fixed at the first start",
    )
    subparser.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    subparser.set_defaults(run=_run_stream)

    subparsers.add_parser("list", help="list the queries").set_defaults(run=_run_list)
    return parser
