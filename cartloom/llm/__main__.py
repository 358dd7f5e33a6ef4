"""Run one of the corpus reports: ``python -m cartloom.llm REPORT --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartloom.llm import queries
from cartloom.session import build_session
from cartloom.sources.store import replace_table

REPORTS = dict(
    inspect.getmembers(
        queries, lambda member: getattr(member, "__module__", None) == queries.__name__
    )
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cartloom.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True)
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
        subparser.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for the result, and for any files that the report writes",
        )
    args = parser.parse_args(argv)

    report = REPORTS[args.report]
    report_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(report).parameters
        else {}
    )
    result = report(
        SparkSession.getActiveSession() or build_session(args.report),
        args.data,
        **report_kwargs,
    )
    if args.output:
        result = replace_table(result, f"{args.output}/results/{args.report}")
    result.show()


if __name__ == "__main__":
    main()
