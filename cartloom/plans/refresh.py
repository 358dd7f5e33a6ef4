"""Resumable full refresh of all marts."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from cartloom.customers.churn import ChurnRule
from cartloom.functions.amounts import sum_or_zero
from cartloom.operators.frames import union_by_name
from cartloom.plans.marts import MARTS, Mart
from cartloom.session import run_concurrently
from cartloom.sources import files
from cartloom.sources.extracts import Source
from cartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse,
    run_dir: str,
    marts: Iterable[Mart] = MARTS.values(),
    rule: ChurnRule = ChurnRule(),
) -> DataFrame:
    """Publish ``marts`` and return each one's row count and control total, as read from the warehouse.

    ``run_dir`` identifies the run and holds a completion marker per mart. Reuse it to resume an interrupted
    run, and use a new one for new extracts. A failure in one mart does not prevent the others from finishing.
    """

    def publish_if_needed(mart: Mart) -> Mart:
        marker_path = f"{run_dir}/{mart.name}.finished"
        if files.exists(spark, marker_path):
            log.info("Skipping %s, which this run has published already.", mart.table)
        else:
            warehouse.replace(mart.table, mart.build(source, rule), mart.split_by)
            files.touch(spark, marker_path)
        return mart

    return union_by_name(
        *[
            compute_control_totals(mart, warehouse)
            for mart in run_concurrently(spark, publish_if_needed, marts)
        ]
    )


def compute_control_totals(mart: Mart, warehouse: Warehouse) -> DataFrame:
    """Return one row with the row count and control total of ``mart`` in the warehouse."""
    return mart.read(warehouse).agg(
        lit(mart.name).alias("mart"),
        count("*").alias("row_count"),
        sum_or_zero(expr(mart.control)).cast("double").alias("control_total"),
    )
