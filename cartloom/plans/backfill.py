"""The sales mart partitioned by purchase month, so that months can be rebuilt independently."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lit,
    when,
    year,
)
from pyspark.sql.types import StructType

from cartloom.entities import PURCHASED_AT_COL
from cartloom.operators.frames import empty, deduplicate_by_key
from cartloom.operators.joins import skew_join
from cartloom.operators.keys import KeySet
from cartloom.sales.mart import (
    MART_SCHEMA,
    build_mart_rows,
    order_lines,
    count_order_variants,
)
from cartloom.schemas import TEXT, schema_of
from cartloom.session import materialize
from cartloom.sources import files
from cartloom.sources.store import (
    SUCCESS_MARKER,
    new_attempt_name,
    list_committed_folders,
    version_of,
)

log = logging.getLogger(__name__)

MONTH_COL = "purchase_month"
UNKNOWN_MONTH = "unknown"

_MONTH_PATTERN = re.compile(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNKNOWN_MONTH}")
_SCHEMA = StructType(MART_SCHEMA.fields + schema_of(purchase_month=TEXT).fields)


class MonthlySalesMart:
    """A sales mart stored in ``purchase_month=<yyyy-MM>`` partitions, each replaced atomically like a stored table.

    All rows of an order go to the month of its latest purchase timestamp, or to ``unknown`` if it has none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished_months(self) -> dict[str, str]:
        """Map each committed month to the folder of its current version."""
        folders = list_committed_folders(
            self.spark, self.folder, f"{MONTH_COL}=*/version=*"
        )
        return {
            folder.split("/")[-2].removeprefix(f"{MONTH_COL}="): folder
            for folder in folders
        }

    def backfill(
        self, items: DataFrame, orders: DataFrame, months_per_pass: int | None = None
    ) -> None:
        """Write the missing month partitions.

        Each pass scans the items once. A lower ``months_per_pass`` takes more passes but loses less work on failure.
        """
        variants = materialize(_get_variants_with_month(orders))
        months = {
            row[MONTH_COL] for row in variants.select(MONTH_COL).distinct().collect()
        }
        missing = sorted(months - self.finished_months().keys())
        batch_size = months_per_pass or len(missing) or 1
        for start in range(0, len(missing), batch_size):
            self._write(
                items,
                variants,
                missing[start : start + batch_size],
                min(batch_size, len(missing)) == len(months),
            )

    def rebuild(
        self, items: DataFrame, orders: DataFrame, months: Collection[str]
    ) -> None:
        """Overwrite the partitions for ``months``, leaving all others untouched."""
        if invalid_months := [
            month for month in months if not _MONTH_PATTERN.fullmatch(month)
        ]:
            raise ValueError(
                f"A month is written yyyy-MM or {UNKNOWN_MONTH}, unlike {invalid_months}"
            )
        variants = materialize(
            _get_variants_with_month(orders).filter(col(MONTH_COL).isin(*months))
        )
        self._write(items, variants, months, every_month=False)

    def read(self) -> DataFrame:
        """Read all committed months. Filters on the month column use partition pruning."""
        folders = self.finished_months().values()
        if not folders:
            return empty(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self.folder)
        return reader.parquet(*folders).select(*_SCHEMA.fieldNames())

    def summary(self) -> DataFrame:
        """Return the row count, order count, total sales and total freight per stored month."""
        return (
            self.read()
            .groupBy(MONTH_COL)
            .agg(
                count("*").alias("mart_rows"),
                count_distinct("order_id").alias("order_count"),
                F.sum("total_sales").alias("total_sales"),
                F.sum("total_freight").alias("total_freight"),
            )
        )

    def _write(
        self,
        items: DataFrame,
        variants: DataFrame,
        months: Collection[str],
        every_month: bool,
    ) -> None:
        attempt = new_attempt_name(
            max(map(version_of, self.finished_months().values()), default=0) + 1
        )
        batch_variants = variants.filter(col(MONTH_COL).isin(*months))
        rows = build_mart_rows(
            order_lines(
                items
                if every_month
                else KeySet(batch_variants, ["order_id"]).sift(items)
            ),
            batch_variants,
            MONTH_COL,
        )
        # Rebalance to coalesce small months into few files and split large months across many tasks.
        rebalanced = rows.hint("rebalance", MONTH_COL).withColumn(
            "version", lit(attempt)
        )
        rebalanced.write.mode("append").partitionBy(MONTH_COL, "version").parquet(
            self.folder
        )
        for month in months:
            files.touch(
                self.spark,
                f"{self.folder}/{MONTH_COL}={month}/version={attempt}/{SUCCESS_MARKER}",
            )
        log.info("Stored the sales of %s.", ", ".join(months))


def _get_variants_with_month(orders: DataFrame) -> DataFrame:
    month = when(col(PURCHASED_AT_COL).isNull(), UNKNOWN_MONTH).otherwise(
        format_string("%04d-%02d", year(PURCHASED_AT_COL), F.month(PURCHASED_AT_COL))
    )
    order_months = deduplicate_by_key(orders, "order_id", PURCHASED_AT_COL).select(
        "order_id", month.alias(MONTH_COL)
    )
    return skew_join(count_order_variants(orders), order_months, "order_id")
