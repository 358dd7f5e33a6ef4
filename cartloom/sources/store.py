"""Versioned Parquet tables with atomic writes.

Every write goes to a new folder ``version=<number>-<attempt>`` and is committed only once its ``_SUCCESS``
marker exists. Nothing is modified in place, renamed or deleted, so readers never see partial results,
writes are idempotent, and object stores work as well as HDFS. Each table supports one writer at a time.
``list_superseded_folders`` lists the old versions of a replaced table that its owner may remove.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cartloom.operators.frames import empty, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.operators.keys import (
    BUCKET_COL,
    KeySet,
    cluster_by_bucket,
    find_hot_keys,
    split_by_hot_keys,
)
from cartloom.schemas import BOOLEAN, INT, LONG, schema_of
from cartloom.session import COMPRESSION_OPTIONS, checkpoint
from cartloom.sources import files

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
# Keys with more update rows than this are treated as skewed and are not shuffled to a single task.
HOT_KEY_ROWS = 2_000


def new_attempt_name(version: int) -> str:
    """Return a unique name for an attempt to write ``version``."""
    return f"{version:09d}-{uuid.uuid4().hex[:12]}"


def version_of(folder: str) -> int:
    """Parse the version number from a version folder's name."""
    return int(re.search(r"version=(\d+)-[^/]+$", folder).group(1))


def list_committed_folders(
    spark: SparkSession, path: str, pattern: str = "version=*"
) -> list[str]:
    """List the committed folders under ``path`` that match ``pattern``, oldest version first."""
    return [
        marker.removesuffix(f"/{SUCCESS_MARKER}")
        for marker in files.find(spark, path, f"{pattern}/{SUCCESS_MARKER}")
    ]


class VersionedTable:
    """A table stored as increasing versions under one path. Reading ``latest`` gives overwrite semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._options = options or {}
        self._seen: dict[int, str] | None = None

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version (below ``before``, if given) to its folder, oldest first.

        Committed versions are immutable, so storage is not listed again for versions that are already cached.
        """
        if (
            before is None
            or self._seen is None
            or before - 1 > max(self._seen, default=-1)
        ):
            self._seen = {
                version_of(folder): folder
                for folder in list_committed_folders(self.spark, self.path)
            }
        return {
            version: folder
            for version, folder in self._seen.items()
            if before is None or version < before
        }

    def write(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as ``version`` unless it is already committed, and return the stored rows."""
        folder = max(
            list_committed_folders(self.spark, self.path, f"version={version:09d}-*"),
            default=None,
        )
        if folder is None:
            folder = f"{self.path}/version={new_attempt_name(version)}"
            rows.select(*self.schema.fieldNames()).write.options(
                **self._options
            ).parquet(folder)
            files.touch(self.spark, f"{folder}/{SUCCESS_MARKER}")
            log.info("Stored version %d of %s.", version, self.path)
        if self._seen and max(self._seen) == version - 1:
            self._seen[version] = folder
        return self.read([folder])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given)."""
        return self.read(list(self.versions(before).values())[-1:])

    def all(self, before: int | None = None) -> DataFrame:
        """Read all versions (below ``before``, if given)."""
        return self.read(self.versions(before).values())

    def read(self, folders: Iterable[str]) -> DataFrame:
        """Read the given version folders."""
        folders = list(folders)
        if not folders:
            return empty(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically replace the table at ``path`` with ``rows``, and return the stored rows."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    return table.write(max(table.versions(), default=0) + 1, rows)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    folders = list_committed_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"No finished table at {path}")
    return spark.read.parquet(folders[-1])


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the old version folders of a table written by ``replace_table``, which no new reader will open."""
    return list_committed_folders(spark, path)[:-1]


class AppendOnlyTable(VersionedTable):
    """An append-only table whose versions start at 1.

    Every ``pack_every`` versions are compacted into one pack, clustered by ``key``, which readers use instead
    of those versions. Each row is rewritten only once, and readers avoid opening many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        pack_every: int = 50,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.pack_every = pack_every
        self._packs = VersionedTable(spark, f"{path}/packs", _with_bucket_field(schema))

    def write(self, version: int, rows: DataFrame) -> DataFrame:
        stored_df = super().write(version, rows)
        if version % self.pack_every == 0:
            self._packs.write(
                version,
                cluster_by_bucket(
                    self._since(version - self.pack_every, version + 1), self.key
                ),
            )
        return stored_df

    def all(self, before: int | None = None, among: KeySet | None = None) -> DataFrame:
        """Read all versions (below ``before``, if given), optionally prefiltered by the key set ``among``."""
        compacted_folders = self._packs.versions(before)
        df = union_by_name(
            self._packs.read(compacted_folders.values()),
            self._since(max(compacted_folders, default=0), before),
        )
        return among.sift(df) if among else df.drop(BUCKET_COL)

    def _since(self, compacted_version: int, before: int | None) -> DataFrame:
        return self.read(
            folder
            for version, folder in self.versions(before).items()
            if version > compacted_version
        )


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the size of the change, not of the table.

    An update stores only the changed keys, and reads merge the updates with the latest snapshot.
    Every ``compact_every`` versions, the updates are compacted into a new snapshot if they have reached 10%
    of the old snapshot's row count, so a large table is never rewritten for a few rows. Snapshots are
    clustered by the key, and key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 20,
    ):
        self.schema = schema
        self.key = list(key)
        self.compact_every = compact_every
        self._snapshots = VersionedTable(
            spark, f"{path}/snapshots", _with_bucket_field(schema), COMPRESSION_OPTIONS
        )
        self._updates = VersionedTable(
            spark,
            f"{path}/updates",
            StructType(schema.fields + schema_of(_version=LONG, _live=BOOLEAN).fields),
            COMPRESSION_OPTIONS,
        )

    def version(self) -> int | None:
        """Return the latest version: 0 after ``load``, or ``None`` if nothing has been written."""
        return max(
            [*self._snapshots.versions(), *self._updates.versions()], default=None
        )

    def load(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if self.version() is None:
            self._snapshots.write(0, cluster_by_bucket(rows, self.key))

    def upsert(
        self, version: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all existing rows for the keys in ``rows``, and delete those for the keys in ``cleared``.

        Versions start at 1. Repeating a committed version changes nothing.
        """
        update_df = rows.withColumn("_live", lit(True))
        if cleared is not None:
            update_df = union_by_name(
                update_df, cleared.select(*self.key, lit(False).alias("_live"))
            )
        self._updates.write(
            version, update_df.withColumn("_version", lit(version).cast("long"))
        )
        if version % self.compact_every == 0:
            snapshot, updates = self._layers(before=version + 1)
            if updates is not None and 10 * updates.count() >= snapshot.count():
                self._snapshots.write(
                    version, cluster_by_bucket(self.read(before=version + 1), self.key)
                )

    def written_at(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, excluding tombstones."""
        update_df = self._updates.read(
            [self._updates.versions(before=version + 1)[version]]
        )
        return update_df.filter("_live").select(*self.schema.fieldNames())

    def read(self, before: int | None = None, among: KeySet | None = None) -> DataFrame:
        """Read the current state, or the state prior to version ``before``, optionally prefiltered by ``among``."""
        snapshot, updates = self._layers(before)
        if among:
            snapshot = among.sift(snapshot)
            updates = updates and among.sift(updates)
        if updates is None:
            return snapshot.drop(BUCKET_COL)
        updated_keys = updates.select(*self.key).distinct()
        unchanged_df = skew_join(
            snapshot, updated_keys, self.key, "left_anti", nulls_match=True
        )
        return union_by_name(unchanged_df, self._standing(updates)).select(
            *self.schema.fieldNames()
        )

    def rows_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows that ``read`` would return for ``keys``. Each key must have only a few rows.

        Other keys are filtered out during the scan, so only the requested rows are shuffled and sorted.
        """
        if (unmerged_df := self._every_row(before)) is None:
            return empty(keys.sparkSession, self.schema)
        requested_keys = keys.select(*self.key, lit(True).alias("_asked")).distinct()
        key_window = Window.partitionBy(*self.key)
        is_latest_match = col("_version").eqNullSafe(
            F.max("_version").over(key_window)
        ) & F.max("_asked").over(key_window)
        df = union_by_name(
            KeySet(keys, self.key).sift(unmerged_df), requested_keys
        ).withColumn("_stands", is_latest_match)
        return df.filter(col("_live") & col("_stands")).select(
            *self.schema.fieldNames()
        )

    def rows_where(self, condition: Column, before: int | None = None) -> DataFrame:
        """Filter ``read`` by ``condition`` with predicate pushdown. Few rows should match across all versions."""
        if (unmerged_df := self._every_row(before)) is None:
            return empty(self._updates.spark, self.schema)
        return self.rows_of(
            checkpoint(unmerged_df.filter(condition).select(*self.key)), before
        ).filter(condition)

    def _standing(self, updates: DataFrame) -> DataFrame:
        """Return each key's latest update, excluding tombstones, in one shuffle. Only hot keys need a join."""
        hot_df, non_hot_df = split_by_hot_keys(
            updates, self.key, find_hot_keys(updates, self.key, HOT_KEY_ROWS)
        )
        latest_version = F.max("_version")
        return union_by_name(
            non_hot_df.withColumn(
                "_newest", latest_version.over(Window.partitionBy(*self.key))
            ),
            skew_join(
                hot_df,
                hot_df.groupBy(*self.key).agg(latest_version.alias("_newest")),
                self.key,
                nulls_match=True,
            ),
        ).filter(col("_live") & (col("_version") == col("_newest")))

    def _every_row(self, before: int | None) -> DataFrame | None:
        """Union the latest snapshot and later updates, keeping superseded rows. Return ``None`` for a new table."""
        snapshot, updates = self._layers(before)
        if updates is None and not self._snapshots.versions(before):
            return None
        return union_by_name(
            snapshot.withColumn("_live", lit(True)),
            self._updates.read([]) if updates is None else updates,
        )

    def _layers(self, before: int | None) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and any later updates, considering only versions below ``before``."""
        snapshot_version = max(self._snapshots.versions(before), default=0)
        update_folders = [
            folder
            for version, folder in self._updates.versions(before).items()
            if version > snapshot_version
        ]
        return self._snapshots.latest(before=snapshot_version + 1), (
            self._updates.read(update_folders) if update_folders else None
        )


def _with_bucket_field(schema: StructType) -> StructType:
    return StructType(schema.fields + schema_of(**{BUCKET_COL: INT}).fields)
