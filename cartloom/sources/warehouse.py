"""Publishing tables to the warehouse: a JDBC database or a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import logging
import re
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, nullif, octet_length, when

from cartloom.functions.amounts import is_finite
from cartloom.schemas import TEXT
from cartloom.session import checkpoint, is_local_mode, new_scratch_path
from cartloom.sources.store import read_table, replace_table

log = logging.getLogger(__name__)

# Optionally schema-qualified names that need no quoting and that PostgreSQL would not silently truncate.
_TABLE_NAME_PATTERN = re.compile(
    r"([a-z][a-z0-9_]{0,62}\.)?[a-z][a-z0-9_]{0,62}", re.IGNORECASE | re.ASCII
)
_SAMPLED_KEYS_PER_CONNECTION = 200
# PostgreSQL cannot index a longer value.
_MAX_INDEXABLE_BYTES = 2000
_NON_FINITE_SUFFIX = "__non_finite"
# Set the JDBC driver, let the server infer the types of string values, and send each batch as one insert.
_POSTGRESQL_PROPERTIES = {
    "driver": "org.postgresql.Driver",
    "stringtype": "unspecified",
    "reWriteBatchedInserts": "true",
}


class Warehouse(Protocol):
    """Interface for publishing and reading data marts."""

    def replace(self, table: str, df: DataFrame, split_by: str | None = None) -> None:
        """Atomically replace ``table`` with ``df``. Readers see the old or the new rows, never a mix.

        The table layout is optimized for range reads on ``split_by``.
        """

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a published table, partitioning the read by ``split_by``, an ID, integer or date column."""


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse backed by a database with transactional DDL, such as PostgreSQL or Derby.

    ``properties`` are JDBC connection properties (user, password and so on). ``connections`` limits how many
    tasks access the database concurrently, regardless of cluster size. Each table supports one writer at a
    time and belongs to the connection's default schema unless qualified as ``schema.table``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    load_attempts: int = 3
    # Serialize loads of concurrently computed tables to respect the connection limit and prevent DDL deadlocks.
    _turn: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def replace(self, table: str, df: DataFrame, split_by: str | None = None) -> None:
        """Load, verify and index a staging table, then swap it in with a single transaction."""
        table = _normalize_table_name(table)
        # Compute at full cluster parallelism first, so the connection limit applies only to the JDBC write.
        df = checkpoint(df)
        expected_count = df.count()
        should_index = split_by and self._can_index(df, split_by)
        if should_index:
            df = df.repartitionByRange(self.connections, split_by).sortWithinPartitions(
                split_by
            )
        if self._is_derby:
            df = _encode_non_finite(df)
        with self._turn:
            for _ in range(self.load_attempts):
                staging_table = _staging_table_prefix(table) + uuid.uuid4().hex[:12]
                self._load(staging_table, df)
                # A task that is lost just after committing is retried and inserts duplicate rows.
                loaded_count = self._count(staging_table)
                if loaded_count == expected_count:
                    if should_index:
                        self._index(staging_table, split_by)
                    self._swap_in(staging_table, table)
                    log.info("Published %d rows as %s.", loaded_count, table)
                    return
                log.warning(
                    "Load of %s holds %d rows instead of %d.",
                    table,
                    loaded_count,
                    expected_count,
                )
        raise RuntimeError(
            f"Could not load {table} exactly; the published table is unchanged."
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        table = _normalize_table_name(table)
        properties = {
            "fetchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
            # Derby stores strings as CLOB, which it cannot compare or sort.
            "pushDownPredicate": str(not self._is_derby),
            **self.properties,
        }
        df = self.spark.read.jdbc(self.url, table, properties=properties)
        if split_by and df.schema[split_by].dataType == TEXT:
            predicates = self._text_ranges(table, split_by, properties)
            df = self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=properties
            )
        elif split_by:
            partition_options = self._ranges(table, split_by, properties)
            df = self.spark.read.jdbc(
                self.url, table, properties={**properties, **partition_options}
            )
        return _decode_non_finite(df) if self._is_derby else df

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _can_index(self, df: DataFrame, column: str) -> bool:
        if df.schema[column].dataType != TEXT:
            return True
        return (
            not self._is_derby
            and df.filter(octet_length(column) > _MAX_INDEXABLE_BYTES).isEmpty()
        )

    def _index(self, table: str, column: str) -> None:
        with self._transaction() as connection:
            index_name = f"cartloom_index_{uuid.uuid4().hex}"
            connection.createStatement().executeUpdate(
                f'CREATE INDEX {index_name} ON {table} ("{column}")'
            )

    def _text_ranges(
        self, table: str, column: str, properties: dict[str, str]
    ) -> list[str] | None:
        """Build range predicates on ``column`` for roughly equal partitions. Each row matches exactly one.

        Boundaries come from a sample sorted by the database, since its collation may differ from Spark's.
        """
        key_expr = (
            f'CAST("{column}" AS VARCHAR(128))' if self._is_derby else f'"{column}"'
        )
        sample_fraction = (
            _SAMPLED_KEYS_PER_CONNECTION * self.connections / max(self._count(table), 1)
        )
        sample_query = f"(SELECT {key_expr} AS border FROM {table} WHERE RANDOM() < {sample_fraction:E} ORDER BY 1) drawn"
        sampled_rows = self.spark.read.jdbc(
            self.url, sample_query, properties=properties
        ).collect()
        # Databases interpret backslashes and control characters in literals differently.
        safe_values = [
            value
            for (value,) in sampled_rows
            if value and value.isprintable() and "\\" not in value
        ]
        if not safe_values or self.connections < 2:
            return None
        quantiles = dict.fromkeys(
            safe_values[len(safe_values) * i // self.connections]
            for i in range(1, self.connections)
        )
        bounds = ["'" + value.replace("'", "''") + "'" for value in quantiles]
        inner_predicates = [
            f"{key_expr} >= {lower} AND {key_expr} < {upper}"
            for lower, upper in zip(bounds, bounds[1:])
        ]
        return [
            f'{key_expr} < {bounds[0]} OR "{column}" IS NULL',
            *inner_predicates,
            f"{key_expr} >= {bounds[-1]}",
        ]

    def _ranges(
        self, table: str, column: str, properties: dict[str, str]
    ) -> dict[str, str]:
        """Build JDBC options that partition ``column`` into one range per connection, if it has values."""
        bounds_query = f'(SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {table}) span'
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _load(self, table: str, df: DataFrame) -> None:
        write_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
        }
        df.write.jdbc(self.url, table, properties={**write_options, **self.properties})

    def _count(self, table: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _swap_in(self, staging_table: str, table: str) -> None:
        """Replace ``table`` with ``staging_table``, and drop staging tables left over from failed loads."""
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        schema, _, unqualified_name = table.rpartition(".")
        with self._transaction() as connection:
            statement = connection.createStatement()
            for name in _list_tables(connection, schema):
                if name == table or (
                    name.startswith(_staging_table_prefix(table))
                    and name != staging_table
                ):
                    statement.executeUpdate(f"DROP TABLE {name}")
            statement.executeUpdate(rename_sql.format(staging_table, unqualified_name))

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse of Parquet tables under one folder, for marts too large for a single database server."""

    spark: SparkSession
    folder: str

    def replace(self, table: str, df: DataFrame, split_by: str | None = None) -> None:
        replace_table(df, f"{self.folder}/{_normalize_table_name(table)}")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{_normalize_table_name(table)}")


def open_warehouse(
    spark: SparkSession,
    address: str,
    user: str | None = None,
    password: str | None = None,
    connections: int = JdbcWarehouse.connections,
) -> Warehouse:
    """Return the warehouse at ``address``, which is a JDBC URL or a folder path."""
    if not address.startswith("jdbc:"):
        return FolderWarehouse(spark, address)
    properties = {
        name: value for name, value in (("user", user), ("password", password)) if value
    }
    if address.startswith("jdbc:postgresql:"):
        properties.update(_POSTGRESQL_PROPERTIES)
    return JdbcWarehouse(spark, address, properties, connections)


def new_trial_warehouse_address(spark: SparkSession) -> str:
    """Return the address of a new, empty warehouse in the shared folder, for trying the jobs without a server.

    Uses embedded Derby only in local mode on a local filesystem, since a second process could not open the
    database. Otherwise uses a folder of Parquet tables.
    """
    folder = new_scratch_path(spark, "warehouse")
    location = urlparse(folder)
    if not is_local_mode(spark) or location.scheme not in ("", "file"):
        return folder
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:{location.path};create=true"


def _normalize_table_name(table: str) -> str:
    """Validate and lowercase ``table``, matching how PostgreSQL treats unquoted identifiers."""
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(
            f"A schema or table name has up to 63 letters, digits or underscores: {table!r}"
        )
    return table.lower()


def _staging_table_prefix(table: str) -> str:
    """Return the staging table prefix for ``table``, hashing its name to a fixed length."""
    schema, dot, name = table.rpartition(".")
    return (
        f"{schema}{dot}cartloom_load_{hashlib.sha256(name.encode()).hexdigest()[:16]}_"
    )


def _list_tables(connection, schema: str) -> list[str]:
    """List qualified table names in ``schema``, or unqualified names in the default schema if none is given."""
    metadata = connection.getMetaData()
    stored_schema = schema or connection.getSchema()
    if metadata.storesUpperCaseIdentifiers():
        stored_schema = stored_schema.upper()
    result_set = metadata.getTables(None, stored_schema, "%", None)
    names = []
    while result_set.next():
        # getTables treats an underscore as a wildcard, so check for an exact schema match.
        if result_set.getString("TABLE_SCHEM") == stored_schema:
            names.append(result_set.getString("TABLE_NAME").lower())
    return [f"{schema}.{name}" if schema else name for name in names]


def _encode_non_finite(df: DataFrame) -> DataFrame:
    """Move NaN and infinite values, which Derby rejects, into a companion string column where needed."""
    non_finite_exprs = {
        name: when(~is_finite(name), col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    counts = (
        df.agg(*map(F.count, non_finite_exprs.values())).first()
        if non_finite_exprs
        else ()
    )
    for (name, expr), count in zip(non_finite_exprs.items(), counts):
        if count:
            df = df.withColumns(
                {
                    name + _NON_FINITE_SUFFIX: expr.cast("string"),
                    name: nullif(name, expr),
                }
            )
    return df


def _decode_non_finite(df: DataFrame) -> DataFrame:
    for encoded_col in [
        name for name in df.columns if name.endswith(_NON_FINITE_SUFFIX)
    ]:
        name = encoded_col.removesuffix(_NON_FINITE_SUFFIX)
        df = df.withColumn(name, coalesce(name, col(encoded_col).cast("double"))).drop(
            encoded_col
        )
    return df
