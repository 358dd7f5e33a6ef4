"""Helpers for reading corpus tables and identifying documents.

Operators compute their decisions on narrow rows and join them back to the documents on ``IDENTITY_COLS``: the id
and a hash of the text. This keeps documents distinct even when an id is null or shared by two different texts.
Ids must be integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

IDENTITY_COLS = ("doc_id", "text_hash")

_BUCKET_SIZE = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def select_identity(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``IDENTITY_COLS`` and ``extra_cols`` from ``docs``."""
    return docs.select(*_identity_columns(), *extra_cols)


def select_identity_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``IDENTITY_COLS`` and ``text`` as UTF-8 bytes, treating null text as empty."""
    return select_identity(docs, coalesce("text", lit("")).cast("binary").alias("text"))


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return ``candidate``, with underscores appended until it no longer collides with a column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def all_columns(rows: DataFrame) -> list[Column]:
    """Return all columns of ``rows``, quoted so that names containing dots or backticks resolve."""
    return [col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def repeated(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value in its ``count`` column, then drop that column. Null is treated as 0.

    Rows are exploded in fixed-size buckets, which keeps the arrays small even for counts in the billions.
    """
    start_col = unique_column_name(rows, "first")
    buckets = rows.filter(col(count) > 0).withColumn(
        start_col, explode(sequence(lit(1), count, lit(_BUCKET_SIZE)))
    )
    copy_indices = sequence(start_col, least(count, col(start_col) + _BUCKET_SIZE - 1))
    return buckets.withColumn(count, explode(copy_indices)).drop(start_col, count)


def join_decisions(
    docs: DataFrame, decisions: DataFrame, value_col: str, merge_repeats: bool = False
) -> tuple[DataFrame, str]:
    """Left join ``value_col`` from ``decisions`` onto ``docs``. Return the result and the added column's name.

    ``decisions`` must have at most one row per identity. With ``merge_repeats``, ``docs`` is deduplicated by
    identity, choosing the row by content hash so that the result is deterministic.
    """
    *key_cols, decision_col, rank_col = (
        unique_column_name(docs, name)
        for name in ("id_part", "hash_part", "decision", "place")
    )
    keyed_docs = docs.withColumns(dict(zip(key_cols, _join_key(*_identity_columns()))))
    if merge_repeats:
        content_hash = xxhash64(struct(*all_columns(docs.drop("text"))).cast("string"))
        keyed_docs = keyed_docs.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(content_hash)),
        )
        keyed_docs = keyed_docs.filter(col(rank_col) == 1)
    keyed_decisions = decisions.select(
        *_join_key(*map(col, IDENTITY_COLS)), value_col
    ).toDF(*key_cols, decision_col)
    return (
        keyed_docs.join(keyed_decisions, key_cols, "left").select(
            *all_columns(docs), decision_col
        ),
        decision_col,
    )


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _join_key(doc_id: Column, text_hash: Column) -> list[Column]:
    """Encode an identity as two non-null integers. With a struct key, a window and a join would not share a shuffle."""
    return [zeroifnull(doc_id), xxhash64(doc_id, text_hash)]
