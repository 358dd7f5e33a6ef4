"""Look up a batch's keys in a large stored table without shuffling that table.

A table written with ``cluster_by_bucket`` is sorted by a hash bucket of its key. Parquet statistics then let
the scan skip buckets that are not in the batch, and a semi join on the batch's keys filters the remaining rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, pmod, xxhash64

from cartloom.operators.joins import skew_join

BUCKET_COL = "_bucket"
# Batches of up to this many rows broadcast their key hashes, at 8 bytes each. Larger batches use a shuffle join.
BROADCAST_ROWS = 1_000_000

_NUM_BUCKETS = 4096
_KEY_HASH_COL = "_key_hash"


def cluster_by_bucket(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``BUCKET_COL`` and cluster ``rows`` by it for writing. Skewed buckets are split across several files."""
    return (
        rows.withColumn(BUCKET_COL, _bucket(key))
        .hint("rebalance", BUCKET_COL)
        .sortWithinPartitions(BUCKET_COL)
    )


class KeySet:
    """The set of ``key`` values in ``batch``, which is read more than once. Key matching is null-safe."""

    def __init__(self, batch: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._hashes = batch.select(xxhash64(*key).alias(_KEY_HASH_COL))
        row_count, buckets = batch.agg(count("*"), collect_set(_bucket(key))).first()
        self.sifts_by_shuffle = row_count > BROADCAST_ROWS
        # Pruning skips almost no Parquet pages once the batch covers more than a small fraction of the buckets.
        self._buckets = buckets if 0 < len(buckets) <= _NUM_BUCKETS // 8 else None

    def sift(self, stored: DataFrame) -> DataFrame:
        """Filter ``stored`` to the keys in this set. Hash collisions can cause rare false positives."""
        if self._buckets and BUCKET_COL in stored.columns:
            stored = stored.filter(
                f"{BUCKET_COL} IS NULL OR {BUCKET_COL} IN ({', '.join(map(str, self._buckets))})"
            )
        hashed = stored.drop(BUCKET_COL).withColumn(_KEY_HASH_COL, xxhash64(*self._key))
        if self.sifts_by_shuffle:
            return skew_join(
                hashed, self._hashes.distinct(), _KEY_HASH_COL, "left_semi"
            ).drop(_KEY_HASH_COL)
        return hashed.join(broadcast(self._hashes), _KEY_HASH_COL, "left_semi").drop(
            _KEY_HASH_COL
        )


def find_hot_keys(rows: DataFrame, key: Sequence[str], threshold: int) -> DataFrame:
    """Return hashes of keys with over ``threshold`` rows (at most one per ``threshold`` rows). Shuffles only hashes."""
    return (
        rows.groupBy(xxhash64(*key).alias(_KEY_HASH_COL))
        .count()
        .filter(col("count") > threshold)
        .select(_KEY_HASH_COL)
    )


def split_by_hot_keys(
    rows: DataFrame, key: Sequence[str], hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key hash is in ``hot`` and the rest. Rows with the same key stay together."""
    hashed = rows.withColumn(_KEY_HASH_COL, xxhash64(*key))
    hot_rows, other_rows = (
        hashed.join(broadcast(hot), _KEY_HASH_COL, how).drop(_KEY_HASH_COL)
        for how in ("left_semi", "left_anti")
    )
    return hot_rows, other_rows


def _bucket(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), _NUM_BUCKETS).cast("int")
