"""Stored Parquet tables, the shared folder and session settings."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from cartloom.operators.keys import KeySet
from cartloom.schemas import INT, TEXT, schema_of
from cartloom.session import materialize, get_shared_folder, tune
from cartloom.sources.store import (
    AppendOnlyTable,
    UpsertTable,
    VersionedTable,
    read_table,
    replace_table,
    list_superseded_folders,
)
from tests.comparing import assert_same_rows

SCHEMA = schema_of(key=TEXT, value=INT)


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    original_df = replace_table(spark.range(2), str(tmp_path))
    replace_table(spark.range(5), str(tmp_path))
    assert (original_df.count(), read_table(spark, str(tmp_path)).count()) == (2, 5)
    assert [
        spark.read.parquet(folder).count()
        for folder in list_superseded_folders(spark, str(tmp_path))
    ] == [2]


def test_uncommitted_version_is_ignored_and_committed_version_is_not_rewritten(
    spark, tmp_path
):
    uncommitted_dir = tmp_path / "version=000000001-stopped"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "made-up remains of a stopped write"
    )
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.all().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))

    table.write(1, spark.range(2))
    table.write(1, spark.range(7))
    table.write(2, spark.range(3))
    assert (
        table.all().count(),
        table.latest().count(),
        table.latest(before=2).count(),
    ) == (5, 3, 2)


def test_upsert_table_matches_in_memory_model_across_compactions(spark, tmp_path):
    rng = random.Random(1)
    keys = [None, "", "a", "b", "c", "d"]
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
    history = [[("a", 0), ("a", 0), (None, 0), ("untouched", 0)]]
    table.load(spark.createDataFrame(history[0], SCHEMA))
    table.load(spark.createDataFrame([("ignored", 0)], SCHEMA))

    for version in range(1, 8):
        upserts = [(key, version) for key in rng.choices(keys, k=3)]
        deletes = [(key, None) for key in rng.choices(keys, k=2)]
        table.upsert(
            version,
            spark.createDataFrame(upserts, SCHEMA),
            spark.createDataFrame(deletes, SCHEMA),
        )
        changed_keys = {key for key, _ in upserts + deletes}
        history.append(
            [row for row in history[-1] if row[0] not in changed_keys] + upserts
        )
        assert_same_rows(table.written_at(version), upserts)

    assert table.version() == 7 and len(list((tmp_path / "snapshots").iterdir())) == 3
    for version, expected in enumerate(history):
        assert_same_rows(table.read(before=version + 1), expected)
    lookup_keys_df = spark.createDataFrame([(key, 0) for key in keys[:3] * 2], SCHEMA)
    assert_same_rows(
        table.rows_of(lookup_keys_df),
        [row for row in history[-1] if row[0] in keys[:3]],
    )
    assert_same_rows(
        table.rows_where(col("value") < 7), [row for row in history[-1] if row[1] < 7]
    )


def test_append_only_table_reads_compacted_files_and_caches_version_listing(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, ["key"], pack_every=2)
    records = [(key, version) for version in range(1, 6) for key in ("a", None)]
    for version in range(1, 6):
        table.write(
            version,
            spark.createDataFrame(
                [row for row in records if row[1] == version], SCHEMA
            ),
        )
    assert_same_rows(table.all(), records)
    assert_same_rows(table.all(before=4), records[:6])
    assert_same_rows(
        table.all(among=KeySet(spark.createDataFrame(records[1:2], SCHEMA), ["key"])),
        records[1::2],
    )
    assert len({Path(file).parent for file in table.all().inputFiles()}) == 3
    monkeypatch.delattr("cartloom.sources.files.find")
    assert list(table.versions(before=6)) == [1, 2, 3, 4, 5]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_tuning_preserves_user_settings(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "7.0")
    assert tune(session).conf.get(skew_factor_key) == "7.0"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
