"""Tests for retrying tasks that fail after writing their output."""

import pytest
from pyspark import TaskContext

from cartloom.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query, files", [(queries.token_ids, "*.rans"), (queries.warc_archive, "*.warc.gz")]
)
def test_task_retries_are_idempotent(
    spark, medium_corpus, tmp_path, monkeypatch, query, files
):
    def fail_first_attempt(func):
        def wrapper(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost for the test")

        return wrapper

    expected = query(spark, medium_corpus, str(tmp_path / "undisturbed")).collect()
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, fail_first_attempt(func), schema),
    )
    assert_same_rows(query(spark, medium_corpus, str(tmp_path / "repeated")), expected)
    assert (
        len({len(list(output_dir.rglob(files))) for output_dir in tmp_path.iterdir()})
        == 1
    )
