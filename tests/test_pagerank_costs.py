"""Tests for the shuffle cost of each PageRank iteration."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from cartloom.operators.pagerank import pagerank
from tests.shuffles import shuffled


def test_additional_iterations_shuffle_scores_but_not_edges(spark, many_partitions):
    hub = floor(col("id") / 3)
    node = pmod(F.hash(hub) + col("id") % 3, 50)
    spokes_df = (
        spark.range(90_000)
        .select(hub, node, lit(1), lit(1))
        .toDF("hub", "node", "into", "out")
    )
    shuffle_bytes = []
    for iterations in (1, 4):
        with shuffled(spark) as shuffle_metrics:
            assert sum(
                row.score for row in pagerank(spokes_df, iterations).collect()
            ) == pytest.approx(1)
        shuffle_bytes.append(shuffle_metrics.bytes)
    assert 0 < (shuffle_bytes[1] - shuffle_bytes[0]) / 3 < 90_000
