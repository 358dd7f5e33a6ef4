"""Tests that hub-based aggregation matches aggregation over the equivalent explicit edges."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from cartloom.operators import hubs
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("wide_hub", [hubs.WIDE_HUB, 5])
def test_wide_and_narrow_hub_aggregation_matches_explicit_edges(
    spark, many_partitions, monkeypatch, wide_hub
):
    monkeypatch.setattr(hubs, "WIDE_HUB", wide_hub)
    rng = random.Random(1)
    memberships = {
        (int(rng.triangular(0, 30, 0)), rng.randrange(25)) for _ in range(120)
    } | {(99, 99)}
    spokes = [
        (hub, node, rng.randrange(3), rng.randrange(3)) for hub, node in memberships
    ]
    hub_sizes = Counter(hub for hub, _ in memberships)
    expected = Counter()
    for (hub, source, in_weight, _), (other_hub, target, _, out_weight) in product(
        spokes, spokes
    ):
        if hub == other_hub and source != target:
            expected[target] += source * in_weight * out_weight / hub_sizes[hub]
    with hubs.HubGraph(
        spark.createDataFrame(spokes, "hub int, node int, `into` int, out int")
    ) as graph:
        values_df = graph.nodes.join(graph.names, "id").withColumn(
            "value", col("node").cast("double")
        )
        received_df = graph.store(graph.received(values_df, ["value"], averaged=True))
    assert_same_rows(
        graph.names.join(received_df, "id").select("node", "value"), expected.items()
    )
