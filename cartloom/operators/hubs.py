"""Iterative neighbour aggregation over a graph stored as hyperedges.

A *hub* is a hyperedge that connects all of its nodes to each other, and a *spoke* connects one node to one hub.
Values are summed per hub and sent back to its nodes, so cost scales with spokes rather than pairwise edges.

Hubs are hash-partitioned into blocks once, and their spokes are cached there. Each iteration sends a node's values
to the blocks holding its spokes and gets one partial sum from each, so spokes, hubs and node names are not shuffled
again. The few hubs large enough to skew a block are aggregated with joins instead, which use many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cartloom.operators.frames import filter_not_null, union_by_name, sum_columns
from cartloom.operators.joins import skew_join
from cartloom.operators.keys import find_hot_keys, split_by_hot_keys
from cartloom.session import COMPRESSION_OPTIONS, configured, materialize

EDGES_PER_BLOCK = 1_000_000
WIDE_HUB = 20_000

_BLOCK_COL = "_block"
_BLOCK_COUNT_COL = "_blocks"
# Lets a join on block and node skip the shuffle when both sides are partitioned by block alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class HubGraph:
    """A graph built from materialized ``spokes``: one row per ``hub`` and ``node``, with weights ``into`` and ``out``.

    An edge's weight is its source's ``into`` times its target's ``out``. ``names`` maps each ``node`` to an ``id``,
    and ``nodes`` holds each ``id`` with its ``spokes`` count. Use as a context manager to release the cache on exit.
    """

    def __init__(self, spokes: DataFrame):
        self._spark, spokes = spokes.sparkSession, filter_not_null(
            spokes, "hub", "node"
        )
        self._width = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(spokes.count() / EDGES_PER_BLOCK),
        )
        spoke_counts = spokes.groupBy("node").agg(count("*").alias("spokes"))
        indexed_nodes = materialize(
            spoke_counts.withColumn("id", monotonically_increasing_id()),
            COMPRESSION_OPTIONS,
        )
        self.names = indexed_nodes.select("node", "id")

        wide_hubs = materialize(find_hot_keys(spokes, ["hub"], WIDE_HUB))
        wide, narrow = (
            skew_join(subset, self.names, "node").select("hub", "id", "into", "out")
            for subset in split_by_hot_keys(spokes, ["hub"], wide_hubs)
        )
        self._wide = (
            None if wide_hubs.isEmpty() else materialize(wide, COMPRESSION_OPTIONS)
        )
        self._narrow = self._in_blocks(narrow).persist()
        # Populate the cache now, since the planner cannot rely on its partitioning until then.
        self._narrow.count()
        node_blocks = (
            self._narrow.select("id", _BLOCK_COL)
            .distinct()
            .groupBy("id")
            .agg(collect_list(_BLOCK_COL).alias(_BLOCK_COUNT_COL))
        )
        self.nodes = materialize(
            indexed_nodes.drop("node").join(node_blocks, "id", "left"),
            COMPRESSION_OPTIONS,
        )

    def __enter__(self) -> HubGraph:
        return self

    def __exit__(self, *_) -> None:
        self._narrow.unpersist()

    def received(
        self,
        values: DataFrame,
        columns: Sequence[str],
        backwards: bool = False,
        averaged: bool = False,
    ) -> DataFrame:
        """Return, per ``id``, the weighted sum of each of ``columns`` over the node's incoming edges.

        ``values`` is ``nodes`` with these columns added. Nodes without neighbours are omitted. ``backwards``
        reverses all edges, and ``averaged`` divides each edge's weight by the size of its hub.
        """
        in_weight, out_weight = map(
            col, ("out", "into") if backwards else ("into", "out")
        )
        hub_sums = {f"_{name}_in_hub": F.sum(in_weight * col(name)) for name in columns}

        block_values = values.select(
            "id", explode(_BLOCK_COUNT_COL).alias(_BLOCK_COL), *columns
        ).repartitionById(self._width, _BLOCK_COL)
        hub_window = Window.partitionBy(_BLOCK_COL, "hub")
        messages = self._narrow.join(
            block_values.hint("shuffle_hash"), [_BLOCK_COL, "id"]
        ).withColumns(
            {name: hub_sum.over(hub_window) for name, hub_sum in hub_sums.items()}
        )
        if self._wide is not None:
            wide = skew_join(self._wide, values.select("id", *columns), "id")
            agg_exprs = [hub_sum.alias(name) for name, hub_sum in hub_sums.items()]
            hub_totals = wide.groupBy("hub").agg(count("*").alias("_size"), *agg_exprs)
            messages = union_by_name(
                messages.drop("hub"), skew_join(wide, hub_totals, "hub").drop("hub")
            )

        scale = out_weight / col("_size") if averaged else out_weight
        neighbour_sums = [
            (scale * (col(total_col) - in_weight * col(name))).alias(name)
            for name, total_col in zip(columns, hub_sums)
        ]
        return (
            messages.select("id", *neighbour_sums)
            .groupBy("id")
            .agg(*sum_columns(*columns))
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` derived from ``received`` without reshuffling the spokes."""
        with configured(self._spark, _COPARTITION_JOIN_CONF):
            return materialize(rows, COMPRESSION_OPTIONS)

    def _in_blocks(self, spokes: DataFrame) -> DataFrame:
        """Partition ``spokes`` into blocks sorted by hub, dropping single-node hubs since they have no edges."""
        return (
            spokes.withColumn(
                _BLOCK_COL, pmod(xxhash64("hub"), self._width).cast("int")
            )
            .repartitionById(self._width, _BLOCK_COL)
            .withColumn(
                "hub", dense_rank().over(Window.partitionBy(_BLOCK_COL).orderBy("hub"))
            )
            .withColumn("_size", count("*").over(Window.partitionBy(_BLOCK_COL, "hub")))
            .filter(col("_size") > 1)
        )
