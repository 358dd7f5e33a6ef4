"""Mix sources to target weights using balanced sampling.

For a source sampled at ``rate``, each document is repeated ``floor(rate)`` times, plus once more with probability
equal to the fractional part. Independent draws would miss the target through sampling variance. The cube method
balances the draws so that both the size and the document count of each source match their expected values.

Each source is hash-partitioned into bounded blocks that run the flight phase in parallel. Each block's largest and
two undecided documents are merged into new blocks until one block per source remains, which runs the landing phase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartloom.llm import cube
from cartloom.llm.documents import (
    IDENTITY_COLS,
    select_identity,
    repeated,
    join_decisions,
)
from cartloom.llm.tasks import map_groups
from cartloom.llm.words import count_spaced_words
from cartloom.operators.frames import union_by_name
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import with_row_number
from cartloom.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_MAX_DEFERRED_UNITS = 128
_UNIT_SCHEMA = (
    "doc_id long, text_hash long, source string, size long, source_size long, target double, "
    "whole_copies long, chance double, lot long, blocks long"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that allocate ``budget`` times the corpus size by ``weighting``, capped at ``max_epochs`` per source.

    ``size`` measures a text, in words by default. ``block_rows`` bounds the documents sampled in one task.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    size: Callable[[Column], Column] = count_spaced_words
    seed: int = 0
    block_rows: int = 4096

    def __post_init__(self):
        if (
            self.budget < 0
            or self.max_epochs < 1
            or self.block_rows < 4 * cube.NUM_CONSTRAINTS
        ):
            raise ValueError(
                "A mixture needs a budget of 0 or more, an epoch or more, and blocks of 8 rows or more."
            )


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to 0."""
    weight_exprs = [
        when(col("source").eqNullSafe(lit(source)), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(0.0))
    )


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((col("position") - 1) % len(pattern)).cast("int")
        ranked = with_row_number(sources, [], [asc_nulls_last("source")])
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in pattern])[index].alias("weight"),
        )

    return assign_weights


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's identity columns, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    A null source is treated as a separate source. Null text has size 0, and a source of size 0 contributes nothing.
    Duplicate rows and rows with a null id are sampled normally. The sample depends only on row content and
    ``config``, not on row order or partitioning. Texts are never truncated, regardless of length.
    Empty input returns no rows, and other columns are ignored.
    """
    size = coalesce(config.size(col("text")).cast("long"), lit(0))
    doc_sizes = materialize(
        select_identity(docs, col("source").cast("string"), size.alias("size"))
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = compute_source_targets(
        config.weighting(totals), config.budget, config.max_epochs
    )

    rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(config.max_epochs)
    )
    units = skew_join(doc_sizes, targets, "source", nulls_match=True).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        floor(rate).alias("whole_copies"),
        (rate - floor(rate)).alias("chance"),
        xxhash64(lit(config.seed), *IDENTITY_COLS).alias("lot"),
        ceil(col("documents") / config.block_rows).alias("blocks"),
    )
    max_blocks = math.ceil(
        (targets.agg(F.max("documents")).first()[0] or 0) / config.block_rows
    )
    copies = col("whole_copies") + col("chance").cast("long")
    return _draw_balanced_sample(units, max_blocks, config.block_rows).select(
        *doc_sizes.columns, "source_size", "target", copies.alias("copies")
    )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mixture``, preserving all columns.

    Rows with the same id and text count as one document: one of them is repeated for their combined copy count.
    """
    copies = (
        plan_mixture(docs, config)
        .groupBy(*IDENTITY_COLS)
        .agg(F.sum("copies").alias("copies"))
    )
    joined, copies_col = join_decisions(
        docs, copies.filter(col("copies") > 0), "copies", merge_repeats=True
    )
    return repeated(joined, copies_col)


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` based on ``source_size`` and ``weight``, redistributing the budget that capped sources cannot use.

    If every source with a nonzero weight is capped, the mixture stays below its budget.
    """
    sources = materialize(sources)
    cap = col("source_size").cast("double") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.withColumn("target", least(cap, col("weight") * scale))
        scale = next_scale


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, block_rows: int
) -> DataFrame:
    """Round each unit's inclusion probability (``chance``) to 0 or 1 using the cube method."""
    held_back = min(block_rows // 8, _MAX_DEFERRED_UNITS)
    fan_in = block_rows // (held_back + cube.NUM_CONSTRAINTS)
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    while True:
        bucketed = units.withColumn("block", pmod("lot", "blocks"))
        sampled = map_groups(
            bucketed,
            ["source", "block"],
            _run_block_flight_phase,
            _UNIT_SCHEMA,
            held_back=held_back,
        )
        if max_blocks <= 1:
            return union_by_name(*decided_dfs, sampled)
        sampled = materialize(sampled)
        decided_dfs.append(sampled.filter(~is_undecided))
        units = sampled.filter(is_undecided).withColumn(
            "blocks", ceil(col("blocks") / fan_in)
        )
        max_blocks = math.ceil(max_blocks / fan_in)


def _run_block_flight_phase(block: pa.Table, held_back: int) -> pa.Table:
    block = block.drop_columns("block").sort_by(
        [(name, "ascending") for name in ("lot", *IDENTITY_COLS)]
    )
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
    if block["blocks"][0].as_py() == 1:
        probs = cube.land(
            cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng), sizes
        )
    else:
        probs = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng, held_back)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
