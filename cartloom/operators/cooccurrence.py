"""Exact co-occurrence counts for member pairs that share at least two groups, without self-joining wide groups.

Narrow groups are exploded into pairs, which costs a bounded number of rows per member. A wide group could
produce billions of pairs, nearly all of which occur only in that group. To avoid this, each member *tracks* its
top N groups by size in an array, and a group is never expanded for two members that both track it. Instead:

* groups tracked by both members are counted by intersecting the two short arrays;
* a pair that co-occurs nowhere else must have two tracked groups in common, so it is found by a self-join on
  pairs of tracked groups, where every match shares at least two groups.

A wide group is therefore expanded only for members that belong to several larger groups, and the largest groups
are never expanded. Members with a single group cannot qualify and are filtered out first. With a minimum overlap,
members are paired only with those that have a similar group count. Nothing is capped or sampled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cartloom.operators.frames import spread, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import top_n_per_group
from cartloom.session import materialize


def find_cooccurring_pairs(
    memberships: DataFrame,
    narrow_size: int = 32,
    tracked_groups: int = 4,
    slice_size: int = 256,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Return pairs ``a`` < ``b`` with two or more ``shared`` groups, plus group counts ``groups_a`` and ``groups_b``.

    A pair's Jaccard similarity must be at least ``min_overlap``. ``memberships`` must hold distinct, non-null
    (``group``, ``member``) rows and is read several times. The three size parameters affect only performance.
    """
    group_counts = materialize(
        memberships.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    memberships = materialize(skew_join(memberships, group_counts, "member"))
    wide_groups = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > narrow_size)
    )
    narrow = (
        skew_join(memberships, wide_groups, "group", "left_anti")
        .groupBy("group")
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    wide = materialize(skew_join(memberships, wide_groups, "group"))
    tracking = materialize(
        top_n_per_group(wide, ["member"], [desc("size"), "group"], tracked_groups)
        .groupBy("member")
        .agg(sort_array(collect_list("group")).alias("tracked"))
    )

    cooccurrences = union_by_name(
        _explode_pairs(narrow, "members"),
        _untracked_meetings(wide, tracking, slice_size, min_overlap),
    )
    pairs = (
        union_by_name(
            cooccurrences.withColumn("met", lit(1)),
            _find_candidate_pairs(tracking, slice_size),
        )
        .groupBy("a", "b")
        .agg(count("met").alias("met"))
    )
    members = group_counts.join(tracking, "member", "left")
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, members.toDF(side, f"groups_{side}", f"tracked_{side}"), side
        )
    shared = col("shared")
    union_size = col("groups_a") + col("groups_b") - col("shared")
    tracked_by_both = zeroifnull(array_size(array_intersect("tracked_a", "tracked_b")))
    return pairs.select(
        "a", "b", (col("met") + tracked_by_both).alias("shared"), "groups_a", "groups_b"
    ).filter(
        (shared >= 2)
        & (shared * min_overlap.denominator >= union_size * min_overlap.numerator)
    )


def _explode_pairs(
    rows: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode a sorted array of bounded length into all pairs ``a`` < ``b``."""
    remaining = F.slice(array_col, col("index") + 2, array_size(array_col))
    exploded = rows.select(
        *passthrough_cols, array_col, posexplode(array_col).alias("index", "a")
    )
    return exploded.select(*passthrough_cols, "a", explode(remaining).alias("b"))


def _untracked_meetings(
    wide: DataFrame, tracking: DataFrame, slice_size: int, min_overlap: Fraction
) -> DataFrame:
    """Return one row per pair and shared wide group, unless both track it or ``min_overlap`` prunes the pair."""
    flagged = skew_join(wide, tracking, "member").select(
        "group",
        "member",
        "groups",
        array_contains("tracked", col("group")).alias("tracks"),
    )
    untracked = flagged.filter(~col("tracks"))
    others = flagged.withColumnRenamed("member", "other")
    if min_overlap:
        # Jaccard similarity is at most the smaller group count over the larger, which bounds their bit length difference.
        bit_length = length(F.bin("groups"))
        max_band_diff = math.ceil(math.log2(1 / min_overlap))
        untracked = untracked.withColumn(
            "group", struct("group", bit_length.alias("band"))
        )
        bands = others.withColumn(
            "band",
            explode(
                sequence(
                    greatest(bit_length - max_band_diff, lit(2)),
                    bit_length + max_band_diff,
                )
            ),
        )
        others = bands.withColumn("group", struct("group", "band"))
    return (
        _salted_join(
            untracked.select("group", "member"),
            others.select("group", "other", "tracks"),
            slice_size,
        )
        .filter(col("tracks") | (col("member") < col("other")))
        .select(
            least("member", "other").alias("a"), greatest("member", "other").alias("b")
        )
    )


def _find_candidate_pairs(tracking: DataFrame, slice_size: int) -> DataFrame:
    """Return pairs with at least two tracked groups in common. Each pair appears a bounded number of times."""
    group_pairs = _explode_pairs(tracking, "tracked", "member").select(
        struct("a", "b").alias("group"), "member"
    )
    return (
        _salted_join(
            group_pairs, group_pairs.withColumnRenamed("member", "other"), slice_size
        )
        .filter(col("member") < col("other"))
        .select(col("member").alias("a"), col("other").alias("b"))
    )


def _salted_join(members: DataFrame, others: DataFrame, slice_size: int) -> DataFrame:
    """Join on ``group``, salted so that each join key has about ``slice_size`` members."""
    salt_counts = members.groupBy("group").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    left = skew_join(members, salt_counts, "group").withColumn(
        "slice", pmod(xxhash64("member"), "slices")
    )
    right = skew_join(others, salt_counts, "group").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    join_keys = ["group", "slices", "slice"]
    return spread(left, *join_keys).join(spread(right, *join_keys), join_keys)
