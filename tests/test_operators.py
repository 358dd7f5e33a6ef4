"""Tests for the generic operators against brute-force results, using groups that span many partitions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, explode, floor, lit, zeroifnull

from cartloom.catalog.queries import product_centrality
from cartloom.operators import cooccurrence
from cartloom.operators.components import connected_components
from cartloom.operators.cooccurrence import find_cooccurring_pairs
from cartloom.operators.joins import interval_join, skew_join
from cartloom.operators.ordered import (
    exact_quantiles,
    with_running_totals,
    with_lag_and_lead,
)
from cartloom.operators.pagerank import pagerank
from tests import brute_force
from tests.building import parse_timestamp, read_shop
from tests.comparing import assert_same_rows


@pytest.fixture
def groups():
    """Return ordered values per group key, skewed toward one hot key and the null key."""
    rng = random.Random(1)
    group_sizes = {
        "hot": 300,
        None: 150,
        **{f"g{i}": rng.randint(1, 4) for i in range(30)},
    }
    return {
        key: rng.choices([None, 1, 2, 2, 2, 7, -3], k=size)
        for key, size in group_sizes.items()
    }


@pytest.fixture
def grouped(spark, many_partitions, groups):
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(
        random.Random(2).sample(rows, len(rows)), "key string, step int, value int"
    )


def test_running_totals_are_correct_across_partitions(grouped, groups):
    expected = []
    for key, values in groups.items():
        running_totals = list(accumulate(value or 0 for value in reversed(values)))[
            ::-1
        ]
        expected += [
            (key, step, value, running_totals[step], running_totals[0])
            for step, value in enumerate(values)
        ]
    assert_same_rows(
        with_running_totals(grouped, ["key"], [desc("step")], sum=zeroifnull("value")),
        expected,
    )


def test_lag_and_lead_are_correct_across_partitions(grouped, groups):
    expected = [
        (key, step, value, step + 1, [None, *values][step], [*values, None][step + 1])
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    assert_same_rows(
        with_lag_and_lead(grouped, ["key"], ["step"], col("value")), expected
    )


def test_exact_quantiles_match_nearest_rank_values(grouped, groups):
    quantiles = {"tenth": Fraction(1, 10), "half": Fraction(1, 2), "all": Fraction(1)}
    sorted_values = {
        key: sorted(value for value in values if value is not None)
        for key, values in groups.items()
    }
    expected = [
        (
            key,
            len(values),
            *[
                values[math.ceil(len(values) * quantile) - 1]
                for quantile in quantiles.values()
            ],
        )
        for key, values in sorted_values.items()
        if values
    ]
    assert_same_rows(exact_quantiles(grouped, ["key"], "value", **quantiles), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_plain_join(spark, grouped, how, nulls_match):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("g1", 4), ("none", 5)],
        "key string, tag int",
    )
    join_condition = (
        grouped.key.eqNullSafe(right_df.key)
        if nulls_match
        else grouped.key == right_df.key
    )
    expected = grouped.join(right_df, join_condition, how).drop(right_df.key)
    assert_same_rows(skew_join(grouped, right_df, "key", how, nulls_match), expected)


def test_interval_join_matches_only_within_inclusive_bounds(spark):
    interval = dt.timedelta(days=14)
    epsilon = dt.timedelta(microseconds=1)
    starts = [
        parse_timestamp("1969-12-25"),
        parse_timestamp("1970-01-15") - epsilon,
        parse_timestamp("2018-01-04"),
        parse_timestamp("2018-01-04") - epsilon,
    ]
    times = {
        start + offset
        for start in starts
        for offset in (
            -epsilon,
            epsilon - epsilon,
            interval / 2,
            interval,
            interval + epsilon,
        )
    }
    left_df = spark.createDataFrame(
        [("k", start) for start in starts], "key string, start timestamp_ntz"
    )
    right_df = spark.createDataFrame(
        list(product("kx", times)), "key string, time timestamp_ntz"
    )
    expected = [
        ("k", start, time)
        for start, time in product(starts, times)
        if start <= time <= start + interval
    ]
    assert_same_rows(
        interval_join(left_df, right_df, "key", "start", "time", interval), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    star = list(range(300, 500))
    cycle = [500, 503, 501, 502]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (600, 600),
        (601, None),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


@pytest.mark.parametrize(
    "narrow_size, tracked_groups, slice_size",
    [(100, 8, 512), (4, 3, 2), (0, 1, 5), (0, 50, 3)],
)
def test_pair_counts_are_independent_of_tuning_parameters(
    spark, narrow_size, tracked_groups, slice_size
):
    rng = random.Random(1)
    groups = [
        rng.sample(range(70), size)
        for size in (60, 45, 20, 20, 12, 9, *rng.choices(range(1, 7), k=60))
    ]
    groups += groups[3:5] * 2
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    result = find_cooccurring_pairs(
        spark.createDataFrame(memberships, "group int, member int"),
        narrow_size,
        tracked_groups,
        slice_size,
    )
    assert_same_rows(
        result["a", "b", "shared"],
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )


def test_large_groups_avoid_pair_explosion(spark):
    """Enumerating all pairs in the two large groups would produce 40 billion rows."""
    bounds = {"first": (0, 200_000), "second": (199_998, 400_000), "small": (5, 7)}
    first_df, second_df, small_df = (
        spark.range(*bounds[name]).select(
            lit(name).alias("group"), col("id").alias("member")
        )
        for name in bounds
    )
    singleton_groups_df = spark.range(400_000).select(col("id").cast("string"), "id")
    pairs_df = find_cooccurring_pairs(
        first_df.union(second_df).union(small_df).union(singleton_groups_df)
    )
    assert_same_rows(pairs_df, [(5, 6, 2, 3, 3), (199_998, 199_999, 2, 3, 3)])


@pytest.mark.parametrize(
    "visits, min_overlap", [(1, Fraction(0)), (2, Fraction(1, 20))]
)
def test_candidate_pairs_are_pruned_for_members_of_many_wide_groups(
    spark, monkeypatch, visits, min_overlap
):
    """Twenty frequent members are in all 200 groups. The rest are in one or two, too few to pair with them."""
    block_index = floor(col("id") / 200)
    frequent_members_df = spark.range(4000).select(
        (col("id") % 200).alias("group"), block_index.alias("member")
    )
    steps_df = spark.range(19_800).withColumn("step", explode(lit(list(range(visits)))))
    rare_members_df = steps_df.select(
        (col("id") + col("step") * (block_index + 1)) % 200, -1 - col("id")
    )
    original_fn = cooccurrence._untracked_meetings
    captured = []
    monkeypatch.setattr(
        cooccurrence,
        "_untracked_meetings",
        lambda *args: captured.append(original_fn(*args)) or captured[0],
    )
    pairs_df = find_cooccurring_pairs(
        frequent_members_df.union(rare_members_df), min_overlap=min_overlap
    )
    assert_same_rows(
        pairs_df, [(*pair, 200, 200, 200) for pair in combinations(range(20), 2)]
    )
    assert captured[0].count() <= 190 * 200


def test_pair_at_min_overlap_threshold_is_found_across_bands(spark):
    groups_by_member = {
        "often": range(140),
        "seven": range(50, 57),
        "six": range(60, 66),
    }
    memberships = [
        (group, member)
        for member in groups_by_member
        for group in groups_by_member[member]
    ]
    memberships_df = spark.createDataFrame(memberships, "group int, member string")
    assert_same_rows(
        find_cooccurring_pairs(memberships_df, 0, 1, min_overlap=Fraction(1, 20)),
        [("often", "seven", 7, 140, 7)],
    )


def test_pagerank_excludes_self_loops_and_redistributes_dangling_mass(spark):
    spokes = [
        ("h1", "a", 2, 1),
        ("h1", "b", 1, 3),
        ("h1", "sink", 0, 1),
        ("h2", "source", 1, 0),
        ("h2", "a", 0, 1),
        ("h3", "only itself", 1, 1),
        ("h4", "sink", 5, 5),
    ]
    edge_weights = defaultdict(int)
    for (hub, source, in_weight, _), (other_hub, target, _, out_weight) in product(
        spokes, spokes
    ):
        if hub == other_hub and source != target and in_weight * out_weight:
            edge_weights[source, target] += in_weight * out_weight
    result = pagerank(
        spark.createDataFrame(spokes, "hub string, node string, `into` long, out long"),
        iterations=6,
    )
    assert_same_rows(result, brute_force.pagerank(edge_weights, iterations=6).items())


def test_product_centrality_matches_pagerank_on_explicit_edges(spark, any_shop):
    edge_weights = Counter()
    for history in brute_force.purchases(read_shop(any_shop)).values():
        for earlier, later in pairwise(
            products for _, _, products in history if products
        ):
            edge_weights.update(
                (source, target)
                for source, target in product(earlier, later)
                if source != target
            )
    assert_same_rows(
        product_centrality(spark, any_shop), brute_force.pagerank(edge_weights).items()
    )
