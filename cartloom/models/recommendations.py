"""Affinity-based recommendations: the best sellers in the product groups that a person buys from.

The model assumes that a person's next purchase comes either from a group, weighted by their past purchases in
it, or from the whole catalog. Within a group, products are weighted by buyer count. All purchases are used, and
a score is defined for every person and product. The exact top N is still found without a cross join: the order
within a group is the same for everyone, so each ranking is scanned only until it yields enough unpurchased
products.

The ``shelf`` column identifies the popularity ranking of one group or of the whole catalog. The scan produces one
row of ranks per person and ranking. These are partitioned by person before being resolved to products, scored
and limited to the top N.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cartloom.entities import (
    PERSON_ID_COL,
    PURCHASED_AT_COL,
    get_order_products,
    purchases,
)
from cartloom.functions.times import midnight
from cartloom.models.taste_groups import cluster_products
from cartloom.operators.frames import filter_not_null, spread, union_by_name
from cartloom.operators.joins import skew_join
from cartloom.operators.keys import find_hot_keys, split_by_hot_keys
from cartloom.operators.ordered import with_running_totals, top_n_per_group
from cartloom.session import COMPRESSION_OPTIONS, materialize

# Pseudo-count of catalog-wide purchases, so a single purchase in a small group does not imply a strong affinity.
PRIOR_PURCHASES = 20

# Maximum number of ranked candidate products to broadcast. Larger sets use a shuffle join.
BROADCAST_OFFERS = 100_000

_LARGE_ORDER_THRESHOLD = 1000
_CATALOG_GROUP_ID = -1
# A person's purchases among the top ranks of a ranking fit in a 64-bit mask.
_TOP_RANKS = 64
_RANKS_PER_ROW = 4096


def get_purchased_products(
    customers: DataFrame, orders: DataFrame, items: DataFrame, before: dt.date
) -> DataFrame:
    """Return the distinct (person, product) pairs purchased before the given date."""
    past_purchases = purchases(customers, orders).filter(
        col(PURCHASED_AT_COL) < midnight(before)
    )
    # Only large orders have enough duplicates to justify an extra shuffle. The final distinct handles the rest.
    line_items = filter_not_null(items, "order_id", "product_id").select(
        "order_id", "product_id"
    )
    hot_items, cold_items = split_by_hot_keys(
        line_items,
        ["order_id"],
        find_hot_keys(line_items, ["order_id"], _LARGE_ORDER_THRESHOLD),
    )
    return (
        skew_join(
            union_by_name(get_order_products(hot_items), cold_items),
            past_purchases,
            "order_id",
        )
        .select(PERSON_ID_COL, "product_id")
        .distinct()
    )


def recommend(
    purchased: DataFrame, size: int = 10, groups: DataFrame | None = None
) -> DataFrame:
    """Recommend to each person ``size`` products that only others have purchased, or all of them if fewer exist.

    ``groups`` maps each ``product_id`` to one ``group``, such as its category. Defaults to co-purchase clusters.
    """
    purchased = materialize(purchased, COMPRESSION_OPTIONS)
    rankings = materialize(
        _rank_by_popularity(
            purchased, cluster_products(purchased) if groups is None else groups
        ),
        COMPRESSION_OPTIONS,
    )
    is_top_rank = col("rank") <= _TOP_RANKS
    purchased_mask = bit_or(
        when(is_top_rank, expr("shiftleft(1L, int(rank) - 1)")).otherwise(0)
    )
    purchase_stats = materialize(
        skew_join(purchased, rankings, "product_id")
        .groupBy(PERSON_ID_COL, "shelf")
        .agg(count("*").alias("bought"), purchased_mask.alias("taken")),
        COMPRESSION_OPTIONS,
    )
    scan_depth = bit_count("taken") + size
    unpurchased_ranks = F.filter(
        sequence(lit(1), scan_depth),
        lambda rank: getbit("taken", pmod(rank - 1, _TOP_RANKS)) == 0,
    )
    deep_scan_ranks = materialize(
        _find_unpurchased_ranks(
            purchase_stats.filter(scan_depth > _TOP_RANKS), purchased, rankings, size
        )
    )
    candidate_ranks = (
        union_by_name(purchase_stats.filter(scan_depth <= _TOP_RANKS), deep_scan_ranks)
        .transform(spread, PERSON_ID_COL)
        .select(
            PERSON_ID_COL,
            "shelf",
            "bought",
            explode(coalesce("ranks", unpurchased_ranks)).alias("rank"),
        )
    )

    required_ranks = deep_scan_ranks.select(
        "shelf", explode("ranks").alias("rank")
    ).distinct()
    tail_products = rankings.filter(~is_top_rank).join(
        required_ranks, ["shelf", "rank"], "left_semi"
    )
    candidate_products = materialize(
        union_by_name(rankings.filter(is_top_rank), tail_products)
    )
    if candidate_products.count() <= BROADCAST_OFFERS:
        candidates = candidate_ranks.join(
            broadcast(candidate_products), ["shelf", "rank"]
        )
    else:
        candidates = skew_join(candidate_ranks, candidate_products, ["shelf", "rank"])
    # A candidate that comes only from the catalog ranking is scored without its group affinity. This does not
    # affect the result, because its group's ranking has already supplied ``size`` better candidates.
    affinity = when(col("shelf") != _CATALOG_GROUP_ID, col("bought") / col("sales"))
    score = F.max("buyers") * (
        zeroifnull(F.max(affinity)) + PRIOR_PURCHASES / max(purchased.count(), 1)
    )
    scored = candidates.groupBy(PERSON_ID_COL, "product_id").agg(score.alias("score"))
    top_products = top_n_per_group(
        scored, [PERSON_ID_COL], [desc("score"), "product_id"], size
    )
    return top_products.select(PERSON_ID_COL, "position", "product_id")


def _rank_by_popularity(purchased: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank products by buyer count within their group and catalog-wide, adding each ranking's total ``sales``."""
    products = materialize(
        purchased.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(groups, "product_id", "left")
        # A struct makes the join key null-safe, so ungrouped products form their own group.
        .select("product_id", "buyers", struct("group").alias("group")),
        COMPRESSION_OPTIONS,
    )
    group_ids = materialize(
        products.select("group")
        .distinct()
        .withColumn("shelf", monotonically_increasing_id())
    )
    memberships = union_by_name(
        skew_join(products, group_ids, "group"),
        products.withColumn("shelf", lit(_CATALOG_GROUP_ID)),
    ).drop("group")
    ranked = with_running_totals(
        memberships,
        ["shelf"],
        [desc("buyers"), "product_id"],
        rank=lit(1),
        sold=col("buyers"),
    )
    return ranked.select(
        "shelf", "rank", "product_id", "buyers", col("sold_total").alias("sales")
    )


def _find_unpurchased_ranks(
    purchase_stats: DataFrame, purchased: DataFrame, rankings: DataFrame, size: int
) -> DataFrame:
    """Find the first ``size`` unpurchased ``ranks`` per person and ranking in ``purchase_stats``, at any depth."""
    purchase_stats = materialize(
        purchase_stats.select(PERSON_ID_COL, "shelf", "bought")
    )
    purchased_ranks = skew_join(
        skew_join(
            purchased, purchase_stats.select(PERSON_ID_COL), PERSON_ID_COL, "left_semi"
        ),
        rankings,
        "product_id",
    )
    chunk_start = col("first")
    scan_depth = col("bought") + size
    unpurchased_ranks = (
        purchase_stats.withColumn(
            "first", explode(sequence(lit(1), scan_depth, lit(_RANKS_PER_ROW)))
        )
        .transform(spread, PERSON_ID_COL, "shelf", "first")
        .withColumn(
            "rank",
            explode(
                sequence(
                    chunk_start, least(scan_depth, chunk_start + _RANKS_PER_ROW - 1)
                )
            ),
        )
        .join(purchased_ranks, [PERSON_ID_COL, "shelf", "rank"], "left_anti")
    )
    top_ranks = top_n_per_group(
        unpurchased_ranks, [PERSON_ID_COL, "shelf"], ["rank"], size
    )
    return top_ranks.groupBy(PERSON_ID_COL, "shelf", "bought").agg(
        collect_list("rank").alias("ranks")
    )
