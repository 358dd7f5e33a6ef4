"""A small synthetic dataset with one row per non-obvious mart rule, plus hand-calculated expected results."""

from __future__ import annotations

import csv
from collections.abc import Collection
from pathlib import Path

from cartloom.schemas import EXTRACTS
from tests.building import parse_timestamp, rows

TABLES = {
    "shop_customers": rows(
        "customer_id customer_unique_id",
        ("c1", "u1"),
        ("c2", "u1"),
        ("c3", "u2"),
        ("c4", "u3"),
        ("c5", "u4"),
        ("c6", "u5"),
        ("c7", None),
        ("c8", "u6"),
    ),
    "shop_orders": rows(
        "order_id customer_id order_status order_purchase_timestamp",
        ("o1", "c1", "delivered", parse_timestamp("2018-01-10 10:00:00")),
        ("o2", "c2", "delivered", parse_timestamp("2018-07-29 23:59:59")),
        ("o3", "c3", "delivered", parse_timestamp("2018-07-30 00:00:00")),
        ("o4", "c4", "canceled", parse_timestamp("2018-08-20 09:00:00")),
        ("o5", "c5", "delivered", None),
        ("o6", "c6", "delivered", parse_timestamp("2018-09-15 12:00:00")),
        ("o7", "c7", "delivered", parse_timestamp("2018-02-01 00:00:00")),
        ("o8", "c8", "delivered", parse_timestamp("2018-03-01 00:00:00")),
        ("o9", "c8", "canceled", parse_timestamp("2018-08-25 00:00:00")),
    ),
    "order_items": rows(
        "order_id order_item_id product_id seller_id price freight_value",
        ("o1", "1", "p1", "s1", 10.0, 2.0),
        ("o1", "2", "p1", "s1", 20.0, 4.0),
        ("o1", "3", "p2", "s2", 5.0, 1.0),
        ("o2", "1", "p1", "s1", None, 3.0),
        ("o3", "1", "p3", "s1", 8.0, None),
        ("o3", "2", "p3", "s1", None, 1.5),
        ("o4", "1", "p9", "s2", 7.0, 0.5),
        ("o99", "1", "p1", "s1", 9.0, 1.0),
    ),
    "products": rows(
        "product_id product_category_name",
        ("p1", "toys"),
        ("p2", "audio"),
        ("p3", None),
    ),
    "order_reviews": rows(
        "review_id order_id review_score",
        ("r1", "o1", 5),
        ("r2", "o1", 2),
        ("r3", "o3", 4),
        ("r3", "o3", 2),
        ("r4", "o4", 1),
        ("r5", "o99", 3),
        ("r6", "o2", None),
    ),
}

EXPECTED_MARTS = {
    # The canceled order is included. The item for o99 is dropped because it has no matching order.
    "sales": [
        ("o1", "p1", "s1", "c1", "delivered", 30.0, 6.0, 15.0, 3.0),
        ("o1", "p2", "s2", "c1", "delivered", 5.0, 1.0, 5.0, 1.0),
        ("o2", "p1", "s1", "c2", "delivered", None, 3.0, None, 3.0),
        ("o3", "p3", "s1", "c3", "delivered", 8.0, 1.5, 8.0, 1.5),
        ("o4", "p9", "s2", "c4", "canceled", 7.0, 0.5, 7.0, 0.5),
    ],
    # o99 is included because this mart does not join orders. o4 is dropped because it has no matching product.
    "review": [
        ("o1", "s1", "p1", "r1", "toys", 5.0),
        ("o1", "s1", "p1", "r2", "toys", 2.0),
        ("o1", "s2", "p2", "r1", "audio", 5.0),
        ("o1", "s2", "p2", "r2", "audio", 2.0),
        ("o2", "s1", "p1", "r6", "toys", None),
        ("o3", "s1", "p3", "r3", None, 3.0),
        ("o99", "s1", "p1", "r5", "toys", 3.0),
    ],
    # Churned: both records of u1, and c8, whose recent order was canceled. Retained: c3 (on the cutoff), c4
    # (no delivered orders), c5 (null timestamp) and c6 (after the as-of date). c7 has a null customer_unique_id.
    "churn": [(3, "churned"), (4, "retained")],
}


def write_extracts(
    output_dir: Path, dataset_names: Collection[str] = (), name: str = "{}.csv"
) -> str:
    """Write the tables as CSV extracts and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for dataset in EXTRACTS:
        if not dataset_names or dataset.name in dataset_names:
            with open(output_dir / name.format(dataset.name), "w", newline="") as file:
                writer = csv.DictWriter(file, dataset.columns)
                writer.writeheader()
                writer.writerows(TABLES[dataset.table])
    return str(output_dir)
