"""Synthetic marketplace test data covering edge cases and data quality problems.

Values are drawn from small pools to produce duplicate keys, ties and timestamps on exact boundaries.
Keys are skewed: one value of each key accounts for about a third of the rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from cartloom.schemas import DOUBLE, EXTRACTS, INT, REVIEWS, TIMESTAMP, Dataset
from tests.building import parse_timestamp, make_landed_lines

# Empty, whitespace and quoted strings, plus two characters whose UTF-16 and code point sort orders differ.
EDGE_CASE_STRINGS = ["", " ", 'say "hi", \\', "\ufffd", "\U0001f600"]
BOUNDARY_TIMESTAMPS = [
    parse_timestamp("2017-10-15 00:30:00"),
    parse_timestamp("2018-01-31 23:59:59.999999"),
    parse_timestamp("2018-03-01 00:00:00"),
    parse_timestamp("2018-03-31 00:00:00"),
    parse_timestamp("2018-06-01 00:00:00"),
    parse_timestamp("2018-07-29 23:59:59"),
    parse_timestamp("2018-07-30 00:00:00"),
    parse_timestamp("2018-08-29 23:59:59"),
    parse_timestamp("2018-08-30 00:00:00"),
]
TIME_OFFSETS = [
    dt.timedelta(hours=hours) for hours in (-30, 0, 0.5, 24, 72, 168, 336)
] + [dt.timedelta(days=14, seconds=1)]
STATUSES = ["delivered"] * 12 + [
    "Delivered",
    "delivered ",
    "shipped",
    "created",
    "canceled",
    "unavailable",
    "",
]
CATEGORIES = ["toys", "TOYS", "toys ", "café", "cafe\u0301", "garden", ""]
AMOUNTS = [10.0, 10.0, 12.5, 19.99, 40.0, 2.5, 2.675, 1.005, 0.004, 0.0, -1.0, 999.9]
EXTREME_AMOUNTS = [float("nan"), float("inf"), float("-inf"), 1e9]
PHRASES = [
    "PÉSSIMO",
    "pe\u0301ssimo",
    "não chegou",
    "bom, bom",
    'a "caixa"',
    "x2y",
    "\n",
    "\r\n",
    "\\",
    " ",
]
UNPARSEABLE_VALUES = {
    INT: ["4.0", "3 un", "99999999999", "n/d"],
    DOUBLE: ["12,90", "$ 5.00", "1.234.56", "n/d"],
    TIMESTAMP: ["2018-02-30 10:15:00", "0000-00-00 00:00:00", "no date", "2018-03-01"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "shop_orders": generator.table(generator.order, 260),
        "order_items": generator.table(generator.item, 700),
        "shop_customers": generator.table(generator.customer, 130),
        "products": generator.table(generator.product, 80),
        "order_reviews": generator.table(generator.review, 240),
        "category_translation": [
            {"product_category_name": local, "product_category_name_english": english}
            for local, english in (
                ("toys", "playthings"),
                ("café", "coffee"),
                ("unused", "unused"),
            )
        ],
        "order_changes": generator.changes(200),
    }
    lines = make_landed_lines(
        "returns", "returns_1.csv", "Order_ID, reason,,reason\no1,broken\n"
    )
    for dataset in EXTRACTS:
        lines += generator.extract_files(dataset, tables[dataset.table])
    generator.shuffle(lines)
    return {**tables, "extract_lines": lines}


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, cardinality: int) -> str:
        if self.random() < 0.03:
            return self.choice(EDGE_CASE_STRINGS)
        return f"{prefix}{0 if self.random() < 0.3 else self.randrange(cardinality)}"

    def time(self) -> dt.datetime:
        if self.random() < 0.4:
            return self.choice(BOUNDARY_TIMESTAMPS)
        return parse_timestamp("2017-10-01") + dt.timedelta(
            hours=self.randrange(340 * 24)
        )

    def amount(self) -> float:
        return self.choice(EXTREME_AMOUNTS if self.random() < 0.01 else AMOUNTS)

    def table(self, make_row, num_rows: int) -> list[dict]:
        rows = [make_row() for _ in range(num_rows)]
        rows_with_nulls = [
            {
                name: None if self.random() < 0.06 else value
                for name, value in row.items()
            }
            for row in rows
        ]
        return (
            rows_with_nulls
            + self.choices(rows_with_nulls, k=num_rows // 10)
            + [dict.fromkeys(rows[0])]
        )

    def order(self) -> dict:
        purchased_at = self.time()
        approved_at = purchased_at + self.choice(TIME_OFFSETS)
        shipped_at = approved_at + self.choice(TIME_OFFSETS)
        return {
            "order_id": self.key("o", 170),
            "customer_id": self.key("c", 90),
            "order_status": self.choice(STATUSES),
            "order_purchase_timestamp": purchased_at,
            "order_approved_at": approved_at,
            "order_delivered_carrier_date": shipped_at,
            "order_delivered_customer_date": self.choice([purchased_at, shipped_at])
            + self.choice(TIME_OFFSETS),
            "order_estimated_delivery_date": purchased_at + self.choice(TIME_OFFSETS),
        }

    def item(self) -> dict:
        return {
            "order_id": self.key("o", 180),
            "order_item_id": self.choice("123"),
            "product_id": self.key("p", 50),
            "seller_id": self.key("s", 8),
            "shipping_limit_date": self.time(),
            "price": self.amount(),
            "freight_value": self.amount(),
        }

    def customer(self) -> dict:
        return {
            "customer_id": self.key("c", 80),
            "customer_unique_id": self.key("u", 90),
            "customer_zip_code_prefix": self.choice(["01000", "1000", "99999"]),
            "customer_city": self.choice([" Alto ", "alto", "Rio d'Ouro, Sul", ""]),
            "customer_state": self.choice(["AA", "AA", "BB", "bb"]),
        }

    def product(self) -> dict:
        boundary_values = [-1, 0, 1, 999, 1000, 1001, 25_000, 2**31 - 1]
        attributes = (
            "name_lenght",
            "description_lenght",
            "photos_qty",
            "weight_g",
            "length_cm",
            "height_cm",
            "width_cm",
        )
        return {
            "product_id": self.key("p", 45),
            "product_category_name": self.choice(CATEGORIES),
            **{
                f"product_{attribute}": self.choice(boundary_values)
                for attribute in attributes
            },
        }

    def review(self) -> dict:
        created_at = self.time()
        return {
            "review_id": self.key("r", 12),
            "order_id": self.key("o", 180),
            "review_score": self.choice([0, 1, 1, 2, 3, 4, 5, 5, 10]),
            "review_comment_title": self.choice(["", "Ruim", "Bom"]),
            "review_comment_message": " ".join(
                self.choices(PHRASES, k=self.randrange(5))
            ),
            "review_creation_date": created_at,
            "review_answer_timestamp": created_at + self.choice(TIME_OFFSETS),
        }

    def changes(self, num_rows: int) -> list[dict]:
        delays = [dt.timedelta(days=days) for days in (0, 0, 0, 1, 7, 20, -40)] + [
            dt.timedelta(days=7, seconds=1)
        ]
        events = []
        for order in self.table(self.order, num_rows):
            is_deleted = self.random() < 0.15
            change = {
                "order_id": self.key("o", 200),
                "changed_at": self.time(),
                "is_deleted": is_deleted,
            }
            events.append(change if is_deleted else {**order, **change})
        events += self.choices(events, k=num_rows // 5)
        change_ids = self.sample(range(len(events)), len(events))
        return [
            {
                **event,
                "change_id": change_id,
                "received_at": event["changed_at"] + self.choice(delays),
            }
            for change_id, event in zip(change_ids, events)
        ]

    def extract_files(self, dataset: Dataset, records: list[dict]) -> list[dict]:
        columns = dataset.columns
        dialects = [
            ("", columns, "\n", csv.QUOTE_MINIMAL),
            ("\ufeff", [name.upper() for name in columns], "\r\n", csv.QUOTE_ALL),
            (
                "",
                [*columns[:-2], columns[-1], f" {columns[-2]} "],
                "\n",
                csv.QUOTE_MINIMAL,
            ),
        ]
        lines = make_landed_lines(
            dataset.name,
            f"{dataset.name}_header_only.csv",
            ",".join([*columns[1:], "extra"]),
        )
        for index, (bom, header, line_terminator, quoting) in enumerate(dialects):
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
            writer.writerows(
                [
                    header,
                    *(
                        self.fields(dataset, record)
                        for record in records[index :: len(dialects)]
                    ),
                ]
            )
            lines += make_landed_lines(
                dataset.name, f"{dataset.name}_{index}.csv", bom + buffer.getvalue()
            )
        return lines

    def fields(self, dataset: Dataset, record: dict) -> list:
        fields = []
        for column in dataset.schema:
            value = record[column.name]
            if column.dataType in UNPARSEABLE_VALUES and (
                self.random() < 0.04 or repr(value) in ("nan", "inf", "-inf")
            ):
                value = self.choice(UNPARSEABLE_VALUES[column.dataType])
            fields.append(
                value.replace(microsecond=0)
                if isinstance(value, dt.datetime)
                else value
            )
        if dataset is REVIEWS and self.random() < 0.05:
            fields[4] = "first\n\n\nlast"
        return self.choice([fields] * 30 + [fields[:3], [*fields, "surplus"], []])
