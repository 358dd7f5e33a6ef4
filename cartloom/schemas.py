"""Explicit schemas for all input datasets. Schemas are never inferred, and all columns are nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
# Extracts contain wall-clock timestamps, so results must not depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """An input dataset. ``name`` identifies its CSV extracts and ``table`` names its typed Parquet table."""

    name: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Column names and order match the marketplace exports, including the "lenght" misspelling.
ORDERS = Dataset(
    "orders",
    "shop_orders",
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
)
ITEMS = Dataset(
    "order_items",
    "order_items",
    schema_of(
        order_id=TEXT,
        order_item_id=TEXT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
)
CUSTOMERS = Dataset(
    "customers",
    "shop_customers",
    schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
)
PRODUCTS = Dataset(
    "products",
    "products",
    schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
)
REVIEWS = Dataset(
    "order_reviews",
    "order_reviews",
    schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
)
TRANSLATIONS = Dataset(
    "category_translation",
    "category_translation",
    schema_of(product_category_name=TEXT, product_category_name_english=TEXT),
)
CHANGES = Dataset(
    "order_changes",
    "order_changes",
    StructType(
        schema_of(
            change_id=LONG,
            changed_at=TIMESTAMP,
            received_at=TIMESTAMP,
            is_deleted=BOOLEAN,
        ).fields
        + ORDERS.schema.fields
    ),
)
LINES = Dataset(
    "extract_lines",
    "extract_lines",
    schema_of(file_name=TEXT, line_no=LONG, dataset=TEXT, line_text=TEXT),
)

EXTRACTS = (ORDERS, ITEMS, CUSTOMERS, PRODUCTS, REVIEWS)
DATASETS = (*EXTRACTS, TRANSLATIONS, CHANGES)
