"""Typed scans of the raw extracts in a directory, stored as either CSV files or a landing table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS
from cartloom.sources.extracts import CsvFormat, open_extracts


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order extracts, parsing the five timestamp columns."""
    return open_extracts(spark, data_dir).read(ORDERS)


def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item extracts, parsing price and freight."""
    return open_extracts(spark, data_dir).read(ITEMS)


def scan_order_items_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item extracts, mapping fields by each file's header to handle reordered columns."""
    return open_extracts(spark, data_dir, CsvFormat(by_name=True)).read(ITEMS)


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer extracts, preserving zip code prefixes and city names verbatim."""
    return open_extracts(spark, data_dir).read(CUSTOMERS)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product extracts, parsing the seven numeric columns."""
    return open_extracts(spark, data_dir).read(PRODUCTS)


def scan_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review extracts line by line. A line break in a comment yields a truncated row and a malformed row."""
    return open_extracts(spark, data_dir).read(REVIEWS)


def scan_order_reviews_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review extracts in multiline mode, preserving comments that contain line breaks."""
    return open_extracts(spark, data_dir, CsvFormat(multiline=True)).read(REVIEWS)
