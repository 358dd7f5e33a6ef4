"""Customer and churn queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom import entities
from cartloom.customers import addresses, churn, profiles, retention, sampling
from cartloom.customers.churn import ChurnRule
from cartloom.session import resolve_output_path
from cartloom.sources.store import replace_table
from cartloom.sources.tables import Shop


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order rows, which count as purchases in churn analysis."""
    return entities.filter_delivered_orders(Shop(spark, data_dir).orders)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join delivered orders with the customer's person ID and address."""
    shop = Shop(spark, data_dir)
    return churn.join_orders_with_customers(shop.orders, shop.customers)


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's latest delivered purchase."""
    shop = Shop(spark, data_dir)
    return churn.get_last_purchases(shop.customers, shop.orders)


def churn_flag(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return each buyer's latest delivered purchase, flagged 1 if it is before the churn cutoff."""
    shop = Shop(spark, data_dir)
    return churn.flag_churned_people(shop.customers, shop.orders, rule)


def churn_status_label(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return each buyer's latest delivered purchase, labeled churned or retained."""
    return churn.with_status(churn_flag(spark, data_dir, rule)).drop("churned")


def churn_fill_missing(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return every customer record with a churn flag, defaulting to 0 for customers with no purchases."""
    shop = Shop(spark, data_dir)
    return churn.flag_churned_records(shop.customers, shop.orders, rule)


def customers_with_churn(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Return every customer record with its last purchase and churn status, for win-back campaigns."""
    return churn.with_status(churn_fill_missing(spark, data_dir, rule))


def churn_counts(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Count customer records by churn flag."""
    shop = Shop(spark, data_dir)
    return churn.count_records_by_churn_flag(shop.customers, shop.orders, rule)


def churn_rate(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the churn and retention rates among people with at least one purchase."""
    shop = Shop(spark, data_dir)
    return churn.churn_rate(shop.customers, shop.orders, rule)


def churn_by_state_and_lookback(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the churn rate per state for several lookback periods."""
    shop = Shop(spark, data_dir)
    return churn.churn_rate_by_state_and_lookback(
        shop.customers, shop.orders, rule.as_of
    )


def churn_by_last_review(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the churn rate by each person's latest review score."""
    shop = Shop(spark, data_dir)
    return churn.churn_rate_by_last_review(
        shop.customers, shop.orders, shop.reviews, rule
    )


def churn_by_last_delivery(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the churn rate by the delay, in weeks, of each person's last delivery."""
    shop = Shop(spark, data_dir)
    return churn.churn_rate_by_last_delivery(shop.customers, shop.orders, rule)


def churn_daily_backfill(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Backfill churn metrics by applying the churn rule as of each historical date."""
    shop = Shop(spark, data_dir)
    return retention.compute_daily_churn(
        shop.customers, shop.orders, rule.lookback_days
    )


def churn_monthly_movement(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Count new, retained, reactivated, newly churned and still churned people per month."""
    shop = Shop(spark, data_dir)
    return retention.compute_monthly_growth_accounting(
        shop.customers, shop.orders, rule.lookback_days
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales per person for each monthly cohort of first-time buyers."""
    shop = Shop(spark, data_dir)
    return retention.compute_cohort_retention(shop.customers, shop.orders, shop.items)


def repurchase_survival(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Compute the share of buyers who have not repurchased, by days since their first purchase."""
    shop = Shop(spark, data_dir)
    return retention.compute_repurchase_survival(
        shop.customers, shop.orders, rule.as_of
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension table with one row per person."""
    shop = Shop(spark, data_dir)
    dimension = profiles.customer_dimension(shop.customers, shop.orders)
    return replace_table(
        dimension, resolve_output_path(spark, output_dir, "customer_dimension")
    )


def customer_standard_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the zip prefix, city and state of every customer record."""
    return addresses.standardize_addresses(Shop(spark, data_dir).customers)


def customer_identity_groups(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Group person IDs linked by shared customer records, so a reissued ID is not mistaken for churn."""
    shop = Shop(spark, data_dir)
    return profiles.resolve_identities(shop.customers, shop.orders, rule)


def customer_rfm(
    spark: SparkSession, data_dir: str, rule: ChurnRule = ChurnRule()
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    return profiles.compute_rfm_scores(
        shop.customers, shop.orders, shop.items, rule.as_of
    )


def customer_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 10 percent sample of people with their customer records, orders, items and reviews."""
    return sampling.write_sample(
        Shop(spark, data_dir), resolve_output_path(spark, output_dir, "customer_sample")
    )
