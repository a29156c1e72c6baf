"""Queries for customer, phone number and seller analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics import customers, sellers
from buyerscore.queries.context import DEFAULT_RUN, read_activity
from buyerscore.run import Run
from buyerscore.sources.tables import read_input


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Summarize lifetime shipments, value and sellers per customer, including inactive ones."""
    return customers.summarize_customer_lifetime(read_activity(spark, data_dir), run)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the report's active customer count per past day, with entered and lapsed counts."""
    return customers.count_daily_active_customers(read_activity(spark, data_dir), run)


def top_shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 likely placeholder or shared phones, whose ratings are unreliable."""
    return customers.find_most_shared_phones(read_activity(spark, data_dir))


def group_phone_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose history is split across format variants of the same phone number."""
    return customers.find_phone_variants(
        read_input(spark, data_dir, "shipments")
    ).selectExpr("* EXCEPT (main_phone)", "customer_phone = main_phone AS is_main")


def seller_customer_mix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count each seller's recent buyers by category and sum cash on delivery for Bad-rated ones."""
    history = read_input(spark, data_dir, "rating_history")
    return sellers.compute_customer_mix(
        read_input(spark, data_dir, "shipments"), history, run
    )


def return_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers and sellers linked by frequent returns."""
    return sellers.detect_return_rings(
        sellers.aggregate_customer_seller_pairs(
            read_input(spark, data_dir, "shipments")
        )
    )


def seller_adjusted_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's return propensity, controlling for seller effects."""
    return sellers.fit_return_effects(
        sellers.aggregate_customer_seller_pairs(
            read_input(spark, data_dir, "shipments")
        )
    )
