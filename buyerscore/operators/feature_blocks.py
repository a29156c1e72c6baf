"""Per-window feature computations.

Each function computes features for a single window and needs only that window's shipments. Joining
the blocks produces the same table as ``build_features``, which needs far fewer scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.functions.dates import days_between
from buyerscore.operators.features import RECENCY_DATES, add_run_timestamp
from buyerscore.operators.shipments import (
    flag_windows,
    compact_activity,
    filter_known_customers,
    filter_lifetime_window,
    measure_sums,
    filter_prior_window,
    filter_recent_window,
)
from buyerscore.run import Run
from buyerscore.schemas import FEATURES, CUSTOMER_KEY, conform_to_schema


def _aggregate_window_measures(activity: DataFrame) -> DataFrame:
    latest_date = F.max("assigned_date").alias("assigned_date")
    per_seller = activity.groupBy(CUSTOMER_KEY, "company_id").agg(
        latest_date, *measure_sums()
    )
    seller_count = F.count("company_id").alias("sellers")
    return per_seller.groupBy(CUSTOMER_KEY).agg(
        latest_date, seller_count, *measure_sums()
    )


def _build_window_block(
    activity: DataFrame, prefix: str, latest_date_column: str
) -> DataFrame:
    return _aggregate_window_measures(activity).selectExpr(
        CUSTOMER_KEY,
        f"assigned_date AS {latest_date_column}",
        f"shipments AS {prefix}_shipment",
        f"sellers AS {prefix}_company_count",
        f"value AS {prefix}_value",
        f"returned AS {prefix}_is_return_shipment",
        f"prepaid AS {prefix}_prepaid_orders",
    )


def count_distinct_sellers(activity: DataFrame) -> DataFrame:
    """Return the exact number of distinct sellers per customer."""
    return _aggregate_window_measures(activity).select(CUSTOMER_KEY, "sellers")


def count_returned_and_prepaid(activity: DataFrame) -> DataFrame:
    """Count total, returned and prepaid shipments per customer."""
    return activity.groupBy(CUSTOMER_KEY).agg(*measure_sums()).drop("value")


def aggregate_recent_activity(activity: DataFrame, run: Run) -> DataFrame:
    """Aggregate recent-window measures, returning one row per active customer."""
    return _build_window_block(
        filter_recent_window(activity, run), "last_30_days", "last_assigned_date"
    )


def prior_activity(activity: DataFrame, run: Run) -> DataFrame:
    """Aggregate prior-window measures for every customer with a shipment in that window."""
    latest_date_column = "last_5months_last_assigned_date"
    return _build_window_block(
        filter_prior_window(activity, run), "last_5months", latest_date_column
    )


def lifetime_value(activity: DataFrame, run: Run) -> DataFrame:
    """Return each customer's shipment count, revenue and first shipment date as of the run date."""
    return (
        filter_lifetime_window(activity, run.as_of)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("shipments").alias("shipments_ltv"),
            F.sum("value").alias("revenue_ltv"),
            F.min("assigned_date").alias("first_shipment_date"),
        )
    )


def prior_lifetime_value(activity: DataFrame, run: Run) -> DataFrame:
    """Return each customer's shipment count and revenue as of the end of the prior window."""
    return (
        filter_lifetime_window(activity, run.recent_start)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.sum("shipments").alias("last_5months_shipments_ltv"),
            F.sum("value").alias("last_5months_revenue_ltv"),
        )
    )


def active_days(activity: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and shipment date, which bounds the rows per customer."""
    return activity.groupBy(CUSTOMER_KEY, "assigned_date").agg(
        F.sum("shipments").alias("shipments")
    )


def rank_active_days(daily_activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``day_rank``, ranking each customer's active days from latest to earliest."""
    latest_first = Window.partitionBy(CUSTOMER_KEY, *by).orderBy(
        F.desc("assigned_date")
    )
    return daily_activity.withColumn("day_rank", F.row_number().over(latest_first))


def get_latest_active_days(
    daily_activity: DataFrame, num_days: int = RECENCY_DATES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``num_days`` active days for each customer."""
    return rank_active_days(daily_activity, by).filter(F.col("day_rank") <= num_days)


def _recency(activity: DataFrame, end_date: date, output_column: str) -> DataFrame:
    mean_gap = F.round(F.avg(days_between("assigned_date", F.lit(end_date))), 2)
    return (
        get_latest_active_days(active_days(activity))
        .groupBy(CUSTOMER_KEY)
        .agg(mean_gap.alias(output_column))
    )


def recent_recency(activity: DataFrame, run: Run) -> DataFrame:
    """Compute the mean days from the recent window's latest shipment dates to the run date."""
    return _recency(
        filter_recent_window(activity, run), run.as_of, "last_30_days_recency"
    )


def prior_recency(activity: DataFrame, run: Run) -> DataFrame:
    """Compute the mean days from the prior window's latest shipment dates to its end date."""
    return _recency(
        filter_prior_window(activity, run), run.recent_start, "last_5months_recency"
    )


def get_recency_dates(activity: DataFrame, run: Run) -> DataFrame:
    """Return the dates used in each rated customer's two recency features, with shipment counts."""
    daily_activity = active_days(
        filter_known_customers(activity).filter(
            F.col("assigned_date") >= run.prior_start
        )
    )
    windowed_activity = (
        flag_windows(daily_activity, run)
        .withColumn(
            "is_active", F.max("in_recent").over(Window.partitionBy(CUSTOMER_KEY))
        )
        .selectExpr(
            "*",
            "stack(2, 'recent', in_recent, as_of, 'prior', in_prior, recent_start)"
            " AS (score_window, in_window, window_end)",
        )
        .filter("is_active AND in_window")
    )
    return get_latest_active_days(windowed_activity, by=["score_window"]).select(
        CUSTOMER_KEY,
        "score_window",
        "day_rank",
        "assigned_date",
        days_between("assigned_date", "window_end").alias("days_before"),
        "shipments",
    )


def enrich_features(cohort: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left join each feature block to the cohort. Unmatched customers get nulls for that block."""
    for block in blocks:
        cohort = cohort.join(block, CUSTOMER_KEY, "left")
    return cohort


def assemble_features(activity: DataFrame, run: Run) -> DataFrame:
    """Build the daily feature table by joining this module's feature blocks.

    All blocks read materialized totals per customer, day and seller, so shipments are scanned once.
    """
    activity = materialize(compact_activity(activity, run.prior_start))
    block_builders = (
        lifetime_value,
        recent_recency,
        prior_activity,
        prior_lifetime_value,
        prior_recency,
    )
    cohort = aggregate_recent_activity(activity, run)
    enriched = enrich_features(
        cohort, *(builder(activity, run) for builder in block_builders)
    )
    return conform_to_schema(add_run_timestamp(enriched, run), FEATURES)
