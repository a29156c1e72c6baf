"""Shipment validity filters and time window assignment.

Most jobs start from *activity*: rows of ``customer_phone``, ``assigned_date`` and ``company_id``
with the additive measures ``shipments``, ``value``, ``returned`` and ``prepaid``. A row can
represent one shipment or many, so raw and pre-aggregated tables share the same code path.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.skew import lookup_join
from buyerscore.functions.dates import try_parse_timestamp, period_bounds
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY

# Shipments with this status code are always excluded.
EXCLUDED_STATUS = 8

MEASURES = ("shipments", "value", "returned", "prepaid")

# The recent window has no upper bound, and its first day is also the last day of the prior window.
WINDOW_FLAGS = {
    "in_recent": "assigned_date >= recent_start",
    "in_prior": "assigned_date >= prior_start AND assigned_date <= recent_start",
    "in_lifetime": "assigned_date <= as_of",
    "in_prior_lifetime": "assigned_date <= recent_start",
}


def has_valid_status(excluded_status: int = EXCLUDED_STATUS) -> Column:
    """Return a predicate for a valid shipment status. A null status evaluates to null."""
    return F.col("shipment_status_id") != excluded_status


def filter_valid_shipments(
    shipments: DataFrame, excluded_status: int = EXCLUDED_STATUS
) -> DataFrame:
    """Drop shipments with a null or excluded status."""
    return shipments.filter(has_valid_status(excluded_status))


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null phone. An empty string is treated as a valid customer key."""
    return df.filter(f"{CUSTOMER_KEY} IS NOT NULL")


def normalize_dates(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast timestamp or string columns to dates. Invalid strings become null unless ``strict``."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: (
                try_parse_timestamp(name)
                if name in string_columns and not strict
                else F.col(name)
            ).cast("date")
            for name in columns
        }
    )


def to_activity(shipments: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each shipment to an activity row, passing ``extra_columns`` through."""
    return shipments.selectExpr(
        CUSTOMER_KEY,
        "CAST(assigned_date_time AS DATE) AS assigned_date",
        "company_id",
        "1L AS shipments",
        "nanvl(shipment_total, NULL) AS value",
        "IF(is_return = 1, 1L, 0L) AS returned",
        "IF(cod = 0, 1L, 0L) AS prepaid",
        *extra_columns,
    )


def get_shipment_activity(shipments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return activity for valid, dated shipments, including those with a null phone."""
    return to_activity(
        filter_valid_shipments(shipments).filter("assigned_date_time IS NOT NULL"),
        *extra_columns,
    )


def get_customer_activity(shipments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return activity for valid, dated shipments with a non-null phone."""
    return filter_known_customers(get_shipment_activity(shipments, *extra_columns))


def measure_sums() -> list[Column]:
    """Return a sum expression for each activity measure."""
    return [F.expr(f"sum({name}) AS {name}") for name in MEASURES]


def compact_activity(
    activity: DataFrame, horizon: date, keep_sellers: bool = True
) -> DataFrame:
    """Aggregate by customer and day, rolling up days before ``horizon`` into one row per customer.

    Only totals and the earliest date are needed before the prior window, so the result yields the
    same features as the input for any run whose prior window starts on or after ``horizon``.
    """
    is_daily_grain = F.col("assigned_date") >= horizon
    group_keys = [
        CUSTOMER_KEY,
        F.when(is_daily_grain, F.col("assigned_date")).alias("day"),
    ]
    if keep_sellers:
        group_keys.append(
            F.when(is_daily_grain, F.col("company_id")).alias("company_id")
        )
    earliest_date = F.min("assigned_date").alias("assigned_date")
    return activity.groupBy(*group_keys).agg(earliest_date, *measure_sums()).drop("day")


def filter_recent_window(activity: DataFrame, run: Run) -> DataFrame:
    """Return activity from 30 days before the run onward, including future dates."""
    return activity.filter(F.col("assigned_date") >= run.recent_start)


def filter_prior_window(activity: DataFrame, run: Run) -> DataFrame:
    """Return activity from six months to 30 days before the run, inclusive."""
    return activity.filter(
        F.col("assigned_date").between(run.prior_start, run.recent_start)
    )


def filter_lifetime_window(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return activity up to and including ``cutoff``."""
    return activity.filter(F.col("assigned_date") <= cutoff)


def flag_windows(activity: DataFrame, run: Run | None = None) -> DataFrame:
    """Add a boolean column per time window indicating whether the row falls within it.

    If ``run`` is omitted, the input must contain ``as_of``, ``recent_start`` and ``prior_start``.
    """
    if run:
        activity = activity.withColumn("as_of", F.lit(run.as_of))
        activity = activity.withColumns(period_bounds("as_of"))
    return activity.selectExpr(
        "*", *(f"{predicate} AS {flag}" for flag, predicate in WINDOW_FLAGS.items())
    )


def get_active_cohort(activity: DataFrame, run: Run) -> DataFrame:
    """Return the distinct phones with recent activity, which are the customers the run rates."""
    return (
        filter_known_customers(filter_recent_window(activity, run))
        .select(CUSTOMER_KEY)
        .distinct()
    )


def cohort_shipments(shipments: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter shipments to the customers in ``cohort``, preserving duplicates."""
    return lookup_join(
        shipments, cohort.select(CUSTOMER_KEY), CUSTOMER_KEY, "left_semi"
    )
