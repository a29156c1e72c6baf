"""Merge, restore and rescore the history table, which holds each rated customer's latest rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.latest import latest_per_key
from buyerscore.functions.dates import days_between
from buyerscore.operators.scoring import apply_scorecard, replace_nan_with_null
from buyerscore.run import Run
from buyerscore.schemas import HISTORY, CUSTOMER_KEY, conform_to_schema
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard


def select_history_columns(ratings: DataFrame) -> DataFrame:
    """Conform ratings to the schema used by the history and snapshot tables."""
    return conform_to_schema(ratings, HISTORY)


def get_unchanged_history(history: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Return the history rows of customers who are not in the daily ratings."""
    return history.join(daily_ratings.select(CUSTOMER_KEY), CUSTOMER_KEY, "left_anti")


def upsert_history(history: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Upsert daily ratings into the history, replacing entire rows regardless of timestamp."""
    return get_unchanged_history(history, daily_ratings).unionByName(
        select_history_columns(daily_ratings)
    )


def merge_latest_ratings(preferred: DataFrame, other: DataFrame) -> DataFrame:
    """Return the latest row for each customer across both tables.

    Ties are resolved in favour of ``preferred``, and null timestamps are treated as oldest.
    """
    ratings = select_history_columns(preferred).withColumn("preferred", F.lit(True))
    ratings = ratings.unionByName(
        select_history_columns(other).withColumn("preferred", F.lit(False))
    )
    return latest_per_key(ratings, [CUSTOMER_KEY], ["updated_at", "preferred"]).drop(
        "preferred"
    )


def restore_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Restore missing customers and refresh stale history rows from the snapshots."""
    return merge_latest_ratings(history, snapshots.filter("updated_at IS NOT NULL"))


def rescore_history(
    history: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Rescore history rows from their stored inputs, without needing shipments or a run date.

    The previous results are retained as ``stored_rating`` and ``stored_category``. Rows without a
    recent shipment count cannot be rated and are dropped.
    """
    with_stored_rating = history.withColumn(
        "stored", F.struct("customer_rating", "rating_category")
    )
    return apply_scorecard(replace_nan_with_null(with_stored_rating), card).selectExpr(
        *HISTORY.names,
        "stored.customer_rating AS stored_rating",
        "stored.rating_category AS stored_category",
    )


def find_dormant_customers(
    history: DataFrame, daily_ratings: DataFrame, run: Run
) -> DataFrame:
    """Return the ratings and limits that the run does not refresh, with their age in days."""
    run_date = F.lit(run.as_of)
    return get_unchanged_history(history, daily_ratings).select(
        CUSTOMER_KEY,
        "customer_rating",
        "rating_category",
        "benefit_limit",
        days_between("updated_at", run_date).alias("days_since_rated"),
        days_between("last_assigned_date", run_date).alias("days_since_shipment"),
    )
