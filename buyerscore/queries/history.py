"""Queries that maintain and read the latest-rating history and the rolling snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.operators import history, quality, snapshots
from buyerscore.operators.shipments import filter_valid_shipments
from buyerscore.queries.context import (
    DEFAULT_RUN,
    resolve_output_root,
    write_output_table,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources.rating_store import RatingStore, run_label
from buyerscore.sources.tables import read_input


def _create_store_with_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> RatingStore:
    store = RatingStore(spark, resolve_output_root(spark, output))
    store.adopt_history(read_input(spark, data_dir, "rating_history"))
    return store


def upsert_rating_history(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Upsert the staged ratings into a stored copy of the history and return it."""
    store = _create_store_with_history(spark, data_dir, output)
    return store.upsert_history(
        read_input(spark, data_dir, "staged_ratings"), run_label(run)
    )


def read_previous(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the upsert, then read back the pre-upsert ratings used as the report's baseline."""
    root = resolve_output_root(spark, output)
    upsert_rating_history(spark, data_dir, run, root)
    return RatingStore(spark, root).read_previous(run)


def history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the staged ratings onto the history schema."""
    return history.select_history_columns(read_input(spark, data_dir, "staged_ratings"))


def dormant_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return stored ratings and limits that the run's upsert does not refresh, with their age."""
    rating_history = read_input(spark, data_dir, "rating_history")
    return history.find_dormant_customers(
        rating_history, read_input(spark, data_dir, "staged_ratings"), run
    )


def audit_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings that are null, inconsistent with their labels, missing from history or stale."""
    rating_history = read_input(spark, data_dir, "rating_history")
    return quality.audit_history(
        rating_history, read_input(spark, data_dir, "rating_snapshots")
    )


def restore_history_from_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair a stored copy of the history from the snapshots and return it."""
    store = _create_store_with_history(spark, data_dir, output)
    return store.restore_history(read_input(spark, data_dir, "rating_snapshots"))


def rescore_stored_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history rescored with the current scorecard, and flag category changes."""
    rating_history = read_input(spark, data_dir, "rating_history")
    rescored = history.rescore_history(rating_history)
    unratable = rating_history.filter("last_30_days_shipment IS NULL")
    write_output_table(
        "rescored_history",
        history.select_history_columns(rescored).union(unratable),
        output,
    )
    return rescored.selectExpr(
        CUSTOMER_KEY,
        "stored_rating",
        "customer_rating",
        "rating_category",
        "benefit_limit",
        "rating_category IS DISTINCT FROM stored_category AS category_changed",
    )


def roll_rating_snapshots(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Append staged ratings to a stored copy of the snapshots, expire old dates, and return it."""
    store = RatingStore(spark, resolve_output_root(spark, output))
    store.adopt_snapshots(read_input(spark, data_dir, "rating_snapshots"))
    return store.append_snapshot(
        read_input(spark, data_dir, "staged_ratings"), run, run_label(run)
    )


def expire_snapshots(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the snapshots that remain after applying the run's retention period."""
    return snapshots.expire_snapshots(
        read_input(spark, data_dir, "rating_snapshots"), run
    )


def compact_rating_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one snapshot per customer and date, and rows with no timestamp to a separate table."""
    root = resolve_output_root(spark, output)
    rating_snapshots = read_input(spark, data_dir, "rating_snapshots")
    compacted, _ = run_concurrently(
        spark,
        lambda: write_output_table(
            "compacted_snapshots", snapshots.compact_snapshots(rating_snapshots), root
        ),
        lambda: write_output_table(
            "unstamped_snapshots", rating_snapshots.filter("updated_at IS NULL"), root
        ),
    )
    return compacted


def category_validity_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's category validity periods, which are retained after snapshot expiry."""
    periods = snapshots.category_periods(
        read_input(spark, data_dir, "rating_snapshots")
    )
    return write_output_table("category_periods", periods, output)


def rating_at_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid shipment to its customer's rating as of the assignment time."""
    shipments = filter_valid_shipments(read_input(spark, data_dir, "shipments"))
    return snapshots.join_snapshots_as_of(
        shipments.select("awb_id", "loaded_at", CUSTOMER_KEY, "assigned_date_time"),
        "assigned_date_time",
        read_input(spark, data_dir, "rating_snapshots"),
        ["customer_rating", "rating_category", "benefit_limit"],
    )
