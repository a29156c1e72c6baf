"""Rolling rating snapshots: one row per customer and run, dated by ``updated_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.as_of import as_of_join
from buyerscore.distributed.latest import latest_per_key
from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import fits_broadcast
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY


def snapshot_date() -> Column:
    """Return the snapshot's ``updated_at`` timestamp as a date."""
    return F.col("updated_at").cast("date")


def expire_snapshots(snapshots: DataFrame, run: Run) -> DataFrame:
    """Drop snapshots older than the retention period. Rows with a null timestamp never expire."""
    return snapshots.filter(
        F.isnull("updated_at") | (snapshot_date() >= run.retention_start)
    )


def compact_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the latest timestamped row per customer and ``snapshot_date`` and count removed rows."""
    dated = snapshots.filter("updated_at IS NOT NULL").withColumn(
        "snapshot_date", snapshot_date()
    )
    rows_removed = F.expr("count(*) - 1 AS rows_removed")
    return latest_per_key(
        dated, [CUSTOMER_KEY, "snapshot_date"], ["updated_at"], rows_removed
    )


def get_daily_snapshots(snapshots: DataFrame, column: str) -> DataFrame:
    """Return the latest value of ``column`` per customer and ``snapshot_date``."""
    return (
        snapshots.filter("updated_at IS NOT NULL")
        .groupBy(CUSTOMER_KEY, snapshot_date().alias("snapshot_date"))
        .agg(F.max_by(column, "updated_at").alias(column))
    )


def category_periods(snapshots: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 category history, with ``valid_from`` and ``valid_to``.

    A date without a snapshot does not end a period. The current period has a null ``valid_to``.
    """
    date_window = Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = (
        get_daily_snapshots(snapshots, "rating_category")
        .withColumns(
            {
                "position": F.row_number().over(date_window),
                "earlier_category": F.lag("rating_category").over(date_window),
                "end_position": F.count("*").over(unbounded_window) + 1,
            }
        )
        .filter("position = 1 OR rating_category IS DISTINCT FROM earlier_category")
    )
    next_start = F.coalesce(F.lead("position").over(date_window), "end_position")
    return period_starts.select(
        CUSTOMER_KEY,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(date_window).alias("valid_to"),
        "rating_category",
        (next_start - F.col("position")).alias("days_rated"),
    )


def join_snapshots_as_of(
    events: DataFrame,
    event_time_column: str,
    snapshots: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``rated_at`` and ``columns`` from the snapshot in effect at each event's time.

    Snapshots cover two weeks while events may span years. Events older than the earliest snapshot
    cannot match, so they bypass the join and are never shuffled.
    """
    ratings = snapshots.selectExpr(CUSTOMER_KEY, "updated_at AS rated_at", *columns)
    (min_rated_at,) = ratings.agg(F.min("rated_at").cast("string")).first()
    in_snapshot_range = F.col(event_time_column) >= F.lit(min_rated_at).cast(
        "timestamp_ntz"
    )
    passthrough_events = (
        events.filter(~in_snapshot_range | F.isnull(event_time_column))
        if min_rated_at
        else events
    )
    events_to_join = events.filter(in_snapshot_range)
    if not fits_broadcast(events_to_join):
        # A large join reads its input several times. Materialize it to avoid repeated full scans.
        events_to_join = materialize(events_to_join)
    joined = as_of_join(
        events_to_join, ratings, CUSTOMER_KEY, [event_time_column], ["rated_at"]
    )
    return joined.unionByName(passthrough_events, allowMissingColumns=True)
