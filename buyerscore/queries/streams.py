"""Replay stored tables through the streaming jobs in three batches, restarting between batches.

A query called again with the same ``output`` resumes from its checkpoint. ``limits`` accepts the
``max_batch_bytes`` and ``state_partitions`` options of ``StreamJob.start``; neither affects results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.queries.context import DEFAULT_RUN, resolve_output_root
from buyerscore.run import RETENTION_DAYS, Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources.tables import read_input
from buyerscore.streaming.intake import BenefitDecisions, FeedIntake
from buyerscore.streaming.ratings import LargeMoveAlerts, LiveHistory, with_source_rank
from buyerscore.streaming.shipments import ActivitySpells, DailyActivity, LiveRatings

_DELIVERIES = 3


def _batch_by_hash(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_DELIVERIES))


def _batch_by_timestamp(run: Run) -> Column:
    day_offset = F.datediff("updated_at", F.lit(run.retention_start))
    batch_index = F.floor(day_offset * _DELIVERIES / RETENTION_DAYS)
    return F.least(F.greatest(batch_index, F.lit(0)), F.lit(_DELIVERIES - 1))


def stream_customer_ratings(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    **limits: int,
) -> DataFrame:
    """Update the run date's ratings incrementally as shipments arrive."""
    job = LiveRatings(spark, resolve_output_root(spark, output), run)
    shipments = read_input(spark, data_dir, "shipments")
    return job.replay(shipments, _batch_by_hash("loaded_at"), **limits)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None, **limits: int
) -> DataFrame:
    """Maintain daily totals per customer from a stream with duplicate and corrected waybills."""
    job = DailyActivity(spark, resolve_output_root(spark, output))
    shipments = read_input(spark, data_dir, "shipments")
    return job.replay(shipments, _batch_by_hash("loaded_at"), **limits)


def stream_activity_spells(
    spark: SparkSession, data_dir: str, output: str | None = None, **limits: int
) -> DataFrame:
    """Sessionize shipments into continuous periods in which a customer is eligible for rating."""
    job = ActivitySpells(spark, resolve_output_root(spark, output))
    shipments = read_input(spark, data_dir, "shipments")
    return job.replay(shipments, _batch_by_hash("loaded_at"), **limits)


def stream_shipment_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, **limits: int
) -> DataFrame:
    """Ingest each feed file exactly once on arrival and count its lines by outcome."""
    job = FeedIntake(spark, resolve_output_root(spark, output))
    feed_lines = read_input(spark, data_dir, "shipment_feed")
    return job.replay(feed_lines, _batch_by_hash("file_name"), **limits)


def stream_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, **limits: int
) -> DataFrame:
    """Upsert each customer's latest rating, handling duplicate and out-of-order records."""
    snapshots = with_source_rank(read_input(spark, data_dir, "rating_snapshots"), 0)
    staged_ratings = with_source_rank(read_input(spark, data_dir, "staged_ratings"), 1)
    job = LiveHistory(spark, resolve_output_root(spark, output))
    return job.replay(
        snapshots.union(staged_ratings),
        _batch_by_hash(CUSTOMER_KEY, "updated_at"),
        **limits,
    )


def stream_large_move_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    **limits: int,
) -> DataFrame:
    """Emit an alert when a rating changes by 3 or more between consecutive snapshots."""
    job = LargeMoveAlerts(spark, resolve_output_root(spark, output))
    snapshots = read_input(spark, data_dir, "rating_snapshots")
    return job.replay(snapshots, _batch_by_timestamp(run), **limits)


def stream_benefit_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None, **limits: int
) -> DataFrame:
    """Evaluate each incoming benefit request exactly once against the stored benefit limits."""
    history = read_input(spark, data_dir, "rating_history")
    job = BenefitDecisions(spark, resolve_output_root(spark, output), lambda: history)
    requests = read_input(spark, data_dir, "benefit_requests")
    return job.replay(requests, _batch_by_hash("request_id"), **limits)
