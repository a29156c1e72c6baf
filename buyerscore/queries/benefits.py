"""Queries for benefit limits and request decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics.gaming import detect_gaming
from buyerscore.operators import benefits
from buyerscore.operators.point_in_time import rate_requests
from buyerscore.queries.context import DEFAULT_RUN
from buyerscore.run import Run
from buyerscore.sources.tables import read_input


def benefit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged customer a tier and limit based on rating and recent shipment value."""
    return benefits.assign_limits(read_input(spark, data_dir, "staged_ratings"))


def decide_benefit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve or reject each request based on the customer's limit at request time."""
    requests = read_input(spark, data_dir, "benefit_requests")
    return benefits.decide_by_snapshots(
        requests, read_input(spark, data_dir, "rating_snapshots")
    )


def benefit_limit_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process requests in order, granting those within the customer's remaining stored limit."""
    requests = read_input(spark, data_dir, "benefit_requests")
    return benefits.draw_down_limits(
        requests, read_input(spark, data_dir, "rating_history")
    )


def benefit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current limits in the rating history by the month they were set."""
    return benefits.compute_limit_exposure(
        read_input(spark, data_dir, "rating_history")
    )


def detect_rating_gaming(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag highly rated customers whose orders suggest limit gaming, with supporting signals."""
    table_names = ("shipments", "rating_history", "benefit_requests")
    return detect_gaming(
        *(read_input(spark, data_dir, name) for name in table_names), run
    )


def rate_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point-in-time rating per request, using only shipments loaded by request time."""
    requests = read_input(spark, data_dir, "benefit_requests")
    return rate_requests(requests, read_input(spark, data_dir, "shipments"))
