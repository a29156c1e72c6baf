"""Queries for rating quality and stability. Lookbacks use the previous month-end as a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics import evaluation, explanations, impact
from buyerscore.operators.waybills import get_latest_corrections
from buyerscore.queries.context import DEFAULT_RUN, read_activity
from buyerscore.run import Run
from buyerscore.sources.lines import SHIPMENT_LINES, get_accepted_rows, validate_lines
from buyerscore.sources.tables import read_input


def backtest_ratings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check whether higher-rated customers returned fewer shipments in the following 30 days."""
    return evaluation.backtest(read_activity(spark, data_dir), run.previous_month_end())


def late_shipment_impact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how late-arriving shipments would have changed a run's ratings."""
    shipments = read_input(spark, data_dir, "shipments")
    return impact.late_shipment_impact(shipments, run.previous_month_end())


def rerate_corrected_customers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Recompute ratings only for customers affected by feed corrections and report the changes."""
    validated = validate_lines(
        read_input(spark, data_dir, "shipment_feed"), SHIPMENT_LINES
    )
    corrections = get_latest_corrections(get_accepted_rows(validated))
    return impact.compute_correction_impact(
        read_input(spark, data_dir, "shipments"), corrections, run
    )


def repeat_shipment_impact(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how deduplicating waybills to the latest version would change ratings and limits."""
    return impact.compute_dedup_impact(read_input(spark, data_dir, "shipments"), run)


def rate_merged_spellings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how merging a phone's variants into one customer would change ratings and limits."""
    return impact.compute_phone_merge_impact(
        read_input(spark, data_dir, "shipments"), run
    )


def rating_outlook(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Project active customers' ratings and limits over four weeks, assuming no new shipments."""
    return explanations.project_ratings(read_activity(spark, data_dir), run)


def explain_rating_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Attribute the month's rating changes to volume, recency, prepayment, tenure and returns."""
    activity = read_activity(spark, data_dir)
    return explanations.explain_changes(activity, run.previous_month_end(), run)


def volume_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged ratings across the scorecard's volume segments."""
    return evaluation.compare_volume_segments(
        read_input(spark, data_dir, "staged_ratings")
    )


def sample_ratings_for_review(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Draw a deterministic stratified sample of 50 staged customers per bin for manual review."""
    return evaluation.sample_per_bin(read_input(spark, data_dir, "staged_ratings"), run)
