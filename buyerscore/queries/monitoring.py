"""Queries for the daily report and rating drift across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics import drift
from buyerscore.distributed.scratch import materialize
from buyerscore.operators import monitoring
from buyerscore.queries.context import DEFAULT_RUN, resolve_output_root
from buyerscore.run import Run
from buyerscore.sources.rating_store import RatingStore, run_label
from buyerscore.sources.tables import read_input


def rating_report(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write the report on the staged ratings and return its summary row."""
    store = RatingStore(spark, resolve_output_root(spark, output))
    features = read_input(spark, data_dir, "customer_features")
    previous = read_input(spark, data_dir, "rating_history")
    staged = read_input(spark, data_dir, "staged_ratings")
    transitions = materialize(monitoring.count_upsert_transitions(previous, staged))
    store.write_report(
        monitoring.rating_report(features, transitions, transitions, run),
        run_label(run),
    )
    return store.report["summary"].read()


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of all customers ever rated across the six rating bins."""
    return monitoring.compute_rating_distribution(
        read_input(spark, data_dir, "rating_history")
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's previous and current rating, flagging large changes."""
    previous = read_input(spark, data_dir, "rating_history")
    return monitoring.compute_rating_changes(
        previous, read_input(spark, data_dir, "staged_ratings")
    )


def rating_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their rating bin before and after the run's upsert."""
    return monitoring.transition_counts(
        monitoring.count_bin_transitions(rating_changes(spark, data_dir))
    )


def rating_transition_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bin transitions as percentages of all previously rated customers."""
    return monitoring.transition_percent(
        monitoring.count_bin_transitions(rating_changes(spark, data_dir))
    )


def daily_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the rating distribution between consecutive run dates."""
    return drift.compute_rating_drift(read_input(spark, data_dir, "rating_snapshots"))


def daily_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between runs, including customers who enter or leave."""
    return drift.count_category_transitions(
        read_input(spark, data_dir, "rating_snapshots")
    )


def customer_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each customer's rating across snapshots."""
    return drift.compute_rating_trend(read_input(spark, data_dir, "rating_snapshots"))


def project_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rating distribution, assuming daily bin transition rates stay constant."""
    return drift.project_distribution(read_input(spark, data_dir, "rating_snapshots"))
