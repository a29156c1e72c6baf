"""Queries for the customer feature table and its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize, new_scratch_path
from buyerscore.functions import dates
from buyerscore.operators import feature_blocks as blocks
from buyerscore.operators import shipments as selection
from buyerscore.operators.features import build_features
from buyerscore.plans.incremental import ActivityState
from buyerscore.queries.context import (
    DEFAULT_RUN,
    resolve_output_root,
    read_activity,
    write_output_table,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY, SHIPMENTS
from buyerscore.sources import tables
from buyerscore.sources.stored_table import StoredTable


def build_customer_features(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write recent, prior and lifetime features for customers active in the last 30 days."""
    return write_output_table(
        "features", build_features(read_shipments(spark, data_dir), run), output
    )


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Build the feature table from persisted state after ingesting a backlog and three daily loads.

    Shipments are partitioned into these batches once, and each is ingested from its own files.
    """
    root = resolve_output_root(spark, output)
    shipments = tables.read_input(spark, data_dir, "shipments")
    state = ActivityState(spark, f"{root}/activity")
    load_date = F.col("loaded_at").cast("date")
    daily_batch_key = F.least(load_date, F.lit(run.as_of)).cast("string")
    batch_key = F.when(load_date < run.days_earlier(2).as_of, "backlog").otherwise(
        daily_batch_key
    )
    staging = StoredTable(spark, new_scratch_path(spark), SHIPMENTS)
    files = staging.write_parts(shipments, batch_key)
    for batch in [
        "backlog",
        *(str(run.days_earlier(days_ago).as_of) for days_ago in (2, 1, 0)),
    ]:
        state.take_in(
            batch,
            staging.read_parts({batch: files[batch]} if batch in files else {}),
            run,
        )
    return write_output_table("features", state.features(run), root)


def extract_cohort_shipments(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write every shipment used in the run's ratings, flagged with the windows it falls in."""
    waybill_cols = ("awb_id", "loaded_at")
    detail_cols = ("shipment_total", "is_return", "cod")
    shipments = tables.read_input(spark, data_dir, "shipments")
    activity = selection.get_customer_activity(shipments, *waybill_cols, *detail_cols)
    cohort = materialize(selection.get_active_cohort(activity, run))
    cohort_activity = selection.cohort_shipments(activity, cohort)
    extract = selection.flag_windows(cohort_activity, run).selectExpr(
        *waybill_cols,
        CUSTOMER_KEY,
        "assigned_date",
        "company_id",
        *detail_cols,
        *selection.WINDOW_FLAGS,
    )
    return write_output_table("cohort_shipments", extract, output)


def latest_active_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the three latest shipping dates per rated customer and window, used for recency."""
    return blocks.get_recency_dates(read_activity(spark, data_dir), run)


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven typed shipment columns used by the rating job."""
    return tables.read_shipments(spark, tables.table_path(data_dir, "shipments"))


def valid_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with a status that is valid for rating."""
    return selection.filter_valid_shipments(read_shipments(spark, data_dir))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window and retention start dates, treating each shipping date as a run date."""
    timestamps = (
        read_shipments(spark, data_dir)
        .selectExpr("assigned_date_time AS as_of")
        .dropna()
    )
    by_date = selection.normalize_dates(timestamps, ["as_of"]).groupBy("as_of")
    return by_date.agg(F.count("*").alias("shipments")).withColumns(
        dates.period_bounds("as_of")
    )


def recent_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return shipments in the recent window."""
    return selection.filter_recent_window(read_activity(spark, data_dir), run)


def prior_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return shipments in the prior window."""
    return selection.filter_prior_window(read_activity(spark, data_dir), run)


def lifetime_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return shipments up to the run date."""
    return selection.filter_lifetime_window(read_activity(spark, data_dir), run.as_of)


def recent_activity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate recent-window metrics for each active customer."""
    return blocks.aggregate_recent_activity(read_activity(spark, data_dir), run)


def prior_activity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate prior-window metrics for each customer with shipments in that window."""
    return blocks.prior_activity(read_activity(spark, data_dir), run)


def lifetime_value(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each customer's shipment count, value and first shipping date as of the run date."""
    return blocks.lifetime_value(read_activity(spark, data_dir), run)


def prior_lifetime_value(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each customer's shipment count and value as of the end of the prior window."""
    return blocks.prior_lifetime_value(read_activity(spark, data_dir), run)


def distinct_sellers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the exact distinct seller count per active customer in the recent window."""
    return blocks.count_distinct_sellers(recent_window(spark, data_dir, run))


def return_prepaid_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count total, returned and prepaid shipments per active customer in the recent window."""
    return blocks.count_returned_and_prepaid(recent_window(spark, data_dir, run))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct shipping dates."""
    return blocks.active_days(read_activity(spark, data_dir))


def rank_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's shipping dates, latest first."""
    return blocks.rank_active_days(active_days(spark, data_dir))


def recent_recency(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the mean age of each active customer's three latest shipping dates."""
    return blocks.recent_recency(read_activity(spark, data_dir), run)


def prior_recency(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the mean age of each customer's three latest prior-window dates at window end."""
    return blocks.prior_recency(read_activity(spark, data_dir), run)


def enrich_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Join the individual feature blocks into one table to cross-check the single-pass build."""
    return blocks.assemble_features(read_activity(spark, data_dir), run)
