"""Approximate queries with bounded memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics import estimates
from buyerscore.queries.context import DEFAULT_RUN, read_activity, write_output_table
from buyerscore.run import Run
from buyerscore.sources.tables import read_input


def approx_seller_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate each active customer's distinct seller count per window using sketches."""
    return estimates.estimate_seller_counts(read_activity(spark, data_dir), run)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate active and all-time customer counts from them alone."""
    summaries = estimates.daily_summaries(read_activity(spark, data_dir))
    return estimates.estimate_customer_reach(
        write_output_table("daily_summaries", summaries, output)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the scorecard inputs to check threshold calibration."""
    return estimates.estimate_feature_quantiles(
        read_input(spark, data_dir, "customer_features")
    )


def approx_heavy_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phones with a large share of all shipments, found without a count per customer."""
    return estimates.find_heavy_hitter_phones(read_input(spark, data_dir, "shipments"))
