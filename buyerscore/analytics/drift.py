"""Rating drift between runs, computed from the rolling snapshots.

Every analysis first deduplicates the snapshots to one row per customer and date. This bounds each
window partition, whether per customer or over the daily totals, by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buyerscore.functions.numbers import nan_to_null
from buyerscore.functions.scoring import rating_bin
from buyerscore.operators.snapshots import get_daily_snapshots, snapshot_date
from buyerscore.schemas import DOUBLE, INT, CUSTOMER_KEY, STRING, build_schema
from buyerscore.scorecard import BIN_LABELS
from buyerscore.sources.tables import create_small_dataframe

_PROJECTION_SCHEMA = build_schema(
    days_ahead=INT, rating_bin=STRING, projected_share=DOUBLE
)

# Pseudocount added to every bin to avoid log(0) when a bin is empty.
_SMOOTHING = 0.5


def _customer_snapshot_window() -> WindowSpec:
    return Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot_date")


def compute_rating_drift(snapshots: DataFrame) -> DataFrame:
    """Compute each date's mean rating and population stability index against the previous date."""
    total_sql = f"(count(*) + {_SMOOTHING * len(BIN_LABELS)}D)"
    shares_sql = ", ".join(
        f"(count_if(bin = '{label}') + {_SMOOTHING}D) / {total_sql}"
        for label in BIN_LABELS
    )
    psi_terms = "zip_with(shares, earlier_shares, (p, q) -> (p - q) * ln(p / q))"
    return (
        get_daily_snapshots(snapshots, "customer_rating")
        .withColumn("bin", rating_bin("customer_rating"))
        .filter("bin IS NOT NULL")
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("customers"),
            F.avg("customer_rating").alias("mean_rating"),
            F.expr(f"array({shares_sql}) AS shares"),
        )
        .withColumn(
            "earlier_shares", F.lag("shares").over(Window.orderBy("snapshot_date"))
        )
        .withColumn(
            "stability_index",
            F.expr(f"aggregate({psi_terms}, 0D, (sum, term) -> sum + term)"),
        )
        .drop("shares", "earlier_shares")
    )


def count_category_transitions(snapshots: DataFrame) -> DataFrame:
    """Count category transitions between consecutive runs, including to and from ``absent``.

    Customers are pre-aggregated by their previous and next snapshot dates, so the size of the
    join with the run dates does not grow with the number of customers.
    """
    customer_window = _customer_snapshot_window()
    date_window = Window.orderBy("snapshot_date")
    run_dates = (
        snapshots.select(snapshot_date().alias("snapshot_date"))
        .dropna()
        .distinct()
        .withColumn("previous_run", F.lag("snapshot_date").over(date_window))
        .withColumn("next_run", F.lead("snapshot_date").over(date_window))
    )
    category_history = (
        get_daily_snapshots(snapshots, "rating_category")
        .fillna({"rating_category": "unknown"})
        .select(
            "snapshot_date",
            "rating_category",
            F.lag("rating_category").over(customer_window).alias("earlier_category"),
            F.lag("snapshot_date").over(customer_window).alias("earlier_date"),
            F.lead("snapshot_date").over(customer_window).alias("later_date"),
        )
    )
    transitions_sql = """
        stack(2,
              previous_run IS NOT NULL, snapshot_date,
              IF(earlier_date = previous_run, earlier_category, 'absent'), rating_category,
              later_date IS DISTINCT FROM next_run, next_run, rating_category, 'absent'
        ) AS (happens, snapshot_date, from_category, to_category)"""
    return (
        category_history.groupBy(*category_history.columns)
        .count()
        .join(run_dates, "snapshot_date")
        .selectExpr(transitions_sql, "count")
        .filter("happens")
        .groupBy("snapshot_date", "from_category", "to_category")
        .agg(F.sum("count").alias("customers"))
    )


def compute_rating_trend(snapshots: DataFrame) -> DataFrame:
    """Summarize each customer's daily ratings, including the largest consecutive change."""
    rating = F.col("customer_rating")
    return (
        get_daily_snapshots(snapshots, "customer_rating")
        .filter(nan_to_null("customer_rating").isNotNull())
        .withColumn(
            "step", F.abs(rating - F.lag(rating).over(_customer_snapshot_window()))
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count("*").alias("days_rated"),
            F.min_by(rating, "snapshot_date").alias("first_rating"),
            F.max_by(rating, "snapshot_date").alias("last_rating"),
            F.min(rating).alias("min_rating"),
            F.max(rating).alias("max_rating"),
            F.avg(rating).alias("mean_rating"),
            F.max("step").alias("largest_step"),
        )
    )


def project_distribution(
    snapshots: DataFrame, horizons: Sequence[int] = (0, 7, 30, 90, 365)
) -> DataFrame:
    """Project each bin's share at each horizon, assuming the daily transition rates stay constant.

    At most 42 aggregated rows are collected to the driver to build a 6 x 6 Markov transition matrix.
    """
    customer_window = _customer_snapshot_window()
    has_next_day = (
        F.datediff(F.lead("snapshot_date").over(customer_window), "snapshot_date") == 1
    )
    transitions = (
        get_daily_snapshots(snapshots, "bins_rating")
        .filter(F.col("bins_rating").isin(*BIN_LABELS))
        .withColumn(
            "next_bin",
            F.when(has_next_day, F.lead("bins_rating").over(customer_window)),
        )
        .groupBy("snapshot_date", "bins_rating", "next_bin")
        .count()
        .groupBy("bins_rating", "next_bin")
        .agg(F.sum("count"), F.max("snapshot_date"), F.max_by("count", "snapshot_date"))
        .collect()
    )
    if not transitions:
        return create_small_dataframe(snapshots.sparkSession, [], _PROJECTION_SCHEMA)

    latest_date = max(last_seen for _, _, _, last_seen, _ in transitions)
    transition_counts = np.zeros((len(BIN_LABELS),) * 2)
    initial_counts = np.zeros(len(BIN_LABELS))
    for from_bin, to_bin, total_count, last_seen, latest_count in transitions:
        if to_bin is not None:
            transition_counts[BIN_LABELS.index(from_bin), BIN_LABELS.index(to_bin)] = (
                total_count
            )
        elif last_seen == latest_date:
            initial_counts[BIN_LABELS.index(from_bin)] = latest_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = []
    for days in horizons:
        shares = (
            initial_counts
            / initial_counts.sum()
            @ np.linalg.matrix_power(transition_matrix, days)
        )
        rows += [
            (days, label, share)
            for label, share in zip(BIN_LABELS, shares, strict=True)
        ]
    return create_small_dataframe(snapshots.sparkSession, rows, _PROJECTION_SCHEMA)
