"""Daily report on the rating distribution and rating changes since the previous run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.functions.dates import format_date_labels
from buyerscore.functions.numbers import percent_of_total, to_report_precision
from buyerscore.functions.scoring import rating_bin
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import BIN_LABELS, BINS

# Minimum absolute rating change that is reported as large.
LARGE_CHANGE_THRESHOLD = 3

_TRANSITION_COLUMNS = {
    label: f"from_{upper - 1}_{upper}".replace("-", "m")
    for upper, label in BINS.items()
}


class RatingReport(NamedTuple):
    """The four small tables of the daily report."""

    summary: DataFrame
    distribution: DataFrame
    transition_counts: DataFrame
    transition_percent: DataFrame


def count_active_customers(features: DataFrame) -> DataFrame:
    """Count active customers. All shipments with a null phone count as one customer."""
    return features.agg(F.count("*").alias("active_customers"))


def _rating_group_columns(rating_column: str) -> list[Column]:
    return [
        rating_bin(rating_column).alias("rating_bin"),
        F.isnull(rating_column).alias("is_missing"),
    ]


def count_ratings_by_bin(history: DataFrame) -> DataFrame:
    """Count customers by ``rating_bin`` and ``is_missing``.

    Bins are recomputed because the stored labels may be wrong.
    """
    ratings = history.select(to_report_precision("customer_rating").alias("rating"))
    return ratings.groupBy(*_rating_group_columns("rating")).agg(
        F.count("*").alias("customers")
    )


def count_rated_customers(rating_counts: DataFrame) -> DataFrame:
    """Count all customers who have ever been rated."""
    return rating_counts.selectExpr("coalesce(sum(customers), 0) AS rated_customers")


def count_missing_ratings(rating_counts: DataFrame) -> DataFrame:
    """Count customers whose stored rating is null or NaN."""
    return count_rated_customers(rating_counts.filter("is_missing")).toDF(
        "missing_ratings"
    )


def order_bins(table: DataFrame) -> DataFrame:
    """Sort a table by the rating bin in its first column, in ascending order."""
    return table.orderBy(F.array_position(F.lit(list(BIN_LABELS)), table[0]))


def compute_rating_distribution(history: DataFrame) -> DataFrame:
    """Compute the number and percentage of customers per bin, including empty bins."""
    return _distribution_from_counts(count_ratings_by_bin(history))


def _distribution_from_counts(rating_counts: DataFrame) -> DataFrame:
    bin_counts_sql = ", ".join(
        f"('{label}', {order}, coalesce(sum(IF(rating_bin = '{label}', customers, 0)), 0))"
        for order, label in enumerate(BIN_LABELS, start=1)
    )
    return order_bins(
        rating_counts.filter("rating_bin IS NOT NULL")
        .selectExpr(f"array({bin_counts_sql}) AS bins", "sum(customers) AS total")
        .selectExpr("inline(bins) AS (rating_bin, bin_order, customers)", "total")
        .withColumn("percent_of_total", percent_of_total("customers", "total"))
        .drop("total")
    )


def compute_rating_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the previous and current rating and bin for each customer in ``previous``.

    ``current`` can be the updated history or just the daily ratings: customers missing from it
    keep their previous rating. ``rating_drop`` is positive when a rating decreases.
    """
    return _join_previous_and_current(previous, current, "left").drop("was_rated")


def _join_previous_and_current(
    previous: DataFrame, current: DataFrame, how: str
) -> DataFrame:
    def select_rating_struct(ratings: DataFrame, alias: str) -> DataFrame:
        rating_struct = F.struct(
            to_report_precision("customer_rating").alias("rating"), "bins_rating"
        )
        return ratings.select(CUSTOMER_KEY, rating_struct.alias(alias))

    return (
        select_rating_struct(previous, "old")
        .join(select_rating_struct(current, "new"), CUSTOMER_KEY, how)
        .withColumn("new", F.coalesce("new", "old"))
        .selectExpr(
            CUSTOMER_KEY,
            "old IS NOT NULL AS was_rated",
            "old.rating AS previous_rating",
            "old.bins_rating AS previous_bin",
            "new.rating AS current_rating",
            "new.bins_rating AS current_bin",
            "old.rating - new.rating AS rating_drop",
        )
        .withColumn("large_move", is_large_change("rating_drop"))
    )


def is_large_change(change_column: str) -> Column:
    """Return whether the absolute change reaches the threshold. Null and NaN evaluate to false."""
    return F.expr(
        f"coalesce(abs(nanvl({change_column}, NULL)) >= {LARGE_CHANGE_THRESHOLD}, false)"
    )


def _valid_bin_columns() -> list[Column]:
    return [
        F.when(F.col(name).isin(*BIN_LABELS), F.col(name)).alias(name)
        for name in ("previous_bin", "current_bin")
    ]


def count_bin_transitions(changes: DataFrame) -> DataFrame:
    """Count customers and large changes for each pair of previous and current bins.

    Invalid labels become null, so the result has at most 49 rows.
    """
    return changes.groupBy(*_valid_bin_columns()).agg(
        F.count("*").alias("customers"), F.count_if("large_move").alias("large_moves")
    )


def count_upsert_transitions(
    previous: DataFrame, daily_ratings: DataFrame
) -> DataFrame:
    """Combine ``count_bin_transitions`` and ``count_ratings_by_bin`` for a pending upsert."""
    return (
        _join_previous_and_current(previous, daily_ratings, "full")
        .groupBy(*_valid_bin_columns(), *_rating_group_columns("current_rating"))
        .agg(
            F.count("*").alias("customers"),
            F.expr("sum(IF(was_rated, BIGINT(large_move), NULL)) AS large_moves"),
        )
    )


def count_large_changes(transitions: DataFrame) -> DataFrame:
    """Count large rating changes. The count is null if there were no previous ratings."""
    return transitions.agg(F.sum("large_moves").alias("large_moves"))


def transition_counts(transitions: DataFrame) -> DataFrame:
    """Pivot customer counts by current bin (rows) and previous bin (always six columns)."""
    count_exprs = [
        F.expr(f"sum(IF(previous_bin = '{label}', customers, 0)) AS {name}")
        for label, name in _TRANSITION_COLUMNS.items()
    ]
    return (
        transitions.dropna(subset=["previous_bin", "current_bin"])
        .groupBy("current_bin")
        .agg(*count_exprs)
    )


def transition_percent(transitions: DataFrame) -> DataFrame:
    """Return the transition counts as percentages of their grand total."""
    count_columns = _TRANSITION_COLUMNS.values()
    return (
        transition_counts(transitions)
        .selectExpr(
            "collect_list(struct(*)) AS six_rows",
            f"sum({' + '.join(count_columns)}) AS total",
        )
        .selectExpr("inline(six_rows)", "total")
        .select(
            "current_bin",
            *(percent_of_total(name, "total").alias(name) for name in count_columns),
        )
    )


def rating_report(
    features: DataFrame, rating_counts: DataFrame, transitions: DataFrame, run: Run
) -> RatingReport:
    """Build the report from a run's features, post-run history counts and bin transitions.

    Several report tables read ``rating_counts`` and ``transitions``, so materialize both first to
    avoid recomputation.
    """
    labels = format_date_labels(f"TIMESTAMP_NTZ '{run.started_at}'")
    counts = (
        count_rated_customers(rating_counts),
        count_missing_ratings(rating_counts),
        count_large_changes(transitions),
    )
    summary = count_active_customers(features).select(
        labels["day_label"].alias("report_date"),
        labels["minute_label"].alias("report_time"),
        "active_customers",
        *(count_df.scalar().alias(count_df.columns[0]) for count_df in counts),
    )
    return RatingReport(
        summary,
        _distribution_from_counts(rating_counts),
        transition_counts(transitions),
        transition_percent(transitions),
    )
