"""Aggregate shipments into one row of recent, prior and lifetime features per active customer.

A single conditional aggregation covers all windows. Every aggregate is fixed-width and mergeable,
so a hot key, such as a phone shared by millions of shipments, is aggregated map-side and only its
partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buyerscore.distributed.codegen import break_codegen_method
from buyerscore.functions.day_masks import (
    mask_inputs_sql,
    mean_gap_sql,
    smallest_gaps_sql,
)
from buyerscore.operators.shipments import (
    flag_windows,
    compact_activity,
    filter_known_customers,
    filter_lifetime_window,
    get_shipment_activity,
)
from buyerscore.run import PRIOR_MONTHS, RECENT_DAYS, Run
from buyerscore.schemas import FEATURES, CUSTOMER_KEY

# Number of latest shipment dates whose ages are averaged to compute recency.
RECENCY_DATES = 3

# The recent window has no upper bound, so the bitmasks do not cover dates after the run date.
# These dates are rare and are collected as a list of negative day gaps instead.
FUTURE_GAP = "IF(assigned_date > as_of, datediff(as_of, assigned_date), NULL)"


class _AggregateSpec(NamedTuple):
    name: str
    function: str
    source: str
    window: str

    def of_rows(self) -> Column:
        return F.expr(
            f"{self.function}(IF({self.window}, {self.source}, NULL)) AS {self.name}"
        )

    def merged(self) -> Column:
        return F.expr(f"{self.function}({self.name})")


def _build_day_masks(
    window_flag: str, end_column: str, max_gap: int
) -> list[_AggregateSpec]:
    bit_exprs = mask_inputs_sql(f"datediff({end_column}, assigned_date)", max_gap)
    return [
        _AggregateSpec(f"days_{window_flag}_{i}", "bit_or", expr, window_flag)
        for i, expr in enumerate(bit_exprs)
    ]


_RECENT_MASKS = _build_day_masks("in_recent", "as_of", RECENT_DAYS)
_PRIOR_MASKS = _build_day_masks(
    "in_prior", "recent_start", PRIOR_MONTHS * 31 - RECENT_DAYS
)

_AGGREGATE_SPECS = (
    _AggregateSpec("last_assigned_date", "max", "assigned_date", "in_recent"),
    _AggregateSpec("last_30_days_shipment", "sum", "shipments", "in_recent"),
    _AggregateSpec("last_30_days_value", "sum", "value", "in_recent"),
    _AggregateSpec("last_30_days_is_return_shipment", "sum", "returned", "in_recent"),
    _AggregateSpec("last_30_days_prepaid_orders", "sum", "prepaid", "in_recent"),
    _AggregateSpec(
        "last_5months_last_assigned_date", "max", "assigned_date", "in_prior"
    ),
    _AggregateSpec("last_5months_shipment", "sum", "shipments", "in_prior"),
    _AggregateSpec("last_5months_value", "sum", "value", "in_prior"),
    _AggregateSpec("last_5months_is_return_shipment", "sum", "returned", "in_prior"),
    _AggregateSpec("last_5months_prepaid_orders", "sum", "prepaid", "in_prior"),
    _AggregateSpec("first_shipment_date", "min", "assigned_date", "in_lifetime"),
    _AggregateSpec("shipments_ltv", "sum", "shipments", "in_lifetime"),
    _AggregateSpec("revenue_ltv", "sum", "value", "in_lifetime"),
    _AggregateSpec(
        "last_5months_shipments_ltv", "sum", "shipments", "in_prior_lifetime"
    ),
    _AggregateSpec("last_5months_revenue_ltv", "sum", "value", "in_prior_lifetime"),
    *_RECENT_MASKS,
    *_PRIOR_MASKS,
)

# Null-phone shipments count as one active customer with no prior, lifetime or recency features.
_NULL_PHONE_COLUMNS = {
    CUSTOMER_KEY,
    "last_assigned_date",
    "last_30_days_shipment",
    "last_30_days_company_count",
    "last_30_days_value",
    "last_30_days_is_return_shipment",
    "last_30_days_prepaid_orders",
    "updated_at",
}


def window_totals() -> list[Column]:
    """Return the aggregate expressions that compute customer totals from flagged activity."""
    return [spec.of_rows() for spec in _AGGREGATE_SPECS]


def cumulative_window_totals(running_window: WindowSpec) -> list[Column]:
    """Return expressions that merge precomputed ``window_totals`` over ``running_window``."""
    return [
        spec.merged().over(running_window).alias(spec.name) for spec in _AGGREGATE_SPECS
    ]


def null_seller_counts() -> list[Column]:
    """Return null placeholders for seller counts, for totals used only in scoring."""
    return [
        F.lit(None).cast("long").alias(f"{window}_sellers")
        for window in ("recent", "prior")
    ]


def add_run_timestamp(df: DataFrame, run: Run) -> DataFrame:
    """Set ``updated_at`` to the run timestamp."""
    return df.withColumn("updated_at", F.expr(f"TIMESTAMP_NTZ '{run.stamp}'"))


def finalize_features(
    totals: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build feature rows for the active customers in ``totals``, retaining ``extra_columns``.

    The input needs the ``window_totals`` columns, ``recent_sellers``, ``prior_sellers``,
    ``future_gaps`` and ``updated_at``. Empty windows yield nulls rather than zeros because the
    scorecard treats them differently.
    """
    recent_gaps_sql = smallest_gaps_sql(
        [mask.name for mask in _RECENT_MASKS], RECENCY_DATES
    )
    prior_gaps_sql = smallest_gaps_sql(
        [mask.name for mask in _PRIOR_MASKS], RECENCY_DATES
    )
    feature_exprs = {name: name for name in FEATURES.names} | {
        "last_30_days_company_count": "recent_sellers",
        "last_5months_company_count": "IF(last_5months_shipment > 0, prior_sellers, NULL)",
        "last_30_days_recency": mean_gap_sql("recent_gaps", RECENCY_DATES),
        "last_5months_recency": mean_gap_sql("prior_gaps", RECENCY_DATES),
    }
    for name in feature_exprs.keys() - _NULL_PHONE_COLUMNS:
        feature_exprs[name] = f"IF({CUSTOMER_KEY} IS NULL, NULL, {feature_exprs[name]})"
    return break_codegen_method(
        totals.filter("last_30_days_shipment > 0")
        .selectExpr(
            "*",
            f"concat(sort_array(future_gaps), {recent_gaps_sql}) AS recent_gaps",
            f"{prior_gaps_sql} AS prior_gaps",
        )
        .selectExpr(
            *extra_columns,
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        )
    )


def features_from_activity(
    activity: DataFrame, run: Run, by: Sequence[str] = (), count_sellers: bool = True
) -> DataFrame:
    """Build the feature table for a run, optionally grouped by the ``by`` columns.

    Exact seller counts come from pre-aggregating by customer and seller, which spreads a hot phone
    key across its sellers and avoids collecting a set. Scoring does not use these counts, so
    ``count_sellers=False`` leaves them null and saves a shuffle. Each future-dated shipment also
    emits a marker row for its date. Markers are grouped separately, then collected into a list.
    """
    group_keys = [*by, CUSTOMER_KEY]
    marker_array_sql = (
        f"IF(assigned_date > as_of, array(NULL, {FUTURE_GAP}), array(NULL))"
    )
    with_markers = flag_windows(activity, run).selectExpr(
        "*", f"explode({marker_array_sql}) AS future_gap"
    )
    if count_sellers:
        totals = _aggregate_with_seller_counts(
            with_markers, [*group_keys, "future_gap"]
        )
    else:
        totals = with_markers.groupBy(*group_keys, "future_gap").agg(
            *window_totals(), *null_seller_counts()
        )
    with_future_gaps = (
        totals.filter("last_30_days_shipment > 0")
        .withColumn(
            "future_gaps",
            F.collect_list("future_gap").over(Window.partitionBy(*group_keys)),
        )
        .filter("future_gap IS NULL")
    )
    return finalize_features(add_run_timestamp(with_future_gaps, run), by)


def _aggregate_with_seller_counts(
    activity: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    seller_sql = "IF(future_gap IS NULL AND (in_recent OR in_prior), company_id, NULL) AS company_id"
    return (
        activity.groupBy(*group_keys, F.expr(seller_sql))
        .agg(*window_totals())
        .groupBy(*group_keys)
        .agg(
            *(spec.merged().alias(spec.name) for spec in _AGGREGATE_SPECS),
            F.expr(
                "count(IF(last_30_days_shipment > 0, company_id, NULL)) AS recent_sellers"
            ),
            F.expr(
                "count(IF(last_5months_shipment > 0, company_id, NULL)) AS prior_sellers"
            ),
        )
    )


def build_features(shipments: DataFrame, run: Run) -> DataFrame:
    """Build the daily feature table: one row per phone with a valid recent-window shipment."""
    return features_from_activity(get_shipment_activity(shipments), run)


def build_features_as_of(
    activity: DataFrame, run: Run, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Build point-in-time features with an ``as_of`` column, ignoring shipments after the run date.

    Rows with a null phone are dropped. Seller counts are neither scored nor stored in the history,
    so they are left null and a single aggregation suffices. ``extra_aggs`` are computed in the same
    aggregation and do include shipments after the run date.
    """
    totals = (
        flag_windows(filter_known_customers(activity), run)
        .withColumn("in_recent", F.expr("in_recent AND in_lifetime"))
        .groupBy(*by, CUSTOMER_KEY)
        .agg(
            *window_totals(),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("as_of", F.lit(run.as_of))
    )
    return _finalize_historical_features(
        add_run_timestamp(totals, run), [*by, *extra_aggs]
    )


def build_historical_features(activity: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Build the same features as ``build_features_as_of`` for multiple runs in a single pass."""
    lifetime_activity = filter_lifetime_window(
        filter_known_customers(activity), max(runs).as_of
    )
    run_activity = _replicate_activity_per_run(lifetime_activity, runs).filter(
        "assigned_date <= as_of AND first_active <= as_of"
    )
    totals = (
        flag_windows(run_activity).groupBy(CUSTOMER_KEY, "as_of").agg(*window_totals())
    )
    return _finalize_historical_features(_add_run_timestamps(totals, runs))


def build_features_for_runs(activity: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Like ``build_historical_features``, but include future-dated shipments as the daily job does."""
    future_gaps = F.expr(f"collect_set({FUTURE_GAP}) AS future_gaps")
    totals = (
        flag_windows(
            _replicate_activity_per_run(filter_known_customers(activity), runs)
        )
        .groupBy(CUSTOMER_KEY, "as_of")
        .agg(*window_totals(), future_gaps, *null_seller_counts())
    )
    return finalize_features(_add_run_timestamps(totals, runs), ["as_of"])


def _add_run_timestamps(totals: DataFrame, runs: Sequence[Run]) -> DataFrame:
    timestamps_sql = ", ".join(
        f"DATE '{run.as_of}', TIMESTAMP_NTZ '{run.stamp}'" for run in runs
    )
    return totals.withColumn("updated_at", F.expr(f"map({timestamps_sql})[as_of]"))


def _finalize_historical_features(
    totals: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    empty_future_gaps = F.expr("CAST(array() AS ARRAY<INT>) AS future_gaps")
    return finalize_features(
        totals.select("*", *null_seller_counts(), empty_future_gaps),
        ["as_of", *extra_columns],
    )


def _replicate_activity_per_run(activity: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Replicate daily activity for each run and add that run's window bounds.

    Activity is first compacted to at most one row per customer and day and partitioned by customer,
    so the replicated rows are aggregated in the same task without a shuffle. Runs whose recent
    window starts after the customer's last activity are skipped. ``first_active`` lets callers
    filter out runs before the customer became active.
    """
    bounds_sql = ", ".join(
        f"(DATE '{run.as_of}', DATE '{run.recent_start}', DATE '{run.prior_start}')"
        for run in runs
    )
    active_date_sql = (
        f"IF(assigned_date >= DATE '{min(runs).recent_start}', assigned_date, NULL)"
    )
    return (
        compact_activity(activity, min(runs).prior_start, keep_sellers=False)
        .selectExpr(
            "*",
            f"min({active_date_sql}) OVER (PARTITION BY {CUSTOMER_KEY}) AS first_active",
            f"max({active_date_sql}) OVER (PARTITION BY {CUSTOMER_KEY}) AS last_active",
        )
        .selectExpr(
            "*", f"inline(array({bounds_sql})) AS (as_of, recent_start, prior_start)"
        )
        .filter("last_active >= recent_start")
    )
