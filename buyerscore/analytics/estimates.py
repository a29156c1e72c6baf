"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.skew import find_frequent_values
from buyerscore.operators.shipments import (
    flag_windows,
    filter_known_customers,
    filter_valid_shipments,
)
from buyerscore.run import RECENT_DAYS, Run
from buyerscore.schemas import CUSTOMER_KEY

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

SCORECARD_FEATURES = (
    "last_30_days_shipment",
    "last_30_days_value",
    "last_30_days_recency",
    "last_5months_shipment",
    "last_5months_recency",
    "shipments_ltv",
)


def estimate_seller_counts(activity: DataFrame, run: Run) -> DataFrame:
    """Estimate distinct sellers per active customer and window. Empty windows yield null.

    HLL sketches start in sparse mode, so the many customers with few sellers use little memory.
    """

    def approx_seller_count(window: str) -> Column:
        sketch = f"hll_sketch_agg(IF(in_{window}, company_id, NULL), {_REGISTER_BITS})"
        estimate = f"IF(bool_or(in_{window}), hll_sketch_estimate({sketch}), NULL)"
        return F.expr(f"{estimate} AS {window}_sellers")

    return (
        flag_windows(filter_known_customers(activity), run)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.expr("sum(IF(in_recent, shipments, 0)) AS recent_shipments"),
            *map(approx_seller_count, ("recent", "prior", "lifetime")),
        )
        .filter("recent_shipments > 0")
    )


def daily_summaries(activity: DataFrame) -> DataFrame:
    """Return the shipment count and a mergeable HLL sketch of customers per ``as_of`` date."""
    return (
        filter_known_customers(activity)
        .groupBy(F.col("assigned_date").alias("as_of"))
        .agg(
            F.sum("shipments").alias("shipments"),
            # Hash the phone first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_KEY), _REGISTER_BITS).alias(
                "customers"
            ),
        )
    )


def estimate_customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimate daily, active and lifetime customer counts from one summary row per calendar day."""
    date_window = Window.orderBy(F.unix_date("as_of"))
    merged_sketch = F.hll_union_agg("customers")
    sketches = {
        "day_customers": F.col("customers"),
        "active_customers": merged_sketch.over(
            date_window.rangeBetween(-RECENT_DAYS, Window.currentRow)
        ),
        "lifetime_customers": merged_sketch.over(date_window),
    }
    # Union each sketch with itself so the estimate depends only on its registers, not on row order.
    estimates = [
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}" for name in sketches
    ]
    return summaries.withColumns(sketches).selectExpr("as_of", "shipments", *estimates)


def estimate_feature_quantiles(
    features: DataFrame,
    columns: Sequence[str] = SCORECARD_FEATURES,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate feature percentiles in one pass, with relative rank error up to ``1 / accuracy``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries_sql = ", ".join(
        f"('{name}', count(nanvl(DOUBLE({name}), NULL)),"
        f" percentile_approx(nanvl(DOUBLE({name}), NULL), array({fractions}), {accuracy}))"
        for name in columns
    )
    return (
        filter_known_customers(features)
        .selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries) AS (feature_name, customers, estimate)")
        .withColumn("percentile_point", F.lit(list(percentiles)))
        .selectExpr(
            "feature_name",
            "customers",
            "inline(arrays_zip(percentile_point, estimate))",
        )
        .select("feature_name", "percentile_point", "customers", "estimate")
    )


def find_heavy_hitter_phones(
    shipments: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all phones with at least ``min_share`` of valid shipments, and none below half that."""
    return find_frequent_values(
        filter_valid_shipments(shipments), CUSTOMER_KEY, 0.75 * min_share
    ).selectExpr(
        CUSTOMER_KEY, "estimate AS estimated_shipments", "total AS total_shipments"
    )
