"""Detect highly rated customers who appear to be gaming the scorecard for a benefit limit.

The scorecard counts shipments and prepaid orders regardless of value, while the limit is based on
recent order value. This allows two cheap exploits: inflating the order count with tiny prepaid
orders, and inflating the total value with a single large order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.prefilter import prefilter
from buyerscore.distributed.scratch import materialize_and_observe
from buyerscore.operators.scoring import replace_nan_with_null
from buyerscore.operators.shipments import get_customer_activity
from buyerscore.run import RECENT_DAYS, Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard


@dataclass(frozen=True)
class GamingRules:
    """Thresholds for the gaming detection signals."""

    tiny_value: float = 150
    burst_days: int = 7
    # Four shipments is the minimum needed to reach the full volume factor.
    min_orders: int = 4
    min_tiny_share: float = 1 / 3
    min_largest_share: float = 0.8
    baseline_days: int = 150
    surge_ratio: float = 3
    large_request_share: float = 0.5


DEFAULT_RULES = GamingRules()

_SIGNALS = ("tiny_prepaid_burst", "one_large_order", "sudden_volume", "large_request")


def _aggregate_daily_behaviour(
    shipments: DataFrame, requests: DataFrame, rules: GamingRules
) -> DataFrame:
    """Aggregate order metrics and the largest requested amount per customer and day."""
    request_amounts = requests.selectExpr(
        CUSTOMER_KEY,
        "CAST(requested_at AS DATE) AS assigned_date",
        "nanvl(amount, NULL) AS amount",
    )
    return (
        get_customer_activity(shipments)
        .unionByName(request_amounts.filter("amount > 0"), allowMissingColumns=True)
        .groupBy(CUSTOMER_KEY, "assigned_date")
        .agg(
            F.expr("count(shipments) AS orders"),
            F.expr(
                f"count_if(prepaid = 1 AND value <= {rules.tiny_value}) AS tiny_orders"
            ),
            F.expr("sum(greatest(value, 0)) AS value"),
            F.expr("max(value) AS largest_order"),
            F.expr("max(amount) AS request"),
        )
    )


def _aggregate_evidence(
    daily_metrics: DataFrame, good_customers: DataFrame, rules: GamingRules
) -> DataFrame:
    """Compute each customer's period totals, largest burst and highest-value order.

    The burst and the order each include a start date and the largest request on or after it.
    """
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy(
        F.unix_date("assigned_date").desc()
    )
    lookahead_window = customer_window.rangeBetween(
        1 - rules.burst_days, Window.currentRow
    )
    period_filter = "FILTER (WHERE assigned_date >= period_start)"
    return (
        daily_metrics.join(good_customers, CUSTOMER_KEY)
        .filter(f"assigned_date >= date_sub(period_start, {rules.baseline_days})")
        .withColumn("burst", F.sum("tiny_orders").over(lookahead_window))
        .withColumn("request", F.max("request").over(customer_window))
        .withColumn("start", F.struct("assigned_date", "request"))
        .groupBy(*good_customers.columns)
        .agg(
            F.expr(f"sum(orders) {period_filter} AS shipments"),
            F.expr(f"sum(tiny_orders) {period_filter} AS tiny_prepaid_orders"),
            F.expr(f"sum(value) {period_filter} AS value"),
            F.expr(f"max(struct(burst, start)) {period_filter} AS densest"),
            F.expr(f"max(struct(largest_order, start)) {period_filter} AS dearest"),
            F.expr(
                "sum(IF(assigned_date < period_start, orders, 0)) AS baseline_shipments"
            ),
        )
        .withColumn(
            "largest_order_share", F.try_divide("dearest.largest_order", "value")
        )
    )


def _flag_customers(evidence: DataFrame, run: Run, rules: GamingRules) -> DataFrame:
    """Return customers who match a gaming pattern, with one boolean column per signal."""
    shipments = F.col("shipments")
    has_high_tiny_share = (
        F.try_divide("tiny_prepaid_orders", shipments) >= rules.min_tiny_share
    )
    has_dominant_order = F.col("largest_order_share") >= rules.min_largest_share
    daily_rate = shipments / (F.datediff(F.lit(run.as_of), "period_start") + 1)
    baseline_rate = F.col("baseline_shipments") / rules.baseline_days
    request_threshold = F.col("benefit_limit") * rules.large_request_share
    return (
        evidence.withColumns(
            {
                "tiny_prepaid_burst": has_high_tiny_share
                & (F.col("densest.burst") >= rules.min_orders),
                "one_large_order": has_dominant_order & (shipments >= rules.min_orders),
                "sudden_volume": daily_rate >= baseline_rate * rules.surge_ratio,
            }
        )
        .filter("tiny_prepaid_burst OR one_large_order")
        .withColumn(
            "pattern", F.expr("IF(tiny_prepaid_burst, densest.start, dearest.start)")
        )
        .withColumn("large_request", F.col("pattern.request") >= request_threshold)
    )


def detect_gaming(
    shipments: DataFrame,
    history: DataFrame,
    requests: DataFrame,
    run: Run,
    rules: GamingRules = DEFAULT_RULES,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Return one row per flagged customer, with supporting metrics and triggered ``signals``.

    The analysis period runs from the start of the stored rating's recent window to the run date.
    A customer is flagged by ``tiny_prepaid_burst`` or ``one_large_order``. ``sudden_volume`` and a
    ``large_request`` on or after the pattern's start date increase the ``suspicion_score``.
    """
    period_start = (
        f"date_sub(least(DATE(updated_at), DATE '{run.as_of}'), {RECENT_DAYS})"
    )
    good_customers, max_period_days = materialize_and_observe(
        replace_nan_with_null(history)
        .filter(F.col("customer_rating") >= scorecard.good_from)
        .selectExpr(
            CUSTOMER_KEY,
            "customer_rating",
            "benefit_limit",
            f"{period_start} AS period_start",
        ),
        F.max(F.datediff(F.lit(run.as_of), "period_start")),
    )
    start_date = F.date_sub(
        F.lit(run.as_of), (max_period_days or 0) + rules.baseline_days
    )
    daily_metrics = _aggregate_daily_behaviour(
        prefilter(shipments, good_customers.select(CUSTOMER_KEY)), requests, rules
    )
    metrics_in_range = daily_metrics.filter(
        F.col("assigned_date").between(start_date, run.as_of)
    )
    triggered_signals = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in _SIGNALS))
    )
    return _flag_customers(
        _aggregate_evidence(metrics_in_range, good_customers, rules), run, rules
    ).select(
        CUSTOMER_KEY,
        "customer_rating",
        "benefit_limit",
        "shipments",
        "tiny_prepaid_orders",
        F.col("densest.burst").alias("burst_orders"),
        "largest_order_share",
        F.col("pattern.assigned_date").alias("pattern_start"),
        F.col("pattern.request").alias("largest_later_request"),
        F.array_join(triggered_signals, ",").alias("signals"),
        (F.size(triggered_signals) / len(_SIGNALS)).alias("suspicion_score"),
    )
