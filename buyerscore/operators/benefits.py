"""Use customer ratings to decide benefit requests and compute total limit exposure."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.as_of import as_of_join
from buyerscore.distributed.median import exact_median
from buyerscore.distributed.scratch import materialize, materialize_and_observe
from buyerscore.distributed.skew import HotKeys, lookup_join
from buyerscore.functions.numbers import nan_to_null
from buyerscore.functions.scoring import benefit_limit, benefit_tier
from buyerscore.operators.scoring import replace_nan_with_null
from buyerscore.operators.snapshots import join_snapshots_as_of
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard

_IS_VALID = f"{CUSTOMER_KEY} IS NOT NULL AND requested_at IS NOT NULL AND nanvl(amount, NULL) > 0"

# Up to this rank, Spark applies a window group limit in each input partition before the shuffle.
_MAX_QUEUE_LENGTH = 1000

_GRANT_IN_ORDER = """
    aggregate(
        queue,
        CAST(array() AS ARRAY<STRUCT<granted_at: TIMESTAMP_NTZ, grant_id: BIGINT, total: DOUBLE>>),
        (grants, request) -> IF(
            coalesce(try_element_at(grants, -1).total, 0D) + request.amount <= allowance,
            concat(grants, array(named_struct(
                'granted_at', request.requested_at,
                'grant_id', request.request_id,
                'total', coalesce(try_element_at(grants, -1).total, 0D) + request.amount))),
            grants))"""


def assign_limits(
    ratings: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compute each rated customer's benefit ``tier`` and limit, ignoring any stored limit."""
    limit = benefit_limit("customer_rating", "last_30_days_value", "rps", scorecard)
    return replace_nan_with_null(ratings).select(
        CUSTOMER_KEY,
        benefit_tier("customer_rating", scorecard).alias("tier"),
        limit.alias("benefit_limit"),
    )


def _decision_expr(is_rated: str) -> Column:
    return F.expr(f"""
        CASE WHEN ({_IS_VALID}) IS NOT TRUE THEN 'invalid'
             WHEN ({is_rated}) IS NOT TRUE THEN 'unrated'
             WHEN benefit_limit IS NULL THEN 'not_eligible'
             WHEN amount > benefit_limit THEN 'over_limit'
             ELSE 'approved'
        END AS decision""")


def decide_by_snapshots(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Evaluate each distinct request independently against the limit as of its request time."""
    limits = snapshots.withColumn("benefit_limit", nan_to_null("benefit_limit"))
    joined = join_snapshots_as_of(
        requests.distinct(), "requested_at", limits, ["benefit_limit"]
    )
    return joined.select(
        "request_id",
        CUSTOMER_KEY,
        "rated_at",
        "benefit_limit",
        _decision_expr("rated_at IS NOT NULL"),
    )


def decide_by_history(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Evaluate each row of ``requests`` independently against the customer's latest stored limit."""
    limits = history.select(
        CUSTOMER_KEY, nan_to_null("benefit_limit").alias("benefit_limit")
    )
    joined = lookup_join(
        requests, limits.withColumn("is_rated", F.lit(True)), CUSTOMER_KEY
    )
    return joined.select(
        "request_id", CUSTOMER_KEY, "benefit_limit", _decision_expr("is_rated")
    )


def draw_down_limits(
    requests: DataFrame, history: DataFrame, queue_length: int = _MAX_QUEUE_LENGTH
) -> DataFrame:
    """Process each customer's valid requests in order, granting those within the remaining limit.

    Rejected requests do not consume the limit, so a running sum is not enough: each decision depends
    on the previous ones. Only the grants are computed sequentially. An as-of join then gives every
    other request the total granted at its request time.
    """
    hot_keys = HotKeys(requests, CUSTOMER_KEY)
    limits = history.select(
        CUSTOMER_KEY, nan_to_null("benefit_limit").alias("allowance")
    ).dropna()
    valid_requests = materialize(
        lookup_join(
            requests.filter(_IS_VALID).distinct(), limits, CUSTOMER_KEY, hot=hot_keys
        ).fillna({"allowance": 0.0})
    )
    grants = _find_grants(valid_requests, hot_keys, queue_length)
    order_cols = ["requested_at", "request_id"]
    return as_of_join(
        valid_requests, grants, CUSTOMER_KEY, order_cols, ["granted_at", "grant_id"]
    ).selectExpr(
        "request_id",
        CUSTOMER_KEY,
        "amount",
        "allowance",
        "request_id <=> grant_id AS is_granted",
        "coalesce(total, 0D) AS granted_so_far",
    )


def _find_grants(
    valid_requests: DataFrame, hot_keys: HotKeys, queue_length: int
) -> DataFrame:
    """Return granted requests with the customer's ``total`` after each, in at most two passes.

    The first pass processes each customer's first ``queue_length`` requests that are individually
    within the limit, which completes nearly all customers. Hot keys (shared phone numbers) have
    mostly exhausted their limit by then, so a filter rejects most of their remaining requests in
    parallel. The second pass processes those still within the remaining limit.
    """
    row_number = F.row_number().over(
        Window.partitionBy(CUSTOMER_KEY).orderBy("requested_at", "request_id")
    )
    candidates = valid_requests.filter("amount <= allowance")
    first_pass, full_queue_count = materialize_and_observe(
        candidates.withColumn("position", row_number)
        .filter(F.col("position") <= queue_length)
        .groupBy(CUSTOMER_KEY, "allowance")
        .agg(
            F.expr(
                "sort_array(collect_list((requested_at, request_id, amount))) AS queue"
            )
        )
        .selectExpr(
            CUSTOMER_KEY,
            f"{_GRANT_IN_ORDER} AS grants",
            f"get(queue, {queue_length - 1}) AS last_served",
        ),
        F.count("last_served"),
    )
    grants = first_pass.selectExpr(CUSTOMER_KEY, "inline(grants)")
    if not full_queue_count:
        return grants
    resume_state = first_pass.filter("last_served IS NOT NULL").selectExpr(
        CUSTOMER_KEY, "last_served", "element_at(grants, -1).total AS used"
    )
    remaining_requests = (
        lookup_join(candidates, resume_state, CUSTOMER_KEY, "inner", hot_keys)
        .filter("(requested_at, request_id, amount) > last_served")
        .filter("used + amount <= allowance")
    )
    return grants.unionByName(materialize(_process_long_queues(remaining_requests)))


def _process_long_queues(remaining_requests: DataFrame) -> DataFrame:
    """Find the remaining grants in one sorted pass, resuming from each customer's ``used`` total.

    Each decision needs the exact preceding total, and no built-in window function can skip a row
    based on its own result. Only one batch and a single running total are held in memory.
    """

    def grant_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_customer, total = None, 0.0
        for batch in batches:
            totals = []
            columns = (
                batch.select([CUSTOMER_KEY, "amount", "allowance", "used"])
                .to_pydict()
                .values()
            )
            for customer, amount, allowance, used in zip(*columns, strict=True):
                if customer != current_customer:
                    current_customer, total = customer, used
                is_within_limit = total + amount <= allowance
                total += amount if is_within_limit else 0.0
                totals.append(total if is_within_limit else None)
            decisions = batch.select([0, 1, 2]).append_column(
                "total", pa.array(totals, pa.float64())
            )
            yield decisions.drop_null()

    candidates = remaining_requests.selectExpr(
        CUSTOMER_KEY,
        "requested_at AS granted_at",
        "request_id AS grant_id",
        "amount",
        "allowance",
        "used",
    )
    sorted_candidates = candidates.repartition(CUSTOMER_KEY).sortWithinPartitions(
        CUSTOMER_KEY, "granted_at", "grant_id"
    )
    return sorted_candidates.mapInArrow(
        grant_requests, candidates.schema[:3].add("total", "double")
    )


def compute_limit_exposure(history: DataFrame) -> DataFrame:
    """Aggregate current limits by the month they were set, plus an ``all`` row across months."""
    month_sql = (
        "coalesce(substring_index(CAST(updated_at AS STRING), '-', 2), 'unknown')"
    )
    limits = history.filter(nan_to_null("benefit_limit").isNotNull()).selectExpr(
        f"explode(array({month_sql}, 'all')) AS rated_month", "benefit_limit"
    )
    totals = limits.groupBy("rated_month").agg(
        F.count("*").alias("customers"),
        F.sum("benefit_limit").alias("total_limit"),
        F.max("benefit_limit").alias("max_limit"),
    )
    medians = exact_median(limits, "rated_month", "benefit_limit")
    return totals.join(
        medians.withColumnRenamed("median", "median_limit"), "rated_month"
    )
