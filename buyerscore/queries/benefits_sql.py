"""DuckDB SQL reference implementations of the benefit queries."""

from buyerscore.queries.shared_sql import (
    ACTIVITY,
    TODAY,
    nan_to_null_sql,
    features_sql,
    scorecard_inputs_sql,
    benefit_limit_sql,
    number,
    ratings_sql,
    scores_sql,
)
from buyerscore.schemas import RATINGS


def decision_sql(rating_alias: str) -> str:
    """Build the decision SQL for request ``q``, left-joined to its rating as ``rating_alias``."""
    return f"""
        CASE WHEN q.customer_phone IS NULL OR requested_at IS NULL
                  OR coalesce({number("amount")}, 0) <= 0 THEN 'invalid'
             WHEN {rating_alias}.customer_phone IS NULL THEN 'unrated'
             WHEN {number(f"{rating_alias}.benefit_limit")} IS NULL THEN 'not_eligible'
             WHEN amount > {rating_alias}.benefit_limit THEN 'over_limit'
             ELSE 'approved' END"""


BENEFIT_LIMITS = f"""
    SELECT customer_phone,
           if(customer_rating >= 4,
              1 + len([edge FOR edge IN [4.2e0, 4.4e0, 4.6e0, 4.8e0] IF customer_rating > edge]),
              NULL)::INT AS tier,
           {benefit_limit_sql("customer_rating", "last_30_days_value", "rps")} AS benefit_limit
    FROM {nan_to_null_sql("staged_ratings", RATINGS)}"""

DECIDE_BENEFIT_REQUESTS = f"""
    SELECT request_id, q.customer_phone, r.updated_at AS rated_at,
           {number("r.benefit_limit")} AS benefit_limit, {decision_sql("r")} AS decision
    FROM benefit_requests AS q
    LEFT JOIN rating_snapshots AS r
        ON q.customer_phone = r.customer_phone AND q.requested_at >= r.updated_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r.updated_at DESC) = 1"""

BENEFIT_LIMIT_DRAWDOWN = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT request_id, customer_phone, amount,
               coalesce({number("benefit_limit")}, 0) AS allowance,
               row_number() OVER (PARTITION BY customer_phone ORDER BY requested_at, request_id)
                   AS turn
        FROM (SELECT DISTINCT * FROM benefit_requests)
        LEFT JOIN rating_history USING (customer_phone)
        WHERE customer_phone IS NOT NULL AND requested_at IS NOT NULL AND {number("amount")} > 0),
    served AS (
        SELECT DISTINCT customer_phone, 0::BIGINT AS turn, false AS is_granted,
               0e0 AS granted_so_far
        FROM queue
        UNION ALL
        SELECT q.customer_phone, q.turn, granted_so_far + amount <= allowance,
               if(granted_so_far + amount <= allowance, granted_so_far + amount, granted_so_far)
        FROM served AS s
        JOIN queue AS q ON q.customer_phone = s.customer_phone AND q.turn = s.turn + 1)
    SELECT request_id, customer_phone, amount, allowance, is_granted, granted_so_far
    FROM queue JOIN served USING (customer_phone, turn)"""

BENEFIT_EXPOSURE = """
    SELECT coalesce(month, 'all') AS rated_month, count(*) AS customers,
           sum(benefit_limit) AS total_limit, max(benefit_limit) AS max_limit,
           median(benefit_limit) AS median_limit
    FROM (SELECT coalesce(strftime(updated_at, '%Y-%m'), 'unknown') AS month, benefit_limit
          FROM rating_history WHERE NOT isnan(benefit_limit))
    GROUP BY ROLLUP (month) HAVING count(*) > 0"""

DETECT_RATING_GAMING = f"""
    WITH orders AS (
        SELECT customer_phone, customer_rating, {number("benefit_limit")} AS benefit_limit,
               least(updated_at::DATE, {TODAY}) - 30 AS period_start, assigned_date, value,
               assigned_date >= period_start AS in_period, prepaid = 1 AND value <= 150 AS is_tiny
        FROM {ACTIVITY} JOIN rating_history USING (customer_phone)
        WHERE {number("customer_rating")} >= 4
              AND assigned_date BETWEEN period_start - 150 AND {TODAY}),
    periods AS (
        SELECT customer_phone, customer_rating, benefit_limit, period_start,
               count(*) FILTER (in_period) AS shipments, count(*) FILTER (NOT in_period) AS usual,
               coalesce(list(assigned_date) FILTER (in_period AND is_tiny), []) AS tiny_days,
               max(value) FILTER (in_period)
                   / nullif(sum(value) FILTER (in_period AND value > 0), 0) AS largest_order_share,
               max((value, assigned_date)) FILTER (in_period AND value > 0)[2] AS dearest_day
        FROM orders GROUP BY customer_phone, customer_rating, benefit_limit, period_start),
    patterns AS (
        SELECT *,
               list_max([(len([day FOR day IN tiny_days IF day - start BETWEEN 0 AND 6]), start)
                         FOR start IN list_distinct(tiny_days)]) AS burst,
               burst[1] >= 4 AND 3 * len(tiny_days) >= shipments AS padded,
               shipments >= 4 AND largest_order_share >= 0.8e0 AS propped,
               shipments / ({TODAY} - period_start + 1) >= usual / 150 * 3 AS sudden,
               if(padded, burst[2], dearest_day) AS pattern_start
        FROM periods),
    flagged AS (
        SELECT *, (SELECT max(amount) FROM benefit_requests AS q
                   WHERE q.customer_phone = patterns.customer_phone AND {number("amount")} > 0
                         AND requested_at::DATE BETWEEN pattern_start AND {TODAY}) AS request
        FROM patterns WHERE padded OR propped)
    SELECT customer_phone, customer_rating, benefit_limit, shipments,
           len(tiny_days) AS tiny_prepaid_orders, coalesce(burst[1], 0) AS burst_orders,
           largest_order_share, pattern_start, request AS largest_later_request,
           concat_ws(',', if(padded, 'tiny_prepaid_burst', NULL),
                     if(propped, 'one_large_order', NULL), if(sudden, 'sudden_volume', NULL),
                     if(request >= benefit_limit / 2, 'large_request', NULL)) AS signals,
           len(string_split(signals, ',')) / 4 AS suspicion_score
    FROM flagged"""

# Use request_id as the customer key so each request is rated only on shipments loaded by then.
_SHIPMENTS_AS_OF_REQUEST = """(
    SELECT shipments.* REPLACE (request_id AS customer_phone), requested_at::DATE AS request_date
    FROM (SELECT DISTINCT * FROM benefit_requests) AS asked JOIN shipments
        ON shipments.customer_phone = asked.customer_phone AND loaded_at <= requested_at)"""
_FEATURES_BY_REQUEST = features_sql(
    _SHIPMENTS_AS_OF_REQUEST, "[request_date]", with_future=True
)

RATE_AT_REQUEST_TIME = f"""
    SELECT asked.*, last_30_days_shipment, last_30_days_recency, last_5months_shipment,
           last_5months_recency, shipments_ltv, rating_30days, rating_5months, customer_rating,
           rating_category, benefit_limit
    FROM (SELECT DISTINCT request_id, customer_phone, requested_at FROM benefit_requests) AS asked
    LEFT JOIN {ratings_sql(scores_sql(scorecard_inputs_sql(_FEATURES_BY_REQUEST)))} AS rated
        ON rated.customer_phone = request_id"""
