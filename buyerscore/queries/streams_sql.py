"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from buyerscore.queries.benefits_sql import decision_sql
from buyerscore.queries.loading_sql import DEDUPE_SHIPMENTS, INGEST_SHIPMENT_FEED
from buyerscore.queries.runs_sql import RATE_ACTIVE_CUSTOMERS
from buyerscore.queries.shared_sql import (
    ACTIVITY,
    HISTORY_COLUMNS,
    activity_sql,
    as_float,
    number,
)

STREAM_CUSTOMER_RATINGS = RATE_ACTIVE_CUSTOMERS

STREAM_DAILY_ACTIVITY = f"""
    SELECT customer_phone, assigned_date, count(*) AS shipments,
           sum(returned)::BIGINT AS returned_shipments, sum(prepaid)::BIGINT AS prepaid_shipments,
           sum(value) AS total_value
    FROM {activity_sql(f"({DEDUPE_SHIPMENTS})")} WHERE customer_phone IS NOT NULL GROUP BY ALL"""

STREAM_ACTIVITY_SPELLS = f"""
    WITH days AS (
        SELECT customer_phone, assigned_date, count(*) AS shipments,
               assigned_date - lag(assigned_date) OVER (
                   PARTITION BY customer_phone ORDER BY assigned_date) AS gap
        FROM {ACTIVITY} WHERE customer_phone IS NOT NULL GROUP BY customer_phone, assigned_date),
    started AS (
        SELECT *, max(if(gap <= 31, NULL, assigned_date)) OVER (
                      PARTITION BY customer_phone ORDER BY assigned_date) AS first_date
        FROM days)
    SELECT customer_phone, first_date, max(assigned_date) AS last_date,
           max(assigned_date) + 30 AS active_until, sum(shipments)::BIGINT AS shipments
    FROM started GROUP BY ALL"""

STREAM_SHIPMENT_FEED = f"""
    SELECT file_name, count(*) FILTER (checked.line_id IS NULL) AS header_lines,
           count(awb_id) AS accepted_lines,
           count(*) FILTER (reject_reason = 'field_count') AS field_count_lines,
           count(*) FILTER (reject_reason = 'missing_key') AS missing_key_lines,
           count(*) FILTER (reject_reason = 'bad_value') AS bad_value_lines
    FROM shipment_feed LEFT JOIN ({INGEST_SHIPMENT_FEED}) AS checked USING (line_id)
    GROUP BY file_name"""

STREAM_HISTORY_UPSERT = f"""
    SELECT {HISTORY_COLUMNS}
    FROM (SELECT {HISTORY_COLUMNS}, 1 AS precedence FROM staged_ratings
          UNION ALL SELECT *, 2 FROM rating_snapshots)
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_phone ORDER BY updated_at DESC, precedence) = 1"""

STREAM_LARGE_MOVE_ALERTS = f"""
    SELECT customer_phone, updated_at, lag(updated_at) OVER own AS previous_at,
           lag(current_rating) OVER own AS previous_rating, current_rating,
           previous_rating - current_rating AS rating_drop
    FROM (SELECT DISTINCT customer_phone, updated_at,
                 {as_float("customer_rating")} AS current_rating
          FROM rating_snapshots WHERE updated_at IS NOT NULL AND NOT isnan(customer_rating))
    WINDOW own AS (PARTITION BY customer_phone ORDER BY updated_at)
    QUALIFY abs({number("rating_drop")}) >= 3"""

STREAM_BENEFIT_DECISIONS = f"""
    SELECT DISTINCT request_id, q.customer_phone, {number("h.benefit_limit")} AS benefit_limit,
           {decision_sql("h")} AS decision
    FROM benefit_requests AS q
    LEFT JOIN rating_history AS h ON q.customer_phone = h.customer_phone"""
