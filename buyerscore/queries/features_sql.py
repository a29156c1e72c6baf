"""DuckDB SQL for the customer feature table and its intermediate steps."""

from buyerscore.queries.shared_sql import (
    ACTIVITY,
    FEATURE_COLUMNS,
    PRIOR_START,
    RECENT_START,
    TODAY,
    features_sql,
)

_IS_RECENT = f"assigned_date >= {RECENT_START}"
_IS_PRIOR = f"assigned_date BETWEEN {PRIOR_START} AND {RECENT_START}"
_IN_COHORT = (
    f"customer_phone IN (SELECT customer_phone FROM {ACTIVITY} WHERE {_IS_RECENT})"
)
_ACTIVITY_ROWS = f"""
    SELECT customer_phone, assigned_date, company_id, 1::BIGINT AS shipments,
           value, returned, prepaid
    FROM {ACTIVITY}"""


def _window_measures_sql(prefix: str, latest_date_col: str, predicate: str) -> str:
    return f"""
        SELECT customer_phone, max(assigned_date) AS {latest_date_col}, count(*) AS {prefix}_shipment,
               count(DISTINCT company_id) AS {prefix}_company_count, sum(value) AS {prefix}_value,
               sum(returned)::BIGINT AS {prefix}_is_return_shipment,
               sum(prepaid)::BIGINT AS {prefix}_prepaid_orders
        FROM {ACTIVITY} WHERE {predicate} GROUP BY customer_phone"""


def _recency(prefix: str, window_end: str, predicate: str) -> str:
    return f"""
        SELECT customer_phone,
               round(list_avg(list_sort(list(DISTINCT {window_end} - assigned_date))[1:3]), 2)
                   AS {prefix}_recency
        FROM {ACTIVITY} WHERE {predicate} GROUP BY customer_phone"""


BUILD_CUSTOMER_FEATURES = f"""
    SELECT {FEATURE_COLUMNS} FROM {features_sql("shipments", f"[{TODAY}]", with_future=True)}"""

INCREMENTAL_FEATURE_REFRESH = BUILD_CUSTOMER_FEATURES

ENRICH_FEATURES = BUILD_CUSTOMER_FEATURES

EXTRACT_COHORT_SHIPMENTS = f"""
    SELECT awb_id, loaded_at, customer_phone, assigned_date, company_id, shipment_total, is_return,
           cod, {_IS_RECENT} AS in_recent, {_IS_PRIOR} AS in_prior,
           assigned_date <= {TODAY} AS in_lifetime,
           assigned_date <= {RECENT_START} AS in_prior_lifetime
    FROM {ACTIVITY} WHERE {_IN_COHORT}"""

LATEST_ACTIVE_DAYS = f"""
    WITH dated AS (
        SELECT *, 'recent' AS score_window, {TODAY} AS window_end FROM {ACTIVITY} WHERE {_IS_RECENT}
        UNION ALL
        SELECT *, 'prior', {RECENT_START} FROM {ACTIVITY} WHERE {_IS_PRIOR})
    SELECT customer_phone, score_window,
           row_number() OVER (
               PARTITION BY customer_phone, score_window ORDER BY assigned_date DESC
           )::INT AS day_rank,
           assigned_date, window_end - assigned_date AS days_before, count(*) AS shipments
    FROM dated WHERE {_IN_COHORT}
    GROUP BY customer_phone, score_window, assigned_date, window_end
    QUALIFY day_rank <= 3"""

READ_SHIPMENTS = "SELECT * EXCLUDE (awb_id, loaded_at) FROM shipments"

VALID_SHIPMENTS = f"{READ_SHIPMENTS} WHERE shipment_status_id <> 8"

PERIOD_BOUNDS = """
    SELECT *, as_of - 30 AS recent_start, (as_of - INTERVAL 6 MONTH)::DATE AS prior_start,
           as_of - 15 AS retention_start
    FROM (SELECT assigned_date_time::DATE AS as_of, count(*) AS shipments FROM shipments GROUP BY 1)
    WHERE as_of IS NOT NULL"""

RECENT_WINDOW = f"{_ACTIVITY_ROWS} WHERE {_IS_RECENT}"

PRIOR_WINDOW = f"{_ACTIVITY_ROWS} WHERE {_IS_PRIOR}"

LIFETIME_WINDOW = f"{_ACTIVITY_ROWS} WHERE assigned_date <= {TODAY}"

RECENT_ACTIVITY = _window_measures_sql("last_30_days", "last_assigned_date", _IS_RECENT)

PRIOR_ACTIVITY = _window_measures_sql(
    "last_5months", "last_5months_last_assigned_date", _IS_PRIOR
)

LIFETIME_VALUE = f"""
    SELECT customer_phone, count(*) AS shipments_ltv, sum(value) AS revenue_ltv,
           min(assigned_date) AS first_shipment_date
    FROM ({LIFETIME_WINDOW}) GROUP BY customer_phone"""

PRIOR_LIFETIME_VALUE = f"""
    SELECT customer_phone, count(*) AS last_5months_shipments_ltv,
           sum(value) AS last_5months_revenue_ltv
    FROM {ACTIVITY} WHERE assigned_date <= {RECENT_START} GROUP BY customer_phone"""

DISTINCT_SELLERS = f"""
    SELECT customer_phone, count(DISTINCT company_id) AS sellers
    FROM ({RECENT_WINDOW}) GROUP BY customer_phone"""

RETURN_PREPAID_COUNTS = f"""
    SELECT customer_phone, count(*) AS shipments, sum(returned)::BIGINT AS returned,
           sum(prepaid)::BIGINT AS prepaid
    FROM ({RECENT_WINDOW}) GROUP BY customer_phone"""

ACTIVE_DAYS = f"""
    SELECT customer_phone, assigned_date, count(*) AS shipments FROM {ACTIVITY} GROUP BY ALL"""

RANK_ACTIVE_DAYS = f"""
    SELECT *, rank() OVER (PARTITION BY customer_phone ORDER BY assigned_date DESC)::INT AS day_rank
    FROM ({ACTIVE_DAYS})"""

RECENT_RECENCY = _recency("last_30_days", TODAY, _IS_RECENT)

PRIOR_RECENCY = _recency("last_5months", RECENT_START, _IS_PRIOR)
