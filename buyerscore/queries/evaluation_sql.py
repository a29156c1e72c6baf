"""DuckDB SQL for the evaluation queries."""

from buyerscore.queries.customers_sql import GROUP_PHONE_SPELLINGS
from buyerscore.queries.loading_sql import (
    DEDUPE_SHIPMENTS,
    MERGE_SHIPMENT_FEED,
    LATEST_CORRECTIONS,
)
from buyerscore.queries.shared_sql import (
    ACTIVITY,
    LAST_MONTH_END,
    RATINGS_WITH_OUTCOMES,
    TODAY,
    number,
    ratings_as_of_sql,
    daily_ratings_sql,
)

BACKTEST_RATINGS = f"""
    SELECT rating_category, bins_rating, count(*) AS customers, count(later) AS repeat_customers,
           coalesce(sum(later), 0)::BIGINT AS shipments,
           coalesce(sum(later_returned), 0)::BIGINT AS returned_shipments,
           coalesce(sum(later_returned_value), 0) AS returned_value,
           sum(later_returned) / sum(later) AS return_rate
    FROM {RATINGS_WITH_OUTCOMES} GROUP BY rating_category, bins_rating"""

_ON_TIME_SHIPMENTS = f"(SELECT * FROM shipments WHERE loaded_at < {LAST_MONTH_END} + 1)"

LATE_SHIPMENT_IMPACT = f"""
    SELECT customer_phone, late_shipments,
           earlier.customer_rating AS rating_then, earlier.rating_category AS category_then,
           later.customer_rating AS rating_now, later.rating_category AS category_now
    FROM (SELECT customer_phone, count(*) AS late_shipments FROM {ACTIVITY}
          WHERE assigned_date <= {LAST_MONTH_END} AND loaded_at >= {LAST_MONTH_END} + 1
          GROUP BY ALL)
    JOIN {ratings_as_of_sql(f"[{LAST_MONTH_END}]")} AS later USING (customer_phone)
    LEFT JOIN {ratings_as_of_sql(f"[{LAST_MONTH_END}]", _ON_TIME_SHIPMENTS)} AS earlier
        USING (customer_phone)"""


def _rating_comparison_sql(
    affected_customers_sql: str, corrected_shipments_sql: str
) -> str:
    return f"""
        WITH corrected AS MATERIALIZED ({corrected_shipments_sql})
        SELECT customer_phone,
               old.customer_rating AS rating_before, new.customer_rating AS rating_after,
               old.benefit_limit AS limit_before, new.benefit_limit AS limit_after
        FROM ({affected_customers_sql})
        LEFT JOIN {daily_ratings_sql()} AS old USING (customer_phone)
        LEFT JOIN {daily_ratings_sql("corrected")} AS new USING (customer_phone)
        WHERE customer_phone IS NOT NULL"""


RERATE_CORRECTED_CUSTOMERS = _rating_comparison_sql(
    f"""WITH corrections AS {LATEST_CORRECTIONS}
        SELECT customer_phone FROM corrections
        UNION SELECT customer_phone FROM shipments SEMI JOIN corrections USING (awb_id)""",
    MERGE_SHIPMENT_FEED,
)

REPEAT_SHIPMENT_IMPACT = _rating_comparison_sql(
    "SELECT DISTINCT customer_phone FROM shipments QUALIFY count(*) OVER (PARTITION BY awb_id) > 1",
    DEDUPE_SHIPMENTS,
)

RATE_MERGED_SPELLINGS = f"""
    WITH spellings AS MATERIALIZED (
        SELECT customer_phone,
               arg_max(customer_phone, is_main::INT) OVER (PARTITION BY canonical_phone)
                   AS main_phone
        FROM ({GROUP_PHONE_SPELLINGS})),
    respelled AS MATERIALIZED (
        SELECT * REPLACE (main_phone AS customer_phone)
        FROM shipments JOIN spellings USING (customer_phone))
    SELECT spellings.*,
           merged.customer_rating AS rating_merged, merged.benefit_limit AS limit_merged,
           alone.customer_rating AS rating_alone, alone.benefit_limit AS limit_alone
    FROM spellings
    LEFT JOIN {daily_ratings_sql()} AS alone ON alone.customer_phone = spellings.customer_phone
    LEFT JOIN {daily_ratings_sql("respelled")} AS merged ON merged.customer_phone = main_phone"""

_OUTLOOK_DATES = f"[{TODAY} + 7 * week::INT FOR week IN range(5)]"

RATING_OUTLOOK = f"""
    SELECT customer_phone, as_of, customer_rating, rating_category, benefit_limit
    FROM {ratings_as_of_sql(_OUTLOOK_DATES, with_future=True)}"""

VOLUME_SEGMENT_SUMMARY = f"""
    SELECT coalesce(['low', 'high'][1 + (last_30_days_shipment > 5)::INT], 'none')
               AS recent_segment,
           coalesce(['low', 'high'][1 + (last_5months_shipment > 5)::INT], 'none') AS prior_segment,
           count(*) AS customers, count(*) FILTER (rating >= 4) AS good_customers,
           count(*) FILTER (rating < 3) AS bad_customers, avg(rating) AS mean_rating
    FROM (SELECT *, {number("customer_rating")} AS rating FROM staged_ratings) GROUP BY ALL"""

SAMPLE_RATINGS_FOR_REVIEW = """
    WITH drawn AS (
        SELECT customer_phone, bins_rating, customer_rating,
               sha256('2024-08-31|' || customer_phone) AS sample_key,
               count(*) OVER (PARTITION BY bins_rating) AS stratum_size
        FROM staged_ratings
        QUALIFY rank() OVER (PARTITION BY bins_rating ORDER BY sample_key) <= 50)
    SELECT *, stratum_size / count(*) OVER (PARTITION BY bins_rating) AS sample_weight FROM drawn"""
