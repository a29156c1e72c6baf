"""DuckDB SQL for the history and snapshot queries."""

from buyerscore.queries import shared_sql
from buyerscore.queries.shared_sql import (
    LAST_SNAPSHOT_PER_DATE,
    TODAY,
    rating_bin_sql,
    rating_category_sql,
    nan_to_null_sql,
    ratings_sql,
    scores_sql,
    upsert_history_sql,
)
from buyerscore.schemas import HISTORY

_IS_RETAINED = f"updated_at IS NULL OR updated_at::DATE >= {TODAY} - 15"

UPSERT_RATING_HISTORY = f"SELECT * FROM {upsert_history_sql('staged_ratings')}"

READ_PREVIOUS = (
    "SELECT customer_phone, customer_rating, bins_rating FROM rating_history"
)

HISTORY_COLUMNS = f"SELECT {shared_sql.HISTORY_COLUMNS} FROM staged_ratings"

DORMANT_CUSTOMERS = f"""
    SELECT customer_phone, customer_rating, rating_category, benefit_limit,
           {TODAY} - updated_at::DATE AS days_since_rated,
           {TODAY} - last_assigned_date AS days_since_shipment
    FROM rating_history ANTI JOIN staged_ratings USING (customer_phone)"""

AUDIT_RATING_HISTORY = f"""
    WITH found AS (
        SELECT customer_phone, unnest([
            if(customer_rating IS NULL, 'no_rating', NULL),
            if(customer_rating < 0 OR customer_rating > 5, 'out_of_range', NULL),
            if(rating_category = {rating_category_sql("customer_rating")}, NULL, 'wrong_category'),
            if(bins_rating IS DISTINCT FROM {rating_bin_sql("customer_rating")}, 'wrong_bin', NULL),
            if(if(customer_rating >= 4, benefit_limit IS NULL, benefit_limit IS NOT NULL),
               'wrong_limit', NULL),
            if(updated_at IS NULL, 'no_stamp', NULL)]) AS defect
        FROM {nan_to_null_sql("rating_history", HISTORY)})
    SELECT * FROM found WHERE defect IS NOT NULL
    UNION
    SELECT customer_phone, 'stale' FROM rating_history AS h
    JOIN rating_snapshots AS s USING (customer_phone) WHERE s.updated_at > h.updated_at
    UNION
    SELECT customer_phone, 'lost'
    FROM rating_snapshots ANTI JOIN rating_history USING (customer_phone)"""

RESTORE_HISTORY_FROM_SNAPSHOTS = """
    SELECT * EXCLUDE (precedence)
    FROM (SELECT *, 1 AS precedence FROM rating_history
          UNION ALL SELECT *, 2 FROM rating_snapshots WHERE updated_at IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_phone ORDER BY updated_at DESC NULLS LAST, precedence) = 1"""

_STORED_INPUTS = f"""(
    SELECT * EXCLUDE (rating_30days, rating_5months, customer_rating, rating_category,
                      benefit_limit, bins_rating)
    FROM {nan_to_null_sql("rating_history", HISTORY)})"""

RESCORE_STORED_HISTORY = f"""
    SELECT customer_phone, old.customer_rating AS stored_rating, new.customer_rating,
           new.rating_category, new.benefit_limit,
           coalesce(new.rating_category <> old.rating_category, true) AS category_changed
    FROM {ratings_sql(scores_sql(_STORED_INPUTS))} AS new
    JOIN rating_history AS old USING (customer_phone)"""

ROLL_RATING_SNAPSHOTS = f"""
    SELECT * FROM (SELECT * FROM rating_snapshots UNION ALL {HISTORY_COLUMNS}) WHERE {_IS_RETAINED}"""

EXPIRE_SNAPSHOTS = f"SELECT * FROM rating_snapshots WHERE {_IS_RETAINED}"

COMPACT_RATING_SNAPSHOTS = f"""
    SELECT * FROM {LAST_SNAPSHOT_PER_DATE}
    JOIN (SELECT customer_phone, updated_at::DATE AS snapshot_date, count(*) - 1 AS rows_removed
          FROM rating_snapshots GROUP BY ALL) USING (customer_phone, snapshot_date)"""

CATEGORY_VALIDITY_PERIODS = f"""
    WITH islands AS (
        SELECT customer_phone, snapshot_date, rating_category,
               rank() OVER (PARTITION BY customer_phone ORDER BY snapshot_date)
               - rank() OVER (PARTITION BY customer_phone, rating_category ORDER BY snapshot_date)
                   AS island
        FROM {LAST_SNAPSHOT_PER_DATE})
    SELECT customer_phone, min(snapshot_date) AS valid_from,
           lead(min(snapshot_date)) OVER (PARTITION BY customer_phone ORDER BY min(snapshot_date))
               AS valid_to,
           rating_category, count(*) AS days_rated
    FROM islands GROUP BY customer_phone, rating_category, island"""

RATING_AT_SHIPMENT = """
    SELECT awb_id, loaded_at, s.customer_phone, assigned_date_time, r.updated_at AS rated_at,
           customer_rating, rating_category, benefit_limit
    FROM (SELECT *, row_number() OVER () AS position FROM shipments) AS s
    LEFT JOIN rating_snapshots AS r
        ON s.customer_phone = r.customer_phone AND s.assigned_date_time >= r.updated_at
    WHERE shipment_status_id <> 8
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY r.updated_at DESC) = 1"""
