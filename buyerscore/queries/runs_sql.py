"""DuckDB SQL for the expected results of end-to-end rating runs."""

from buyerscore.queries.shared_sql import (
    ACTIVITY,
    HISTORY_COLUMNS,
    RATING_COLUMNS,
    RECENT_START,
    TODAY,
    features_sql,
    ratings_as_of_sql,
    daily_ratings_sql,
    upsert_history_sql,
)

RATE_ACTIVE_CUSTOMERS = f"SELECT {RATING_COLUMNS} FROM {daily_ratings_sql()}"

DAILY_RATING_RUN = (
    f"WITH daily AS {daily_ratings_sql()} SELECT * FROM {upsert_history_sql('daily')}"
)

FIRST_RATING_RUN = f"""
    SELECT (SELECT count(*) FROM (SELECT DISTINCT customer_phone FROM {ACTIVITY}
                                  WHERE assigned_date >= {RECENT_START})) AS active_customers,
           count(*) AS rated_customers, count(*) AS snapshot_rows,
           count(*) FILTER (rating_category = 'Good') AS good_customers,
           count(*) - count(customer_rating) AS missing_ratings,
           NULL::BIGINT AS large_moves, 0::BIGINT AS transition_rows
    FROM {daily_ratings_sql()}"""

RESTART_RATING_RUN = f"""
    WITH daily AS {daily_ratings_sql()},
    kept AS (
        SELECT customer_phone FROM daily UNION ALL
        SELECT customer_phone FROM rating_snapshots WHERE (updated_at < {TODAY} - 15) IS NOT TRUE)
    SELECT customer_phone, old.customer_rating AS previous_rating, new.customer_rating,
           new.updated_at, coalesce(n, 0) AS snapshot_rows
    FROM {upsert_history_sql("daily")} AS new
    LEFT JOIN rating_history AS old USING (customer_phone)
    LEFT JOIN (SELECT customer_phone, count(*) AS n FROM kept GROUP BY ALL)
        USING (customer_phone)"""

_THREE_DAY_RUN_CTES = f"""
    rated AS MATERIALIZED {ratings_as_of_sql(f"[{TODAY}, {TODAY} + 1, {TODAY} + 2]", with_future=True)},
    day_1 AS (FROM rated WHERE as_of = {TODAY}),
    day_2 AS (FROM rated WHERE as_of = {TODAY} + 1),
    day_3 AS (FROM rated WHERE as_of = {TODAY} + 2),
    history_1 AS {upsert_history_sql("day_1")},
    history_2 AS {upsert_history_sql("day_2", "history_1")},
    history_3 AS {upsert_history_sql("day_3", "history_2")},
    snapshots_2 AS (
        FROM rating_snapshots WHERE (updated_at < {TODAY} - 14) IS NOT TRUE
        UNION ALL BY NAME FROM day_1 UNION ALL BY NAME FROM day_2),
    snapshots_3 AS (
        FROM snapshots_2 WHERE (updated_at < {TODAY} - 13) IS NOT TRUE
        UNION ALL BY NAME FROM day_3)"""

PUBLISH_RATING_TABLES = f"""
    WITH {_THREE_DAY_RUN_CTES}
    SELECT table_name, customer_phone, updated_at, customer_rating, rating_category, bins_rating,
           benefit_limit
    FROM (SELECT *, 'ratings' AS table_name FROM day_2
          UNION ALL BY NAME SELECT *, 'history' AS table_name FROM history_2
          UNION ALL BY NAME SELECT *, 'snapshots' AS table_name FROM snapshots_2)"""

RECLAIM_RATING_STORAGE = f"""
    WITH {_THREE_DAY_RUN_CTES},
    stamps AS (
        SELECT 'features' AS held_by, updated_at
        FROM {features_sql("shipments", f"[{TODAY} + 2]", with_future=True)}
        UNION ALL SELECT 'ratings', updated_at FROM day_3
        UNION ALL SELECT 'history', updated_at FROM history_3
        UNION ALL SELECT 'snapshots', updated_at FROM snapshots_3)
    SELECT table_name, count(held_by) AS current_rows,
           count(held_by) + if(table_name = 'history', (SELECT count(*) FROM history_2), 0)
               AS stored_rows,
           min(updated_at) AS oldest_stamp, max(updated_at) AS newest_stamp
    FROM unnest(['features', 'ratings', 'history', 'snapshots']) AS names(table_name)
    LEFT JOIN stamps ON held_by = table_name
    GROUP BY table_name"""

BACKFILL_RATING_RUNS = f"""
    SELECT {HISTORY_COLUMNS} FROM {ratings_as_of_sql(f"[{TODAY} - back::INT FOR back IN range(16)]")}"""

MONTH_END_RATINGS = f"""
    SELECT as_of, customer_phone, last_30_days_shipment, rating_30days, rating_5months,
           customer_rating, rating_category, bins_rating, benefit_limit
    FROM {ratings_as_of_sql(f"[last_day({TODAY} - to_months(back::INT)) FOR back IN range(12)]")}"""
