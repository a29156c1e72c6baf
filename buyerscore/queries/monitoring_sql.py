"""DuckDB SQL for the report and drift queries."""

from buyerscore.queries.shared_sql import (
    LAST_SNAPSHOT_PER_DATE,
    BIN_LABELS_SQL,
    as_float,
    rating_bin_sql,
    number,
    percent,
    upsert_history_sql,
)

_TRANSITION_AGGREGATES = {
    name: f"count(*) FILTER (previous_bin = {BIN_LABELS_SQL}[{position}])"
    for position, name in enumerate(
        ("from_m1_0", "from_0_1", "from_1_2", "from_2_3", "from_3_4", "from_4_5"),
        start=1,
    )
}

RATING_CHANGES = f"""
    SELECT old.customer_phone, {as_float("old.customer_rating")} AS previous_rating,
           old.bins_rating AS previous_bin,
           {as_float("new.customer_rating")} AS current_rating, new.bins_rating AS current_bin,
           previous_rating - current_rating AS rating_drop,
           (abs({number("rating_drop")}) >= 3) IS TRUE AS large_move
    FROM rating_history AS old JOIN {upsert_history_sql("staged_ratings")} AS new USING (customer_phone)"""

RATING_REPORT = f"""
    SELECT '2024-08-31' AS report_date, '2024-08-31 12:00' AS report_time,
           (SELECT count(*) FROM customer_features) AS active_customers,
           count(*) AS rated_customers,
           count(*) - count({number("customer_rating")}) AS missing_ratings,
           (SELECT sum(large_move::INT)::BIGINT FROM ({RATING_CHANGES})) AS large_moves
    FROM {upsert_history_sql("staged_ratings")}"""

RATING_DISTRIBUTION = f"""
    SELECT rating_bin, bin_order::INT AS bin_order, count(found) AS customers,
           {percent("count(found)", "sum(count(found)) OVER ()")} AS percent_of_total
    FROM (SELECT unnest({BIN_LABELS_SQL}) AS rating_bin, unnest(range(1, 7)) AS bin_order)
    LEFT JOIN (SELECT {rating_bin_sql(as_float("customer_rating"))} AS found FROM rating_history)
        ON found = rating_bin
    GROUP BY rating_bin, bin_order ORDER BY bin_order"""

_FROM_BIN_TRANSITIONS = f"""
    FROM ({RATING_CHANGES}) WHERE previous_bin IN {BIN_LABELS_SQL} AND current_bin IN {BIN_LABELS_SQL}
    GROUP BY current_bin"""

_COUNT_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _TRANSITION_AGGREGATES.items()
)

_PERCENT_COLUMNS = ", ".join(
    f"{percent(expr, 'sum(count(*)) OVER ()')} AS {name}"
    for name, expr in _TRANSITION_AGGREGATES.items()
)

RATING_TRANSITION_COUNTS = (
    f"SELECT current_bin, {_COUNT_COLUMNS} {_FROM_BIN_TRANSITIONS}"
)

RATING_TRANSITION_PERCENT = (
    f"SELECT current_bin, {_PERCENT_COLUMNS} {_FROM_BIN_TRANSITIONS}"
)

DAILY_RATING_DRIFT = f"""
    WITH kept AS (
        SELECT snapshot_date, customer_rating, unnest(range(6)) AS bin
        FROM {LAST_SNAPSHOT_PER_DATE} WHERE customer_rating > -1 AND customer_rating <= 5),
    shares AS (
        SELECT snapshot_date, bin, count(*) AS customers, avg(customer_rating) AS mean_rating,
               (count(*) FILTER (ceil(customer_rating) = bin) + 0.5e0) / (count(*) + 3) AS p
        FROM kept GROUP BY ALL)
    SELECT snapshot_date, max(customers) AS customers, max(mean_rating) AS mean_rating,
           sum((p - q) * ln(p / q)) AS stability_index
    FROM (SELECT *, lag(p) OVER (PARTITION BY bin ORDER BY snapshot_date) AS q FROM shares)
    GROUP BY snapshot_date"""

DAILY_CATEGORY_FLOWS = f"""
    WITH days AS (
        SELECT customer_phone, snapshot_date, coalesce(rating_category, 'unknown') AS category,
               dense_rank() OVER (ORDER BY snapshot_date) AS run
        FROM {LAST_SNAPSHOT_PER_DATE})
    SELECT calendar.snapshot_date, coalesce(earlier.category, 'absent') AS from_category,
           coalesce(later.category, 'absent') AS to_category, count(*) AS customers
    FROM (SELECT customer_phone, category, run + 1 AS run FROM days) AS earlier
    FULL JOIN days AS later USING (customer_phone, run)
    JOIN (SELECT DISTINCT run, snapshot_date FROM days WHERE run > 1) AS calendar USING (run)
    GROUP BY ALL"""

CUSTOMER_RATING_TREND = f"""
    SELECT customer_phone, len(ratings) AS days_rated, ratings[1] AS first_rating,
           ratings[-1] AS last_rating, list_min(ratings) AS min_rating,
           list_max(ratings) AS max_rating, list_avg(ratings) AS mean_rating,
           list_max([abs(ratings[i + 1] - ratings[i]) FOR i IN range(1, len(ratings))])
               AS largest_step
    FROM (SELECT customer_phone, list(customer_rating ORDER BY snapshot_date) AS ratings
          FROM {LAST_SNAPSHOT_PER_DATE} WHERE NOT isnan(customer_rating) GROUP BY customer_phone)"""

PROJECT_RATING_DISTRIBUTION = f"""
    WITH RECURSIVE kept AS MATERIALIZED (
        SELECT customer_phone, snapshot_date, bins_rating AS bin
        FROM {LAST_SNAPSHOT_PER_DATE} WHERE bins_rating IN {BIN_LABELS_SQL}),
    bins AS (SELECT unnest({BIN_LABELS_SQL}) AS bin),
    moves AS (
        SELECT a.bin, b.bin AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.bin) AS chance
        FROM kept AS a
        JOIN kept AS b
            ON a.customer_phone = b.customer_phone AND a.snapshot_date + 1 = b.snapshot_date
        GROUP BY a.bin, b.bin),
    chances AS MATERIALIZED (
        SELECT * FROM moves UNION ALL SELECT bin, bin, 1 FROM bins ANTI JOIN moves USING (bin)),
    shares AS (
        SELECT 0 AS days_ahead, bin, count(*) / sum(count(*)) OVER () AS share
        FROM kept WHERE snapshot_date = (SELECT max(snapshot_date) FROM kept) GROUP BY bin
        UNION ALL
        SELECT days_ahead + 1, target, sum(share * chance)
        FROM shares JOIN chances USING (bin) WHERE days_ahead < 365 GROUP BY days_ahead, target)
    SELECT days_ahead, bin AS rating_bin, coalesce(share, 0) AS projected_share
    FROM (SELECT bin, unnest([0, 7, 30, 90, 365]) AS days_ahead FROM bins)
    LEFT JOIN shares USING (days_ahead, bin)
    WHERE EXISTS (FROM kept)"""
