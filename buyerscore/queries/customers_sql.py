"""DuckDB SQL reference implementations of the customer and seller queries."""

from buyerscore.queries.shared_sql import ACTIVITY, RECENT_START, TODAY

CUSTOMER_LIFETIME_VALUE = f"""
    SELECT customer_phone, count(*) AS shipments_ltv, sum(value) AS revenue_ltv,
           count(DISTINCT company_id) AS sellers, min(assigned_date) AS first_shipment_date,
           max(assigned_date) AS last_shipment_date,
           nullif(count(*) FILTER (assigned_date <= {RECENT_START}), 0)
               AS last_5months_shipments_ltv,
           sum(value) FILTER (assigned_date <= {RECENT_START}) AS last_5months_revenue_ltv
    FROM {ACTIVITY} WHERE customer_phone IS NOT NULL AND assigned_date <= {TODAY}
    GROUP BY customer_phone"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH active AS (
        SELECT DISTINCT [customer_phone] AS customer,
               assigned_date + unnest(range(31))::INT AS as_of
        FROM {ACTIVITY} WHERE assigned_date <= {TODAY}),
    calendar AS (
        SELECT unnest(generate_series(min(as_of), {TODAY}, INTERVAL 1 DAY))::DATE AS as_of
        FROM active),
    compared AS (
        SELECT as_of, today, yesterday FROM (SELECT *, true AS today FROM active)
        FULL JOIN (SELECT customer, as_of + 1 AS as_of, true AS yesterday FROM active)
            USING (customer, as_of))
    SELECT as_of, count(today) AS active_customers,
           count(today) FILTER (yesterday IS NULL) AS entered,
           count(yesterday) FILTER (today IS NULL) AS lapsed
    FROM calendar LEFT JOIN compared USING (as_of) GROUP BY as_of"""

TOP_SHARED_PHONES = f"""
    SELECT customer_phone,
           row_number() OVER (
               ORDER BY count(DISTINCT company_id) DESC, count(*) DESC, customer_phone)::INT
               AS phone_rank,
           count(DISTINCT company_id) AS sellers, count(*) AS shipments,
           count(DISTINCT assigned_date) AS active_days, max(day_sellers) AS busiest_day_sellers
    FROM (SELECT *, count(DISTINCT company_id) OVER (PARTITION BY customer_phone, assigned_date)
                        AS day_sellers
          FROM {ACTIVITY} WHERE customer_phone IS NOT NULL)
    GROUP BY customer_phone QUALIFY phone_rank <= 100"""

GROUP_PHONE_SPELLINGS = """
    WITH used AS (
        SELECT customer_phone, count(*) AS shipments,
               right(regexp_replace(customer_phone, '[^0-9]', '', 'g'), 10) AS canonical_phone
        FROM shipments GROUP BY customer_phone)
    SELECT customer_phone, canonical_phone,
           count(*) OVER (PARTITION BY canonical_phone) AS spellings, shipments,
           rank() OVER (PARTITION BY canonical_phone ORDER BY shipments DESC, customer_phone) = 1
               AS is_main
    FROM used WHERE length(canonical_phone) = 10 QUALIFY spellings > 1"""

SELLER_CUSTOMER_MIX = f"""
    SELECT company_id, count(*) AS shipments, count(DISTINCT customer_phone) AS customers,
           count(DISTINCT customer_phone) FILTER (rating_category = 'Good') AS good_customers,
           count(DISTINCT customer_phone) FILTER (rating_category = 'Fine') AS fine_customers,
           count(DISTINCT customer_phone) FILTER (rating_category = 'Bad') AS bad_customers,
           customers - good_customers - fine_customers - bad_customers AS unrated_customers,
           coalesce(sum(value) FILTER (cod = 1 AND rating_category = 'Bad'), 0) AS bad_cod_value
    FROM {ACTIVITY} LEFT JOIN rating_history USING (customer_phone)
    WHERE assigned_date >= {RECENT_START} AND company_id IS NOT NULL GROUP BY company_id"""

RETURN_RINGS = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT customer_phone, company_id, count(*) FILTER (is_return = 1) AS returned
        FROM shipments
        WHERE shipment_status_id <> 8 AND customer_phone IS NOT NULL AND company_id IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 3 AND 5 * returned >= 4 * count(*)),
    reach AS (
        SELECT company_id, company_id AS reached FROM links
        UNION
        SELECT reach.company_id, b.company_id
        FROM reach JOIN links AS a ON a.company_id = reached
        JOIN links AS b USING (customer_phone)),
    placed AS (
        SELECT * FROM links
        JOIN (SELECT company_id, min(reached) AS ring_id FROM reach GROUP BY ALL)
            USING (company_id))
    SELECT DISTINCT customer_phone, ring_id,
           count(DISTINCT customer_phone) OVER ring AS ring_customers,
           count(DISTINCT company_id) OVER ring AS ring_sellers,
           (sum(returned) OVER ring)::BIGINT AS ring_returns
    FROM placed WINDOW ring AS (PARTITION BY ring_id)"""
