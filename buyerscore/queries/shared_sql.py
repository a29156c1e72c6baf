"""Shared DuckDB SQL fragments: an independent reference implementation of the rating rules.

No logic is shared with the Spark code, so a bug in either implementation shows up as a mismatch.
The queries assume the default run and expect each input table as a view with the same name.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from buyerscore.schemas import DOUBLE, FEATURES, HISTORY, RATINGS

TODAY = "DATE '2024-08-31'"
RECENT_START = "DATE '2024-08-01'"
PRIOR_START = "DATE '2024-02-29'"
LAST_MONTH_END = "DATE '2024-07-31'"

FEATURE_COLUMNS = ", ".join(FEATURES.names)
RATING_COLUMNS = ", ".join(RATINGS.names)
HISTORY_COLUMNS = ", ".join(HISTORY.names)

BIN_LABELS_SQL = "['(-1, 0]', '(0, 1]', '(1, 2]', '(2, 3]', '(3, 4]', '(4, 5]']"

LAST_SNAPSHOT_PER_DATE = """(
    SELECT *, updated_at::DATE AS snapshot_date FROM rating_snapshots WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_phone, updated_at::DATE ORDER BY updated_at DESC) = 1)"""


def number(column: str) -> str:
    """Build an expression that replaces NaN with null in a double column."""
    return f"if(isnan({column}), NULL, {column})"


def as_float(column: str) -> str:
    """Build an expression that rounds a rating to 4-byte float precision."""
    return f"coalesce(try_cast({number(column)} AS FLOAT), {number(column)} * 'inf'::DOUBLE)"


def rating_bin_sql(rating: str) -> str:
    """Build an expression that maps a rating to its bin label."""
    return f"CASE WHEN {rating} > -1 AND {rating} <= 5 THEN {BIN_LABELS_SQL}[ceil({rating})::INT + 1] END"


def rating_category_sql(rating: str) -> str:
    """Build an expression that maps a rating to its category."""
    return f"CASE WHEN {rating} >= 4 THEN 'Good' WHEN {rating} < 3 THEN 'Bad' ELSE 'Fine' END"


def benefit_limit_sql(rating: str, value: str, rps: str) -> str:
    """Build an expression that computes the benefit limit for a rating."""
    return f"""CASE WHEN {rating} > 4.8e0 THEN least({value} * 0.15e0, {rps} * 0.7e0, 2000)
                    WHEN {rating} > 4.6e0 THEN least({value} * 0.15e0, {rps} * 0.6e0, 2000)
                    WHEN {rating} > 4.4e0 THEN least({value} * 0.1e0, {rps} * 0.5e0, 1000)
                    WHEN {rating} > 4.2e0 THEN least({value} * 0.1e0, {rps} * 0.4e0, 1000)
                    WHEN {rating} >= 4 THEN least({value} * 0.1e0, {rps} * 0.3e0, 1000) END"""


def percent(count: str, total: str) -> str:
    """Build a percentage expression, rounded half to even at two decimal places."""
    return f"round_even({count} / nullif({total}, 0)::DOUBLE * 100 * 100, 0) / 100"


def activity_sql(shipments: str) -> str:
    """Build a subquery of valid, dated shipments with their assigned date and measures."""
    return f"""(
        SELECT *, assigned_date_time::DATE AS assigned_date, {number("shipment_total")} AS value,
               coalesce(is_return = 1, false)::BIGINT AS returned,
               coalesce(cod = 0, false)::BIGINT AS prepaid
        FROM {shipments} WHERE shipment_status_id <> 8 AND assigned_date_time IS NOT NULL)"""


ACTIVITY = activity_sql("shipments")


def features_sql(shipments: str, run_dates: str, with_future: bool) -> str:
    """Build a subquery of features for each ``as_of`` in ``run_dates``, with one CTE per window."""

    def window_agg_sql(predicate: str, end_date: str) -> str:
        return f"""
            SELECT as_of, customer_phone, max(assigned_date) AS latest, count(*) AS n,
                   count(DISTINCT company_id) AS sellers, sum(value) AS value,
                   sum(returned)::BIGINT AS returned, sum(prepaid)::BIGINT AS prepaid,
                   min(assigned_date) AS earliest,
                   round(list_avg(list_sort(list(DISTINCT {end_date} - assigned_date))[1:3]), 2)
                       AS recency
            FROM seen WHERE {predicate} GROUP BY as_of, customer_phone"""

    prior_predicate = (
        "assigned_date BETWEEN (as_of - INTERVAL 6 MONTH)::DATE AND as_of - 30"
    )
    return f"""(
        WITH seen AS (
            SELECT * FROM (SELECT *, unnest({run_dates}) AS as_of FROM {activity_sql(shipments)})
            WHERE {with_future} OR assigned_date <= as_of),
        r AS ({window_agg_sql("assigned_date >= as_of - 30", "as_of")}),
        p AS ({window_agg_sql(prior_predicate, "(as_of - 30)")}),
        l AS ({window_agg_sql("assigned_date <= as_of", "as_of")}),
        pl AS ({window_agg_sql("assigned_date <= as_of - 30", "as_of")})
        SELECT as_of, customer_phone, r.latest AS last_assigned_date, r.n AS last_30_days_shipment,
               r.sellers AS last_30_days_company_count, r.value AS last_30_days_value,
               r.returned AS last_30_days_is_return_shipment,
               r.prepaid AS last_30_days_prepaid_orders,
               l.n AS shipments_ltv, l.value AS revenue_ltv, l.earliest AS first_shipment_date,
               if(customer_phone IS NULL, NULL, r.recency) AS last_30_days_recency,
               p.n AS last_5months_shipment, p.latest AS last_5months_last_assigned_date,
               p.sellers AS last_5months_company_count, p.value AS last_5months_value,
               p.returned AS last_5months_is_return_shipment,
               p.prepaid AS last_5months_prepaid_orders,
               pl.n AS last_5months_shipments_ltv, pl.value AS last_5months_revenue_ltv,
               p.recency AS last_5months_recency, as_of + TIME '17:30:00' AS updated_at
        FROM r LEFT JOIN p USING (as_of, customer_phone) LEFT JOIN l USING (as_of, customer_phone)
               LEFT JOIN pl USING (as_of, customer_phone))"""


def nan_to_null_sql(table: str, schema: StructType = FEATURES) -> str:
    """Build a subquery that replaces NaN with null in every double column."""
    replacements = ", ".join(
        f"{number(f.name)} AS {f.name}" for f in schema if f.dataType == DOUBLE
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def scorecard_inputs_sql(features: str) -> str:
    """Build a subquery that adds ratios and tenures to features with an ``as_of`` column."""
    ratios = ", ".join(
        f"{window_prefix}_{numerator} / nullif({window_prefix}_shipment, 0) AS {window_prefix}_{name}"
        for window_prefix in ("last_30_days", "last_5months")
        for numerator, name in (
            ("prepaid_orders", "pop"),
            ("is_return_shipment", "rto_percentage"),
        )
    )
    return f"""(
        SELECT *, {ratios}, last_30_days_value / nullif(last_30_days_shipment, 0) AS rps,
               as_of - first_shipment_date AS age,
               as_of - first_shipment_date - 30 AS last_5months_age,
               last_assigned_date - first_shipment_date AS loyalty,
               last_5months_last_assigned_date - first_shipment_date AS last_5months_loyalty
        FROM {nan_to_null_sql(features)} WHERE customer_phone IS NOT NULL)"""


def _window_terms_sql(
    name: str, window_prefix: str, tenure_prefix: str, weights: str
) -> str:
    volume = f"{window_prefix}_shipment"
    recency = f"{window_prefix}_recency"
    prepaid_share = f"{window_prefix}_pop"
    return_rate = f"{window_prefix}_rto_percentage"
    loyalty = f"{tenure_prefix}loyalty"
    age = f"{tenure_prefix}age"
    ltv = f"{tenure_prefix}shipments_ltv"
    return f"""
        CASE WHEN {volume} >= 20 OR {volume} IN (4, 5) THEN 1 WHEN {volume} >= 16 THEN 0.9e0
             WHEN {volume} >= 11 THEN 0.8e0 WHEN {volume} >= 6 THEN 0.7e0 WHEN {volume} >= 2 THEN 0.75e0
             ELSE 0 END AS {name}_volume_factor,
        CASE WHEN {recency} > 30 THEN 0.5e0 WHEN {recency} > 20 THEN 0.6e0 WHEN {recency} > 10 THEN 0.8e0
             WHEN {recency} <= 10 THEN 1 END AS {name}_recency_factor,
        CASE WHEN {prepaid_share} <= 0.5e0 THEN 0.5e0 WHEN {prepaid_share} <= 0.7e0 THEN 0.75e0
             WHEN {prepaid_share} > 0.7e0 THEN 1 END AS {name}_prepaid_factor,
        CASE WHEN {loyalty} >= 365 THEN 1 WHEN {loyalty} > 180 THEN 0.8e0
             WHEN {loyalty} > 90 THEN 0.6e0 ELSE 0.5e0 END AS {name}_loyalty_factor,
        CASE WHEN {ltv} >= 50 THEN 1 WHEN {ltv} >= 20 THEN 0.8e0 WHEN {ltv} >= 10 THEN 0.7e0
             WHEN {ltv} > 0 THEN 0.6e0 ELSE 0 END AS {name}_lifetime_factor,
        CASE WHEN ({ltv} < 50) IS NOT TRUE THEN 1 WHEN {age} > 365 THEN 0.4e0
             WHEN {age} > 180 THEN 0.6e0 WHEN {age} > 90 THEN 0.8e0 ELSE 1 END AS {name}_age_decay,
        CASE WHEN {return_rate} >= 0.8e0 THEN 1 WHEN {return_rate} > if({volume} > 5, 0.4e0, 0.55e0) THEN 0.5e0
             ELSE 0 END AS {name}_return_penalty,
        if({volume} > 5, 'high', 'low') AS {name}_volume_segment,
        {name}_volume_factor * {name}_recency_factor AS {name}_shipment_component,
        {name}_volume_factor * {name}_prepaid_factor AS {name}_prepaid_component,
        {name}_loyalty_factor * {name}_recency_factor AS {name}_loyalty_component,
        {name}_lifetime_factor * {name}_age_decay AS {name}_lifetime_component,
        CASE WHEN {volume} IS NOT NULL THEN
            {name}_shipment_component * {weights}[1] * 5
            + {name}_prepaid_component * {weights}[2] * 5
            + {name}_loyalty_component * {weights}[3] * 5
            + {name}_lifetime_component * {weights}[4] * 5 - {name}_return_penalty
        END AS {name}_score"""


def scores_sql(inputs: str, weights: str = "[0.25e0, 0.25e0, 0.25e0, 0.25e0]") -> str:
    """Build a subquery that adds both windows' factors, components and scores to the inputs."""
    recent_terms = _window_terms_sql("recent", "last_30_days", "", weights)
    prior_terms = _window_terms_sql("prior", "last_5months", "last_5months_", weights)
    return f"(SELECT *, {recent_terms}, {prior_terms} FROM {inputs})"


def ratings_sql(scores: str) -> str:
    """Build a subquery that derives the rating, category, limit and bin from window scores."""
    return f"""(
        SELECT *, recent_score AS rating_30days, prior_score AS rating_5months,
               if(last_30_days_shipment > 5, prior_score * 0.2e0 + recent_score * 0.8e0,
                  prior_score * 0.1e0 + recent_score * 0.9e0) AS blended_score,
               CASE WHEN last_30_days_shipment = 1 AND coalesce(last_5months_shipment, 1) = 1
                         THEN recent_score
                    WHEN last_30_days_shipment = 1 THEN prior_score
                    WHEN prior_score IS NULL THEN recent_score
                    ELSE blended_score END AS combined_score,
               combined_score
                   - if(combined_score >= 4 AND last_30_days_rto_percentage > 0.8e0, 1, 0)
                   AS demoted_score,
               if(demoted_score < 0, 0, demoted_score) AS customer_rating,
               {rating_category_sql("customer_rating")} AS rating_category,
               {benefit_limit_sql("customer_rating", "last_30_days_value", "rps")} AS benefit_limit,
               {rating_bin_sql("customer_rating")} AS bins_rating
        FROM {scores} WHERE last_30_days_shipment IS NOT NULL)"""


def daily_ratings_sql(shipments: str = "shipments") -> str:
    """Build a subquery that computes the daily run's ratings from a shipment table."""
    return ratings_sql(
        scores_sql(
            scorecard_inputs_sql(
                features_sql(shipments, f"[{TODAY}]", with_future=True)
            )
        )
    )


def ratings_as_of_sql(
    run_dates: str, shipments: str = "shipments", with_future: bool = False
) -> str:
    """Build a subquery of ratings per ``as_of`` date, excluding later shipments by default."""
    return ratings_sql(
        scores_sql(
            scorecard_inputs_sql(features_sql(shipments, run_dates, with_future))
        )
    )


def upsert_history_sql(daily_ratings: str, history: str = "rating_history") -> str:
    """Build a subquery that returns the history after upserting one day's ratings."""
    return f"""(
        SELECT {HISTORY_COLUMNS} FROM {daily_ratings}
        UNION ALL
        SELECT {HISTORY_COLUMNS} FROM {history} ANTI JOIN {daily_ratings} USING (customer_phone))"""


FEATURE_TABLE_INPUTS = scorecard_inputs_sql(
    f"(SELECT *, {TODAY} AS as_of FROM customer_features)"
)

RATINGS_WITH_OUTCOMES = f"""(
    SELECT * FROM {ratings_as_of_sql(f"[{LAST_MONTH_END}]")}
    LEFT JOIN (SELECT customer_phone, count(*) AS later, sum(returned) AS later_returned,
                      sum(value) FILTER (returned = 1) AS later_returned_value
               FROM {ACTIVITY} WHERE assigned_date - {LAST_MONTH_END} BETWEEN 1 AND 30
               GROUP BY customer_phone) USING (customer_phone))"""
