"""DuckDB SQL for applying the scorecard to a precomputed feature table."""

from buyerscore.queries.shared_sql import (
    FEATURE_TABLE_INPUTS,
    RATING_COLUMNS,
    nan_to_null_sql,
    ratings_sql,
    scores_sql,
)

_SCORES = scores_sql(FEATURE_TABLE_INPUTS)
_RATINGS = ratings_sql(_SCORES)


def _unpivot_by_window_sql(*terms: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT customer_phone, '{name}' AS score_window,
                   {", ".join(f"{name}_{term} AS {term}" for term in terms)}
            FROM {_SCORES} WHERE {window_prefix}_shipment IS NOT NULL"""
        for name, window_prefix in (
            ("recent", "last_30_days"),
            ("prior", "last_5months"),
        )
    )


SCORE_FEATURE_TABLE = f"SELECT {RATING_COLUMNS} FROM {_RATINGS}"

CONFORM_FEATURES = f"SELECT * FROM {nan_to_null_sql('customer_features')}"

KNOWN_CUSTOMERS = "SELECT * FROM customer_features WHERE customer_phone IS NOT NULL"

DERIVE_RATIOS_AND_TENURE = f"""
    SELECT customer_phone, last_30_days_pop, last_5months_pop, last_30_days_rto_percentage,
           last_5months_rto_percentage, rps, age, last_5months_age, loyalty, last_5months_loyalty
    FROM {FEATURE_TABLE_INPUTS}"""

SCORE_FACTORS = _unpivot_by_window_sql(
    "volume_factor",
    "recency_factor",
    "prepaid_factor",
    "loyalty_factor",
    "lifetime_factor",
    "age_decay",
)

WINDOW_SCORES = _unpivot_by_window_sql(
    "volume_segment",
    "shipment_component",
    "prepaid_component",
    "loyalty_component",
    "lifetime_component",
    "return_penalty",
    "score",
)

COMBINE_SEGMENTS = f"""
    SELECT customer_phone, rating_30days, recent_volume_segment AS volume_segment FROM {_RATINGS}"""

ATTACH_PRIOR_RATING = (
    f"SELECT customer_phone, rating_30days, rating_5months FROM {_RATINGS}"
)

RATING_STEPS = f"""
    SELECT customer_phone, rating_30days, rating_5months, blended_score, combined_score,
           demoted_score, customer_rating
    FROM {_RATINGS}"""

RATING_REASON_CODES = f"""
    WITH losses AS (
        SELECT customer_phone, unnest(range(5)) AS precedence,
               unnest(['shipment', 'prepaid', 'loyalty', 'lifetime', 'returns']) AS cause,
               round(unnest([1.25 * (1 - recent_shipment_component),
                             1.25 * (1 - recent_prepaid_component),
                             1.25 * (1 - recent_loyalty_component),
                             1.25 * (1 - recent_lifetime_component),
                             recent_return_penalty]), 6) AS points_lost
        FROM {_SCORES} WHERE recent_score IS NOT NULL)
    SELECT customer_phone,
           row_number() OVER (
               PARTITION BY customer_phone ORDER BY points_lost DESC, precedence
           )::INT AS reason_rank,
           cause, points_lost
    FROM losses WHERE points_lost > 0 QUALIFY reason_rank <= 2"""

_WEIGHT_VARIANTS = f"""(
    SELECT *, unnest(['base', 'shipment', 'prepaid', 'loyalty', 'lifetime']) AS variant_name,
           unnest([[0.25e0, 0.25e0, 0.25e0, 0.25e0], [0.4e0, 0.2e0, 0.2e0, 0.2e0],
                   [0.2e0, 0.4e0, 0.2e0, 0.2e0], [0.2e0, 0.2e0, 0.4e0, 0.2e0],
                   [0.2e0, 0.2e0, 0.2e0, 0.4e0]]) AS weights
    FROM {FEATURE_TABLE_INPUTS})"""

COMPARE_SCORECARD_WEIGHTS = f"""
    SELECT variant_name, base.rating_category AS base_category,
           varied.rating_category AS variant_category, count(*) AS customers,
           avg(varied.customer_rating) AS mean_rating, sum(varied.benefit_limit) AS total_limit
    FROM {ratings_sql(scores_sql(_WEIGHT_VARIANTS, "weights"))} AS varied
    JOIN {_RATINGS} AS base USING (customer_phone)
    GROUP BY ALL"""
