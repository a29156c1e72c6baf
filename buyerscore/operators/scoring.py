"""Compute ratings from features. Scoring only filters and projects, so it never shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.codegen import break_codegen_method
from buyerscore.functions import measures
from buyerscore.functions import scoring as rules
from buyerscore.functions.numbers import nan_to_null
from buyerscore.operators.features import (
    features_from_activity,
    build_historical_features,
)
from buyerscore.operators.shipments import filter_known_customers
from buyerscore.run import Run
from buyerscore.schemas import FEATURES, CUSTOMER_KEY, RATINGS, conform_to_schema
from buyerscore.scorecard import COMPONENTS, DEFAULT_SCORECARD, Scorecard


@dataclass(frozen=True)
class ScoreWindow:
    """Input and output column names for one scoring window."""

    name: str
    shipments: str
    recency: str
    prepaid_share: str
    return_rate: str
    loyalty: str
    age: str
    lifetime_shipments: str
    score: str

    def column(self, term: str) -> str:
        """Return this window's column name for a factor, component, penalty or score."""
        return self.score if term == "score" else f"{self.name}_{term}"


RECENT_SCORE_WINDOW = ScoreWindow(
    name="recent",
    shipments="last_30_days_shipment",
    recency="last_30_days_recency",
    prepaid_share="last_30_days_pop",
    return_rate="last_30_days_rto_percentage",
    loyalty="loyalty",
    age="age",
    lifetime_shipments="shipments_ltv",
    score="rating_30days",
)
PRIOR_SCORE_WINDOW = ScoreWindow(
    name="prior",
    shipments="last_5months_shipment",
    recency="last_5months_recency",
    prepaid_share="last_5months_pop",
    return_rate="last_5months_rto_percentage",
    loyalty="last_5months_loyalty",
    age="last_5months_age",
    lifetime_shipments="last_5months_shipments_ltv",
    score="rating_5months",
)
SCORE_WINDOWS = (RECENT_SCORE_WINDOW, PRIOR_SCORE_WINDOW)

FACTORS = (
    "volume_factor",
    "recency_factor",
    "prepaid_factor",
    "loyalty_factor",
    "lifetime_factor",
    "age_decay",
)

# Each component is the product of two factors.
_COMPONENT_FACTORS = {
    "shipment": ("volume_factor", "recency_factor"),
    "prepaid": ("volume_factor", "prepaid_factor"),
    "loyalty": ("loyalty_factor", "recency_factor"),
    "lifetime": ("lifetime_factor", "age_decay"),
}
COMPONENT_TERMS = tuple(f"{name}_component" for name in COMPONENTS)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def conform_features(features: DataFrame) -> DataFrame:
    """Conform features to the ``FEATURES`` schema and replace NaN with null."""
    return replace_nan_with_null(conform_to_schema(features, FEATURES))


def derive_inputs(features: DataFrame, as_of: date | Column) -> DataFrame:
    """Add the ratio and tenure columns required by the scorecard."""
    recent_count = RECENT_SCORE_WINDOW.shipments
    prior_count = PRIOR_SCORE_WINDOW.shipments
    return features.withColumns(
        {
            RECENT_SCORE_WINDOW.prepaid_share: measures.prepaid_share(
                "last_30_days_prepaid_orders", recent_count
            ),
            PRIOR_SCORE_WINDOW.prepaid_share: measures.prepaid_share(
                "last_5months_prepaid_orders", prior_count
            ),
            RECENT_SCORE_WINDOW.return_rate: measures.return_rate(
                "last_30_days_is_return_shipment", recent_count
            ),
            PRIOR_SCORE_WINDOW.return_rate: measures.return_rate(
                "last_5months_is_return_shipment", prior_count
            ),
            "rps": measures.revenue_per_shipment("last_30_days_value", recent_count),
            **measures.customer_age(F.lit(as_of)),
            **measures.customer_loyalty(),
        }
    )


def prepare_scorecard_inputs(features: DataFrame, run: Run) -> DataFrame:
    """Clean the features, drop rows without a phone, and add ratio and tenure columns."""
    return derive_inputs(filter_known_customers(conform_features(features)), run.as_of)


def _factor_columns(window: ScoreWindow, card: Scorecard) -> dict[str, Column]:
    terms = {
        "volume_segment": rules.volume_segment(window.shipments, card),
        "volume_factor": rules.volume_factor(window.shipments, card),
        "recency_factor": rules.recency_factor(window.recency, card),
        "prepaid_factor": rules.prepaid_factor(window.prepaid_share, card),
        "loyalty_factor": rules.loyalty_factor(window.loyalty, card),
        "lifetime_factor": rules.lifetime_factor(window.lifetime_shipments, card),
        "age_decay": rules.age_decay(window.age, window.lifetime_shipments, card),
        "return_penalty": rules.return_penalty(
            window.return_rate, window.shipments, card
        ),
    }
    return {window.column(term): expr for term, expr in terms.items()}


def score_components(
    inputs: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
    windows: Sequence[ScoreWindow] = SCORE_WINDOWS,
) -> DataFrame:
    """Add each window's segment, factors, return penalty and four components."""
    factors = {
        name: expr
        for window in windows
        for name, expr in _factor_columns(window, card).items()
    }
    components = {
        window.column(f"{name}_component"): F.expr(
            " * ".join(map(window.column, factor_pair))
        )
        for window in windows
        for name, factor_pair in _COMPONENT_FACTORS.items()
    }
    return break_codegen_method(inputs.withColumns(factors)).withColumns(components)


def score_windows(
    components: DataFrame,
    card: Scorecard = DEFAULT_SCORECARD,
    windows: Sequence[ScoreWindow] = SCORE_WINDOWS,
    weight_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each window's score. It may be negative, and is null for an empty window.

    If ``weight_columns`` is given, those per-row weights override the scorecard weights.
    """

    def compute_score(window: ScoreWindow) -> Column:
        component_columns = [window.column(term) for term in COMPONENT_TERMS]
        base_score = rules.weighted_score(
            component_columns, weight_columns or card.weights, card
        )
        penalty = F.col(window.column("return_penalty"))
        return F.when(F.isnotnull(window.shipments), base_score - penalty)

    return components.withColumns(
        {window.score: compute_score(window) for window in windows}
    )


def compute_recent_rating(
    inputs: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compute each customer's score for the recent window only."""
    scored = score_windows(
        score_components(inputs, card, [RECENT_SCORE_WINDOW]),
        card,
        [RECENT_SCORE_WINDOW],
    )
    return scored.filter(F.isnotnull(RECENT_SCORE_WINDOW.shipments)).select(
        CUSTOMER_KEY, RECENT_SCORE_WINDOW.score
    )


def compute_prior_rating(
    inputs: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compute the prior-window score for customers with shipments in that window."""
    scored = score_windows(
        score_components(inputs, card, [PRIOR_SCORE_WINDOW]), card, [PRIOR_SCORE_WINDOW]
    )
    return scored.filter(F.isnotnull(PRIOR_SCORE_WINDOW.shipments)).select(
        CUSTOMER_KEY, PRIOR_SCORE_WINDOW.score
    )


def join_prior_rating(recent_scores: DataFrame, prior_scores: DataFrame) -> DataFrame:
    """Left join separately computed prior scores to the recent scores."""
    return recent_scores.join(
        prior_scores.select(CUSTOMER_KEY, PRIOR_SCORE_WINDOW.score),
        CUSTOMER_KEY,
        "left",
    )


def union_segments(low_volume: DataFrame, high_volume: DataFrame) -> DataFrame:
    """Union separately scored volume segments, filling missing columns with null."""
    return low_volume.unionByName(high_volume, allowMissingColumns=True)


def finalize_ratings(
    scored: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Combine the two window scores into the final rating and add its category, limit and bin.

    Intermediate scores are retained as ``blended_score``, ``combined_score`` and ``demoted_score``.
    """
    score_columns = (RECENT_SCORE_WINDOW.score, PRIOR_SCORE_WINDOW.score)
    count_columns = (RECENT_SCORE_WINDOW.shipments, PRIOR_SCORE_WINDOW.shipments)
    combined_score = rules.adjust_for_sparse_history(
        "blended_score", *score_columns, *count_columns
    )
    demoted_score = rules.demote_high_returns(
        "combined_score", RECENT_SCORE_WINDOW.return_rate, card
    )
    benefit_limit = rules.benefit_limit(
        "customer_rating", "last_30_days_value", "rps", card
    )
    return (
        scored.withColumn(
            "blended_score",
            rules.blend_ratings(*score_columns, RECENT_SCORE_WINDOW.shipments, card),
        )
        .withColumn("combined_score", combined_score)
        .withColumn("demoted_score", demoted_score)
        .withColumn("customer_rating", rules.floor_rating("demoted_score"))
        .withColumns(
            {
                "rating_category": rules.rating_category("customer_rating", card),
                "benefit_limit": benefit_limit,
                "bins_rating": rules.rating_bin("customer_rating"),
            }
        )
    )


def apply_scorecard(
    inputs: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Rate rows with a non-null recent shipment count, retaining all intermediate columns."""
    active_customers = inputs.filter(F.isnotnull(RECENT_SCORE_WINDOW.shipments))
    return finalize_ratings(
        score_windows(score_components(active_customers, card), card), card
    )


def select_rating_columns(ratings: DataFrame) -> DataFrame:
    """Select the daily rating table's columns, dropping intermediate columns."""
    return ratings.selectExpr(*RATINGS.names)


def rate_customers(
    features: DataFrame, run: Run, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Build the daily rating table from a feature table."""
    return select_rating_columns(
        apply_scorecard(prepare_scorecard_inputs(features, run), card)
    )


def rate_activity(
    activity: DataFrame,
    run: Run,
    card: Scorecard = DEFAULT_SCORECARD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a run's ratings per ``by`` group, with intermediate columns and null seller counts."""
    features = features_from_activity(
        filter_known_customers(activity), run, by, count_sellers=False
    )
    return apply_scorecard(
        derive_inputs(replace_nan_with_null(features), run.as_of), card
    )


def prepare_historical_inputs(features: DataFrame) -> DataFrame:
    """Prepare scorecard inputs using each feature row's ``as_of`` date."""
    return derive_inputs(replace_nan_with_null(features), F.col("as_of"))


def compute_historical_ratings(
    activity: DataFrame, runs: Sequence[Run], card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compute point-in-time ratings for each run's ``as_of``, retaining intermediate columns."""
    return apply_scorecard(
        prepare_historical_inputs(build_historical_features(activity, runs)), card
    )


def unpivot_by_window(scored: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Unpivot intermediate columns to one row per customer and ``score_window``.

    Windows with a null shipment count are dropped.
    """
    values_sql = ", ".join(
        ", ".join([f"'{window.name}'", window.shipments, *map(window.column, terms)])
        for window in SCORE_WINDOWS
    )
    aliases_sql = ", ".join(["score_window", "shipments", *terms])
    return (
        scored.selectExpr(
            CUSTOMER_KEY,
            f"stack({len(SCORE_WINDOWS)}, {values_sql}) AS ({aliases_sql})",
        )
        .filter("shipments IS NOT NULL")
        .drop("shipments")
    )
