"""Queries that apply the full scorecard, or individual steps, to a precomputed feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerscore.analytics import explanations
from buyerscore.functions.scoring import volume_segment
from buyerscore.operators import scoring, shipments
from buyerscore.operators.scoring import COMPONENT_TERMS, FACTORS, RECENT_SCORE_WINDOW
from buyerscore.queries.context import DEFAULT_RUN, write_output_table
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources import tables


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_features(spark, tables.table_path(data_dir, "customer_features"))


def _read_scorecard_inputs(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return scoring.prepare_scorecard_inputs(_read_features(spark, data_dir), run)


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Score the feature table and write the daily ratings: scores, category, limit and bin."""
    return write_output_table(
        "ratings", scoring.rate_customers(_read_features(spark, data_dir), run), output
    )


def conform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feature table to the expected schema and replace NaN with null."""
    return scoring.conform_features(_read_features(spark, data_dir))


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows with a non-null phone number, which is required for rating."""
    return shipments.filter_known_customers(_read_features(spark, data_dir))


def derive_ratios_and_tenure(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Derive prepaid shares, return rates, value per shipment, and age and loyalty in days."""
    return _read_scorecard_inputs(spark, data_dir, run).selectExpr(
        CUSTOMER_KEY,
        "last_30_days_pop",
        "last_5months_pop",
        "last_30_days_rto_percentage",
        "last_5months_rto_percentage",
        "rps",
        "age",
        "last_5months_age",
        "loyalty",
        "last_5months_loyalty",
    )


def score_factors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the six threshold-based scorecard factors per customer and window."""
    return scoring.unpivot_by_window(
        scoring.score_components(_read_scorecard_inputs(spark, data_dir, run)), FACTORS
    )


def window_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the four components, return penalty and score per customer and window."""
    scores = scoring.score_windows(
        scoring.score_components(_read_scorecard_inputs(spark, data_dir, run))
    )
    terms = ["volume_segment", *COMPONENT_TERMS, "return_penalty", "score"]
    return scoring.unpivot_by_window(scores, terms)


def combine_segments(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute recent scores separately for the two volume segments and union the results."""
    inputs = _read_scorecard_inputs(spark, data_dir, run)
    low_volume_scores, high_volume_scores = (
        scoring.compute_recent_rating(
            inputs.filter(volume_segment(RECENT_SCORE_WINDOW.shipments) == segment)
        ).selectExpr("*", f"'{segment}' AS volume_segment")
        for segment in ("low", "high")
    )
    return scoring.union_segments(low_volume_scores, high_volume_scores)


def attach_prior_rating(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Join each customer's recent score to the separately computed prior score."""
    inputs = _read_scorecard_inputs(spark, data_dir, run)
    return scoring.join_prior_rating(
        scoring.compute_recent_rating(inputs), scoring.compute_prior_rating(inputs)
    )


def rating_steps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return both window scores and each step's result: blend, sparse history, demotion, floor."""
    return scoring.apply_scorecard(
        _read_scorecard_inputs(spark, data_dir, run)
    ).selectExpr(
        CUSTOMER_KEY,
        "rating_30days",
        "rating_5months",
        "blended_score",
        "combined_score",
        "demoted_score",
        "customer_rating",
    )


def rating_reason_codes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the top two reason codes explaining why a customer's recent score is below 5."""
    return explanations.compute_reason_codes(
        _read_scorecard_inputs(spark, data_dir, run)
    )


def compare_scorecard_weights(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare categories and total limits when one component's relative weight is doubled."""
    variants = explanations.build_weight_variants()
    return explanations.compare_weights(
        _read_scorecard_inputs(spark, data_dir, run), variants
    )
