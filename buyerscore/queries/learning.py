"""Queries that train models on data as of the previous month-end and apply them to later data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.analytics.evaluation import build_ratings_with_outcomes
from buyerscore.distributed.scratch import materialize
from buyerscore.models import tuning
from buyerscore.models.lapse import (
    HORIZON_DAYS,
    LapseModel,
    build_monthly_inputs,
    add_lapse_labels,
)
from buyerscore.models.return_risk import TRAINING_DAYS, ReturnRiskModel
from buyerscore.models.segments import SegmentModel
from buyerscore.operators.scoring import apply_scorecard, rate_activity
from buyerscore.operators.shipments import get_customer_activity, filter_recent_window
from buyerscore.operators.waybills import get_latest_waybills
from buyerscore.queries.context import DEFAULT_RUN, resolve_output_root, read_activity
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources.scorecards import load_scorecard, save_scorecard
from buyerscore.sources.tables import read_input


def _load_rating_outcomes(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return build_ratings_with_outcomes(
        read_activity(spark, data_dir), run.previous_month_end()
    )


def learn_return_risk(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    learning_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Train and save a return-risk model, then score the held-out recent waybills.

    Buyer and seller history features use all earlier waybills. Of those, the last
    ``learning_days`` days provide the labelled training examples used to fit the feature weights.
    """
    latest_waybills = get_latest_waybills(read_input(spark, data_dir, "shipments"))
    waybills = materialize(
        get_customer_activity(latest_waybills, "awb_id").drop("shipments", "value")
    )
    model = ReturnRiskModel(
        spark, f"{resolve_output_root(spark, output)}/return_risk_model"
    )
    model.fit(waybills, run.recent_start, learning_days)
    scored = model.score(filter_recent_window(waybills, run))
    return scored.selectExpr(
        "awb_id", CUSTOMER_KEY, "INT(returned) AS returned", "return_probability"
    )


def predict_customer_lapse(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    learning_months: int = 4,
) -> DataFrame:
    """Train and save a lapse (churn) model, then return month-end predictions and actual outcomes.

    The training set covers customers active in any of the ``learning_months`` preceding months.
    """
    cutoff_run = run.previous_month_end()
    outcome_run = cutoff_run.days_later(HORIZON_DAYS)
    inputs = materialize(
        build_monthly_inputs(
            read_activity(spark, data_dir), outcome_run, learning_months + 1
        )
    )
    model = LapseModel(spark, f"{resolve_output_root(spark, output)}/lapse_model").fit(
        inputs, cutoff_run.as_of
    )
    outcomes = add_lapse_labels(inputs, outcome_run.as_of).filter(
        F.col("as_of") == cutoff_run.as_of
    )
    return model.score(outcomes).select(CUSTOMER_KEY, "lapsed", "lapse_probability")


def segment_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save six behavioural segments, then assign each active customer to one."""
    features = read_input(spark, data_dir, "customer_features")
    model = SegmentModel(spark, f"{resolve_output_root(spark, output)}/segment_model")
    return model.fit(features).assign(features)


def fit_scorecard_weights(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fit scorecard component weights to predict customers' subsequent non-return rates."""
    return tuning.fit_weights(_load_rating_outcomes(spark, data_dir, run))


def calibrate_ratings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fit a monotonic mapping from rating to expected return rate to express ratings as risk."""
    return tuning.calibrate(_load_rating_outcomes(spark, data_dir, run))


def learn_scorecard_bands(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Save a scorecard learned from subsequent returns, and compare current and learned ratings."""
    path = f"{resolve_output_root(spark, output)}/learned_scorecard"
    save_scorecard(
        spark, tuning.learn_scorecard(_load_rating_outcomes(spark, data_dir, run)), path
    )
    current_ratings = rate_activity(
        read_activity(spark, data_dir), run
    ).withColumnsRenamed(
        {"customer_rating": "current_rating", "rating_category": "current_category"}
    )
    return apply_scorecard(current_ratings, load_scorecard(spark, path)).selectExpr(
        CUSTOMER_KEY,
        "current_rating",
        "current_category",
        "customer_rating AS learned_rating",
        "rating_category AS learned_category",
    )
