"""Rating evaluation: backtesting, segment comparison and stratified sampling for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.functions.scoring import volume_segment
from buyerscore.operators.features import build_features_as_of
from buyerscore.operators.scoring import (
    PRIOR_SCORE_WINDOW,
    RECENT_SCORE_WINDOW,
    apply_scorecard,
    prepare_historical_inputs,
    replace_nan_with_null,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard

# Number of days after the run date over which shipment outcomes are measured.
OUTCOME_DAYS = 30


def build_ratings_with_outcomes(
    activity: DataFrame, run: Run, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Return a past run's ratings and intermediate columns, with outcomes for the next 30 days.

    ``later_shipments``, ``later_returns`` and ``later_returned_value`` are null if no rows match.
    """
    in_outcome_window = f"datediff(assigned_date, as_of) BETWEEN 1 AND {OUTCOME_DAYS}"
    features = build_features_as_of(
        activity,
        run,
        later_shipments=F.expr(f"sum(shipments) FILTER (WHERE {in_outcome_window})"),
        later_returns=F.expr(f"sum(returned) FILTER (WHERE {in_outcome_window})"),
        later_returned_value=F.expr(
            f"sum(value) FILTER (WHERE {in_outcome_window} AND returned > 0)"
        ),
    )
    return apply_scorecard(prepare_historical_inputs(features), scorecard)


def backtest(
    activity: DataFrame, run: Run, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Aggregate the shipments and returns that followed a past run by rating category and bin."""
    return (
        build_ratings_with_outcomes(activity, run, scorecard)
        .groupBy("rating_category", "bins_rating")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count(later_shipments) AS repeat_customers"),
            F.expr("coalesce(sum(later_shipments), 0) AS shipments"),
            F.expr("coalesce(sum(later_returns), 0) AS returned_shipments"),
            F.expr("coalesce(sum(later_returned_value), 0) AS returned_value"),
        )
        .withColumn("return_rate", F.try_divide("returned_shipments", "shipments"))
    )


def compare_volume_segments(
    ratings: DataFrame, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Summarize ratings by volume segment in the recent and prior windows."""
    segments = [
        F.coalesce(volume_segment(window.shipments, scorecard), F.lit("none")).alias(
            f"{window.name}_segment"
        )
        for window in (RECENT_SCORE_WINDOW, PRIOR_SCORE_WINDOW)
    ]
    rating = F.col("customer_rating")
    return (
        replace_nan_with_null(ratings)
        .groupBy(*segments)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(rating >= scorecard.good_from).alias("good_customers"),
            F.count_if(rating < scorecard.bad_below).alias("bad_customers"),
            F.avg(rating).alias("mean_rating"),
        )
    )


def sample_per_bin(ratings: DataFrame, run: Run, sample_size: int = 50) -> DataFrame:
    """Sample up to ``sample_size`` customers per stored bin, using a hash of run date and phone.

    The sample is deterministic for a run date and varies between dates. Each task shuffles only
    its first ``sample_size`` rows per bin.
    """
    bin_window = Window.partitionBy("bins_rating").orderBy("sample_key")
    sampled = (
        ratings.selectExpr(
            CUSTOMER_KEY,
            "bins_rating",
            "customer_rating",
            f"sha2(concat('{run.as_of}|', {CUSTOMER_KEY}), 256) AS sample_key",
        )
        .withColumn("position", F.row_number().over(bin_window))
        .filter(F.col("position") <= sample_size)
    )
    stratum_sizes = ratings.groupBy(F.col("bins_rating").alias("stratum")).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        sampled.join(stratum_sizes, F.expr("bins_rating <=> stratum"))
        .withColumn(
            "sample_weight",
            F.expr(f"stratum_size / least(stratum_size, {sample_size})"),
        )
        .drop("position", "stratum")
    )
