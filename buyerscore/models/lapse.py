"""Churn model: the probability that an active customer leaves the rated set within a month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerscore.models.logistic import LogisticModel
from buyerscore.operators.features import build_historical_features
from buyerscore.run import RECENT_DAYS, Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources.stored_table import StoredTable

# A run this many days later has a recent window that starts right after this run's date.
HORIZON_DAYS = RECENT_DAYS + 1

# Cap counts at 50 so that shared phone numbers are not outliers. Nobody lapses above that level.
_FEATURE_EXPRESSIONS = {
    "recent_volume": "ln(least(last_30_days_shipment, 50))",
    "prior_volume": "log1p(least(coalesce(last_5months_shipment, 0), 50))",
    "silent_fortnights": "datediff(as_of, last_assigned_date) / 14",
    "is_new": "DOUBLE(last_5months_shipments_ltv IS NULL)",
    "monthly_pace": (
        "ln(least(shipments_ltv / (1 + datediff(as_of, first_shipment_date) / 30), 50))"
    ),
}


def build_monthly_inputs(activity: DataFrame, last_run: Run, months: int) -> DataFrame:
    """Build model features for customers active at ``last_run`` or in the ``months`` before it."""
    runs = [last_run.days_earlier(HORIZON_DAYS * month) for month in range(months + 1)]
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()]
    return build_historical_features(activity, runs).selectExpr(
        CUSTOMER_KEY, "as_of", *feature_exprs
    )


def add_lapse_labels(features: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep months with a known outcome at ``cutoff_date``; set ``lapsed`` if the next has no row."""
    next_active_date = F.lead("as_of").over(
        Window.partitionBy(CUSTOMER_KEY).orderBy("as_of")
    )
    is_retained = F.datediff(next_active_date, "as_of").eqNullSafe(HORIZON_DAYS)
    labelled = features.withColumn("lapsed", (~is_retained).cast("int"))
    return labelled.filter(F.date_add("as_of", HORIZON_DAYS) <= cutoff_date)


class LapseModel:
    """A persisted logistic regression on the features that the rating job already computes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._coefficients = StoredTable(spark, path)

    def fit(self, features: DataFrame, cutoff_date: date) -> LapseModel:
        """Fit on ``build_monthly_inputs`` output. Shipments after ``cutoff_date`` have no effect."""
        examples = add_lapse_labels(features, cutoff_date)
        model = LogisticModel.fit(
            examples, list(_FEATURE_EXPRESSIONS), "lapsed", resolution=0.2
        )
        model.save(self._coefficients)
        return self

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``lapse_probability`` to the output of ``build_monthly_inputs``."""
        probability = LogisticModel.load(self._coefficients).probability()
        return features.withColumn("lapse_probability", probability)
