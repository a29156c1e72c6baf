"""Predict a shipment's return probability from its buyer, seller and payment method."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.skew import HotKeys, lookup_join
from buyerscore.functions.numbers import double_literal_sql
from buyerscore.models.logistic import LogisticModel
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.sources.stored_table import StoredTable

# Smoothing pseudo-count per entity key, which shrinks short histories toward the base rate.
_PRIOR_SHIPMENTS = {CUSTOMER_KEY: 5, "company_id": 30}

TRAINING_DAYS = 90

_FEATURE_COLUMNS = (*(f"{key_col}_risk" for key_col in _PRIOR_SHIPMENTS), "prepaid")


class ReturnRiskModel:
    """A persisted model: target-encoded customer and seller risks, and logistic coefficients."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = {
            key_col: StoredTable(spark, f"{path}/{key_col}")
            for key_col in _PRIOR_SHIPMENTS
        }
        self._coefficients = StoredTable(spark, f"{path}/coefficients")

    def fit(
        self, activity: DataFrame, cutoff_date: date, training_days: int = TRAINING_DAYS
    ) -> ReturnRiskModel:
        """Fit on shipments dated before ``cutoff_date``, given one ``activity`` row per shipment.

        The risk tables cover all of these shipments. The coefficients are fitted on the last
        ``training_days``, using risks computed from earlier shipments only. This avoids target
        leakage, so the coefficients reflect how well the risks predict unseen shipments.
        """
        history = activity.filter(F.col("assigned_date") < cutoff_date)
        is_older = (
            f"assigned_date < DATE '{cutoff_date - timedelta(days=training_days)}'"
        )
        (base_rate,) = history.selectExpr(
            "(count_if(returned = 1) + 1) / (count(*) + 2)"
        ).first()

        def write_risk_table(key_col: str) -> None:
            risk_exprs = (
                _risk(key_col, "true", base_rate).alias("risk"),
                _risk(key_col, is_older, base_rate).alias("older_risk"),
            )
            risks = (
                history.filter(F.isnotnull(key_col)).groupBy(key_col).agg(*risk_exprs)
            )
            self._records[key_col].replace(risks, "fit")

        run_concurrently(
            history.sparkSession,
            *(partial(write_risk_table, key_col) for key_col in self._records),
        )
        examples = self._with_risks(history.filter(f"NOT {is_older}"), "older_risk")
        LogisticModel.fit(examples, _FEATURE_COLUMNS, "returned", resolution=0.1).save(
            self._coefficients
        )
        return self

    def score(self, activity: DataFrame) -> DataFrame:
        """Add ``return_probability``. Unseen customers and sellers default to average risk."""
        probability = LogisticModel.load(self._coefficients).probability()
        return self._with_risks(activity, "risk").select(
            *activity.columns, probability.alias("return_probability")
        )

    def _with_risks(self, activity: DataFrame, risk_col: str) -> DataFrame:
        joined = activity
        for key_col, table in self._records.items():
            risks = table.read().selectExpr(key_col, f"{risk_col} AS {key_col}_risk")
            joined = lookup_join(joined, risks, key_col, hot=HotKeys(activity, key_col))
        return joined.fillna(0.0, _FEATURE_COLUMNS)


def _risk(key_col: str, predicate: str, base_rate: float) -> Column:
    """Compute an entity's smoothed log odds of a return, relative to the base rate."""
    prior = _PRIOR_SHIPMENTS[key_col]
    returned_sql = f"count_if({predicate} AND returned = 1) / {double_literal_sql(base_rate)} + {prior}"
    not_returned_sql = f"count_if({predicate} AND returned = 0) / {double_literal_sql(1 - base_rate)} + {prior}"
    return F.expr(f"ln(({returned_sql}) / ({not_returned_sql}))")
