"""Logistic regression, persisted as a small table of coefficients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.functions.numbers import double_literal_sql
from buyerscore.models.examples import deduplicate_with_weights
from buyerscore.schemas import DOUBLE, STRING, build_schema
from buyerscore.sources.stored_table import StoredTable
from buyerscore.sources.tables import create_small_dataframe

_COEFFICIENTS_SCHEMA = build_schema(term=STRING, coefficient=DOUBLE)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        resolution: float,
    ) -> LogisticModel:
        """Fit to a 0/1 ``label_col``. Features are quantized so that most examples deduplicate."""
        quantized = examples.selectExpr(
            *(
                f"rint({name} / {resolution}D) * {resolution}D AS {name}"
                for name in feature_cols
            ),
            f"DOUBLE({label_col}) AS label",
        )
        # One all-zero example per class keeps the fit finite when a class is missing from the data.
        pseudo_examples = [[0.0] * len(feature_cols) + [label] for label in (0.0, 1.0)]
        weighted, _ = deduplicate_with_weights(
            quantized.union(
                create_small_dataframe(
                    examples.sparkSession, pseudo_examples, quantized.schema
                )
            )
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.001, tol=1e-5, maxIter=50
        )
        model = estimator.fit(
            weighted.withColumn("features", array_to_vector(F.array(*feature_cols)))
        )
        # Round off floating-point noise that depends on task completion order.
        coefficients = [round(float(value), 6) for value in model.coefficients]
        return cls(
            round(model.intercept, 6),
            dict(zip(feature_cols, coefficients, strict=True)),
        )

    @classmethod
    def load(cls, table: StoredTable) -> LogisticModel:
        """Load a model written by ``save``."""
        terms = dict(sorted(table.read().collect()))
        return cls(terms.pop("intercept"), terms)

    def save(self, table: StoredTable) -> None:
        """Overwrite ``table`` with one row per term."""
        terms = {"intercept": self.intercept, **self.coefficients}
        table.replace(
            create_small_dataframe(table.spark, terms.items(), _COEFFICIENTS_SCHEMA),
            "fit",
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = [
            f"{double_literal_sql(value)} * {name}"
            for name, value in self.coefficients.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([double_literal_sql(self.intercept), *terms])})))"
        )
