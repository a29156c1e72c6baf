"""Scorecard persistence, so that a run can use rules trained or edited elsewhere."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from buyerscore.schemas import DOUBLE, INT, STRING, build_schema
from buyerscore.scorecard import Scorecard
from buyerscore.sources.stored_table import StoredTable
from buyerscore.sources.tables import create_small_dataframe

_STEPS_SCHEMA = build_schema(
    scorecard=STRING,
    ladder=STRING,
    step=INT,
    comparison=STRING,
    bound=DOUBLE,
    value=DOUBLE,
)


def save_scorecard(spark: SparkSession, scorecard: Scorecard, path: str) -> None:
    """Save ``scorecard`` as the latest version at ``path``, retaining earlier versions."""
    StoredTable(spark, path).replace(
        create_small_dataframe(
            spark, [[scorecard.to_json()]], build_schema(card=STRING)
        )
    )


def load_scorecard(spark: SparkSession, path: str) -> Scorecard:
    """Load the latest scorecard from ``path``."""
    return Scorecard.from_json(StoredTable(spark, path).read().first().card)


def list_steps(spark: SparkSession, scorecards: Mapping[str, Scorecard]) -> DataFrame:
    """Return one row per step of each scorecard's step functions, in evaluation order."""
    rows = [
        (scorecard_name, rule_name, position, *step)
        for scorecard_name, scorecard in scorecards.items()
        for rule_name, rule in scorecard.ladders().items()
        for position, step in enumerate(
            [*rule.steps, ("otherwise", None, rule.otherwise)], 1
        )
    ]
    return create_small_dataframe(spark, rows, _STEPS_SCHEMA)
