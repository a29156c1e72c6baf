"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, plus any additional ``aggregates``.

    Nulls sort first. Using an aggregate instead of a window allows partial aggregation, so each
    task shuffles only its latest row per key.
    """
    value_cols_sql = ", ".join(name for name in df.columns if name not in key_cols)
    latest = F.expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(order_cols)})) AS _latest"
    )
    aggregated = df.groupBy(*key_cols).agg(latest, *aggregates)
    select_exprs = [
        name if name in key_cols else f"_latest.{name}" for name in df.columns
    ]
    return aggregated.selectExpr(
        *select_exprs, *aggregated.columns[len(key_cols) + 1 :]
    )
