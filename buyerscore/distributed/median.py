"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join


def exact_median(
    df: DataFrame, group_col: str, value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` per group. Values must not be null or NaN.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    version first bounds each median with approximate percentiles. Clamping values to those bounds
    preserves the median, so only about ``8 / accuracy`` of each group needs to be sorted.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], accuracy
    ).alias("bracket")
    group_bounds = materialize(
        df.groupBy(group_col).agg(bounds, F.count(value_col).alias("total"))
    )
    clamped = F.expr(f"least(greatest({value_col}, bracket[0]), bracket[1]) AS clamped")
    cumulative_window = Window.partitionBy(group_col).orderBy("clamped")
    return (
        lookup_join(df, group_bounds, group_col, "inner")
        .groupBy(group_col, "total", clamped)
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_window))
        .groupBy(group_col)
        .agg(
            F.expr("min(IF(2 * reached >= total, clamped, NULL)) AS lower_middle"),
            F.expr("min(IF(2 * reached > total, clamped, NULL)) AS upper_middle"),
        )
        .selectExpr(group_col, "(lower_middle + upper_middle) / 2 AS median")
    )
