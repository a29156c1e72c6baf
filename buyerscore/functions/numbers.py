"""Numeric helpers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal_sql(value: float | None) -> str:
    """Build a SQL double literal. Spark parses ``0.1`` as a decimal, whose arithmetic differs."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.expr(f"nanvl({column}, NULL)")


def to_report_precision(rating: str) -> Column:
    """Round a rating to the report's 32-bit float precision to remove floating-point noise."""
    return F.expr(f"CAST(CAST(nanvl({rating}, NULL) AS FLOAT) AS DOUBLE)")


def percent_of_total(count: str, total: str) -> Column:
    """Compute a percentage to two decimals using half-even rounding. Null if the total is 0."""
    return F.expr(f"rint(try_divide({count}, {total}) * 100 * 100) / 100")
