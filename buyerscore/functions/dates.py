"""Window bounds, lenient timestamp parsing and date labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscore.functions.fields import (
    TIME_OF_DAY_PATTERN,
    DATE_PATTERN,
    full_match_sql,
)
from buyerscore.run import PRIOR_MONTHS, RECENT_DAYS, RETENTION_DAYS


def period_bounds(as_of: str) -> dict[str, Column]:
    """Return the start dates of the recent window, prior window and snapshot retention period."""
    return {
        "recent_start": F.expr(f"date_sub({as_of}, {RECENT_DAYS})"),
        "prior_start": F.expr(f"add_months({as_of}, -{PRIOR_MONTHS})"),
        "retention_start": F.expr(f"date_sub({as_of}, {RETENTION_DAYS})"),
    }


def days_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def try_parse_timestamp(column: str) -> Column:
    """Parse an ISO date with an optional time, ignoring surrounding spaces. Null if invalid."""
    trimmed = f"trim({column})"
    matches_format = full_match_sql(
        trimmed, f"{DATE_PATTERN}([ T]{TIME_OF_DAY_PATTERN})?"
    )
    return F.expr(
        f"CASE WHEN {matches_format} THEN try_cast({trimmed} AS TIMESTAMP_NTZ) END"
    )


def format_date_labels(timestamp: str) -> dict[str, Column]:
    """A time as ``20240831``, ``2024-08-31`` and ``2024-08-31 12:00``.

    The labels are cut from the time's own text. ``date_format`` would pass it through the
    session's time zone and move the times that fall in a daylight-saving gap.
    """
    timestamp_str = f"CAST({timestamp} AS STRING)"
    return {
        "day_key": F.expr(
            f"replace(substring_index({timestamp_str}, ' ', 1), '-', '')"
        ),
        "day_label": F.expr(f"substring_index({timestamp_str}, ' ', 1)"),
        "minute_label": F.expr(f"substring_index({timestamp_str}, ':', 2)"),
    }
