"""Ratio and tenure metrics derived from features and used as scorecard inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscore.functions.dates import days_between
from buyerscore.run import RECENT_DAYS


def prepaid_share(prepaid_count: str, shipment_count: str) -> Column:
    """Compute the fraction of a window's shipments that were prepaid. Null if no shipments."""
    return F.try_divide(prepaid_count, shipment_count)


def return_rate(return_count: str, shipment_count: str) -> Column:
    """Compute the fraction of a window's shipments that were returned. Null if no shipments."""
    return F.try_divide(return_count, shipment_count)


def revenue_per_shipment(total_value: str, shipment_count: str) -> Column:
    """Compute the mean shipment value in a window. Null if no shipments."""
    return F.try_divide(total_value, shipment_count)


def customer_age(as_of: Column) -> dict[str, Column]:
    """Compute days from the first shipment to each window's end. The prior age can be negative."""
    age = days_between("first_shipment_date", as_of)
    return {"age": age, "last_5months_age": age - RECENT_DAYS}


def customer_loyalty() -> dict[str, Column]:
    """Compute days from the first shipment to the latest shipment in each window."""
    first_shipment_col = "first_shipment_date"
    return {
        "loyalty": days_between(first_shipment_col, "last_assigned_date"),
        "last_5months_loyalty": days_between(
            first_shipment_col, "last_5months_last_assigned_date"
        ),
    }
