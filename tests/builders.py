"""Builders for small test DataFrames. Columns omitted from a row default to null."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from buyerscore import Run, schemas
from buyerscore.sources.tables import create_small_dataframe

RUN = Run(date(2024, 8, 31))


def table(spark, schema, rows):
    assert all(row.keys() <= set(schema.names) for row in rows)
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def days_ago(days, time_of_day=time(10)):
    return datetime.combine(RUN.as_of - timedelta(days=days), time_of_day)


def shipment(phone, assigned_at, **overrides):
    """Build a valid, prepaid shipment that was not returned.

    ``assigned_at`` is a datetime, an ISO string, or a number of days before the run date.
    """
    if isinstance(assigned_at, int):
        assigned_at = days_ago(assigned_at)
    elif isinstance(assigned_at, str):
        assigned_at = datetime.fromisoformat(assigned_at)
    return {
        "awb_id": 1,
        "customer_phone": phone,
        "assigned_date_time": assigned_at,
        "company_id": 1,
        "shipment_total": 100.0,
        "is_return": 0,
        "cod": 0,
        "shipment_status_id": 7,
        "loaded_at": assigned_at or days_ago(0),
    } | overrides


def shipments(spark, rows):
    return table(spark, schemas.LOADED_WAYBILLS, rows)


def stored_rating(phone, rating, timestamp=None, **overrides):
    return {
        "customer_phone": phone,
        "customer_rating": rating,
        "updated_at": timestamp,
    } | overrides


def history(spark, rows):
    return table(spark, schemas.HISTORY, rows)


def lines(spark, raw_lines, file_name="file"):
    return create_small_dataframe(
        spark, [(n, file_name, text) for n, text in enumerate(raw_lines)], schemas.LINES
    )


def make_benefit_requests(spark, rows):
    """Build a benefit requests DataFrame from (id, phone, timestamp, amount) tuples."""
    return create_small_dataframe(spark, rows, schemas.BENEFIT_REQUESTS)
