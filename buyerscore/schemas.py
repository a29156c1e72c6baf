"""Schemas of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMER_KEY = "customer_phone"

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a DataFrame does not match the expected schema."""


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The seven input columns required to compute a rating.
SHIPMENTS = build_schema(
    customer_phone=STRING,
    assigned_date_time=TIMESTAMP,
    company_id=LONG,
    shipment_total=DOUBLE,
    is_return=INT,
    cod=INT,
    shipment_status_id=INT,
)

WAYBILLS = build_schema(build_schema(awb_id=LONG), SHIPMENTS)

LOADED_WAYBILLS = build_schema(WAYBILLS, loaded_at=TIMESTAMP)

FEATURES = build_schema(
    customer_phone=STRING,
    last_assigned_date=DATE,
    last_30_days_shipment=LONG,
    last_30_days_company_count=LONG,
    last_30_days_value=DOUBLE,
    last_30_days_is_return_shipment=LONG,
    last_30_days_prepaid_orders=LONG,
    shipments_ltv=LONG,
    revenue_ltv=DOUBLE,
    first_shipment_date=DATE,
    last_30_days_recency=DOUBLE,
    last_5months_shipment=LONG,
    last_5months_last_assigned_date=DATE,
    last_5months_company_count=LONG,
    last_5months_value=DOUBLE,
    last_5months_is_return_shipment=LONG,
    last_5months_prepaid_orders=LONG,
    last_5months_shipments_ltv=LONG,
    last_5months_revenue_ltv=DOUBLE,
    last_5months_recency=DOUBLE,
    updated_at=TIMESTAMP,
)

RATINGS = build_schema(
    FEATURES,
    last_30_days_pop=DOUBLE,
    last_5months_pop=DOUBLE,
    age=LONG,
    loyalty=LONG,
    last_5months_loyalty=LONG,
    last_5months_age=LONG,
    last_5months_rto_percentage=DOUBLE,
    last_30_days_rto_percentage=DOUBLE,
    rating_30days=DOUBLE,
    rating_5months=DOUBLE,
    customer_rating=DOUBLE,
    rating_category=STRING,
    rps=DOUBLE,
    benefit_limit=DOUBLE,
    bins_rating=STRING,
)

# Column order of the history and snapshot tables: all rating columns except the seller counts.
_HISTORY_COLUMNS = """
    customer_phone last_assigned_date last_30_days_shipment last_30_days_value
    last_30_days_is_return_shipment last_30_days_prepaid_orders last_30_days_recency
    shipments_ltv revenue_ltv age loyalty last_5months_shipment last_5months_value
    last_5months_is_return_shipment last_5months_prepaid_orders last_5months_recency
    last_5months_shipments_ltv last_5months_revenue_ltv last_5months_age last_5months_loyalty
    first_shipment_date last_5months_last_assigned_date last_30_days_pop
    last_30_days_rto_percentage last_5months_pop last_5months_rto_percentage rps rating_30days
    rating_5months customer_rating bins_rating rating_category benefit_limit updated_at
"""

HISTORY = StructType([RATINGS[name] for name in _HISTORY_COLUMNS.split()])

LINES = build_schema(line_id=LONG, file_name=STRING, raw_line=STRING)

QUARANTINE = build_schema(LINES, reject_reason=STRING)

BENEFIT_REQUESTS = build_schema(
    request_id=LONG, customer_phone=STRING, requested_at=TIMESTAMP, amount=DOUBLE
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order. Raise ``SchemaError`` if any is missing."""
    actual_columns = set(df.columns)
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns in ``schema`` order. Raise ``SchemaError`` on any name or type mismatch."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'absent')}"
        for name in expected | actual
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.selectExpr(*schema.names)
