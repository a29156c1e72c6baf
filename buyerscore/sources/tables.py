"""Input table readers. Each returns the declared columns and types or raises an error."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerscore import schemas

INPUT_SCHEMAS = {
    "shipments": schemas.LOADED_WAYBILLS,
    "shipment_feed": schemas.LINES,
    "customer_features": schemas.FEATURES,
    "staged_ratings": schemas.RATINGS,
    "rating_lines": schemas.LINES,
    "rating_history": schemas.HISTORY,
    "rating_snapshots": schemas.HISTORY,
    "benefit_requests": schemas.BENEFIT_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The schema is validated against the files rather than passed to the reader, which would
    silently read a renamed column as nulls and produce incorrect ratings.
    """
    return schemas.conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), INPUT_SCHEMAS[name]
    )


def read_shipments(
    spark: SparkSession, source: str, source_format: str = "parquet", **options: str
) -> DataFrame:
    """Read the seven columns required for rating from files or a catalog table (format ``table``).

    Columns are resolved by name, so delimited files need a header.
    """
    reader = spark.read.options(**{"header": "true", **options})
    if source_format == "table":
        return schemas.conform_to_schema(reader.table(source), schemas.SHIPMENTS)
    return schemas.conform_to_schema(
        reader.format(source_format).load(source), schemas.SHIPMENTS
    )


def read_features(spark: SparkSession, source: str) -> DataFrame:
    """Read an upstream feature table. Column names and types must match exactly."""
    return schemas.require_schema(spark.read.parquet(source), schemas.FEATURES)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters), using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
