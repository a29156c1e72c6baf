"""Shared query helpers and defaults for the run and output directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerscore.distributed.scratch import new_scratch_path
from buyerscore.operators.shipments import get_shipment_activity
from buyerscore.run import Run
from buyerscore.sources.stored_table import StoredTable
from buyerscore.sources.tables import read_shipments, table_path

DEFAULT_RUN = Run(date(2024, 8, 31))


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the cluster's shared scratch directory."""
    return output or new_scratch_path(spark)


def get_output_tables(
    spark: SparkSession, output: str | None, *names: str
) -> list[StoredTable]:
    """Return a versioned table for each name under a single output directory."""
    root = resolve_output_root(spark, output)
    return [StoredTable(spark, f"{root}/{name}") for name in names]


def write_output_table(name: str, df: DataFrame, output: str | None) -> DataFrame:
    """Overwrite a table in the output directory with ``df`` and return the stored data."""
    (table,) = get_output_tables(df.sparkSession, output, name)
    return table.replace(df)


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, dated shipments in ``data_dir`` as activity rows."""
    return get_shipment_activity(
        read_shipments(spark, table_path(data_dir, "shipments"))
    )
