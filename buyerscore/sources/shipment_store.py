"""Shipment table storage with support for upserting corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.skew import lookup_join
from buyerscore.operators.waybills import apply_corrections
from buyerscore.schemas import LOADED_WAYBILLS
from buyerscore.sources.stored_table import StoredTable


def _load_month() -> Column:
    return F.trunc(F.col("loaded_at").cast("date"), "month")


class ShipmentStore:
    """Stores shipments partitioned by load month.

    Corrections mostly affect recent waybills, so applying them typically rewrites only one or two
    monthly partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, LOADED_WAYBILLS)

    def adopt(self, shipments_df: DataFrame) -> None:
        """Bootstrap the table from ``shipments_df`` unless it already exists."""
        if not self.table.exists():
            self.table.commit(
                self.table.write_parts(shipments_df, _load_month()), "adopt"
            )

    def correct(
        self, corrections_df: DataFrame, loaded_at: datetime, label: str
    ) -> DataFrame:
        """Upsert one row per waybill in ``corrections_df`` and return the full table."""
        version = self.table.latest()
        loads_df = self.table.read(version).select("awb_id", "loaded_at")
        matched_df = lookup_join(
            loads_df, corrections_df.select("awb_id"), "awb_id", "left_semi"
        )
        months = {
            str(month)
            for (month,) in matched_df.select(_load_month()).distinct().collect()
        }
        months.add(str(loaded_at.date().replace(day=1)))

        affected = {
            month: folder for month, folder in version.parts.items() if month in months
        }
        unaffected = {
            month: folder
            for month, folder in version.parts.items()
            if month not in months
        }
        corrected_df = apply_corrections(
            self.table.read_parts(affected), corrections_df, loaded_at
        )
        new_partitions = self.table.write_parts(corrected_df, _load_month())
        return self.table.read(self.table.commit(unaffected | new_partitions, label))
