"""Deduplicate waybills and apply corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.latest import latest_per_key
from buyerscore.distributed.skew import lookup_join
from buyerscore.schemas import WAYBILLS


def get_latest_waybills(shipments: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each waybill."""
    return latest_per_key(shipments, ["awb_id"], ["loaded_at"])


def dedupe_waybills(shipments: DataFrame) -> DataFrame:
    """Deduplicate like ``get_latest_waybills``, adding row and distinct load counts per waybill.

    The collected set has at most one entry per hourly load, regardless of the number of duplicates.
    """
    load_count = F.size(F.collect_set("loaded_at")).cast("long")
    counts = F.count("*").alias("copies"), load_count.alias("versions")
    return latest_per_key(shipments, ["awb_id"], ["loaded_at"], *counts)


def get_latest_corrections(accepted_lines: DataFrame) -> DataFrame:
    """Return the last accepted line for each waybill in a feed, by arrival order."""
    lines = accepted_lines.select("line_id", *WAYBILLS.names)
    return latest_per_key(lines, ["awb_id"], ["line_id"]).drop("line_id")


def apply_corrections(
    shipments: DataFrame, corrections: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert corrections into shipments, replacing all existing rows of each corrected waybill."""
    unchanged_rows = lookup_join(
        shipments, corrections.select("awb_id"), "awb_id", "left_anti"
    )
    corrected_rows = corrections.withColumn(
        "loaded_at", F.expr(f"TIMESTAMP_NTZ '{loaded_at}'")
    )
    return unchanged_rows.unionByName(corrected_rows)
