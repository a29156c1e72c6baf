"""Sessionize activity into spells: continuous periods in which a customer is active and rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.run import RECENT_DAYS
from buyerscore.schemas import CUSTOMER_KEY

# A customer stays active for 30 days after a shipment, so gaps of up to 31 days do not end a spell.
_MAX_GAP_DAYS = RECENT_DAYS + 1


def aggregate_activity_blocks(activity: DataFrame) -> DataFrame:
    """Compute the first date, last date and shipment count per customer and fixed-size date block.

    A block is too short to contain a gap between spells, so the intermediate dates are not needed.
    Blocks can be updated in any order, which makes them suitable for streaming.
    """
    block = F.expr(f"floor(unix_date(assigned_date) / {_MAX_GAP_DAYS + 1}) AS block")
    return activity.groupBy(CUSTOMER_KEY, block).agg(
        F.min("assigned_date").alias("first_date"),
        F.max("assigned_date").alias("last_date"),
        F.sum("shipments").alias("shipments"),
    )


def merge_blocks_into_spells(blocks: DataFrame) -> DataFrame:
    """Merge each customer's blocks into spells. ``active_until`` is the last day they are rated."""
    block_window = Window.partitionBy(CUSTOMER_KEY).orderBy("block")
    gap_days = F.datediff("first_date", F.lag("last_date").over(block_window))
    return (
        blocks.withColumn("starts_spell", gap_days > _MAX_GAP_DAYS)
        .withColumn("spell", F.count_if("starts_spell").over(block_window))
        .groupBy(CUSTOMER_KEY, "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.date_add(F.max("last_date"), RECENT_DAYS).alias("active_until"),
            F.sum("shipments").alias("shipments"),
        )
        .drop("spell")
    )
