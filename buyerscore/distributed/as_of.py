"""As-of (point-in-time) join of events to versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.latest import latest_per_key
from buyerscore.distributed.scratch import materialize_and_observe
from buyerscore.distributed.skew import SALT, HotKeys


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_order: Sequence[str],
    version_order: Sequence[str],
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event.

    Rows with a null key or ordering column never match, and tied versions must be exact
    duplicates. Both sides are unioned into one sorted timeline and the latest version is
    forward-filled, so no event is compared with more than one version.
    """
    payload_cols = [name for name in versions.columns if name != key]
    order_cols = [f"_order_{index}" for index in range(len(event_order) + 1)]

    def alias_order_cols(*exprs: str) -> list[str]:
        return [
            f"{expr} AS {name}" for expr, name in zip(exprs, order_cols, strict=True)
        ]

    packed_versions = versions.dropna(subset=[key, *version_order]).selectExpr(
        key,
        *alias_order_cols(*version_order, "0"),
        f"struct({', '.join(payload_cols)}) AS _version",
    )
    timeline = events.selectExpr("*", *alias_order_cols(*event_order, "1")).unionByName(
        packed_versions, allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy("_block", key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _split_hot_keys(timeline, key, order_cols)
        .withColumn("_match", F.last("_version", ignorenulls=True).over(fill_window))
        .filter("_version IS NULL")
        .selectExpr(*events.columns, *(f"_match.{name}" for name in payload_cols))
    )


def _split_hot_keys(
    timeline: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``_block`` column that splits hot keys into independently processable blocks."""
    hot_keys = HotKeys(timeline, key)
    # Events with a null key never match, so they can be salted arbitrarily.
    non_hot_rows = hot_keys.spread(timeline.filter(F.isnull(key) | ~hot_keys.is_hot()))
    non_hot_rows = non_hot_rows.withColumnRenamed(SALT, "_block")
    if not hot_keys.values:
        return non_hot_rows
    return non_hot_rows.unionByName(
        _split_into_blocks(timeline.filter(hot_keys.is_hot()), [key, *order_cols])
    )


def _split_into_blocks(timeline: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition a timeline into even blocks, each seeded with the last preceding version.

    This handles skew in either events or versions. Range boundaries are sampled, so the blocks
    are materialized before use to keep them stable.
    """
    # Using the input partition ID as the last sort key lets a boundary fall between identical rows.
    blocks, last_block_id = materialize_and_observe(
        timeline.withColumn("_block", F.spark_partition_id())
        .repartitionByRange(*order_cols, "_block")
        .withColumn("_block", F.spark_partition_id()),
        F.max("_block"),
    )
    # The unpartitioned window is safe because it sees at most one row per block.
    last_versions = latest_per_key(
        blocks.filter("_version IS NOT NULL"), ["_block"], order_cols
    )
    fill_end_block = F.lead("_block", 1, last_block_id).over(Window.orderBy("_block"))
    seed_versions = (
        last_versions.withColumn("_reach", fill_end_block)
        .filter("_reach > _block")
        .withColumn("_block", F.expr("explode(sequence(_block + 1, _reach))"))
    )
    return blocks.unionByName(seed_versions.drop("_reach"))
