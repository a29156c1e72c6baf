"""Ingest data from upstream systems, loading valid rows and quarantining invalid ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.scratch import materialize
from buyerscore.operators.quality import flag_feature_defects, explode_defects
from buyerscore.operators.waybills import get_latest_corrections
from buyerscore.run import Run
from buyerscore.schemas import FEATURES, require_schema
from buyerscore.sources.lines import (
    SHIPMENT_LINES,
    LineFormat,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from buyerscore.sources.shipment_store import ShipmentStore
from buyerscore.sources.stored_table import StoredTable


def load_lines(
    lines: DataFrame,
    line_format: LineFormat,
    table: StoredTable,
    quarantine: StoredTable,
) -> DataFrame:
    """Validate lines, overwrite ``table`` and ``quarantine``, and return each line's result."""
    validated = materialize(validate_lines(lines, line_format))
    run_concurrently(
        table.spark,
        lambda: table.replace(
            get_accepted_rows(validated).drop("line_id", "file_name"), "load"
        ),
        lambda: quarantine.replace(get_rejected_lines(validated), "load"),
    )
    return validated.drop("file_name", "raw_line")


def merge_feed(
    feed: DataFrame,
    shipment_store: ShipmentStore,
    quarantine: StoredTable,
    loaded_at: datetime,
) -> DataFrame:
    """Upsert a feed's new and corrected waybills into the shipment table and return the table."""
    validated = materialize(validate_lines(feed, SHIPMENT_LINES))
    label = f"feed-{loaded_at:%Y%m%d-%H%M%S}"
    corrections, _ = run_concurrently(
        feed.sparkSession,
        lambda: materialize(get_latest_corrections(get_accepted_rows(validated))),
        lambda: quarantine.put(get_rejected_lines(validated), label),
    )
    return shipment_store.correct(corrections, loaded_at, label)


def validate_and_store_features(
    features: DataFrame, run: Run, valid_table: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Store valid feature rows, quarantine invalid ones, and return one row per defect."""
    validated = flag_feature_defects(require_schema(features, FEATURES), run)
    _, invalid_rows = run_concurrently(
        valid_table.spark,
        lambda: valid_table.replace(
            validated.filter("size(defects) = 0").drop("defects"), "screen"
        ),
        lambda: quarantine.replace(validated.filter("size(defects) > 0"), "screen"),
    )
    return explode_defects(invalid_rows)
