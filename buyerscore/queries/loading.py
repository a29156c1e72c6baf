"""Queries for data ingestion, validation and export."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from buyerscore.operators.quality import profile_loads
from buyerscore.operators.waybills import dedupe_waybills
from buyerscore.plans.loading import load_lines, merge_feed, validate_and_store_features
from buyerscore.queries.context import (
    DEFAULT_RUN,
    resolve_output_root,
    get_output_tables,
    write_output_table,
)
from buyerscore.run import Run
from buyerscore.sources.export import export_delimited
from buyerscore.sources.lines import RATING_LINES, SHIPMENT_LINES, parse_shipment_dates
from buyerscore.sources.shipment_store import ShipmentStore
from buyerscore.sources.tables import read_features, read_input, table_path


def ingest_shipment_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid feed rows, quarantine invalid lines, and return per-line validation results."""
    tables = get_output_tables(spark, output, "feed_shipments", "feed_quarantine")
    return load_lines(
        read_input(spark, data_dir, "shipment_feed"), SHIPMENT_LINES, *tables
    )


def merge_shipment_feed(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    load_clock: time = time(18),
) -> DataFrame:
    """Upsert the feed's new and corrected waybills into a stored copy of the shipments."""
    root = resolve_output_root(spark, output)
    store = ShipmentStore(spark, f"{root}/shipments")
    store.adopt(read_input(spark, data_dir, "shipments"))
    (quarantine,) = get_output_tables(spark, root, "merge_quarantine")
    feed = read_input(spark, data_dir, "shipment_feed")
    return merge_feed(feed, store, quarantine, datetime.combine(run.as_of, load_clock))


def normalize_shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line's date leniently and derive its day key and report label."""
    return parse_shipment_dates(read_input(spark, data_dir, "shipment_feed"))


def dedupe_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each waybill so that duplicates do not inflate counts."""
    return write_output_table(
        "waybills", dedupe_waybills(read_input(spark, data_dir, "shipments")), output
    )


def profile_shipment_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load date with each data quality defect that silently distorts ratings."""
    return profile_loads(read_input(spark, data_dir, "shipments"))


def validate_feature_table(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Write an upstream feature table's valid rows, quarantine the rest, and return the defects."""
    features = read_features(spark, table_path(data_dir, "customer_features"))
    tables = get_output_tables(spark, output, "sound_features", "feature_quarantine")
    return validate_and_store_features(features, run, *tables)


def export_ratings_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the staged ratings as pipe-delimited files and read them back."""
    export_path = f"{resolve_output_root(spark, output)}/ratings_export"
    return export_delimited(
        read_input(spark, data_dir, "staged_ratings"), export_path
    ).read()


def load_ratings_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite daily ratings from pipe-delimited lines and return per-line validation results."""
    tables = get_output_tables(spark, output, "ratings", "rating_quarantine")
    return load_lines(
        read_input(spark, data_dir, "rating_lines"), RATING_LINES, *tables
    )
