"""End-to-end rating runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.operators.features import build_features
from buyerscore.operators.scoring import compute_historical_ratings, rate_customers
from buyerscore.plans.backfill import backfill
from buyerscore.plans.daily import run_daily
from buyerscore.plans.housekeeping import remove_unused_folders
from buyerscore.queries.context import (
    DEFAULT_RUN,
    resolve_output_root,
    read_activity,
    write_output_table,
)
from buyerscore.run import Run, monthly_runs
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import GOOD
from buyerscore.sources.publication import SCRIPT, VIEW_PREFIX
from buyerscore.sources.rating_store import RatingStore
from buyerscore.sources.tables import read_input, read_shipments, table_path


def _seed_rating_store(spark: SparkSession, data_dir: str, root: str) -> None:
    store = RatingStore(spark, root)
    run_concurrently(
        spark,
        lambda: store.adopt_history(read_input(spark, data_dir, "rating_history")),
        lambda: store.adopt_snapshots(read_input(spark, data_dir, "rating_snapshots")),
    )


def rate_active_customers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    phones: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each active customer's rating, category and benefit limit directly from shipments.

    Pass ``phones`` to look up specific customers. Unlike a filter on the result, this predicate is
    pushed down to the scan.
    """
    shipments = read_shipments(spark, table_path(data_dir, "shipments"))
    if phones is not None:
        shipments = shipments.filter(F.col(CUSTOMER_KEY).isin(list(phones)))
    return rate_customers(build_features(shipments, run), run)


def daily_rating_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job on copies of the input history and snapshots; return the new history."""
    root = resolve_output_root(spark, output)
    _seed_rating_store(spark, data_dir, root)
    return run_daily(spark, table_path(data_dir, "shipments"), root, run).history.read()


def first_rating_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job with no existing history; return a single row of output counts."""
    store = run_daily(
        spark,
        table_path(data_dir, "shipments"),
        resolve_output_root(spark, output),
        run,
    )
    report = store.read_report()
    dfs_to_count = {
        "snapshot_rows": store.snapshots.read(),
        "good_customers": store.history.read().filter(F.col("rating_category") == GOOD),
        "transition_rows": report.transition_counts.union(report.transition_percent),
    }
    counts = {name: df.agg(F.count("*")).scalar() for name, df in dfs_to_count.items()}
    return report.summary.withColumns(counts).select(
        "active_customers",
        "rated_customers",
        "snapshot_rows",
        "good_customers",
        "missing_ratings",
        "large_moves",
        "transition_rows",
    )


def restart_rating_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Simulate recovery: stop the daily job after the history step, resume it, then rerun it.

    Returns each customer's previous rating, stored rating and snapshot count, all of which must
    match the result of a single uninterrupted run.
    """
    root = resolve_output_root(spark, output)
    source_path = table_path(data_dir, "shipments")
    _seed_rating_store(spark, data_dir, root)
    run_daily(spark, source_path, root, run, stop_after="history")
    run_daily(spark, source_path, root, run)
    store = run_daily(spark, source_path, root, run)

    previous_ratings = store.read_previous(run).selectExpr(
        CUSTOMER_KEY, "customer_rating AS previous_rating"
    )
    return (
        store.history.read()
        .join(previous_ratings, CUSTOMER_KEY, "left")
        .join(
            store.snapshots.read().groupBy(CUSTOMER_KEY).count(), CUSTOMER_KEY, "left"
        )
        .withColumn("snapshot_rows", F.coalesce("count", F.lit(0)))
        .select(
            CUSTOMER_KEY,
            "previous_rating",
            "customer_rating",
            "updated_at",
            "snapshot_rows",
        )
    )


def publish_rating_tables(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job for two days, then query the SQL views published by the first run."""
    root = resolve_output_root(spark, output)
    source_path = table_path(data_dir, "shipments")
    _seed_rating_store(spark, data_dir, root)
    script = run_daily(spark, source_path, root, run).published.folder.read_text(SCRIPT)
    for statement in script.split(";\n")[:-1]:
        spark.sql(statement)
    run_daily(spark, source_path, root, run.days_later(1))
    columns = f"{CUSTOMER_KEY}, updated_at, customer_rating, rating_category, bins_rating, benefit_limit"
    selects = (
        f"SELECT '{name}' AS table_name, {columns} FROM {VIEW_PREFIX}{name}"
        for name in ("ratings", "history", "snapshots")
    )
    return spark.sql(" UNION ALL ".join(selects))


def reclaim_rating_storage(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job for three days, vacuum replaced and expired data; return table stats."""
    root = resolve_output_root(spark, output)
    _seed_rating_store(spark, data_dir, root)
    for days in range(3):
        store = run_daily(
            spark, table_path(data_dir, "shipments"), root, run.days_later(days)
        )
    remove_unused_folders(spark, root)

    def summarize_table(name: str) -> DataFrame:
        table = getattr(store, name)
        stored_rows = spark.read.schema(table.schema).parquet(table.folder / "data")
        return table.read().select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("current_rows"),
            stored_rows.agg(F.count("*")).scalar().alias("stored_rows"),
            F.min("updated_at").alias("oldest_stamp"),
            F.max("updated_at").alias("newest_stamp"),
        )

    return reduce(
        DataFrame.union,
        map(summarize_table, ("features", "ratings", "history", "snapshots")),
    )


def backfill_rating_runs(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    days: int = 18,
) -> DataFrame:
    """Backfill ``days`` daily runs ending on the run date; return the retained snapshots."""
    shipments = read_shipments(spark, table_path(data_dir, "shipments"))
    start_date = run.days_earlier(days - 1).as_of
    store = backfill(
        shipments, resolve_output_root(spark, output), start_date, run.as_of, run.clock
    )
    return store.snapshots.read()


def month_end_ratings(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    output: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Write point-in-time month-end ratings, each using only shipments up to its as-of date."""
    ratings = compute_historical_ratings(
        read_activity(spark, data_dir), monthly_runs(run, months)
    ).selectExpr(
        "as_of",
        CUSTOMER_KEY,
        "last_30_days_shipment",
        "rating_30days",
        "rating_5months",
        "customer_rating",
        "rating_category",
        "bins_rating",
        "benefit_limit",
    )
    return write_output_table("month_end_ratings", ratings, output)
