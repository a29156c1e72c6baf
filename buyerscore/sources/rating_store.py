"""Storage for the rating jobs' tables under a single root folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.operators.history import (
    merge_latest_ratings,
    restore_history,
    upsert_history,
)
from buyerscore.operators.monitoring import RatingReport, order_bins
from buyerscore.operators.snapshots import snapshot_date
from buyerscore.run import Run
from buyerscore.schemas import FEATURES, HISTORY, CUSTOMER_KEY, RATINGS
from buyerscore.sources.files import Folder
from buyerscore.sources.publication import TablePublisher
from buyerscore.sources.stored_table import StoredTable

_UNDATED = "undated"


def run_label(run: Run, attempt: int | str = 1) -> str:
    """Return the commit label for a run attempt. Labels sort by run date."""
    return f"run-{run.started_at:%Y%m%d-%H%M%S}-{attempt}"


def _snapshot_partition(source: Column) -> Column:
    """Build a partition key from the snapshot date (for retention) and source (for reruns)."""
    return F.concat_ws(
        ".", F.coalesce(snapshot_date().cast("string"), F.lit(_UNDATED)), source
    )


def _filter_unexpired_partitions(
    partitions: Mapping[str, str], run: Run
) -> dict[str, str]:
    return {
        name: folder
        for name, folder in partitions.items()
        if name.startswith(_UNDATED) or name >= run.retention_start.isoformat()
    }


class RatingStore:
    """Stores daily features and ratings, latest-rating history, rolling snapshots and reports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.features = StoredTable(spark, f"{root}/features", FEATURES)
        self.ratings = StoredTable(spark, f"{root}/ratings", RATINGS)
        self.history = StoredTable(spark, f"{root}/history", HISTORY)
        self.snapshots = StoredTable(spark, f"{root}/snapshots", HISTORY)
        self.published = TablePublisher(
            Folder(spark, f"{root}/published"),
            {
                "ratings": self.ratings,
                "history": self.history,
                "snapshots": self.snapshots,
            },
        )
        self.report = {
            name: StoredTable(spark, f"{root}/report/{name}")
            for name in RatingReport._fields
        }

    def ensure_history(self) -> None:
        """Create the history and snapshot tables if they do not exist."""
        self.history.create_if_absent()
        self.snapshots.create_if_absent()

    def adopt_history(self, history_df: DataFrame) -> None:
        """Bootstrap the history table from ``history_df`` unless it is already populated."""
        self.history.create_if_absent()
        if not self.history.latest().parts:
            self.history.replace(history_df, "adopt")

    def adopt_snapshots(self, snapshots_df: DataFrame) -> None:
        """Bootstrap the snapshot table from ``snapshots_df`` unless it is already populated."""
        self.snapshots.create_if_absent()
        if not self.snapshots.latest().parts:
            partitions = self.snapshots.write_parts(
                snapshots_df, _snapshot_partition(F.lit("adopted"))
            )
            self.snapshots.commit(partitions, "adopt")

    def read_previous(self, run: Run) -> DataFrame:
        """Read ratings from the history version preceding the first commit for the run's date.

        The result is empty on the first run. Retries get the same result even after the history
        has been updated. Raises an error if the history exists but cannot be read.
        """
        version = self.history.before(f"run-{run.as_of:%Y%m%d}-*")
        return self.history.read(version).select(
            CUSTOMER_KEY, "customer_rating", "bins_rating"
        )

    def last_run_date(self) -> date:
        """Return the latest daily or backfill run date in the history, or ``date.min`` if none."""
        dates = (
            date.fromisoformat(label.split("-")[1])
            for label in self.history.labels("run-*")
        )
        return max(dates, default=date.min)

    def attempt_label(self, run: Run, resume: bool) -> str:
        """Return the incomplete attempt's label when resuming one, otherwise a new label."""
        attempt_count = len(self.features.labels(run_label(run, "*")))
        label = run_label(run, attempt_count)
        is_incomplete = self.features.latest().label == label and not self.report[
            "summary"
        ].labels(label)
        return label if resume and is_incomplete else run_label(run, attempt_count + 1)

    def upsert_history(self, daily_df: DataFrame, label: str) -> DataFrame:
        """Upsert daily ratings into the history and return the updated table."""
        return self.history.replace(
            upsert_history(self.history.read(), daily_df), label
        )

    def restore_history(self, snapshots_df: DataFrame) -> DataFrame:
        """Restore the history from snapshots and return the updated table."""
        return self.history.replace(
            restore_history(self.history.read(), snapshots_df), "restore"
        )

    def append_snapshot(self, daily_df: DataFrame, run: Run, label: str) -> DataFrame:
        """Append a run's ratings to the snapshots, apply retention and return the updated table.

        Rows from an earlier attempt of the run are replaced. Only the new rows are written:
        expired partitions are dropped in the same commit.
        """
        new_partitions = self.snapshots.write_parts(
            daily_df, _snapshot_partition(F.lit(run.as_of))
        )
        self._roll_snapshots(new_partitions, [run], label)
        return self.snapshots.read()

    def add_past_runs(self, ratings_df: DataFrame, runs: Sequence[Run]) -> None:
        """Backfill the history and snapshots with ratings from runs identified by ``as_of``.

        Each customer's latest rating is upserted unless the history has a newer one. The last run
        is committed separately so that a daily run for the same date can read the prior history.
        """
        self.ensure_history()
        *earlier_runs, last_run = sorted(runs)
        new_partitions = self.snapshots.write_parts(
            ratings_df, _snapshot_partition(F.col("as_of"))
        )
        last_partitions = {
            name: folder
            for name, folder in new_partitions.items()
            if name.endswith(f".{last_run.as_of}")
        }
        commits = [
            (run, dict(new_partitions.items() - last_partitions.items()))
            for run in earlier_runs[-1:]
        ]
        for run, partitions in [*commits, (last_run, last_partitions)]:
            merged_df = merge_latest_ratings(
                self.snapshots.read_parts(partitions), self.history.read()
            )
            self.history.replace(merged_df, run_label(run, "backfill"))
        self._roll_snapshots(new_partitions, runs, run_label(last_run, "backfill"))

    def _roll_snapshots(
        self, new_partitions: Mapping[str, str], runs: Sequence[Run], label: str
    ) -> None:
        run_suffixes = tuple(f".{run.as_of}" for run in runs)
        existing = self.snapshots.latest().parts
        unaffected = {
            name: folder
            for name, folder in existing.items()
            if not name.endswith(run_suffixes)
        }
        latest_run = max(*runs, Run(self.last_run_date()))
        self.snapshots.commit(
            _filter_unexpired_partitions({**unaffected, **new_partitions}, latest_run),
            label,
        )

    def write_report(self, report: RatingReport, label: str) -> None:
        """Write the report tables, committing the summary last as a completion marker."""
        tables = list(zip(self.report.values(), report, strict=True))[::-1]
        folders = run_concurrently(
            self.spark, *(partial(table.write, df) for table, df in tables)
        )
        for (table, df), folder in zip(tables, folders, strict=True):
            table.commit({label: folder}, label, df.schema)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the folders that are safe to delete. Call only while no job is writing.

        Published data and the last complete report are retained regardless of age, as is the
        history version preceding the latest run date, which is needed to rerun that date.
        """
        prior_version = self.history.before(f"run-{self.last_run_date():%Y%m%d}-*")
        published = self.published.folders()
        report_label = self.report["summary"].latest().label
        protected_by_table = [
            (self.features, []),
            (self.ratings, published.get("ratings", [])),
            (
                self.history,
                [*published.get("history", []), *prior_version.parts.values()],
            ),
            (self.snapshots, published.get("snapshots", [])),
            *(
                (table, table.latest(report_label).parts.values())
                for table in self.report.values()
            ),
        ]
        unused = (
            table.unused_folders(keep_versions, protected)
            for table, protected in protected_by_table
        )
        return [folder for folders in unused for folder in folders]

    def read_report(self) -> RatingReport:
        """Read the latest fully committed report."""
        label = self.report["summary"].latest().label
        summary_df, *bin_dfs = (
            table.read(table.latest(label)) for table in self.report.values()
        )
        return RatingReport(summary_df, *map(order_bins, bin_dfs))
