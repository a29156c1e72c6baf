"""Update features incrementally from daily loads without rescanning historical shipments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerscore.operators.features import features_from_activity
from buyerscore.operators.shipments import compact_activity, get_shipment_activity
from buyerscore.run import Run
from buyerscore.sources.stored_table import StoredTable


class ActivityState:
    """Persisted activity aggregates used to compute features for the current and all later runs.

    Holds one row per customer, day and seller for the last six months, and one row per customer
    for all older activity. Each batch appends its aggregates as a new part, so ingestion cost is
    independent of state size. Every ``max_parts`` batches the parts are compacted, and days older
    than the prior window are rolled up.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 30) -> None:
        self.table = StoredTable(spark, path)
        self._max_parts = max_parts

    def take_in(self, batch_id: str, shipments: DataFrame, run: Run) -> bool:
        """Ingest a batch, including late data. Return False if its ID was already ingested."""
        label = f"delivery-{batch_id}"
        if self.table.labels(label):
            return False
        if len(self.table.latest().parts) >= self._max_parts:
            self.compact(run)
        totals = compact_activity(get_shipment_activity(shipments), run.prior_start)
        new_part = {f"{run.prior_start}.{label}": self.table.write(totals)}
        self.table.commit(
            {**self.table.latest().parts, **new_part}, label, totals.schema
        )
        return True

    def compact(self, run: Run) -> None:
        """Merge all parts, keeping daily grain only from the start of the run's prior window."""
        horizon = max(run.prior_start, self.horizon())
        totals = compact_activity(self.table.read(), horizon)
        self.table.commit(
            {f"{horizon}.merged": self.table.write(totals)}, "compact", totals.schema
        )

    def horizon(self) -> date:
        """Return the earliest date from which all parts retain daily grain.

        Each part's name is prefixed with its own horizon.
        """
        part_names = self.table.latest().parts
        return max(
            (date.fromisoformat(name.partition(".")[0]) for name in part_names),
            default=date.min,
        )

    def features(self, run: Run) -> DataFrame:
        """Build the run's feature table, identical to a full recompute from all shipments."""
        if run.prior_start < self.horizon():
            raise ValueError(
                f"days before {self.horizon()} are folded; {run.as_of} needs them"
            )
        return features_from_activity(self.table.read(), run)
