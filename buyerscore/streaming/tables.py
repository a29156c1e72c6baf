"""Streaming sink tables: append-only, upsert and running totals.

Each micro-batch writes a partition named after its id, so a retried batch overwrites its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerscore.distributed.latest import latest_per_key
from buyerscore.distributed.prefilter import prefilter
from buyerscore.schemas import LONG, build_schema
from buyerscore.sources.stored_table import StoredTable

_BATCH_PREFIX = "batch-"


def _batch_partition_name(batch_id: int) -> str:
    return f"{_BATCH_PREFIX}{batch_id:010d}"


class AppendOnlyTable:
    """An append-only sink for micro-batches.

    Every ``max_parts`` batches are compacted into one partition to limit the number of small files.
    Each batch is compacted only once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, max_parts: int = 100
    ) -> None:
        self.stored = StoredTable(spark, path, schema)
        self._max_parts = max_parts

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows as stored."""
        partition_name = _batch_partition_name(batch_id)
        parts = dict(self.stored.latest().parts)
        uncompacted_names = [
            name
            for name in parts
            if name.startswith(_BATCH_PREFIX) and name != partition_name
        ]
        if len(uncompacted_names) >= self._max_parts:
            uncompacted_rows = self.stored.read_parts(
                {name: parts.pop(name) for name in uncompacted_names}
            )
            self.stored.commit(
                parts
                | {f"before-{partition_name}": self.stored.write(uncompacted_rows)},
                "merged",
            )
        return self.stored.put(df, partition_name)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self.stored.read()

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the rows written before the current batch."""
        return self.stored.read_without(_batch_partition_name(batch_id))


class UpsertTable:
    """A merge-on-read table that keeps each key's greatest row by ``order``, then by batch id.

    An upsert writes only the batch's rows, and reads resolve the current row for each key.
    Compaction runs once ``max_parts`` batches have accumulated, which caps the rows stored per key
    at that number and rewrites the table once per ``max_parts`` batches instead of on every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        max_parts: int = 24,
    ) -> None:
        self.stored = StoredTable(spark, path, build_schema(schema, batch_id=LONG))
        self._key = list(key)
        self._order = [*order, "batch_id"]
        self._max_parts = max_parts

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows with distinct keys, creating the table if it does not exist."""
        partition_name = _batch_partition_name(batch_id)
        if len(self.stored.latest().parts.keys() - {partition_name}) >= self._max_parts:
            self.stored.replace(
                self._current(self.stored.read_without(partition_name)), "merged"
            )
        self.stored.put(df.withColumn("batch_id", F.lit(batch_id)), partition_name)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.stored.read()).drop("batch_id")

    def read_before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys`` as they were before the current batch."""
        previous_rows = self.stored.read_without(_batch_partition_name(batch_id))
        return self._current(prefilter(previous_rows, keys.select(*self._key))).drop(
            "batch_id"
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._order)


class RunningTotalsTable(UpsertTable):
    """A table with one row per key, whose non-key columns are summed across all batches.

    Each batch writes its deltas without reading the stored totals.
    """

    def _current(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self._key, "batch_id")
        ]
        sums = (F.sum(name).alias(name) for name in value_columns)
        return df.groupBy(*self._key).agg(*sums, F.max("batch_id").alias("batch_id"))
