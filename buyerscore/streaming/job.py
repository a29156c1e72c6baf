"""Base class for streaming jobs: file source, checkpointing and idempotent batch writes."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from buyerscore.schemas import LONG, conform_to_schema, build_schema
from buyerscore.sources.files import Folder

MAX_BATCH_BYTES = 8 * 2**30


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch so that it is read and computed only once across multiple actions."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _clone_session(spark: SparkSession, shuffle_partitions: int) -> SparkSession:
    """Create a session with the config of ``spark``, overriding the shuffle partition count."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``root``.

    On restart, Spark retries the unfinished batch with the same id. ``store_batch`` keys its
    writes by that id, so every row is written exactly once. No job sets a watermark, because
    shipments can arrive months late and must still be counted.
    """

    input_schema: ClassVar[StructType]
    output_mode = "append"
    # Preferred sort columns for the job's input, if any.
    arrival_order: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result of all batches processed so far from the output tables."""

    def start(
        self,
        landing: str,
        every: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on the Parquet files in the ``landing`` directory.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the job processes
        all available data and stops. The result does not depend on ``max_batch_bytes``.
        ``state_partitions`` defaults to the session's shuffle partition count and cannot be
        changed after the first start.
        """
        spark = (
            _clone_session(self.spark, state_partitions)
            if state_partitions
            else self.spark
        )
        stream = (
            spark.readStream.schema(self.input_schema)
            .option("recursiveFileLookup", True)
            .option("maxBytesPerTrigger", max_batch_bytes)
            # By default, Spark skips files more than a week older than the newest file.
            .option("maxFileAge", "3650d")
            .parquet(landing)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def replay(self, df: DataFrame, delivery: Column, **limits: int) -> DataFrame:
        """Replay a static table as a stream and return the result, passing ``limits`` to ``start``.

        Rows are delivered unchanged to ``<root>/landing``, one ``delivery`` value at a time in
        ascending order. The job stops after each delivery and resumes from its checkpoint for the
        next. Calling this again finishes any files already delivered, then the remaining deliveries.
        """
        folder = Folder(self.spark, self.root)

        def process_available_files() -> None:
            self.start(folder / "landing", **limits).awaitTermination()

        if not folder.names("queue"):
            self._fill_queue(folder, df.withColumn("delivery", delivery))
        if folder.names("landing/*"):
            process_available_files()
        delivery_ids = [
            int(name.partition("=")[2]) for name in folder.names("queue/delivery=*")
        ]
        for delivery_id in sorted(delivery_ids):
            folder.move(f"queue/delivery={delivery_id}", f"landing/{delivery_id}")
            process_available_files()
        return self.result()

    def _fill_queue(self, folder: Folder, df: DataFrame) -> None:
        """Write all deliveries to a staging directory and move it to the queue once complete."""
        staging_dir = f"_drafts/{folder.new_name('queue-')}"
        deliveries = conform_to_schema(
            df, build_schema(self.input_schema, delivery=LONG)
        )
        if self.arrival_order:
            sort_columns = ["delivery", *self.arrival_order]
            deliveries = deliveries.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
        deliveries.write.partitionBy("delivery").parquet(folder / staging_dir)
        # Spark reads the oldest files first, so modification times must follow the sort order.
        for partition_dir in (
            folder.names(f"{staging_dir}/delivery=*") if self.arrival_order else ()
        ):
            files = folder.names(f"{staging_dir}/{partition_dir}/part-*")
            for mtime_seconds, name in enumerate(
                files, start=int(time.time()) - len(files)
            ):
                folder.set_modified(
                    f"{staging_dir}/{partition_dir}/{name}", 1000 * mtime_seconds
                )
        folder.move(staging_dir, "queue")
