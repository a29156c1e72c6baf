"""Streaming jobs that process each incoming feed line or benefit request once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.prefilter import prefilter
from buyerscore.operators.benefits import decide_by_history
from buyerscore.schemas import (
    BENEFIT_REQUESTS,
    DOUBLE,
    CUSTOMER_KEY,
    LINES,
    LONG,
    QUARANTINE,
    STRING,
    WAYBILLS,
    build_schema,
)
from buyerscore.sources.lines import (
    SHIPMENT_LINES,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from buyerscore.streaming.job import StreamJob, cached
from buyerscore.streaming.tables import AppendOnlyTable

_LINE_SOURCE_SCHEMA = build_schema(line_id=LONG, file_name=STRING)
_DECISIONS_SCHEMA = build_schema(
    request_id=LONG, customer_phone=STRING, benefit_limit=DOUBLE, decision=STRING
)
_LINE_OUTCOMES = ("header", "accepted", "field_count", "missing_key", "bad_value")


class FeedIntake(StreamJob):
    """Route feed lines to a typed shipment table or to quarantine, and report per-file counts."""

    input_schema = LINES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.shipments = AppendOnlyTable(
            spark, f"{root}/shipments", build_schema(WAYBILLS, _LINE_SOURCE_SCHEMA)
        )
        self.quarantine = AppendOnlyTable(spark, f"{root}/quarantine", QUARANTINE)
        self._headers = AppendOnlyTable(spark, f"{root}/headers", _LINE_SOURCE_SCHEMA)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(batch, SHIPMENT_LINES)) as validated_lines:
            run_concurrently(
                self.spark,
                lambda: self.shipments.append(
                    get_accepted_rows(validated_lines), batch_id
                ),
                lambda: self.quarantine.append(
                    get_rejected_lines(validated_lines), batch_id
                ),
                lambda: self._headers.append(
                    batch.filter(SHIPMENT_LINES.is_header()), batch_id
                ),
            )

    def result(self) -> DataFrame:
        """Return per-file line counts by outcome, computed from the output tables."""
        outcomes = (
            self.quarantine.read()
            .selectExpr("file_name", "reject_reason AS outcome")
            .union(self.shipments.read().selectExpr("file_name", "'accepted'"))
            .union(self._headers.read().selectExpr("file_name", "'header'"))
        )
        return outcomes.groupBy("file_name").agg(
            *(
                F.expr(f"count_if(outcome = '{name}') AS {name}_lines")
                for name in _LINE_OUTCOMES
            )
        )


class BenefitDecisions(StreamJob):
    """Write one decision per request, including duplicated and late-arriving requests.

    ``history`` is called for every batch, so a long-running job picks up each day's new limits.
    """

    input_schema = BENEFIT_REQUESTS
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, history: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self._history = history
        self._decisions = AppendOnlyTable(spark, f"{root}/decisions", _DECISIONS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        # ``dropDuplicates`` would shuffle all duplicates of a request to one task, whereas an
        # aggregation combines them map-side. In a stream, ``current_timestamp`` is the batch
        # timestamp, so a request is new if all its occurrences have the same timestamp.
        return (
            stream.withColumn("seen_at", F.current_timestamp())
            .groupBy(*stream.columns)
            .agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as requests:
            limits = prefilter(self._history(), requests.select(CUSTOMER_KEY))
            self._decisions.append(decide_by_history(requests, limits), batch_id)

    def result(self) -> DataFrame:
        return self._decisions.read()
