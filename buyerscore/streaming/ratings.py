"""Streaming jobs that consume ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerscore.distributed.as_of import as_of_join
from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.latest import latest_per_key
from buyerscore.distributed.prefilter import prefilter
from buyerscore.distributed.scratch import materialize, materialize_and_observe
from buyerscore.functions.numbers import to_report_precision
from buyerscore.operators.history import select_history_columns
from buyerscore.operators.monitoring import is_large_change
from buyerscore.schemas import (
    DOUBLE,
    HISTORY,
    INT,
    CUSTOMER_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from buyerscore.streaming.job import StreamJob
from buyerscore.streaming.tables import AppendOnlyTable, UpsertTable

_PRECEDENCE_COLUMNS = ("updated_at", "source_rank")

_RATINGS_SCHEMA = build_schema(
    customer_phone=STRING, updated_at=TIMESTAMP, current_rating=DOUBLE
)
_ALERTS_SCHEMA = build_schema(
    customer_phone=STRING,
    updated_at=TIMESTAMP,
    previous_at=TIMESTAMP,
    previous_rating=DOUBLE,
    current_rating=DOUBLE,
    rating_drop=DOUBLE,
)


def with_source_rank(ratings: DataFrame, rank: int) -> DataFrame:
    """Prepare a source's ratings for ``LiveHistory``. The higher rank wins timestamp ties."""
    return select_history_columns(ratings).withColumn("source_rank", F.lit(rank))


class LiveHistory(StreamJob):
    """Maintain each customer's latest rating from ranked, possibly duplicate or unordered input."""

    input_schema = build_schema(HISTORY, source_rank=INT)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._history = UpsertTable(
            spark,
            f"{root}/history",
            self.input_schema,
            [CUSTOMER_KEY],
            _PRECEDENCE_COLUMNS,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("updated_at IS NOT NULL")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._history.upsert(
            latest_per_key(batch, [CUSTOMER_KEY], _PRECEDENCE_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self._history.read().drop("source_rank")


class LargeMoveAlerts(StreamJob):
    """Emit an alert for each large change between a customer's consecutive ratings.

    Each customer's latest rating is stored for comparison with the next batch. If ratings arrive
    in timestamp order, every alert is written once and never changes. An out-of-order rating
    triggers reprocessing of all that customer's ratings. This may add, update or retract alerts,
    and gives the same result as in-order arrival.
    """

    input_schema = build_schema(
        customer_phone=STRING, updated_at=TIMESTAMP, customer_rating=DOUBLE
    )
    arrival_order = ("updated_at", CUSTOMER_KEY)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._last = UpsertTable(
            spark,
            f"{root}/last_ratings",
            _RATINGS_SCHEMA,
            [CUSTOMER_KEY],
            ["updated_at"],
        )
        self._seen = AppendOnlyTable(spark, f"{root}/seen_ratings", _RATINGS_SCHEMA)
        self._alerts = UpsertTable(
            spark, f"{root}/alerts", _ALERTS_SCHEMA, [CUSTOMER_KEY, "updated_at"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        rating = to_report_precision("customer_rating").alias("current_rating")
        return stream.select(CUSTOMER_KEY, "updated_at", rating).dropna()

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = self._seen.append(batch.distinct(), batch_id)
        latest_stored = materialize(self._last.read_before(batch_id, incoming))
        min_timestamps = incoming.groupBy(CUSTOMER_KEY).agg(
            F.min("updated_at").alias("oldest")
        )
        late_keys, has_late_ratings = materialize_and_observe(
            latest_stored.join(min_timestamps, CUSTOMER_KEY)
            .filter("oldest < updated_at")
            .select(CUSTOMER_KEY),
            F.count("*") > 0,
        )
        to_evaluate = incoming.withColumn("is_revised", F.lit(False))
        if has_late_ratings:
            past_ratings = materialize(
                prefilter(self._seen.read_before(batch_id), late_keys)
            )
            to_evaluate = to_evaluate.unionByName(
                past_ratings.withColumn("is_revised", F.lit(True))
            )

        known_ratings = to_evaluate.drop("is_revised").unionByName(latest_stored)
        candidates = known_ratings.toDF(CUSTOMER_KEY, "previous_at", "previous_rating")
        cutoff_sql = "updated_at - INTERVAL 1 MICROSECOND"
        rating_changes = (
            as_of_join(
                to_evaluate, candidates, CUSTOMER_KEY, [cutoff_sql], ["previous_at"]
            )
            .withColumn("rating_drop", F.expr("previous_rating - current_rating"))
            .filter(is_large_change("rating_drop") | F.col("is_revised"))
            .drop("is_revised")
            .distinct()
        )
        run_concurrently(
            self.spark,
            lambda: self._alerts.upsert(rating_changes, batch_id),
            lambda: self._last.upsert(
                latest_per_key(incoming, [CUSTOMER_KEY], ["updated_at"]), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read().filter(is_large_change("rating_drop"))
