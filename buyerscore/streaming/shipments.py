"""Streaming jobs that consume shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from buyerscore.operators.features import (
    FUTURE_GAP,
    finalize_features,
    add_run_timestamp,
    null_seller_counts,
    window_totals,
)
from buyerscore.operators.scoring import rate_customers
from buyerscore.operators.shipments import (
    to_activity,
    get_customer_activity,
    flag_windows,
    has_valid_status,
)
from buyerscore.operators.spells import (
    aggregate_activity_blocks,
    merge_blocks_into_spells,
)
from buyerscore.run import Run
from buyerscore.schemas import (
    DATE,
    DOUBLE,
    CUSTOMER_KEY,
    LOADED_WAYBILLS,
    LONG,
    RATINGS,
    SHIPMENTS,
    STRING,
    build_schema,
)
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard
from buyerscore.streaming.job import StreamJob, cached
from buyerscore.streaming.tables import UpsertTable, RunningTotalsTable

_BLOCKS_SCHEMA = build_schema(
    customer_phone=STRING, block=LONG, first_date=DATE, last_date=DATE, shipments=LONG
)
_CUSTOMER_DAY_SCHEMA = build_schema(customer_phone=STRING, assigned_date=DATE)
_COUNTS_SCHEMA = build_schema(
    shipments=LONG, returned_shipments=LONG, prepaid_shipments=LONG
)
_DAILY_TOTALS_SCHEMA = build_schema(
    _CUSTOMER_DAY_SCHEMA, _COUNTS_SCHEMA, unit=DOUBLE, units=DecimalType(38, 18)
)
_VALUE_UNIT_SQL = """
    CASE WHEN abs(value) = DOUBLE('inf') THEN value
         WHEN value = 0 THEN 1
         WHEN value IS NOT NULL THEN pow(10, 8 * greatest(floor(log10(abs(value)) / 8), -38))
    END"""
_SELLER_COUNTS_SCHEMA = build_schema(
    customer_phone=STRING,
    last_30_days_company_count=LONG,
    last_5months_company_count=LONG,
)


class LiveRatings(StreamJob):
    """Incrementally update the ratings for one run date as shipments arrive.

    Spark's state store holds the same fixed-width totals as the batch job, including for inactive
    customers, plus one entry per customer, window and seller. Each micro-batch processes only the
    customers it contains.
    """

    input_schema = SHIPMENTS
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run: Run,
        card: Scorecard = DEFAULT_SCORECARD,
    ) -> None:
        super().__init__(spark, root)
        self._run = run
        self._card = card
        self._ratings = UpsertTable(spark, f"{root}/ratings", RATINGS, [CUSTOMER_KEY])
        self._sellers = RunningTotalsTable(
            spark, f"{root}/sellers", _SELLER_COUNTS_SCHEMA, [CUSTOMER_KEY]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # One aggregation covers both customers and customer-seller pairs, combining hot keys
        # map-side. ``current_timestamp`` is the batch timestamp and identifies new groups.
        seller_kinds_sql = "IF(in_recent, 'recent', NULL), IF(in_prior, 'prior', NULL)"
        kinds_sql = f"IF(company_id IS NULL, array('customer'), array('customer', {seller_kinds_sql}))"
        return (
            flag_windows(get_customer_activity(stream), self._run)
            .selectExpr(
                "*", f"explode({kinds_sql}) AS kind", "current_timestamp() AS seen_at"
            )
            .filter("kind IS NOT NULL")
            .groupBy(
                CUSTOMER_KEY,
                "kind",
                F.expr("IF(kind = 'customer', 0, company_id) AS seller"),
            )
            .agg(
                *window_totals(),
                F.expr(f"collect_set({FUTURE_GAP}) AS future_gaps"),
                F.expr("min(seen_at) = max(seen_at) AS is_new"),
            )
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as aggregates:
            totals = aggregates.filter("kind = 'customer'").select(
                "*", *null_seller_counts()
            )
            features = finalize_features(add_run_timestamp(totals, self._run))
            self._ratings.upsert(
                rate_customers(features, self._run, self._card), batch_id
            )
            new_by_customer = aggregates.filter("is_new").groupBy(CUSTOMER_KEY)
            seller_counts = (
                F.count_if(F.col("kind") == window) for window in ("recent", "prior")
            )
            self._sellers.upsert(
                new_by_customer.agg(*seller_counts).toDF(*_SELLER_COUNTS_SCHEMA.names),
                batch_id,
            )

    def result(self) -> DataFrame:
        _, recent_column, prior_column = _SELLER_COUNTS_SCHEMA.names
        return (
            self._ratings.read()
            .drop(recent_column, prior_column)
            .join(self._sellers.read(), CUSTOMER_KEY, "left")
            .withColumn(
                prior_column,
                F.when(F.col("last_5months_shipment") > 0, F.col(prior_column)),
            )
            .select(RATINGS.names)
        )


class ActivitySpells(StreamJob):
    """Track the periods during which each customer is eligible for a rating.

    The stream maintains calendar blocks, which are merged into periods on read. A late shipment
    that bridges two periods therefore merges them without retracting any stored rows.
    """

    input_schema = SHIPMENTS
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._blocks = UpsertTable(
            spark, f"{root}/blocks", _BLOCKS_SCHEMA, [CUSTOMER_KEY, "block"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_activity_blocks(get_customer_activity(stream))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._blocks.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return merge_blocks_into_spells(self._blocks.read())


class DailyActivity(StreamJob):
    """Maintain daily totals per customer, counting only the latest version of each waybill.

    Spark's state store holds the few versions of each waybill. When a newer version arrives, the
    batch adds it to the stored totals and retracts the superseded one. A batch therefore does not
    read the stored totals, and its cost does not grow with the size of the history.

    Values are summed as decimals in buckets spanning eight orders of magnitude. This makes
    retractions exact, so a corrected outlier leaves no rounding error.
    """

    input_schema = LOADED_WAYBILLS
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._totals = RunningTotalsTable(
            spark,
            f"{root}/totals",
            _DAILY_TOTALS_SCHEMA,
            [*_CUSTOMER_DAY_SCHEMA.names, "unit"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # An invalid version still supersedes older ones. Null its phone to exclude it from totals.
        masked_stream = stream.withColumn(
            CUSTOMER_KEY, F.when(has_valid_status(), F.col(CUSTOMER_KEY))
        )
        version = F.struct(
            "loaded_at", *_CUSTOMER_DAY_SCHEMA.names, "value", "returned", "prepaid"
        )
        # In a stream, ``current_timestamp`` is the batch timestamp and is stable across retries.
        timestamped_version = F.struct(
            F.current_timestamp().alias("seen_at"), version.alias("version")
        )
        previous_versions_sql = "filter(sightings, sighting -> sighting.seen_at < now)"
        return (
            to_activity(masked_stream, "awb_id", "loaded_at")
            .select("awb_id", timestamped_version.alias("sighting"))
            .groupBy("awb_id")
            .agg(F.collect_set("sighting").alias("sightings"))
            .withColumn("now", F.array_max("sightings.seen_at"))
            .selectExpr(
                "array_max(sightings.version) new",
                f"array_max({previous_versions_sql}.version) old",
            )
            .filter("new.loaded_at IS DISTINCT FROM old.loaded_at")
            .selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
            .select("sign", "version.*")
            .dropna(subset=_CUSTOMER_DAY_SCHEMA.names)
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        deltas = (
            batch.withColumn("unit", F.expr(_VALUE_UNIT_SQL))
            .groupBy(*_CUSTOMER_DAY_SCHEMA.names, "unit")
            .agg(
                F.expr("sum(sign) AS shipments"),
                F.expr("sum(sign * returned) AS returned_shipments"),
                F.expr("sum(sign * prepaid) AS prepaid_shipments"),
                F.expr(
                    "sum(CAST(sign * nanvl(value / unit, 1) AS DECIMAL(28, 18))) AS units"
                ),
            )
        )
        self._totals.upsert(deltas, batch_id)

    def result(self) -> DataFrame:
        total_value = F.expr("sum(DOUBLE(units) * unit) AS total_value")
        nonempty_buckets = self._totals.read().filter("shipments > 0")
        return nonempty_buckets.groupBy(*_CUSTOMER_DAY_SCHEMA.names).agg(
            *(F.sum(n).alias(n) for n in _COUNTS_SCHEMA.names), total_value
        )
