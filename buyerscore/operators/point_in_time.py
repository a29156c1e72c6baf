"""Point-in-time ratings, computed using only the data loaded by each request's timestamp.

A customer's rating changes only when the windows advance at midnight or when more of their
shipments are loaded. One rating version is computed per change, only for days with a request, and
requests are matched to versions with an as-of join. For a hot phone key, the cost scales with the
number of days and loads rather than with shipments times requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.as_of import as_of_join
from buyerscore.distributed.prefilter import bloom_filter
from buyerscore.distributed.scratch import materialize, materialize_and_observe
from buyerscore.distributed.skew import lookup_join
from buyerscore.functions.dates import period_bounds
from buyerscore.operators.features import (
    FUTURE_GAP,
    finalize_features,
    cumulative_window_totals,
    null_seller_counts,
    window_totals,
)
from buyerscore.operators.scoring import apply_scorecard, prepare_historical_inputs
from buyerscore.operators.shipments import (
    get_customer_activity,
    flag_windows,
    measure_sums,
)
from buyerscore.run import PRIOR_MONTHS
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard

RESULT_COLUMNS = (
    "last_30_days_shipment",
    "last_30_days_recency",
    "last_5months_shipment",
    "last_5months_recency",
    "shipments_ltv",
    "rating_30days",
    "rating_5months",
    "customer_rating",
    "rating_category",
    "benefit_limit",
)


def rate_requests(
    requests: DataFrame, shipments: DataFrame, card: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Deduplicate requests and add the rating that a run at ``requested_at`` would have produced.

    The results are null if the phone or timestamp is null, or if no recent shipment had been loaded
    by the request time.
    """
    unique_requests = requests.select(
        "request_id", CUSTOMER_KEY, "requested_at"
    ).distinct()
    dated_requests = unique_requests.withColumn(
        "as_of", F.col("requested_at").cast("date")
    )
    feature_versions = _build_feature_versions(
        dated_requests.select(CUSTOMER_KEY, "as_of").dropna().distinct(), shipments
    )
    join_key = F.expr(f"concat(unix_date(as_of), ' ', {CUSTOMER_KEY}) AS customer_day")
    rating_versions = apply_scorecard(
        prepare_historical_inputs(feature_versions), card
    ).select(join_key, "updated_at", *RESULT_COLUMNS)
    return as_of_join(
        dated_requests.select(*unique_requests.columns, join_key),
        materialize(rating_versions),
        "customer_day",
        ["requested_at"],
        ["updated_at"],
    ).select(*unique_requests.columns, *RESULT_COLUMNS)


def _build_feature_versions(request_days: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build feature versions per requested customer and ``as_of``, valid from ``updated_at``."""
    request_days, min_epoch_day = materialize_and_observe(
        request_days, F.min(F.unix_date("as_of"))
    )
    first_request_date = F.date_from_unix_date(F.lit(min_epoch_day or 0))
    # Older rows can be compacted: loads before the first request date are visible to every request,
    # and shipments before the lookback period only contribute to lifetime totals.
    known_from = F.greatest(
        "loaded_at", first_request_date.cast("timestamp_ntz")
    ).alias("known_from")
    lookback_start = F.add_months(first_request_date, -PRIOR_MONTHS)
    date_bucket = F.when(
        F.col("assigned_date") >= lookback_start, F.col("assigned_date")
    )
    load_totals = materialize(
        bloom_filter(
            get_customer_activity(shipments, "loaded_at"),
            request_days.select(CUSTOMER_KEY),
        )
        .groupBy(CUSTOMER_KEY, known_from, date_bucket.alias("day"))
        .agg(F.min("assigned_date").alias("assigned_date"), *measure_sums())
    )
    visible_activity = (
        lookup_join(load_totals, request_days, CUSTOMER_KEY, "inner")
        .filter("CAST(known_from AS DATE) <= as_of")
        .withColumn(
            "updated_at", F.expr("greatest(known_from, CAST(as_of AS TIMESTAMP_NTZ))")
        )
        .withColumns(period_bounds("as_of"))
    )
    version_keys = [CUSTOMER_KEY, "as_of", "updated_at"]
    running_window = Window.partitionBy(CUSTOMER_KEY, "as_of").orderBy("updated_at")
    future_gaps = F.array_distinct(
        F.flatten(F.collect_set("gaps").over(running_window))
    )
    running_totals = [
        *cumulative_window_totals(running_window),
        future_gaps.alias("future_gaps"),
    ]
    totals = (
        flag_windows(visible_activity)
        .groupBy(*version_keys)
        .agg(*window_totals(), F.expr(f"collect_set({FUTURE_GAP}) AS gaps"))
        .select(*version_keys, *running_totals, *null_seller_counts())
    )
    return finalize_features(totals, ["as_of"])
