"""Rating impact of late-arriving shipments, corrections, duplicates and phone number variants.

Each analysis identifies the small set of affected customers, then rates them under two views of
the data in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.analytics.customers import find_phone_variants
from buyerscore.distributed.prefilter import bloom_filter, prefilter
from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join
from buyerscore.operators.features import build_features_as_of
from buyerscore.operators.scoring import (
    apply_scorecard,
    prepare_historical_inputs,
    rate_activity,
)
from buyerscore.operators.shipments import (
    get_customer_activity,
    filter_known_customers,
    filter_lifetime_window,
)
from buyerscore.operators.waybills import get_latest_waybills
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard

_RATING_AND_LIMIT = {"rating": "customer_rating", "limit": "benefit_limit"}


def _pivot_by_view(views: tuple[str, str], columns: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions that pivot ``columns`` into one output column per view."""
    return [
        F.expr(f"max(IF(view = '{view}', {column}, NULL)) AS {name}_{view}")
        for view in views
        for name, column in columns.items()
    ]


def late_shipment_impact(
    shipments: DataFrame, run: Run, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compare a past run's ratings with and without shipments loaded after the run date.

    Few customers have late-arriving shipments, so the input is filtered to them before scoring.
    """
    is_late = f"CAST(loaded_at AS DATE) > DATE '{run.as_of}'"
    late_counts = materialize(
        filter_lifetime_window(
            get_customer_activity(shipments.filter(is_late)), run.as_of
        )
        .groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("late_shipments"))
    )
    views_sql = f"explode(IF({is_late}, array('now'), array('then', 'now'))) AS view"
    affected_activity = prefilter(
        get_customer_activity(shipments, "loaded_at"), late_counts.select(CUSTOMER_KEY)
    )
    activity = affected_activity.selectExpr("*", views_sql)
    output_columns = {"rating": "customer_rating", "category": "rating_category"}
    comparison = (
        apply_scorecard(
            prepare_historical_inputs(build_features_as_of(activity, run, ["view"])),
            scorecard,
        )
        .groupBy(CUSTOMER_KEY)
        .agg(*_pivot_by_view(("then", "now"), output_columns))
    )
    return late_counts.join(comparison, CUSTOMER_KEY)


def compute_correction_impact(
    shipments: DataFrame,
    corrections: DataFrame,
    run: Run,
    scorecard: Scorecard = DEFAULT_SCORECARD,
) -> DataFrame:
    """Compare affected customers' ratings and limits before and after applying ``corrections``.

    A correction affects its own phone and the phones on the rows it replaces. Bloom filters drop
    nearly all other shipments at scan time, and the final join removes the false positives.
    """
    corrections = materialize(corrections)
    corrected_waybills = corrections.select("awb_id", F.lit(True).alias("is_replaced"))
    candidate_rows = bloom_filter(
        shipments.select("awb_id", CUSTOMER_KEY), corrected_waybills.select("awb_id")
    )
    replaced_rows = candidate_rows.distinct().join(
        corrected_waybills, "awb_id", "left_semi"
    )
    affected_customers = materialize(
        filter_known_customers(
            replaced_rows.select(CUSTOMER_KEY).union(corrections.select(CUSTOMER_KEY))
        ).distinct()
    )
    views_sql = (
        "explode(IF(is_replaced, array('before'), array('before', 'after'))) AS view"
    )
    activity = (
        bloom_filter(get_customer_activity(shipments, "awb_id"), affected_customers)
        .join(corrected_waybills, "awb_id", "left")
        .selectExpr("* EXCEPT (awb_id, is_replaced)", views_sql)
        .unionByName(get_customer_activity(corrections, "'after' AS view"))
    )
    comparison = (
        rate_activity(activity, run, scorecard, ["view"])
        .groupBy(CUSTOMER_KEY)
        .agg(*_pivot_by_view(("before", "after"), _RATING_AND_LIMIT))
    )
    return affected_customers.join(comparison, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, "rating_before", "rating_after", "limit_before", "limit_after"
    )


def compute_dedup_impact(
    shipments: DataFrame, run: Run, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compare ratings and limits before and after deduplicating waybills to the latest version."""
    duplicate_ids = materialize(
        shipments.groupBy("awb_id").count().filter("count > 1").drop("count")
    )
    latest_waybills = get_latest_waybills(bloom_filter(shipments, duplicate_ids)).join(
        duplicate_ids, "awb_id"
    )
    return compute_correction_impact(shipments, latest_waybills, run, scorecard)


def compute_phone_merge_impact(
    shipments: DataFrame, run: Run, scorecard: Scorecard = DEFAULT_SCORECARD
) -> DataFrame:
    """Compare each phone variant's rating and limit ``alone`` and ``merged`` with its duplicates.

    The rating and limit are null for a view in which the customer is inactive.
    """
    variants = materialize(
        find_phone_variants(shipments).select(CUSTOMER_KEY, "main_phone")
    )
    variant_shipments = lookup_join(shipments, variants, CUSTOMER_KEY, "inner")
    activity = get_customer_activity(
        variant_shipments, "main_phone", "explode(array('alone', 'merged')) AS view"
    )
    rekeyed = activity.withColumn(
        CUSTOMER_KEY, F.expr(f"IF(view = 'merged', main_phone, {CUSTOMER_KEY})")
    )
    ratings = materialize(
        rate_activity(rekeyed, run, scorecard, ["view"])
        .groupBy(CUSTOMER_KEY)
        .agg(*_pivot_by_view(("alone", "merged"), _RATING_AND_LIMIT))
    )
    unmerged = ratings.select(CUSTOMER_KEY, "rating_alone", "limit_alone")
    merged = ratings.selectExpr(
        f"{CUSTOMER_KEY} AS main_phone", "rating_merged", "limit_merged"
    )
    return lookup_join(variants, merged, "main_phone").join(
        unmerged, CUSTOMER_KEY, "left"
    )
