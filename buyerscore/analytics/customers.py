"""Customer analytics: lifetime value, daily active counts and phone number quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.distributed.skew import lookup_join
from buyerscore.functions.fields import canonical_phone
from buyerscore.operators.shipments import (
    flag_windows,
    filter_known_customers,
    filter_lifetime_window,
)
from buyerscore.operators.spells import (
    aggregate_activity_blocks,
    merge_blocks_into_spells,
)
from buyerscore.run import Run
from buyerscore.schemas import CUSTOMER_KEY


def summarize_customer_lifetime(activity: DataFrame, run: Run) -> DataFrame:
    """Aggregate lifetime shipments, revenue and sellers per customer, including inactive ones."""
    agg_specs = {
        "shipments_ltv": ("sum", "shipments"),
        "revenue_ltv": ("sum", "value"),
        "first_shipment_date": ("min", "assigned_date"),
        "last_shipment_date": ("max", "assigned_date"),
        "last_5months_shipments_ltv": ("sum", "IF(in_prior_lifetime, shipments, NULL)"),
        "last_5months_revenue_ltv": ("sum", "IF(in_prior_lifetime, value, NULL)"),
    }
    agg_exprs = [
        F.expr(f"{func}({source}) AS {name}")
        for name, (func, source) in agg_specs.items()
    ]
    agg_exprs.insert(2, F.count_distinct("company_id").alias("sellers"))
    lifetime_activity = filter_lifetime_window(
        filter_known_customers(activity), run.as_of
    )
    return flag_windows(lifetime_activity, run).groupBy(CUSTOMER_KEY).agg(*agg_exprs)


def count_daily_active_customers(activity: DataFrame, run: Run) -> DataFrame:
    """Count active, newly active and lapsed customers for each day up to the run date.

    Each activity spell emits a +1 and a -1 event, and the active count is their cumulative sum.
    The sum uses an unpartitioned window, but its input has at most one row per calendar day.
    """
    run_date = F.lit(run.as_of)
    date_window = Window.orderBy("day")
    return (
        merge_blocks_into_spells(
            aggregate_activity_blocks(filter_lifetime_window(activity, run.as_of))
        )
        .selectExpr(
            "stack(2, first_date, 1, date_add(active_until, 1), -1) AS (day, change)"
        )
        .filter(F.col("day") <= run_date)
        .groupBy("day")
        .agg(
            F.expr("count_if(change > 0) AS entered"),
            F.expr("count_if(change < 0) AS lapsed"),
        )
        .withColumn(
            "active_customers", F.sum(F.expr("entered - lapsed")).over(date_window)
        )
        .withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), run_date),
        )
        .withColumn("as_of", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "as_of",
            "active_customers",
            "IF(as_of = day, entered, 0) AS entered",
            "IF(as_of = day, lapsed, 0) AS lapsed",
        )
    )


def find_most_shared_phones(activity: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank phones by distinct seller count to identify placeholder and shared numbers.

    Daily statistics are computed only for the ``top_n`` highest-ranked phones.
    """
    activity = filter_known_customers(activity).select(
        CUSTOMER_KEY, "assigned_date", "company_id", "shipments"
    )
    sort_order = [F.desc("sellers"), F.desc("shipments"), F.asc(CUSTOMER_KEY)]
    seller_count = F.count_distinct("company_id").alias("sellers")
    top_phones = materialize(
        activity.groupBy(CUSTOMER_KEY)
        .agg(seller_count, F.sum("shipments").alias("shipments"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("phone_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select(CUSTOMER_KEY, "phone_rank", "sellers", "shipments")
    )
    daily_stats = (
        lookup_join(
            activity, top_phones.select(CUSTOMER_KEY), CUSTOMER_KEY, "left_semi"
        )
        .groupBy(CUSTOMER_KEY, "assigned_date")
        .agg(seller_count)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count("*").alias("active_days"),
            F.max("sellers").alias("busiest_day_sellers"),
        )
    )
    return top_phones.join(daily_stats, CUSTOMER_KEY)


def find_phone_variants(shipments: DataFrame) -> DataFrame:
    """Find variants of the same canonical phone number, with the most frequent as ``main_phone``."""
    variants = materialize(
        shipments.groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("shipments"))
        .withColumn("canonical_phone", canonical_phone(CUSTOMER_KEY))
    ).filter("canonical_phone IS NOT NULL")
    variant_groups = (
        variants.groupBy("canonical_phone")
        .agg(
            F.count("*").alias("spellings"),
            F.expr(
                f"min_by({CUSTOMER_KEY}, (-shipments, {CUSTOMER_KEY})) AS main_phone"
            ),
        )
        .filter("spellings > 1")
    )
    return lookup_join(variants, variant_groups, "canonical_phone", "inner").select(
        CUSTOMER_KEY, "canonical_phone", "spellings", "shipments", "main_phone"
    )
