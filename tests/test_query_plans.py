"""Tests for performance-critical properties of the main physical plans."""

import re

import pytest

from buyerscore import build_features, rate_customers
from buyerscore.operators.scoring import compute_historical_ratings
from buyerscore.queries import catalog
from buyerscore.queries.context import read_activity
from buyerscore.run import monthly_runs
from buyerscore.schemas import HISTORY
from buyerscore.sources.lines import RATING_LINES, validate_lines
from buyerscore.sources.tables import read_input
from tests.builders import RUN
from tests.support import get_physical_plan, session_settings, written_plans

MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def final_plans(spark, no_broadcasts):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, conf):
        yield


@pytest.fixture
def features(spark, data_dir):
    return build_features(read_input(spark, data_dir, "shipments"), RUN)


def get_file_scans(df):
    return [line for line in get_physical_plan(df).splitlines() if "FileScan" in line]


def test_features_use_single_scan_with_predicate_pushdown_and_column_pruning(features):
    (scan,) = get_file_scans(features)
    assert "Not(EqualTo(shipment_status_id,8))" in scan.partition("PushedFilters")[2]
    assert "awb_id" not in scan and "loaded_at" not in scan


def test_shipments_are_partially_aggregated_before_shuffle(features):
    plan = get_physical_plan(features)
    customer_filter, *partial_aggregates = re.findall(r"Exchange .*\n(.*)", plan)
    assert "Filter" in customer_filter and "last_30_days_shipment" in customer_filter
    assert len(partial_aggregates) == 2 and all(
        "partial_sum" in node for node in partial_aggregates
    )
    assert not re.search("Expand|Join|ObjectHashAggregate|SortAggregate", plan)


def test_scoring_adds_no_shuffle(features):
    features_plan, ratings_plan = (
        get_physical_plan(df) for df in (features, rate_customers(features, RUN))
    )
    assert ratings_plan.count("Exchange") == features_plan.count("Exchange")


def test_twelve_monthly_runs_scan_shipments_once(spark, data_dir):
    ratings_df = compute_historical_ratings(
        read_activity(spark, data_dir), monthly_runs(RUN, 12)
    )
    assert (
        len(get_file_scans(ratings_df)) == 1
        and get_physical_plan(ratings_df).count("Exchange") == 2
    )


def test_codegen_methods_stay_within_jit_size_limit(spark, data_dir, features):
    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    for df in (
        rate_customers(features, RUN),
        rate_customers(read_input(spark, data_dir, "customer_features"), RUN),
        compute_historical_ratings(
            read_activity(spark, data_dir), monthly_runs(RUN, 12)
        ).select(*HISTORY.names),
        validate_lines(read_input(spark, data_dir, "rating_lines"), RATING_LINES),
    ):
        code = debug.codegenString(df._jdf.queryExecution().executedPlan())
        method_sizes = [
            int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)
        ]
        assert 0 < max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def get_plans_reading_table(spark, data_dir, query_name, table_name):
    """Return the query's write and result plans that scan the given input table, concatenated."""
    with written_plans(spark) as plans:
        plans.append(get_physical_plan(catalog()[query_name](spark, data_dir)))
    return "".join(plan for plan in plans if f"/{table_name}.parquet" in plan)


@pytest.mark.parametrize(
    ("name", "table", "reads", "shuffles"),
    [
        ("dedupe_shipments", "shipments", 1, 1),
        ("enrich_features", "shipments", 1, 1),
        ("incremental_feature_refresh", "shipments", 1, 0),
        ("rating_report", "rating_history", 1, 3),
        ("daily_rating_run", "shipments", 1, 3),
        ("rate_at_request_time", "shipments", 1, 1),
    ],
)
def test_scan_and_shuffle_counts_for_largest_input(
    spark, data_dir, name, table, reads, shuffles
):
    plans = get_plans_reading_table(spark, data_dir, name, table)
    assert (plans.count(f"/{table}.parquet"), plans.count("- Exchange ")) == (
        reads,
        shuffles,
    )


@pytest.mark.parametrize(
    ("name", "whole_scans"),
    [
        ("late_shipment_impact", 1),
        ("detect_rating_gaming", 0),
        ("rerate_corrected_customers", 0),
        ("repeat_shipment_impact", 1),
    ],
)
def test_shipment_scans_filter_out_unaffected_customers(
    spark, data_dir, name, whole_scans
):
    plans = get_plans_reading_table(spark, data_dir, name, "shipments")
    filtered_scans = re.findall(
        r"Filter .*xxhash64(?:.*\n(?!.*FileScan))*.*\n.*/shipments.parquet", plans
    )
    assert (
        plans.count("/shipments.parquet") - len(filtered_scans) == whole_scans
        and filtered_scans
    )


def test_customer_lookup_pushes_down_phone_filter(spark, data_dir):
    ratings_df = catalog()["rate_active_customers"](
        spark, data_dir, phones=["0000000000"]
    )
    (scan,) = get_file_scans(ratings_df)
    assert "EqualTo(customer_phone,0000000000)" in scan and ratings_df.count() == 1
