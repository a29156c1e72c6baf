"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from buyerscore.analytics import estimates
from buyerscore.queries import estimates as queries
from buyerscore.queries.shared_sql import ACTIVITY, PRIOR_START, RECENT_START, TODAY
from tests.support import collect_by_key, connect_duckdb


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset large enough to put the sketches in estimation mode."""
    return f"{data_root}/sf0.1"


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_seller_counts(spark, large_dir):
    windows = (
        f">= {RECENT_START}",
        f"BETWEEN {PRIOR_START} AND {RECENT_START}",
        f"<= {TODAY}",
    )
    count_exprs = ", ".join(
        f"if(bool_or(assigned_date {predicate}),"
        f" count(DISTINCT company_id) FILTER (assigned_date {predicate}), NULL)"
        for predicate in windows
    )
    expected = run_reference_sql(
        large_dir,
        f"""SELECT customer_phone, count(*) FILTER (assigned_date >= {RECENT_START}) AS n, {count_exprs}
            FROM {ACTIVITY} WHERE customer_phone IS NOT NULL GROUP BY 1 HAVING n > 0""",
    )
    actual = collect_by_key(queries.approx_seller_counts(spark, large_dir))
    assert len(actual) == len(expected)
    for phone, shipment_count, *seller_counts in expected:
        assert actual[phone].recent_shipments == shipment_count
        assert list(actual[phone][2:]) == [
            n and pytest.approx(n, rel=0.03) for n in seller_counts
        ]


def test_customer_reach(spark, large_dir):
    expected = run_reference_sql(
        large_dir,
        f"""WITH days AS (SELECT assigned_date, count(*) AS n, list(DISTINCT customer_phone) AS seen
                          FROM {ACTIVITY} WHERE customer_phone IS NOT NULL GROUP BY 1)
            FROM days ORDER BY assigned_date""",
    )
    actual = collect_by_key(queries.approx_customer_reach(spark, large_dir))
    assert len(actual) == len(expected)
    last_seen = {}
    for day, shipment_count, phones in expected:
        last_seen.update(dict.fromkeys(phones, day.toordinal()))
        window_start = day.toordinal() - 30
        active_count = sum(last_day >= window_start for last_day in last_seen.values())
        assert actual[day].shipments == shipment_count
        assert actual[day][2:] == pytest.approx(
            (len(phones), active_count, len(last_seen)), rel=0.03
        )


def test_reach_estimate_is_invariant_to_duplicates_and_row_order(spark):
    activity = spark.range(60_000, numPartitions=1).selectExpr(
        "STRING(id % 25000) AS customer_phone",
        "DATE '2024-08-01' + INT(id % 3) AS assigned_date",
        "1 AS shipments",
    )
    perturbed = activity.union(activity).repartition(5, F.xxhash64("customer_phone"))
    expected, actual = (
        estimates.estimate_customer_reach(estimates.daily_summaries(df))
        .drop("shipments")
        .collect()
        for df in (activity, perturbed)
    )
    assert sorted(expected) == sorted(actual)


def test_feature_quantiles(spark, large_dir):
    actual = sorted(queries.approx_feature_quantiles(spark, large_dir).collect())
    assert len(actual) == 6 * 7
    for name in estimates.SCORECARD_FEATURES:
        valid_filter = f"customer_phone IS NOT NULL AND NOT isnan({name})"
        sql = f"SELECT list({name} ORDER BY {name}) FROM customer_features WHERE {valid_filter}"
        ((values,),) = run_reference_sql(large_dir, sql)
        for _, percentile, customer_count, estimate in (
            row for row in actual if row.feature_name == name
        ):
            assert customer_count == len(values) and estimate in values
            assert (
                bisect_left(values, estimate)
                <= (percentile / 100 + 0.001) * customer_count + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (percentile / 100 - 0.001) * customer_count - 1
            )


def test_heavy_hitter_phones(spark, large_dir):
    valid_filter = "shipment_status_id <> 8 AND customer_phone IS NOT NULL"
    exact_counts = dict(
        run_reference_sql(
            large_dir,
            f"SELECT customer_phone, count(*) FROM shipments WHERE {valid_filter} GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    actual = collect_by_key(queries.approx_heavy_phones(spark, large_dir))
    heavy_hitters = {
        phone for phone, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for phone, row in actual.items():
        assert row.total_shipments == total and exact_counts[phone] >= 0.001 * total
        assert row.estimated_shipments == pytest.approx(
            exact_counts[phone], abs=0.00035 * total
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1001 = 0 THEN 'lighter' ELSE STRING(id) END"
        " AS customer_phone",
        "7 AS shipment_status_id",
    )
    assert estimates.find_heavy_hitter_phones(df).collect() == [
        ("", pytest.approx(400, abs=70), 200_000)
    ]
