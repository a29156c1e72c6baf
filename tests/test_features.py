"""Tests that compare the feature table with hand-computed and brute-force results."""

import random
from datetime import date, datetime, time
from statistics import mean

import pytest

from buyerscore import Run, build_features, rate_customers
from buyerscore.operators.feature_blocks import assemble_features
from buyerscore.operators.features import (
    build_features_as_of,
    build_historical_features,
)
from buyerscore.operators.shipments import normalize_dates, get_shipment_activity
from buyerscore.plans.incremental import ActivityState
from buyerscore.schemas import FEATURES, STRING, build_schema
from buyerscore.sources.tables import create_small_dataframe
from tests.builders import RUN, shipment, shipments
from tests.support import assert_same_rows, collect_by_key

JULY_RUN = Run(date(2001, 7, 31), time(0))

WORKED_EXAMPLE = [
    shipment("a", "2001-07-31 09:00"),
    shipment("a", "2001-07-31 18:00", company_id=2, shipment_total=200.0, cod=1),
    shipment("a", "2001-07-26", shipment_total=300.0, is_return=1),
    shipment("a", "2001-07-20", shipment_total=400.0),
    shipment("a", "2001-07-01", company_id=3, shipment_total=500.0),
    shipment("a", "2001-01-31", shipment_total=600.0, cod=1),
    shipment("a", "2001-01-30", shipment_total=700.0),
    shipment("a", "2001-07-30", company_id=9, shipment_status_id=8),
    shipment("a", "2001-07-29", company_id=9, shipment_status_id=None),
    shipment("a", None, company_id=9),
    shipment("a day too early", "2001-06-30 23:59:59"),
    shipment("future", "2001-08-02", shipment_total=50.0),
    shipment(
        "blank",
        "2001-07-21",
        company_id=None,
        shipment_total=None,
        is_return=None,
        cod=None,
    ),
    shipment(None, "2001-07-15", shipment_total=80.0),
    shipment(None, "2001-05-15"),
]


def generate_random_shipments(seed, num_customers=60, num_rows=900):
    rng = random.Random(seed)
    return [
        shipment(
            str(int(num_customers * rng.random() ** 3)),
            rng.randrange(-5, 300),
            company_id=rng.randrange(8),
            is_return=rng.randrange(2),
            cod=rng.randrange(2),
        )
        for _ in range(num_rows)
    ]


def test_worked_example_features(spark):
    timestamp = datetime(2001, 7, 31, 5, 30)
    null_prior = [None] * 9
    lifetime = (7, 2800.0, date(2001, 1, 30))
    prior = (2, date(2001, 7, 1), 2, 1100.0, 0, 1, 3, 1800.0, 75.5)
    expected = [
        (
            "a",
            date(2001, 7, 31),
            5,
            3,
            1500.0,
            1,
            4,
            *lifetime,
            5.33,
            *prior,
            timestamp,
        ),
        (
            "future",
            date(2001, 8, 2),
            1,
            1,
            50.0,
            0,
            1,
            None,
            None,
            None,
            -2.0,
            *null_prior,
            timestamp,
        ),
        ("blank", date(2001, 7, 21), 1, 0, None, 0, 0, 1, None, date(2001, 7, 21), 10.0)
        + (*null_prior, timestamp),
        (
            None,
            date(2001, 7, 15),
            1,
            1,
            80.0,
            0,
            1,
            None,
            None,
            None,
            None,
            *null_prior,
            timestamp,
        ),
    ]
    df = shipments(spark, WORKED_EXAMPLE)
    assert_same_rows(build_features(df, JULY_RUN), expected)
    assert_same_rows(assemble_features(get_shipment_activity(df), JULY_RUN), expected)


def test_worked_example_ratings(spark):
    ratings = rate_customers(
        build_features(shipments(spark, WORKED_EXAMPLE), JULY_RUN), JULY_RUN
    )
    columns = (
        "age",
        "last_5months_age",
        "rating_30days",
        "rating_5months",
        "customer_rating",
    )
    assert_same_rows(
        ratings.select("customer_phone", *columns),
        [
            ("a", 182, 152, 3.95, 1.9125, 3.74625),
            ("future", None, None, 0.625, None, 0.625),
            ("blank", 10, -20, 1.375, None, 1.375),
        ],
    )


def test_recency_matches_brute_force_across_window_boundaries(spark):
    rng = random.Random(5)
    days_by_phone = {f"alone {day}": [0, day] for day in range(-3, 190)}
    days_by_phone |= {f"run {day}": [0, *range(day, day + 4)] for day in range(-3, 190)}
    days_by_phone |= {
        f"mixed {n}": [3, *rng.sample(range(-200, 190), 5)] for n in range(100)
    }
    rows = [
        shipment(phone, day)
        for phone, offsets in days_by_phone.items()
        for day in offsets
    ]

    def compute_recency(gaps):
        return round(mean(sorted(gaps)[:3]), 2) if gaps else None

    features = collect_by_key(build_features(shipments(spark, rows), RUN))
    for phone, offsets in days_by_phone.items():
        actual = features[phone]
        assert actual.last_30_days_recency == compute_recency(
            {day for day in offsets if day <= 30}
        )
        assert actual.last_5months_recency == compute_recency(
            {d - 30 for d in offsets if 30 <= d <= 184}
        )


def test_features_are_invariant_to_row_order_partitioning_and_invalid_rows(spark):
    rows = generate_random_shipments(1)
    invalid_rows = [
        row | {"shipment_status_id": status}
        for row in rows[:50]
        for status in (8, None)
    ]
    perturbed = shipments(spark, invalid_rows + rows[::-1]).repartition(13)
    assert_same_rows(
        build_features(perturbed, RUN), build_features(shipments(spark, rows), RUN)
    )


def test_historical_features_match_point_in_time_daily_runs(spark):
    df = shipments(spark, generate_random_shipments(2))
    runs = [RUN.days_earlier(days) for days in (0, 1, 45)]
    columns = [name for name in FEATURES.names if "company_count" not in name]
    historical_df = build_historical_features(get_shipment_activity(df), runs)
    for run in runs:
        as_of_df = df.filter(df.assigned_date_time.cast("date") <= run.as_of)
        expected = build_features(as_of_df, run).select(columns).collect()
        assert_same_rows(
            historical_df.filter(historical_df.as_of == run.as_of).select(columns),
            expected,
        )
        assert_same_rows(
            build_features_as_of(get_shipment_activity(df), run).select(columns),
            expected,
        )


def test_incremental_state_matches_full_recompute_across_run_dates_and_compactions(
    spark, tmp_path
):
    rows = generate_random_shipments(3)
    for batch_id, days_back in enumerate((90, 40, 1, 0)):
        state = ActivityState(spark, str(tmp_path), max_parts=2)
        batch_df = shipments(spark, rows[batch_id::4])
        assert state.take_in(str(batch_id), batch_df, RUN.days_earlier(days_back))
    assert len(state.table.latest().parts) == 2
    assert not state.take_in("0", shipments(spark, rows[0::4]), RUN)
    for run in (RUN, RUN.days_later(20)):
        assert_same_rows(
            state.features(run), build_features(shipments(spark, rows), run)
        )
    with pytest.raises(ValueError, match="folded"):
        state.features(RUN.days_earlier(10))


def test_invalid_dates_raise_when_strict_and_become_null_otherwise(spark):
    raw_df = create_small_dataframe(
        spark, [["2024-02-29"], ["2023-02-29"], ["soon"]], build_schema(day=STRING)
    )
    lenient_df = normalize_dates(raw_df, ["day"], strict=False)
    assert [row.day for row in lenient_df.collect()] == [date(2024, 2, 29), None, None]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        normalize_dates(raw_df, ["day"]).collect()
