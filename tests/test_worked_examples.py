"""Query tests on small tables, with expected results calculated by hand, independently of any SQL.

A new customer whose recent shipments are all prepaid, not returned and under ten days old is rated
1.375 with one shipment, 3.25 with two or three, and 3.875 with four or five.
"""

from datetime import time
from math import log

import pytest

from buyerscore.queries import catalog
from tests.awkward_data import write_tables
from tests.builders import days_ago, shipment, stored_rating
from tests.support import assert_same_rows


def day(days_back):
    return days_ago(days_back).date()


def make_snapshot(phone, rating, updated_at):
    category = {4.5: "Good", 3.5: "Fine", 0.5: "Bad"}.get(rating)
    bin_label = rating and f"({int(rating)}, {int(rating) + 1}]"
    return stored_rating(
        phone, rating, updated_at, rating_category=category, bins_rating=bin_label
    )


# There was no run three days ago, and there were two runs four days ago.
SNAPSHOTS = [
    make_snapshot("a", 4.5, days_ago(5)),
    make_snapshot("a", 0.5, days_ago(4)),
    *[make_snapshot("a", 3.5, days_ago(4, time(23)))] * 2,
    make_snapshot("a", 3.5, days_ago(2)),
    make_snapshot("b", 4.5, days_ago(5)),
    make_snapshot("b", 4.5, days_ago(4)),
    make_snapshot("c", None, days_ago(2)),
    make_snapshot("unstamped", 0.5, None),
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, **tables):
        write_tables(str(tmp_path), {"rating_snapshots": SNAPSHOTS} | tables)
        return catalog()[query_name](spark, str(tmp_path))

    return run_query


def test_daily_rating_drift(ask):
    second_day_drift = 0.2 * log(3) + 0.2 * log(5 / 3)
    third_day_drift = 4 * 0.025 * log(1.25) + 0.075 * log(1.25) + 0.175 * log(2.4)
    expected = [
        (day(5), 2, 4.5, None),
        (day(4), 2, 4.0, second_day_drift),
        (day(2), 1, 3.5, third_day_drift),
    ]
    assert_same_rows(ask("daily_rating_drift"), expected)


def test_daily_category_flows(ask):
    flows = {
        4: ["Good Fine", "Good Good"],
        2: ["Fine Fine", "Good absent", "absent unknown"],
    }
    expected = [
        (day(days_back), *flow.split(), 1)
        for days_back in flows
        for flow in flows[days_back]
    ]
    assert_same_rows(ask("daily_category_flows"), expected)


def test_customer_rating_trend(ask):
    expected = [
        ("a", 3, 4.5, 3.5, 3.5, 4.5, 11.5 / 3, 1.0),
        ("b", 2, 4.5, 4.5, 4.5, 4.5, 4.5, 0.0),
    ]
    assert_same_rows(ask("customer_rating_trend"), expected)


def test_project_rating_distribution(ask):
    actual_df = ask("project_rating_distribution").filter(
        "days_ahead <= 7 AND projected_share > 0"
    )
    assert_same_rows(actual_df, [(0, "(3, 4]", 1.0), (7, "(3, 4]", 1.0)])
    earlier_snapshots = [row for row in SNAPSHOTS if row["updated_at"] != days_ago(2)]
    actual_df = ask("project_rating_distribution", rating_snapshots=earlier_snapshots)
    expected_decay = [(0, "(4, 5]", 1 / 2), (7, "(4, 5]", 1 / 256)]
    assert_same_rows(
        actual_df.filter("days_ahead <= 7 AND rating_bin = '(4, 5]'"), expected_decay
    )


def test_compact_rating_snapshots(ask):
    actual_df = ask("compact_rating_snapshots").filter(
        "customer_phone IN ('a', 'unstamped')"
    )
    expected = [(day(5), 4.5, 0), (day(4), 3.5, 2), (day(2), 3.5, 0)]
    assert_same_rows(
        actual_df.select("snapshot_date", "customer_rating", "rows_removed"), expected
    )


def test_category_validity_periods(ask):
    expected = [
        ("a", day(5), day(4), "Good", 1),
        ("a", day(4), None, "Fine", 2),
        ("b", day(5), None, "Good", 2),
        ("c", day(2), None, None, 1),
    ]
    assert_same_rows(ask("category_validity_periods"), expected)


CORRUPTED_HISTORY = [
    make_snapshot("a", 4.5, days_ago(5)),
    make_snapshot("b", 3.5, days_ago(4)) | {"rating_category": "fine"},
    stored_rating("unstamped", None, rating_category="Fine"),
    make_snapshot("d", 0.5, days_ago(1)) | {"customer_rating": -0.5},
]


def test_audit_rating_history(ask):
    defects = {
        "a": "stale wrong_limit",
        "b": "wrong_category",
        "c": "lost",
        "d": "out_of_range wrong_bin",
        "unstamped": "no_rating no_stamp",
    }
    expected = [
        (phone, defect) for phone, names in defects.items() for defect in names.split()
    ]
    assert_same_rows(
        ask("audit_rating_history", rating_history=CORRUPTED_HISTORY), expected
    )


def test_restore_history_from_snapshots(ask):
    actual_df = ask("restore_history_from_snapshots", rating_history=CORRUPTED_HISTORY)
    expected = {"a": 3.5, "b": 3.5, "c": None, "d": -0.5, "unstamped": None}
    assert_same_rows(
        actual_df.select("customer_phone", "customer_rating"), list(expected.items())
    )


def test_rescore_stored_history(ask):
    features = {
        "last_30_days_shipment": 20,
        "last_30_days_recency": 2.0,
        "last_30_days_pop": 0.6,
        "loyalty": 400,
        "shipments_ltv": 50,
        "last_30_days_value": 8000.0,
        "rps": 400.0,
    }
    history_rows = [
        make_snapshot("a", 3.5, None) | features,
        make_snapshot("without a count", 3.5, None),
    ]
    actual_df = ask("rescore_stored_history", rating_history=history_rows)
    assert_same_rows(actual_df, [("a", 3.5, 3.75 * 1.25, "Good", 0.6 * 400, True)])


def test_rating_reason_codes(ask):
    features = {
        "customer_phone": "a",
        "last_30_days_shipment": 4,
        "last_30_days_recency": 1.0,
        "last_30_days_prepaid_orders": 0,
        "last_30_days_is_return_shipment": 4,
        "shipments_ltv": 4,
    }
    actual_df = ask("rating_reason_codes", customer_features=[features])
    assert_same_rows(actual_df, [("a", 1, "returns", 1.0), ("a", 2, "prepaid", 0.625)])


def test_backtest_ratings(ask):
    rows = [shipment(phone, 33) for phone in ("once", "twice", "twice", "gone", "gone")]
    rows += [
        shipment("twice", 30, is_return=1),
        shipment("twice", 1),
        shipment("twice", 0),
    ]
    expected = [
        ("Bad", "(1, 2]", 1, 0, 0, 0, 0.0, None),
        ("Fine", "(3, 4]", 2, 1, 2, 1, 100.0, 0.5),
    ]
    assert_same_rows(
        ask("backtest_ratings", shipments=[*rows, shipment("new", 9)]), expected
    )


def test_late_shipment_impact(ask):
    late_arrival = {"loaded_at": days_ago(30, time(0))}
    rows = [
        shipment("a", 33),
        shipment("on time", 33),
        shipment("inactive", 99, **late_arrival),
    ]
    rows += [
        shipment("a", 33, **late_arrival),
        shipment("unknown then", 33, **late_arrival),
    ]
    expected = [
        ("a", 1, 1.375, "Bad", 3.25, "Fine"),
        ("unknown then", 1, None, None, 1.375, "Bad"),
    ]
    assert_same_rows(ask("late_shipment_impact", shipments=rows), expected)


def test_rerate_corrected_customers(ask):
    rows = [
        shipment(phone, 2, awb_id=n) for n, phone in enumerate(["a", "a", "untouched"])
    ]
    feed = [
        {
            "line_id": 1,
            "file_name": "f",
            "raw_line": "1|b|2024-08-30 10:00:00|1|100|0|0|7",
        }
    ]
    actual_df = ask("rerate_corrected_customers", shipments=rows, shipment_feed=feed)
    assert_same_rows(
        actual_df, [("a", 3.25, 1.375, None, None), ("b", None, 1.375, None, None)]
    )


def test_repeat_shipment_impact(ask):
    rows = [shipment("a", 2, awb_id=n) for n in (1, 1, 1, 2)] + [
        shipment("b", 2, awb_id=3)
    ]
    actual_df = ask("repeat_shipment_impact", shipments=rows)
    assert_same_rows(actual_df, [("a", 3.875, 3.25, None, None)])


PHONE_VARIANT_SHIPMENTS = [
    shipment(phone, 2) for phone in ["0123456789"] * 3 + ["+1 012-3456789", "123456789"]
]


def test_group_phone_spellings(ask):
    expected = [
        ("0123456789", "0123456789", 2, 3, True),
        ("+1 012-3456789", "0123456789", 2, 1, False),
    ]
    assert_same_rows(
        ask("group_phone_spellings", shipments=PHONE_VARIANT_SHIPMENTS), expected
    )


def test_rate_merged_spellings(ask):
    actual_df = ask("rate_merged_spellings", shipments=PHONE_VARIANT_SHIPMENTS)
    assert_same_rows(
        actual_df.select("rating_alone", "rating_merged"),
        [(3.25, 3.875), (1.375, 3.875)],
    )


SELLER_SHIPMENTS = [
    shipment("a", 32, company_id=1),
    shipment("a", 0, company_id=1, cod=1),
    shipment("a", 0, company_id=2, shipment_total=None),
    shipment("a", 0, company_id=3, shipment_status_id=8),
    shipment("b", 31, company_id=None),
    shipment("c", -1, company_id=1),
    shipment(None, 1, company_id=1),
]


def test_customer_lifetime_value(ask):
    expected = [
        ("a", 3, 200.0, 2, day(32), day(0), 1, 100.0),
        ("b", 1, 100.0, 0, day(31), day(31), 1, 100.0),
    ]
    assert_same_rows(
        ask("customer_lifetime_value", shipments=SELLER_SHIPMENTS), expected
    )


def test_rolling_active_customers(ask):
    changes = {32: (1, 1, 0), 31: (2, 1, 0), 1: (2, 1, 1), 0: (2, 1, 1)}
    expected = [
        (day(days_back), *changes.get(days_back, (2, 0, 0))) for days_back in range(33)
    ]
    assert_same_rows(
        ask("rolling_active_customers", shipments=SELLER_SHIPMENTS), expected
    )


def test_top_shared_phones(ask):
    expected = [("a", 1, 2, 3, 2, 2), ("c", 2, 1, 1, 1, 1), ("b", 3, 0, 1, 1, 0)]
    assert_same_rows(ask("top_shared_phones", shipments=SELLER_SHIPMENTS), expected)


def test_seller_customer_mix(ask):
    actual_df = ask(
        "seller_customer_mix",
        shipments=SELLER_SHIPMENTS,
        rating_history=[make_snapshot("a", 0.5, None)],
    )
    assert_same_rows(
        actual_df, [(1, 3, 2, 0, 0, 1, 1, 100.0), (2, 1, 1, 0, 0, 1, 0, 0.0)]
    )


def test_rate_at_request_time(ask):
    rows = [
        shipment("a", 32),
        shipment("a", 2, loaded_at=days_ago(2, time(12))),
        shipment("a", -4, loaded_at=days_ago(1, time(12))),
    ]
    request_times = [
        days_ago(33),
        days_ago(2),
        days_ago(2, time(12)),
        days_ago(1),
        days_ago(0),
        None,
    ]
    requests = [
        {"request_id": n, "customer_phone": "a", "requested_at": ts}
        for n, ts in enumerate(request_times)
    ]
    actual_df = ask(
        "rate_at_request_time", shipments=rows, benefit_requests=requests * 2
    )
    unrated = [(0, None, None), (5, None, None)]
    expected = [*unrated, (1, 1, 30.0), (2, 2, 15.0), (3, 1, 1.0), (4, 2, -1.0)]
    columns = "request_id", "last_30_days_shipment", "last_30_days_recency"
    assert_same_rows(actual_df.select(*columns), expected)
