"""Tests for benefit limit drawdown and scorecard gaming detection."""

import random
from collections import defaultdict

import pytest

from buyerscore.analytics.gaming import detect_gaming
from buyerscore.operators.benefits import draw_down_limits
from tests.builders import (
    RUN,
    days_ago,
    history,
    make_benefit_requests,
    shipment,
    shipments,
    stored_rating,
)
from tests.support import collect_by_key, written_plans


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("queue_length", [8, 1000])
def test_drawdown_matches_sequential_processing(spark, queue_length):
    rng = random.Random(4)
    limits = {"hot": 60.0, "small": 0.6, "none": None, "negative": -5.0}
    phones = [*limits, "hot", "hot", "unrated"]
    amounts = [0.1, 0.2, 0.3, 4.0, 9.5, 25.0, 70.0]
    requests = [
        (
            request_id,
            rng.choice(phones),
            days_ago(rng.randrange(5)),
            rng.choice(amounts),
        )
        for request_id in range(300)
    ]
    used, expected = defaultdict(float), {}
    for request_id, phone, _, amount in sorted(
        requests, key=lambda request: (request[2], request[0])
    ):
        is_granted = used[phone] + amount <= (limits.get(phone) or 0)
        used[phone] += amount * is_granted
        expected[request_id] = (is_granted, used[phone])

    ratings = [
        stored_rating(phone, 4.0, benefit_limit=limit)
        for phone, limit in limits.items()
    ]
    actual = draw_down_limits(
        make_benefit_requests(spark, requests * 2),
        history(spark, ratings),
        queue_length,
    )
    assert {
        n: (row.is_granted, row.granted_so_far)
        for n, row in collect_by_key(actual).items()
    } == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_drawdown_pass_count_does_not_grow_with_queue_length(spark):
    history_df = history(spark, [stored_rating("hot", 4.0, benefit_limit=1500.0)])
    write_counts = []
    for count in 1500, 120_000:
        amounts = [0.01 if i % 50 else 0.25 for i in range(count)]
        requests_df = make_benefit_requests(
            spark, [(n, "hot", days_ago(1), a) for n, a in enumerate(amounts)]
        )
        used, expected = 0.0, []
        for amount in amounts:
            is_granted = used + amount <= 1500
            used += amount * is_granted
            expected.append((is_granted, used))
        with written_plans(spark) as plans:
            actual = draw_down_limits(requests_df, history_df).orderBy("request_id")
        assert actual.select("is_granted", "granted_so_far").collect() == expected
        write_counts.append(len(plans))
    assert (
        sum(is_granted for is_granted, _ in expected) > 100_000
        and write_counts[0] == write_counts[1]
    )


def test_gaming_flags_small_order_bursts_and_large_outliers_but_not_legitimate_buyers(
    spark,
):
    def make_orders(phone, days, total, **overrides):
        return [shipment(phone, day, shipment_total=total, **overrides) for day in days]

    burst_days = (14, 13, 13, 11, 8)
    rows = [
        *make_orders("pads and cashes in", burst_days, 20.0),
        *make_orders("pads", burst_days, 20.0),
        *make_orders("pads", range(40, 180, 5), 900.0),
        *make_orders("props up", range(2, 170, 7), 300.0),
        *make_orders("props up", [10], 30_000.0),
        *make_orders("pads but is badly rated", burst_days, 20.0),
        *make_orders("pays small orders in cash", burst_days, 20.0, cod=1),
        *make_orders("buys small things now and then", range(0, 170, 6), 20.0),
        *make_orders("shared by many", burst_days, 20.0),
        *make_orders("shared by many", range(30), 900.0),
    ]
    ratings = [
        stored_rating(
            phone, 2.0 if "badly" in phone else 4.5, days_ago(1), benefit_limit=500.0
        )
        for phone in {row["customer_phone"] for row in rows}
    ]
    requests = [
        (1, "pads and cashes in", days_ago(3), 480.0),
        (2, "pads", days_ago(25), 480.0),
    ]
    tables = (
        shipments(spark, rows),
        history(spark, ratings),
        make_benefit_requests(spark, requests),
    )
    flagged = collect_by_key(detect_gaming(*tables, RUN))
    assert {phone: row.signals for phone, row in flagged.items()} == {
        "pads and cashes in": "tiny_prepaid_burst,sudden_volume,large_request",
        "pads": "tiny_prepaid_burst",
        "props up": "one_large_order",
    }
    most_suspicious = flagged["pads and cashes in"]
    evidence = (
        most_suspicious.burst_orders,
        most_suspicious.pattern_start,
        most_suspicious.largest_later_request,
    )
    assert evidence == (5, days_ago(14).date(), 480.0)
    assert most_suspicious.suspicion_score > flagged["pads"].suspicion_score
