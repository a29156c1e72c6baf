"""Tests for the scorecard: worked examples, both sides of every threshold, and invariants."""

from dataclasses import replace
from datetime import timedelta
from math import inf, nan, nextafter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerscore import Scorecard, build_features, rate_customers
from buyerscore.functions import scoring as rules
from buyerscore.schemas import DOUBLE, FEATURES, SchemaError, build_schema
from buyerscore.scorecard import DEFAULT_SCORECARD, StepFunction, Weights
from buyerscore.sources.tables import create_small_dataframe
from tests.builders import RUN, shipment, shipments, table
from tests.support import assert_same_rows

# Features per window: (shipments, prepaid, returns, recency, lifetime shipments, loyalty days).
STRONG_FEATURES = (25, 25, 0, 2, 60, 469)
NULL_FEATURES = (None,) * 6

# Each case lists its inputs (age in days, recent features, prior features, recent value), followed
# by the expected outputs (recent score, prior score, rating, benefit limit).
CASES = {
    "capped": (500, (20, 20, 0, 1, 80, 500), STRONG_FEATURES, 100000, 5, 5, 5, 2000),
    "fifth tier": (500, (20, 20, 0, 1, 80, 500), STRONG_FEATURES, 20000, 5, 5, 5, 700),
    "fourth tier": (
        500,
        (20, 14, 0, 1, 80, 500),
        STRONG_FEATURES,
        20000,
        4.6875,
        5,
        4.75,
        600,
    ),
    "third tier": (
        500,
        (16, 10, 0, 1, 76, 500),
        STRONG_FEATURES,
        16000,
        4.46875,
        5,
        4.575,
        500,
    ),
    "second tier": (
        500,
        (6, 4, 0, 1, 66, 500),
        STRONG_FEATURES,
        6000,
        4.03125,
        5,
        4.225,
        400,
    ),
    "not demoted at 0.8": (
        500,
        (20, 20, 16, 1, 80, 500),
        STRONG_FEATURES,
        20000,
        4,
        5,
        4.2,
        300,
    ),
    "low-volume blend": (
        500,
        (3, 2, 0, 1, 63, 500),
        STRONG_FEATURES,
        3000,
        4.140625,
        5,
        4.2265625,
        300,
    ),
    "no value": (
        500,
        (6, 4, 0, 1, 66, 500),
        STRONG_FEATURES,
        None,
        4.03125,
        5,
        4.225,
        1000,
    ),
    "NaN value": (
        500,
        (6, 4, 0, 1, 66, 500),
        STRONG_FEATURES,
        nan,
        4.03125,
        5,
        4.225,
        1000,
    ),
    "prior alone, demoted": (
        500,
        (1, 1, 1, 5, 61, 495),
        STRONG_FEATURES,
        2000,
        1.5,
        5,
        4,
        200,
    ),
    "one in each": (
        90,
        (1, 0, 0, 15, 2, 75),
        (1, 0, 0, 60, 1, 0),
        100,
        1.25,
        1.0625,
        1.25,
        None,
    ),
    "half returned, few": (
        20,
        (4, 4, 2, 10, 4, 15),
        NULL_FEATURES,
        400,
        3.875,
        None,
        3.875,
        None,
    ),
    "half returned, many": (
        20,
        (6, 6, 3, 10, 6, 15),
        NULL_FEATURES,
        600,
        2.625,
        None,
        2.625,
        None,
    ),
    "floored": (200, (1, 0, 1, 25, 2, 175), NULL_FEATURES, 100, -0.1, None, 0, None),
    "no recency": (
        20,
        (2, 2, 0, None, 2, 15),
        NULL_FEATURES,
        200,
        None,
        None,
        None,
        None,
    ),
    "NaN recency": (
        20,
        (2, 2, 0, nan, 2, 15),
        NULL_FEATURES,
        200,
        None,
        None,
        None,
        None,
    ),
}


def make_feature_row(phone, age_days, recent_features, prior_features, recent_value):
    first_date = RUN.as_of - timedelta(days=age_days)
    row = {
        "customer_phone": phone,
        "first_shipment_date": first_date,
        "last_30_days_value": recent_value,
    }
    for window, tenure_prefix, window_features in (
        ("last_30_days", "", recent_features),
        ("last_5months", "last_5months_", prior_features),
    ):
        count, prepaid, returns, recency, lifetime_count, loyalty_days = window_features
        row |= {
            f"{window}_shipment": count,
            f"{window}_prepaid_orders": prepaid,
            f"{window}_is_return_shipment": returns,
            f"{window}_recency": recency,
            f"{tenure_prefix}shipments_ltv": lifetime_count,
            f"{tenure_prefix}last_assigned_date": count
            and first_date + timedelta(days=loyalty_days),
        }
    return row


@pytest.fixture
def cases(spark):
    return table(
        spark,
        FEATURES,
        [make_feature_row(name, *case[:4]) for name, case in CASES.items()],
    )


def next_float_above(bound):
    return nextafter(bound, inf)


def next_float_below(bound):
    return nextafter(bound, -inf)


def test_ratings_match_worked_examples(cases):
    output_columns = (
        "rating_30days",
        "rating_5months",
        "customer_rating",
        "benefit_limit",
    )
    ratings_df = rate_customers(cases, RUN).select("customer_phone", *output_columns)
    assert_same_rows(ratings_df, [(name, *case[4:]) for name, case in CASES.items()])


# Each entry is (rule, extra arguments, {expected result: input values}).
THRESHOLDS = [
    (rules.volume_segment, (), {None: [None], "low": [0, 5], "high": [6]}),
    (
        rules.volume_factor,
        (),
        {
            0: [None, 0, 1],
            0.75: [2, 3],
            1: [4, 5, 20],
            0.7: [6, 10],
            0.8: [11, 15],
            0.9: [16, 19],
        },
    ),
    (
        rules.recency_factor,
        (),
        {
            None: [None],
            1: [-3, 10],
            0.8: [next_float_above(10), 20],
            0.6: [next_float_above(20), 30],
            0.5: [next_float_above(30)],
        },
    ),
    (
        rules.prepaid_factor,
        (),
        {
            None: [None],
            0.5: [0.5],
            0.75: [next_float_above(0.5), 0.7],
            1: [next_float_above(0.7)],
        },
    ),
    (
        rules.loyalty_factor,
        (),
        {0.5: [None, 90], 0.6: [91, 180], 0.8: [181, 364], 1: [365]},
    ),
    (
        rules.lifetime_factor,
        (),
        {0: [None, 0], 0.6: [1, 9], 0.7: [10, 19], 0.8: [20, 49], 1: [50]},
    ),
    (
        rules.age_decay,
        ("49",),
        {1: [None, 89, 90], 0.8: [91, 180], 0.6: [181, 365], 0.4: [366]},
    ),
    (rules.age_decay, ("50",), {1: [91, 366]}),
    (rules.age_decay, ("NULL",), {1: [366]}),
    (
        rules.return_penalty,
        ("6",),
        {0: [None, 0.4], 0.5: [next_float_above(0.4), next_float_below(0.8)], 1: [0.8]},
    ),
    (
        rules.return_penalty,
        ("5",),
        {
            0: [None, 0.55],
            0.5: [next_float_above(0.55), next_float_below(0.8)],
            1: [0.8],
        },
    ),
    (
        rules.demote_high_returns,
        ("0.81D",),
        {None: [None], 3: [4], next_float_below(4): [next_float_below(4)]},
    ),
    (rules.demote_high_returns, ("0.8D",), {4: [4]}),
    (rules.floor_rating, (), {None: [None], 0: [-0.1, 0], 0.1: [0.1]}),
    (
        rules.rating_category,
        (),
        {
            "Bad": [next_float_below(3)],
            "Fine": [None, 3, next_float_below(4)],
            "Good": [4],
        },
    ),
    (
        rules.benefit_tier,
        (),
        {
            None: [None, next_float_below(4)],
            1: [4, 4.2],
            2: [next_float_above(4.2), 4.4],
            3: [next_float_above(4.4), 4.6],
        }
        | {4: [next_float_above(4.6), 4.8], 5: [next_float_above(4.8), 7]},
    ),
    (
        rules.rating_bin,
        (),
        {
            None: [None, nan, -1, next_float_above(5)],
            "(-1, 0]": [next_float_above(-1), 0],
            "(0, 1]": [next_float_above(0), 1],
        }
        | {"(2, 3]": [3], "(3, 4]": [next_float_above(3), 4], "(4, 5]": [5]},
    ),
]


@pytest.mark.parametrize(("rule", "arguments", "results"), THRESHOLDS)
def test_rules_at_threshold_boundaries(spark, rule, arguments, results):
    pairs = [
        (value, expected) for expected, values in results.items() for value in values
    ]
    inputs_df = create_small_dataframe(
        spark, [[value] for value, _ in pairs], build_schema(x=DOUBLE)
    )
    actual = [row[0] for row in inputs_df.select(rule("x", *arguments)).collect()]
    assert actual == [expected for _, expected in pairs]


def test_blend_preserves_exact_floating_point_result(spark):
    blended_rating = (
        spark.range(1).select(rules.blend_ratings("3D", "3D", "6")).first()[0]
    )
    assert blended_rating == 3 * 0.2 + 3 * 0.8 > 3


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.integers(-9, 60) | st.integers(0, 800),
            st.booleans(),
        ),
        min_size=30,
        max_size=200,
    )
)
def test_ratings_are_in_range_and_only_good_ratings_have_benefit_limit(spark, samples):
    rows = [
        shipment(phone, days, is_return=int(returned))
        for phone, days, returned in samples
    ]
    for row in rate_customers(
        build_features(shipments(spark, rows), RUN), RUN
    ).collect():
        assert 0 <= row.customer_rating <= 5
        assert (row.benefit_limit is not None) == (row.customer_rating >= 4)


def test_custom_scorecard_changes_ratings(cases):
    scorecard = replace(DEFAULT_SCORECARD, weights=Weights(0, 1, 0, 0), good_from=4.5)
    row = (
        rate_customers(cases, RUN, scorecard)
        .filter("customer_phone = 'fourth tier'")
        .first()
    )
    assert (row.rating_30days, row.rating_category, row.benefit_limit) == (
        3.75,
        "Fine",
        None,
    )


def test_scorecard_json_round_trip():
    scorecard = replace(
        DEFAULT_SCORECARD,
        volume=StepFunction(((">", 1, 0.5),), 0.25),
        weights=Weights(1, 0, 0, 0),
    )
    assert Scorecard.from_json(scorecard.to_json()) == scorecard
    assert Scorecard.from_json('{"good_from": 4.5}') == replace(
        DEFAULT_SCORECARD, good_from=4.5
    )
    with pytest.raises(TypeError):
        Scorecard.from_json('{"good_form": 4.5}')


def test_step_function_rejects_unknown_comparison_operator():
    with pytest.raises(ValueError, match="not one of"):
        StepFunction((("=", 1, 1),))


def test_missing_feature_column_raises_schema_error(cases):
    with pytest.raises(SchemaError, match="shipments_ltv"):
        rate_customers(cases.drop("shipments_ltv"), RUN)
