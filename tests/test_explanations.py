"""Tests for decomposing rating changes into per-behaviour contributions."""

from itertools import permutations

import numpy as np
import pytest

from buyerscore.analytics.explanations import explain_changes
from buyerscore.operators.shipments import get_customer_activity
from buyerscore.queries import evaluation, runs
from buyerscore.queries.evaluation import explain_rating_changes
from buyerscore.queries.shared_sql import (
    LAST_MONTH_END,
    TODAY,
    ratings_as_of_sql,
    ratings_sql,
    scores_sql,
)
from tests.builders import RUN, shipment, shipments
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
)

BEHAVIOURS = [
    "last_30_days_shipment last_5months_shipment",
    "last_30_days_recency last_5months_recency",
    "last_30_days_pop last_5months_pop",
    "age loyalty shipments_ltv last_5months_age last_5months_loyalty last_5months_shipments_ltv",
    "last_30_days_rto_percentage last_5months_rto_percentage",
]


@pytest.fixture(scope="module")
def explained(spark, data_dir):
    return explain_rating_changes(spark, data_dir)


def test_contributions_sum_to_rating_change(explained, data_dir):
    expected_sql = f"""
        SELECT customer_phone, arg_min(customer_rating, as_of) AS earlier_rating,
               arg_max(customer_rating, as_of) AS later_rating
        FROM {ratings_as_of_sql(f"[{LAST_MONTH_END}, {TODAY}]")} GROUP BY 1 HAVING count(*) = 2"""
    ratings = explained.select("customer_phone", "earlier_rating", "later_rating")
    assert_matches_sql(ratings, expected_sql, data_dir)
    for row in explained.collect():
        assert sum(row[-5:]) == pytest.approx(
            row.later_rating - row.earlier_rating, abs=1e-9
        )


def test_contributions_match_brute_force_shapley_values(explained, data_dir):
    feature_exprs = ", ".join(
        f"if(changed & {2**position} > 0, later.{name}, earlier.{name}) AS {name}"
        for position, names in enumerate(BEHAVIOURS)
        for name in names.split()
    )
    coalitions_sql = f"""(
        SELECT customer_phone, changed, later.last_30_days_value, later.rps, {feature_exprs}
        FROM (SELECT *, unnest(range(32)) AS changed FROM {ratings_as_of_sql(f"[{TODAY}]")}) AS later
        JOIN {ratings_as_of_sql(f"[{LAST_MONTH_END}]")} AS earlier USING (customer_phone)
        WHERE earlier.last_5months_shipment > 0 AND later.last_5months_shipment > 0)"""
    sql = "SELECT customer_phone, list(customer_rating ORDER BY changed) FROM {} GROUP BY 1"
    with connect_duckdb(data_dir) as connection:
        customers = connection.execute(
            sql.format(ratings_sql(scores_sql(coalitions_sql)))
        ).fetchall()

    actual = collect_by_key(explained)
    orderings = list(permutations(range(5)))
    assert customers
    for phone, ratings in customers:
        marginal_sums = np.zeros(5)
        for ordering in orderings:
            coalition_masks = np.cumsum([0, *(2**position for position in ordering)])
            marginal_sums[list(ordering)] += np.diff(np.take(ratings, coalition_masks))
        assert actual[phone][-5:] == pytest.approx(
            marginal_sums / len(orderings), abs=1e-9
        )


def test_worked_examples(spark):
    rows = [
        *[shipment("goes quiet", 12)] * 4,
        *[shipment("returns one more", 6, is_return=flag) for flag in (0, 0, 1, 1)],
        shipment("returns one more", 0, is_return=1),
        *[shipment("buys more, in cash", 6)] * 2,
        *[shipment("buys more, in cash", 0, cod=1)] * 2,
        shipment("new", 0),
    ]
    activity = get_customer_activity(shipments(spark, rows))
    actual = collect_by_key(explain_changes(activity, RUN.days_earlier(5), RUN))
    # The volume factor rises from 0.75 to 1 while the prepaid factor falls from 1 to 0.5. The change
    # in their product is attributed by weighting each factor's delta by the mean of the other.
    volume = 1.25 * 0.25 * (1 + 0.75)
    prepayment = 1.25 * -0.5 * 0.875
    assert {phone: row[-5:] for phone, row in actual.items()} == {
        "goes quiet": (0, -0.375, 0, 0, 0),
        "returns one more": (0, 0, 0, 0, -0.5),
        "buys more, in cash": (volume, 0, prepayment, 0, 0),
    }


@pytest.mark.parametrize("days", [0, 7])
def test_projected_ratings_match_daily_job(spark, data_dir, days):
    run = RUN.days_later(days)
    projections = evaluation.rating_outlook(spark, data_dir)
    actual = projections.filter(projections.as_of == run.as_of).drop("as_of")
    expected = runs.rate_active_customers(spark, data_dir, run)
    assert_same_rows(actual, expected.select(actual.columns))
