"""Tests for model accuracy on held-out data and for model invariants."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscore.analytics.evaluation import build_ratings_with_outcomes
from buyerscore.analytics.sellers import (
    fit_return_effects,
    aggregate_customer_seller_pairs,
)
from buyerscore.models.lapse import LapseModel, build_monthly_inputs
from buyerscore.models.return_risk import ReturnRiskModel
from buyerscore.models.segments import SegmentModel
from buyerscore.models.tuning import learn_scorecard, fit_isotonic_rates
from buyerscore.operators.shipments import (
    get_customer_activity,
    filter_lifetime_window,
    filter_recent_window,
)
from buyerscore.queries import customers, learning
from buyerscore.queries.context import read_activity
from buyerscore.queries.loading_sql import DEDUPE_SHIPMENTS
from buyerscore.queries.shared_sql import (
    ACTIVITY,
    RATINGS_WITH_OUTCOMES,
    RECENT_START,
    activity_sql,
)
from buyerscore.schemas import FEATURES
from buyerscore.scorecard import DEFAULT_SCORECARD
from buyerscore.sources.tables import read_input
from tests.builders import RUN, shipment, shipments, table
from tests.support import assert_same_rows, connect_duckdb


def run_reference_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def compute_roc_auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def assert_prediction_quality(scored_df, least_area, greatest_bias):
    labels, probabilities = np.array([row[-2:] for row in scored_df.collect()]).T
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert compute_roc_auc(labels, probabilities) >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=greatest_bias)


def test_return_risk_accuracy_on_holdout_month(spark, data_dir):
    scored_df = learning.learn_return_risk(spark, data_dir)
    expected_sql = f"""
        SELECT awb_id, customer_phone, returned FROM {activity_sql(f"({DEDUPE_SHIPMENTS})")}
        WHERE customer_phone IS NOT NULL AND assigned_date >= {RECENT_START}"""
    assert_same_rows(
        scored_df.drop("return_probability"), run_reference_sql(data_dir, expected_sql)
    )
    assert_prediction_quality(scored_df, least_area=0.65, greatest_bias=0.05)


def test_return_risk_has_no_target_leakage(spark, tmp_path):
    train_rows = [
        shipment(phone, day, is_return=int(day % 10 < returns_per_ten))
        for phone, returns_per_ten in (("keeps", 1), ("returns", 9))
        for day in range(31, 231)
    ]
    predictions = []
    for outcome in (0, 1):
        holdout_rows = [
            shipment(p, 2, is_return=outcome) for p in ("keeps", "unseen", "returns")
        ]
        activity_df = get_customer_activity(shipments(spark, train_rows + holdout_rows))
        ReturnRiskModel(spark, str(tmp_path)).fit(activity_df, RUN.recent_start)
        scored_df = ReturnRiskModel(spark, str(tmp_path)).score(
            filter_recent_window(activity_df, RUN)
        )
        predictions.append(
            dict(scored_df.select("customer_phone", "return_probability").collect())
        )
    assert predictions[0] == predictions[1]
    assert (
        predictions[0]["keeps"] < predictions[0]["unseen"] < predictions[0]["returns"]
    )


def test_lapse_accuracy_on_holdout_month(spark, data_dir):
    scored_df = learning.predict_customer_lapse(spark, data_dir)
    expected_sql = f"""
        SELECT customer_phone, (max(assigned_date) < {RECENT_START})::INT FROM {ACTIVITY}
        WHERE customer_phone IS NOT NULL AND assigned_date BETWEEN '2024-07-01' AND '2024-08-31'
        GROUP BY 1 HAVING min(assigned_date) < {RECENT_START}"""
    assert_same_rows(
        scored_df.drop("lapse_probability"), run_reference_sql(data_dir, expected_sql)
    )
    assert_prediction_quality(scored_df, least_area=0.75, greatest_bias=0.1)


def test_lapse_predictions_ignore_future_shipments(spark, data_root, tmp_path):
    activity_df = read_activity(spark, f"{data_root}/sf0.001")
    july_run = RUN.previous_month_end()
    predictions = []
    for df in (
        activity_df,
        filter_lifetime_window(activity_df, july_run.as_of).repartition(3),
    ):
        inputs_df = build_monthly_inputs(df, RUN, months=5)
        model = LapseModel(spark, str(tmp_path)).fit(inputs_df, july_run.as_of)
        predictions.append(
            sorted(
                model.score(
                    inputs_df.where(inputs_df.as_of == july_run.as_of)
                ).collect()
            )
        )
    assert predictions[0] and predictions[0] == predictions[1]


def test_segments_are_compact_deterministic_and_persisted(spark, data_dir, tmp_path):
    features_df = read_input(spark, data_dir, "customer_features")
    SegmentModel(spark, str(tmp_path)).fit(features_df.repartition(5))
    assignments_df = SegmentModel(spark, str(tmp_path)).assign(features_df)
    assert_same_rows(assignments_df, learning.segment_customers(spark, data_dir))

    valid_rows = run_reference_sql(
        data_dir,
        """SELECT customer_phone, ln(n), last_30_days_prepaid_orders / n AS prepaid,
                  last_30_days_is_return_shipment / n AS returned, last_30_days_recency AS recency
           FROM (SELECT *, last_30_days_shipment AS n FROM customer_features WHERE n >= 1)
           WHERE customer_phone IS NOT NULL AND isfinite(prepaid + returned + recency)""",
    )
    expected_phones, *feature_columns = zip(*sorted(valid_rows), strict=True)
    actual_phones, *result_columns = zip(*sorted(assignments_df.collect()), strict=True)
    segments, sizes, distances = map(np.array, result_columns)
    points = np.array(feature_columns).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        actual_phones == expected_phones
        and (sizes == np.bincount(segments)[segments]).all()
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments]
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (distances**2).mean() <= 1.8


@pytest.mark.parametrize("recencies", [[3.0] * 3, [3.0, 3.0, 9.0]])
def test_segmentation_handles_fewer_points_than_segments(spark, tmp_path, recencies):
    counts = {
        f"last_30_days_{metric}": 3
        for metric in ("shipment", "prepaid_orders", "is_return_shipment")
    }
    rows = [
        counts | {"customer_phone": str(i), "last_30_days_recency": recency}
        for i, recency in enumerate([*recencies, float("inf"), float("nan"), None])
    ]
    features_df = table(spark, FEATURES, rows)
    assignments = (
        SegmentModel(spark, str(tmp_path))
        .fit(features_df)
        .assign(features_df)
        .collect()
    )
    assert len({row.segment for row in assignments}) == len(set(recencies))
    assert [row.centre_distance for row in assignments] == pytest.approx([0, 0, 0])


def test_fitted_weights_match_ridge_solution(spark, data_dir):
    weights = learning.fit_scorecard_weights(spark, data_dir).collect()
    feature_columns = ", ".join(f"recent_{row.term}" for row in weights[:-1])
    sql = f"SELECT {feature_columns}, 1, 5 * (1 - later_returned / later) FROM {RATINGS_WITH_OUTCOMES}"
    examples = np.array(run_reference_sql(data_dir, f"{sql} WHERE later > 0"))
    augmented_matrix = np.vstack([examples, np.eye(5, 7)])
    expected, *_ = np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])
    assert [row.coefficient for row in weights] == pytest.approx(expected, rel=1e-8)
    assert weights[-1].term == "intercept" and {row.examples for row in weights} == {
        len(examples)
    }


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(9, 30)), max_size=12))
def test_isotonic_rates_match_closed_form(counts):
    def compute_pooled_rate(first, last):
        successes, trials = np.sum(counts[first : last + 1], axis=0)
        return successes / trials

    expected = [
        min(
            max(compute_pooled_rate(a, b) for b in range(i, len(counts)))
            for a in range(i + 1)
        )
        for i in range(len(counts))
    ]
    assert fit_isotonic_rates(counts) == pytest.approx(expected)


def test_learned_bands_recover_known_threshold_and_ignore_constant_features(spark):
    rng, rows = random.Random(6), []
    for customer in range(600):
        volume = 1 + customer % 12
        rows += [shipment(str(customer), 35)] * volume
        risk = 0.1 if volume >= 8 else 0.6
        rows += [
            shipment(str(customer), 5, is_return=int(rng.random() < risk))
            for _ in range(3)
        ]
    activity_df = get_customer_activity(shipments(spark, rows))
    scorecard = learn_scorecard(
        build_ratings_with_outcomes(activity_df, RUN.previous_month_end())
    )
    factors = {bound: value for _, bound, value in scorecard.volume.steps} | {
        0: scorecard.volume.otherwise
    }
    assert 8 in factors
    assert all((value > 0.5) == (bound >= 8) for bound, value in factors.items())
    assert (scorecard.recency.steps, scorecard.recency.otherwise) == ((), 1)


def test_learned_bands_outperform_default_on_holdout_month(spark, data_root):
    activity_df = read_activity(spark, f"{data_root}/sf0.1")
    july_run = RUN.previous_month_end()
    learned_scorecard = learn_scorecard(
        build_ratings_with_outcomes(activity_df, july_run.previous_month_end())
    )
    default_pdf, learned_pdf = (
        build_ratings_with_outcomes(activity_df, july_run, scorecard)
        .selectExpr(
            "customer_rating",
            "rating_category",
            "later_returns / later_shipments AS rate",
        )
        .toPandas()
        for scorecard in (DEFAULT_SCORECARD, learned_scorecard)
    )
    default_fit, learned_fit = (
        -pdf.customer_rating.corr(pdf.rate) for pdf in (default_pdf, learned_pdf)
    )
    assert learned_fit > default_fit + 0.05
    rates = learned_pdf.groupby("rating_category").rate.mean()
    assert (
        rates["Good"] < rates["Fine"] < rates["Bad"]
        and 2 * rates["Good"] < rates["Bad"]
    )


def test_uninformative_feature_does_not_inflate_ratings(spark):
    rows = []
    for customer in range(300):
        rows += [shipment(str(customer), 35 + customer % 25, cod=customer % 2)] * (
            1 + customer % 3
        )
        rows += [shipment(str(customer), 5), shipment(str(customer), 5, is_return=1)]
    activity_df = get_customer_activity(shipments(spark, rows))
    july_run = RUN.previous_month_end()
    learned_scorecard = learn_scorecard(
        build_ratings_with_outcomes(activity_df, july_run)
    )
    default_pdf = build_ratings_with_outcomes(activity_df, july_run).toPandas()
    learned_pdf = build_ratings_with_outcomes(
        activity_df, july_run, learned_scorecard
    ).toPandas()
    assert (learned_scorecard.volume.steps, learned_scorecard.volume.otherwise) == (
        (),
        0.5,
    )
    assert learned_pdf.customer_rating.mean() == pytest.approx(
        default_pdf.customer_rating.mean(), abs=0.05
    )


def test_learned_scorecard_does_not_inflate_good_category(spark, data_dir):
    ratings_pdf = learning.learn_scorecard_bands(spark, data_dir).toPandas()
    good_counts = (ratings_pdf == "Good").sum()
    assert good_counts.learned_category <= 1.1 * good_counts.current_category


def test_return_effects_approximate_exact_ridge_solution(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(8), rng.randrange(4)) for _ in range(150)]
    return_flags = np.array([rng.random() < (b + 2 * s) / 14 for b, s in pairs], int)
    rows = [
        shipment(str(buyer), None, company_id=seller, is_return=flag)
        for (buyer, seller), flag in zip(pairs, return_flags.tolist(), strict=True)
    ]
    design = np.array(
        [np.eye(12)[buyer] + np.eye(12)[8 + seller] for buyer, seller in pairs]
    )
    centred_target = return_flags - return_flags.mean()
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(12), design.T @ centred_target
    )
    actual = sorted(
        fit_return_effects(
            aggregate_customer_seller_pairs(shipments(spark, rows)), tolerance=1e-4
        ).collect()
    )
    assert [row.effect for row in actual] == pytest.approx(expected, abs=1e-3)


def test_return_effects_converge_on_sample_data(spark, data_dir):
    effects_pdf = customers.seller_adjusted_return_rates(spark, data_dir).toPandas()
    parties = {
        kind: group.set_index("party_key")
        for kind, group in effects_pdf.groupby("party_kind")
    }
    sql = """SELECT customer_phone, company_id::TEXT, (is_return = 1 IS TRUE)::INT FROM shipments
             WHERE shipment_status_id <> 8
                 AND customer_phone IS NOT NULL AND company_id IS NOT NULL"""
    pdf = pd.DataFrame(
        run_reference_sql(data_dir, sql), columns=["customer", "seller", "returned"]
    )
    for party, counterparty in (("customer", "seller"), ("seller", "customer")):
        residuals = (
            pdf.returned
            - pdf.returned.mean()
            - pdf[counterparty].map(parties[counterparty].effect)
        )
        sums = residuals.groupby(pdf[party]).sum()
        counts = pdf.groupby(party).size()
        assert parties[party].shipments.to_dict() == counts.to_dict()
        assert (parties[party].effect - sums / (counts + 10)).abs().max() <= 0.001
        rates = pdf.groupby(party).returned.mean()
        assert (parties[party].raw_return_rate - rates).abs().max() < 1e-12
