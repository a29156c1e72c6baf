"""Tests for the daily report, using a rating history small enough to verify by hand."""

from math import ceil

from buyerscore.operators.history import upsert_history
from buyerscore.operators.monitoring import (
    compute_rating_changes,
    compute_rating_distribution,
    rating_report,
    count_bin_transitions,
    count_ratings_by_bin,
    count_upsert_transitions,
)
from buyerscore.scorecard import BIN_LABELS, BINS
from tests.builders import RUN, history, stored_rating
from tests.support import assert_same_rows

PREVIOUS_RATINGS = {"h1": 4.5, "h2": 1.0, "h3": 3.5, "h4": None, "h5": 2.5}
CURRENT_RATINGS = {"h1": 1.5, "h2": 4.0, "h5": 2.75, "h6": 5.0}


def make_binned_history(spark, ratings):
    rows = [
        stored_rating(phone, rating, bins_rating=rating and BINS[ceil(rating)])
        for phone, rating in ratings.items()
    ]
    return history(spark, rows)


def make_report(spark, previous_ratings):
    previous_df = make_binned_history(spark, previous_ratings)
    daily_df = make_binned_history(spark, CURRENT_RATINGS)
    current_df = upsert_history(previous_df, daily_df)
    upsert_counts_df = count_upsert_transitions(previous_df, daily_df)
    transitions_df = count_bin_transitions(
        compute_rating_changes(previous_df, current_df)
    )
    report = rating_report(
        daily_df, count_ratings_by_bin(current_df), transitions_df, RUN
    )
    for report_df, upsert_report_df in zip(
        report,
        rating_report(daily_df, upsert_counts_df, upsert_counts_df, RUN),
        strict=True,
    ):
        assert_same_rows(report_df, upsert_report_df)
    return report


def test_report_matches_worked_example(spark):
    report = make_report(spark, PREVIOUS_RATINGS)
    assert report.summary.collect() == [("2024-08-31", "2024-08-31 12:00", 4, 6, 1, 2)]
    counts = (0, 0, 1, 1, 2, 1)
    percentages = (0, 0, 20, 20, 40, 20)
    expected_distribution = list(
        zip(BIN_LABELS, range(1, 7), counts, percentages, strict=True)
    )
    assert report.distribution.collect() == expected_distribution
    expected_transitions = [
        ("(1, 2]", 0, 0, 0, 0, 0, 1),
        ("(2, 3]", 0, 0, 0, 1, 0, 0),
        ("(3, 4]", 0, 1, 0, 0, 1, 0),
    ]
    assert_same_rows(report.transition_counts, expected_transitions)
    expected_percentages = [
        (label, *(25.0 * cell for cell in cells))
        for label, *cells in expected_transitions
    ]
    assert_same_rows(report.transition_percent, expected_percentages)


def test_first_run_has_no_transitions(spark):
    report = make_report(spark, {})
    assert report.summary.first()[2:] == (4, 4, 0, None)
    assert report.transition_counts.isEmpty() and report.transition_percent.isEmpty()


def test_percentages_round_half_to_even_and_ratings_are_cast_to_float(spark):
    ratings = [3.0000000000000004] + [5.0] * 31 + [None, float("nan"), 7.0]
    rows = [stored_rating(str(i), rating) for i, rating in enumerate(ratings)]
    percentages = [
        row.percent_of_total
        for row in compute_rating_distribution(history(spark, rows)).collect()
    ]
    assert percentages == [0, 0, 0, 3.12, 0, 96.88]
