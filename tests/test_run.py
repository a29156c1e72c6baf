"""Tests for run dates, timestamps and window boundaries."""

from datetime import date, datetime, time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buyerscore.functions.dates import period_bounds
from buyerscore.run import PRIOR_MONTHS, Run, daily_runs, monthly_runs
from buyerscore.schemas import DATE, build_schema
from buyerscore.sources.tables import create_small_dataframe


@pytest.mark.parametrize(
    ("as_of", "prior_start"),
    [
        (date(2024, 8, 31), date(2024, 2, 29)),
        (date(2023, 8, 31), date(2023, 2, 28)),
        (date(2024, 6, 30), date(2023, 12, 30)),
        (date(2024, 1, 1), date(2023, 7, 1)),
    ],
)
def test_prior_window_starts_six_calendar_months_earlier(as_of, prior_start):
    assert Run(as_of).prior_start == prior_start


def test_late_run_time_rolls_timestamp_over_to_next_day():
    assert Run(date(2024, 8, 31), time(20)).stamp == datetime(2024, 9, 1, 1, 30)


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)))
def test_windows_fit_within_day_bitmasks(as_of):
    assert (as_of - Run(as_of).prior_start).days <= PRIOR_MONTHS * 31


def test_monthly_runs_end_with_given_run():
    dates = [run.as_of for run in monthly_runs(Run(date(2024, 3, 15)), 3)]
    assert dates == [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 15)]


def test_daily_runs_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="after the last"):
        daily_runs(date(2024, 2, 2), date(2024, 2, 1))


def test_spark_period_bounds_match_run_bounds(spark):
    runs = daily_runs(date(2023, 1, 1), date(2024, 12, 31))
    dates_df = create_small_dataframe(
        spark, [[run.as_of] for run in runs], build_schema(as_of=DATE)
    )
    assert dates_df.withColumns(period_bounds("as_of")).collect() == [
        (run.as_of, run.recent_start, run.prior_start, run.retention_start)
        for run in runs
    ]
