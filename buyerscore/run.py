"""Rating run parameters and the date windows derived from the run date."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

# Recent and prior window lookbacks and snapshot retention, all measured from the run date.
RECENT_DAYS = 30
PRIOR_MONTHS = 6
RETENTION_DAYS = 15

# Offset from the run clock to the business time zone used for row timestamps.
TIMESTAMP_OFFSET = timedelta(minutes=330)


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True, order=True)
class Run:
    """A run's logical date and time. The wall clock is never read, so runs are reproducible."""

    as_of: date
    clock: time = time(12)

    @property
    def recent_start(self) -> date:
        """First day of the recent window. It is also the last day of the prior window."""
        return self.as_of - timedelta(days=RECENT_DAYS)

    @property
    def prior_start(self) -> date:
        """First day of the prior window."""
        return subtract_months(self.as_of, PRIOR_MONTHS)

    @property
    def retention_start(self) -> date:
        """Earliest snapshot date retained by this run."""
        return self.as_of - timedelta(days=RETENTION_DAYS)

    @property
    def started_at(self) -> datetime:
        """Logical start timestamp of the run, as shown in the report."""
        return datetime.combine(self.as_of, self.clock)

    @property
    def stamp(self) -> datetime:
        """Start timestamp in the business time zone, written to output rows as ``updated_at``."""
        return self.started_at + TIMESTAMP_OFFSET

    def days_earlier(self, days: int) -> Run:
        """Return the run ``days`` days earlier, at the same time of day."""
        return replace(self, as_of=self.as_of - timedelta(days=days))

    def days_later(self, days: int) -> Run:
        """Return the run ``days`` days later, at the same time of day."""
        return self.days_earlier(-days)

    def previous_month_end(self) -> Run:
        """Return the run for the last day of the previous month."""
        return self.days_earlier(self.as_of.day)


def daily_runs(start_date: date, end_date: date, clock: time = time(12)) -> list[Run]:
    """Return one run per day from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the first run date {start_date} is after the last, {end_date}"
        )
    return [
        Run(start_date + timedelta(days=offset), clock)
        for offset in range((end_date - start_date).days + 1)
    ]


def monthly_runs(last_run: Run, count: int) -> list[Run]:
    """Return ``last_run`` and the ``count - 1`` preceding month-end runs, oldest first."""
    runs = [last_run]
    while len(runs) < count:
        runs.insert(0, runs[0].previous_month_end())
    return runs
