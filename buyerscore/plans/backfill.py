"""Backfill missed runs in a single pass over the shipments."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame

from buyerscore.operators.scoring import compute_historical_ratings
from buyerscore.operators.shipments import get_shipment_activity
from buyerscore.run import daily_runs
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard
from buyerscore.sources.rating_store import RatingStore


def backfill(
    shipments: DataFrame,
    root: str,
    start_date: date,
    end_date: date,
    run_time: time = time(12),
    card: Scorecard = DEFAULT_SCORECARD,
) -> RatingStore:
    """Update history and snapshots as if the daily job had run on each date in the inclusive range.

    Each run uses only shipments up to its date. Stored ratings with a later timestamp are kept, so
    a gap can be filled after newer runs. Rerunning all or part of a backfill creates no duplicates.
    """
    runs = daily_runs(start_date, end_date, run_time)
    store = RatingStore(shipments.sparkSession, root)
    store.add_past_runs(
        compute_historical_ratings(get_shipment_activity(shipments), runs, card), runs
    )
    store.published.update()
    return store
