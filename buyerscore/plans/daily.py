"""Daily job that builds features, ratings, history, snapshots and the report from shipments."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerscore.distributed.concurrency import run_concurrently
from buyerscore.distributed.scratch import materialize
from buyerscore.operators.features import build_features
from buyerscore.operators.monitoring import (
    compute_rating_changes,
    rating_report,
    count_bin_transitions,
    count_ratings_by_bin,
)
from buyerscore.operators.scoring import rate_customers
from buyerscore.run import Run
from buyerscore.schemas import SHIPMENTS, conform_to_schema
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard
from buyerscore.sources.rating_store import RatingStore
from buyerscore.sources.tables import read_shipments

log = logging.getLogger(__name__)

STEPS = ("features", "ratings", "history", "snapshots", "report")


def run_daily(
    spark: SparkSession,
    source: str | DataFrame,
    root: str,
    run: Run,
    card: Scorecard = DEFAULT_SCORECARD,
    stop_after: str = "report",
    resume: bool = True,
) -> RatingStore:
    """Rate the active customers in ``source`` and update the store at ``root``.

    Each step reads stored upstream output and ends in a single commit. A run interrupted by a
    failure or by ``stop_after`` therefore resumes from its first incomplete step, unless
    ``resume`` is False. Rerunning a completed run recomputes it and overwrites its output.
    Ratings, history and snapshots are published together once all three are written. Exceptions
    propagate to the scheduler.
    """
    if stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    store = RatingStore(spark, root)
    if store.last_run_date() > run.as_of:
        raise ValueError(
            f"the history has a run after {run.as_of}; backfill that date instead"
        )
    shipments = read_shipments(spark, source) if isinstance(source, str) else source
    store.ensure_history()

    label = store.attempt_label(run, resume)
    previous_ratings = store.read_previous(run)

    def write_features() -> None:
        store.features.replace(
            build_features(conform_to_schema(shipments, SHIPMENTS), run), label
        )

    def write_ratings() -> None:
        store.ratings.replace(rate_customers(store.features.read(), run, card), label)

    def upsert_history() -> None:
        store.upsert_history(store.ratings.read(), label)

    def append_snapshot() -> None:
        store.append_snapshot(store.ratings.read(), run, label)

    def write_report() -> None:
        bin_transitions = count_bin_transitions(
            compute_rating_changes(previous_ratings, store.ratings.read())
        )
        aggregates = (count_ratings_by_bin(store.history.read()), bin_transitions)
        materialized = run_concurrently(
            spark, *(partial(materialize, df) for df in aggregates)
        )
        store.write_report(
            rating_report(store.features.read(), *materialized, run), label
        )

    steps = (
        write_features,
        write_ratings,
        upsert_history,
        append_snapshot,
        write_report,
    )
    summary = store.report["summary"]
    outputs = (store.features, store.ratings, store.history, store.snapshots, summary)
    for name, step, output in zip(STEPS, steps, outputs, strict=True):
        resume = resume and output.latest().label == label
        log.info("%s: %s %s", label, "keeping stored" if resume else "writing", name)
        if not resume:
            step()
        if name == "snapshots":
            store.published.update()
        if name == stop_after:
            break
    return store
