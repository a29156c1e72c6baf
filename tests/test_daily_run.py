"""Tests for the daily job and multi-day backfills, including interruptions and reruns."""

from datetime import datetime, time
from pathlib import Path

import pytest

from buyerscore import RatingStore, Run, backfill, run_daily
from buyerscore.plans.daily import STEPS
from buyerscore.schemas import SchemaError
from buyerscore.scorecard import BIN_LABELS
from buyerscore.sources.rating_store import run_label
from tests.builders import RUN, days_ago, history, shipment, shipments, stored_rating
from tests.support import assert_same_rows, collect_by_key

ROWS = [
    *(shipment("regular", days) for days in range(0, 400, 4)),
    *(shipment("returner", days, is_return=1, cod=1) for days in (1, 2, 40)),
    shipment("lapsed yesterday", 31),
    shipment("lapsed earlier", 46),
    shipment("new", 0),
    shipment(None, 3),
]


def create_seeded_store(spark, root):
    store = RatingStore(spark, str(root))
    seed_ratings = [
        stored_rating("regular", 1.0, days_ago(20), bins_rating="(0, 1]"),
        stored_rating("dormant", 4.5, days_ago(90), bins_rating="(4, 5]"),
    ]
    store.adopt_history(history(spark, seed_ratings))
    timestamps = (days_ago(16, time(23, 59, 59)), days_ago(15, time(0)), None)
    store.adopt_snapshots(
        history(spark, [stored_rating("dormant", 4.5, ts) for ts in timestamps])
    )
    return store


def assert_same_store(actual, expected):
    assert_same_rows(actual.history.read(), expected.history.read())
    assert_same_rows(actual.snapshots.read(), expected.snapshots.read())


def assert_same_outcome(actual, expected):
    assert_same_store(actual, expected)
    for actual_df, expected_df in zip(
        actual.read_report(), expected.read_report(), strict=True
    ):
        assert_same_rows(actual_df, expected_df)


@pytest.fixture(scope="module")
def source(spark):
    return shipments(spark, ROWS)


@pytest.fixture(scope="module")
def undisturbed(spark, source, tmp_path_factory):
    root = tmp_path_factory.mktemp("undisturbed")
    create_seeded_store(spark, root)
    return run_daily(spark, source, str(root), RUN)


def test_daily_run_updates_all_tables(undisturbed):
    assert collect_by_key(undisturbed.features.read()).keys() == {
        "regular",
        "returner",
        "new",
        None,
    }
    assert collect_by_key(undisturbed.ratings.read()).keys() == {
        "regular",
        "returner",
        "new",
    }
    updated = [(phone, RUN.stamp) for phone in ("regular", "returner", "new")]
    columns = ("customer_phone", "updated_at")
    unchanged = [("dormant", days_ago(90))]
    assert_same_rows(undisturbed.history.read().select(*columns), updated + unchanged)
    retained = [("dormant", datetime(2024, 8, 16)), ("dormant", None)]
    assert_same_rows(undisturbed.snapshots.read().select(*columns), updated + retained)
    assert undisturbed.read_report().summary.first()[2:] == (4, 4, 0, 1)
    assert tuple(collect_by_key(undisturbed.read_report().distribution)) == BIN_LABELS


@pytest.mark.parametrize("last_step", STEPS)
def test_resumed_or_repeated_run_matches_uninterrupted_run(
    spark, source, undisturbed, tmp_path, last_step
):
    create_seeded_store(spark, tmp_path)
    run_daily(spark, source, str(tmp_path), RUN, stop_after=last_step)
    store = run_daily(spark, source, str(tmp_path), RUN)
    assert_same_outcome(store, undisturbed)
    assert len(store.features.labels("*")) == (2 if last_step == "report" else 1)


def test_step_failure_propagates_and_run_can_resume(
    spark, source, undisturbed, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    store = create_seeded_store(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(RatingStore, "append_snapshot", fail)
        run_daily(spark, source, str(tmp_path), RUN)
    assert store.snapshots.read().count() == 3
    assert_same_outcome(run_daily(spark, source, str(tmp_path), RUN), undisturbed)


def test_interrupted_run_can_restart_with_corrected_shipments(
    spark, source, undisturbed, tmp_path
):
    create_seeded_store(spark, tmp_path)
    run_daily(
        spark, source.filter("cod = 1"), str(tmp_path), RUN, stop_after="snapshots"
    )
    run_daily(spark, source, str(tmp_path), RUN, resume=False, stop_after="features")
    assert_same_outcome(run_daily(spark, source, str(tmp_path), RUN), undisturbed)


def test_corrupt_history_is_not_treated_as_first_run(spark, source, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    # Simulate corrupt data files.
    for file in Path(store.history.folder.path).rglob("*.parquet"):
        file.write_bytes(b"no longer Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_daily(spark, source, str(tmp_path), RUN)
    assert store.history.latest().label == "adopt"


def test_unversioned_data_is_not_treated_as_first_run(spark, source, tmp_path):
    history(spark, [stored_rating("a", 1.0)]).write.parquet(str(tmp_path / "history"))
    with pytest.raises(FileExistsError, match="holds data"):
        run_daily(spark, source, str(tmp_path), RUN)


def test_missing_required_column_raises_schema_error(spark, source, tmp_path):
    with pytest.raises(SchemaError, match="cod"):
        run_daily(spark, source.drop("cod"), str(tmp_path), RUN)


def test_earlier_date_cannot_overwrite_later_run(spark, source, undisturbed):
    root = str(Path(undisturbed.history.folder.path).parent)
    with pytest.raises(ValueError, match="backfill"):
        run_daily(spark, source, root, RUN.days_earlier(1))


def test_snapshot_retention_uses_updated_at_date(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    after_midnight = Run(RUN.days_earlier(16).as_of, time(23))
    for run in (RUN.days_earlier(17), after_midnight, RUN.days_earlier(15), RUN, RUN):
        snapshot = history(
            spark, [stored_rating("a", 1.0, run.stamp), stored_rating("b", 1.0)]
        )
        retained = store.append_snapshot(snapshot, run, run_label(run))
    timestamps = [
        after_midnight.stamp,
        RUN.days_earlier(15).stamp,
        RUN.stamp,
        None,
        None,
        None,
        None,
    ]
    assert_same_rows(retained.select("updated_at"), [(ts,) for ts in timestamps])


def test_backfill_matches_sequential_daily_runs(spark, source, tmp_path):
    for days in (2, 1, 0):
        run = RUN.days_earlier(days)
        as_of_df = source.filter(source.assigned_date_time.cast("date") <= run.as_of)
        daily_store = run_daily(spark, as_of_df, str(tmp_path / "daily"), run)
    start_date = RUN.days_earlier(2).as_of
    root = str(tmp_path / "backfilled")
    backfill(source, root, start_date, RUN.days_earlier(1).as_of)
    for _ in range(2):
        assert_same_store(backfill(source, root, start_date, RUN.as_of), daily_store)


def test_backfill_keeps_customers_from_expired_snapshots_in_history(
    spark, source, tmp_path
):
    store = backfill(source, str(tmp_path), RUN.days_earlier(17).as_of, RUN.as_of)
    assert (
        collect_by_key(store.history.read())["lapsed earlier"].updated_at
        == RUN.days_earlier(16).stamp
    )
    oldest = min(row.updated_at for row in store.snapshots.read().collect())
    assert oldest == RUN.days_earlier(15).stamp
    with pytest.raises(ValueError, match="has a run after"):
        run_daily(spark, source, str(tmp_path), RUN.days_earlier(1))


def test_backfilling_gap_preserves_later_ratings(spark, source, tmp_path):
    run_daily(spark, source, str(tmp_path), RUN, stop_after="snapshots")
    missed_run = RUN.days_earlier(1)
    ratings = collect_by_key(
        backfill(
            source, str(tmp_path), missed_run.as_of, missed_run.as_of
        ).history.read()
    )
    assert ratings["regular"].updated_at == RUN.stamp
    assert ratings["lapsed yesterday"].updated_at == missed_run.stamp


@pytest.mark.parametrize("days", [0, 2])
def test_run_on_backfilled_date_compares_against_previous_day(
    spark, source, tmp_path, days
):
    start_date = RUN.days_earlier(days).as_of
    previous_store = RatingStore(spark, f"{tmp_path}/before")
    if days:
        backfill(source, f"{tmp_path}/before", start_date, RUN.days_earlier(1).as_of)
    backfill(source, f"{tmp_path}/store", start_date, RUN.as_of)
    store = run_daily(spark, source, f"{tmp_path}/store", RUN)
    assert_same_rows(store.read_previous(RUN), previous_store.read_previous(RUN))
    assert (store.read_report().summary.first().large_moves is None) == (days == 0)


def test_backfilling_old_gap_does_not_restore_expired_snapshots(
    spark, source, tmp_path
):
    before = run_daily(
        spark, source, str(tmp_path), RUN, stop_after="snapshots"
    ).snapshots.read()
    gap = RUN.days_earlier(61).as_of, RUN.days_earlier(60).as_of
    assert_same_rows(backfill(source, str(tmp_path), *gap).snapshots.read(), before)
    with pytest.raises(ValueError, match="has a run after"):
        run_daily(spark, source, str(tmp_path), RUN.days_earlier(1))
