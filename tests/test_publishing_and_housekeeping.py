"""Tests for a store's published SQL views and the cleanup of unused files."""

from pathlib import Path

import pytest

from buyerscore import run_daily
from buyerscore.cli import main
from buyerscore.plans.housekeeping import remove_unused_folders, unused_folders
from buyerscore.sources import files
from buyerscore.sources.export import export_delimited
from buyerscore.sources.stored_table import StoredTable
from tests.builders import RUN, shipment, shipments
from tests.support import assert_same_rows

TABLES = ("ratings", "history", "snapshots")


@pytest.fixture
def source(spark):
    return shipments(
        spark, [shipment("lapses", 30), shipment("stays", 1), shipment("stays", 50)]
    )


def collect_tables(store):
    return {name: getattr(store, name).read().collect() for name in TABLES}


def assert_views_match(session, expected, prefix="buyerscore_"):
    for name, rows in expected.items():
        assert_same_rows(session.sql(f"SELECT * FROM {prefix}{name}"), rows)


def test_existing_views_in_another_session_track_latest_completed_run(
    spark, source, tmp_path
):
    root = str(tmp_path)
    reader_session = spark.newSession()
    initial_tables = collect_tables(run_daily(spark, source, root, RUN))
    for statement in (tmp_path / "published/views.sql").read_text().split(";")[:-1]:
        reader_session.sql(statement)

    run_daily(spark, source, root, RUN.days_later(1), stop_after="history")
    remove_unused_folders(spark, root)
    assert_views_match(reader_session, initial_tables)

    store = run_daily(spark, source, root, RUN.days_later(1))
    store.published.update()
    assert_views_match(reader_session, collect_tables(store))
    assert (
        collect_tables(store) != initial_tables
        and len(list(tmp_path.glob("published/editions/*.json"))) == 2
    )

    main(["views", "--root", root, "--prefix", "lasting_"])
    assert_views_match(spark.newSession(), collect_tables(store), "lasting_")


def test_views_do_not_read_superseded_files(spark, source, tmp_path):
    for run in RUN, RUN.days_later(1):
        store = run_daily(spark, source, str(tmp_path), run, stop_after="snapshots")
    # Deliberately corrupt the superseded files so that reading one fails the test.
    for folder in store.history.unused_folders(keep_versions=1):
        for file in Path(folder).rglob("*.parquet"):
            file.write_bytes(b"no longer Parquet")
    for statement in store.published.statements("pruned_"):
        spark.sql(statement)
    assert_views_match(spark, collect_tables(store), "pruned_")


def test_cleanup_preserves_rows_and_files_needed_for_rerun(spark, source, tmp_path):
    root, last_run = str(tmp_path), RUN.days_later(2)
    for run in RUN, RUN.days_later(1), last_run:
        store = run_daily(spark, source, root, run)
    expected_tables = collect_tables(store)
    expected_report = [df.collect() for df in store.read_report()]
    assert remove_unused_folders(spark, root) and not remove_unused_folders(spark, root)
    assert collect_tables(store) == expected_tables

    rerun_store = run_daily(spark, source, root, last_run)
    assert [df.collect() for df in rerun_store.read_report()] == expected_report
    for name, rows in collect_tables(rerun_store).items():
        assert_same_rows(rows, expected_tables[name])


def test_files_from_earlier_runs_are_listed_but_not_removed(
    spark, tmp_path, monkeypatch
):
    model_table = StoredTable(spark, f"{tmp_path}/models/deep/coefficients")
    model_table.replace(spark.range(1))
    stale_folders = [
        export_delimited(spark.range(2), f"{tmp_path}/export").files_folder()
    ]
    stale_folders += [
        model_table.folder / folder for folder in model_table.latest().parts.values()
    ]
    (unmanaged_file := tmp_path / "models/notes.txt").write_text(
        "not written by any job"
    )

    monkeypatch.setattr(files, "_OWN_NAMES", set())
    model_table.replace(spark.range(1))
    export_delimited(spark.range(2), f"{tmp_path}/export")
    assert unused_folders(spark, str(tmp_path)) == stale_folders
    assert remove_unused_folders(spark, str(tmp_path)) == []
    assert unmanaged_file.exists() and all(
        Path(folder).is_dir() for folder in stale_folders
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    export_delimited(spark.range(5), str(tmp_path))
    export_delimited(spark.range(7, 9), str(tmp_path))
    exported_df = spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True)
    assert_same_rows(exported_df, [("7",), ("8",)])
