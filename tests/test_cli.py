"""Tests for the command-line interface."""

import pytest

from buyerscore import RatingStore
from buyerscore.cli import main
from buyerscore.queries import catalog
from tests.builders import lines
from tests.support import assert_same_rows


def test_backfill_daily_export_and_unused_commands(spark, data_root, tmp_path, capsys):
    scorecard_path = tmp_path / "rules.json"
    scorecard_path.write_text('{"good_from": 0, "bad_below": 0}')
    store_args = ["--root", str(tmp_path / "store")]
    source_args = [*store_args, "--shipments", f"{data_root}/sf0.001/shipments.parquet"]

    main(["backfill", *source_args, "--first", "2024-08-29", "--last", "2024-08-30"])
    main(
        [
            "daily",
            *source_args,
            "--date",
            "2024-08-31",
            "--clock",
            "06:15",
            "--scorecard",
            str(scorecard_path),
        ]
    )
    report = capsys.readouterr().out
    assert "2024-08-31 06:15" in report and "from_4_5" in report

    ratings = RatingStore(spark, store_args[1]).ratings.read()
    assert ratings.select("rating_category").distinct().collect() == [("Good",)]
    main(["export", *store_args, "--target", str(tmp_path / "export")])
    assert spark.read.text(capsys.readouterr().out.strip()).count() > ratings.count()

    main(["unused", *store_args, "--keep-versions", "1"])
    history = RatingStore(spark, store_args[1]).history
    (oldest_part,) = history.latest("run-20240829-*").parts.values()
    unused_paths = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "/history/data/" in line
    ]
    assert unused_paths == [history.folder / oldest_part]


def test_adopt_imports_existing_history_only_once(spark, data_root, tmp_path):
    legacy_paths = {
        name: f"{data_root}/sf0.001/rating_{name}.parquet"
        for name in ("history", "snapshots")
    }
    adopt_args = [
        "adopt",
        "--root",
        str(tmp_path),
        *(f"--{name}={path}" for name, path in legacy_paths.items()),
    ]
    main(adopt_args)
    store = RatingStore(spark, str(tmp_path))
    assert_same_rows(store.history.read(), spark.read.parquet(legacy_paths["history"]))
    assert_same_rows(
        store.snapshots.read(), spark.read.parquet(legacy_paths["snapshots"])
    )
    with pytest.raises(SystemExit, match="already has a history"):
        main(adopt_args)


def test_query_accepts_run_date_and_rejects_unsupported_option(
    spark, data_root, tmp_path
):
    query_args = ["query", "rate_active_customers", "--data", f"{data_root}/sf0.001"]
    main([*query_args, "--date", "2024-08-30", "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().updated_at.day == 30
    with pytest.raises(SystemExit, match="takes no output"):
        main([*query_args, "--output", str(tmp_path)])


def test_queries_command_lists_full_catalog(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())


def test_stream_processes_landing_directory_backlog(spark, tmp_path, capsys):
    path_args = [
        "--root",
        str(tmp_path / "job"),
        "--landing",
        str(tmp_path / "landing"),
    ]
    lines(spark, ["1|||||||"], "monday").write.parquet(path_args[-1])
    main(["stream", "feed", *path_args])
    assert "monday" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="--history"):
        main(
            ["stream", "decisions", *path_args, "--history", str(tmp_path / "nowhere")]
        )


def test_scorecard_command_compares_learned_and_standard_scorecards(
    spark, data_root, tmp_path, capsys
):
    query_args = ["learn_scorecard_bands", "--data", f"{data_root}/sf0.001"]
    main(["query", *query_args, "--output", str(tmp_path)])
    main(["scorecard", str(tmp_path / "learned_scorecard")])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|standard|volume|1|>=|20.0|1.0|" in output and "|other|volume|" in output
