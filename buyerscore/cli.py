"""Rate buyers from their shipments, and look at the results."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, time
from pathlib import Path

from pyspark.sql import DataFrame

from buyerscore.plans.backfill import backfill
from buyerscore.plans.daily import STEPS, run_daily
from buyerscore.plans.housekeeping import unused_folders
from buyerscore.queries import catalog
from buyerscore.run import Run
from buyerscore.scorecard import DEFAULT_SCORECARD, Scorecard
from buyerscore.session import build_session
from buyerscore.sources.export import export_delimited
from buyerscore.sources.publication import VIEW_PREFIX
from buyerscore.sources.rating_store import RatingStore
from buyerscore.sources.scorecards import list_steps, load_scorecard
from buyerscore.sources.tables import read_shipments
from buyerscore.streaming.intake import BenefitDecisions, FeedIntake
from buyerscore.streaming.ratings import LargeMoveAlerts, LiveHistory
from buyerscore.streaming.shipments import ActivitySpells, DailyActivity, LiveRatings

_SIMPLE_STREAM_JOBS = {
    "daily-activity": DailyActivity,
    "spells": ActivitySpells,
    "feed": FeedIntake,
    "history": LiveHistory,
    "alerts": LargeMoveAlerts,
}


def _load_shipments(args: Namespace) -> DataFrame:
    return read_shipments(build_session(), args.shipments, args.format)


def _adopt(args: Namespace) -> None:
    """Start a store from the Parquet tables of an existing history and its snapshots."""
    spark = build_session()
    store = RatingStore(spark, args.root)
    if store.history.latest().parts:
        raise SystemExit(f"{args.root} already has a history")
    if args.snapshots:
        store.adopt_snapshots(spark.read.parquet(args.snapshots))
    store.adopt_history(spark.read.parquet(args.history))


def _daily(args: Namespace) -> None:
    """Run, resume or repeat the daily job, and print its report."""
    run = Run(args.date, args.clock)
    options = {
        "card": args.scorecard,
        "stop_after": args.stop_after,
        "resume": not args.afresh,
    }
    run_daily(build_session(), _load_shipments(args), args.root, run, **options)
    if args.stop_after == STEPS[-1]:
        _report(args)


def _backfill(args: Namespace) -> None:
    """Make up the runs of a range of missed dates."""
    backfill(
        _load_shipments(args),
        args.root,
        args.first,
        args.last,
        args.clock,
        args.scorecard,
    )


def _report(args: Namespace) -> None:
    """Print the report of the latest finished run."""
    for name, table in (
        RatingStore(build_session(), args.root).read_report()._asdict().items()
    ):
        print(name.replace("_", " "))
        table.show(truncate=False)


def _export(args: Namespace) -> None:
    """Export the day's ratings as delimited files, and print their folder."""
    ratings = RatingStore(build_session(), args.root).ratings
    if not ratings.exists():
        raise SystemExit(f"no ratings are stored under {args.root}")
    print(export_delimited(ratings.read(), args.target, args.separator).files_folder())


def _views(args: Namespace) -> None:
    """Keep views of the published ratings, history and snapshots in the session's catalog."""
    published = RatingStore(build_session(), args.root).published
    if not published.folders():
        raise SystemExit(f"no run has been published under {args.root}")
    for statement in published.statements(args.prefix, temporary=False):
        build_session().sql(statement)


def _unused(args: Namespace) -> None:
    """Print the superseded and expired folders of all outputs under a root, for you to remove."""
    for folder in unused_folders(build_session(), args.root, args.keep_versions):
        print(folder)


def _stream(args: Namespace) -> None:
    """Start or resume a streaming job on a landing folder."""
    spark = build_session()
    if args.job == "ratings":
        if not args.date:
            raise SystemExit("the ratings job needs --date")
        job = LiveRatings(spark, args.root, Run(args.date))
    elif args.job == "decisions":
        history = args.history and RatingStore(spark, args.history).history
        if not history or not history.exists():
            raise SystemExit(
                "the decisions job needs --history, the root of a rating store"
            )
        job = BenefitDecisions(spark, args.root, history.read)
    else:
        job = _SIMPLE_STREAM_JOBS[args.job](spark, args.root)
    job.start(
        args.landing, args.every, state_partitions=args.state_partitions
    ).awaitTermination()
    job.result().show()


def _queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables, and show or save its result."""
    query = catalog()[args.name]
    given = {"run": args.date and Run(args.date), "output": args.output}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    result = query(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _scorecard(args: Namespace) -> None:
    """Print the ladders of the standard scorecard, and those of another one beside them."""
    cards = {"standard": DEFAULT_SCORECARD} | (
        {"other": args.other} if args.other else {}
    )
    steps = list_steps(build_session(), cards)
    steps.orderBy("ladder", "scorecard", "step").show(steps.count(), truncate=False)


def _read_scorecard(path: str) -> Scorecard:
    if path.endswith(".json"):
        return Scorecard.from_json(Path(path).read_text(encoding="utf-8"))
    return load_scorecard(build_session(), path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="buyerscore", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.removeprefix("_")
        added = commands.add_parser(name, help=action.__doc__, parents=parents)
        added.set_defaults(action=action)
        return added

    store = ArgumentParser(add_help=False)
    store.add_argument("--root", required=True, help="folder of the stored tables")

    rating = ArgumentParser(add_help=False)
    rating.add_argument(
        "--shipments", required=True, help="path or catalog name of the shipments"
    )
    rating.add_argument(
        "--format", default="parquet", help="a Spark file format, or 'table'"
    )
    rating.add_argument("--clock", type=time.fromisoformat, default=Run.clock)
    scorecard = {
        "type": _read_scorecard,
        "help": "JSON file of changed rules, or a stored one",
    }
    rating.add_argument("--scorecard", default=DEFAULT_SCORECARD, **scorecard)

    adopt = command(_adopt, store)
    adopt.add_argument("--history", required=True)
    adopt.add_argument("--snapshots")

    daily = command(_daily, store, rating)
    daily.add_argument("--date", type=date.fromisoformat, required=True)
    daily.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])
    daily.add_argument(
        "--afresh", action="store_true", help="redo the steps of a stopped run"
    )

    missed = command(_backfill, store, rating)
    missed.add_argument("--first", type=date.fromisoformat, required=True)
    missed.add_argument("--last", type=date.fromisoformat, required=True)

    command(_report, store)

    command(_scorecard).add_argument("other", nargs="?", **scorecard)

    export = command(_export, store)
    export.add_argument("--target", required=True)
    export.add_argument("--separator", default="|")

    prefix = "start of the views' names, such as 'analytics.buyer_'"
    command(_views, store).add_argument("--prefix", default=VIEW_PREFIX, help=prefix)

    command(_unused, store).add_argument("--keep-versions", type=int, default=7)

    stream = command(_stream, store)
    stream.add_argument("job", choices=["ratings", "decisions", *_SIMPLE_STREAM_JOBS])
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    stream.add_argument("--date", type=date.fromisoformat, help="run date, for ratings")
    stream.add_argument("--history", help="root of the rating store, for decisions")

    command(_queries)

    query = command(_query)
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument("--date", type=date.fromisoformat, help="run date")
    query.add_argument("--output", help="folder for the tables that the query stores")
    query.add_argument("--save", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure propagates, so the process exits with an error."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("buyerscore").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
