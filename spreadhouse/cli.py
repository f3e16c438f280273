"""Order-book spreads and an account-activity warehouse for a currency exchange."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.market import lake_jobs, lake_upkeep
from spreadhouse.market.alerts import STANDARD_THRESHOLDS
from spreadhouse.market.batches import BATCH_SIZE
from spreadhouse.plans.catalog import PLANS
from spreadhouse.schemas import BOOK_RESPONSE, BOOK_SNAPSHOT
from spreadhouse.session import get_session
from spreadhouse.sinks.load_table import LoadOrderError
from spreadhouse.sinks.spread_lake import ROWS_PER_FILE, SpreadLake, filter_partitions
from spreadhouse.sources import inherited_lake
from spreadhouse.sources.tables import read_sources
from spreadhouse.storage import exists
from spreadhouse.streaming.backfill import await_all
from spreadhouse.streaming.feeds import AVAILABLE_NOW, read_file_stream
from spreadhouse.streaming.monitor import start_spread_alerts, start_spread_monitor
from spreadhouse.warehouse import questions, reconciliation
from spreadhouse.warehouse.export import compute_control_totals, export_warehouse
from spreadhouse.warehouse.extract import StageZone, run_daily_job
from spreadhouse.warehouse.loader import (
    InvalidBatchError,
    LoadPolicy,
    Repeats,
    load_batch,
)
from spreadhouse.warehouse.store import Warehouse

QUESTIONS = (
    questions.active_users,
    questions.active_user_pairs,
    questions.users_without_deposits,
    questions.frequent_depositors,
    questions.last_login,
    questions.login_count,
    questions.deposit_currencies,
    questions.withdrawal_currencies,
    questions.deposit_total,
    questions.day_digest,
)

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# How each parameter of a question is given on the command line.
_QUESTION_OPTIONS = {
    "day": _DAY,
    "first": _DAY,
    "last": _DAY,
    "user_id": {},
    "currency": {},
    "min_deposits": {"type": int},
    "only_complete": {"action": "store_true"},
}


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Absent tables read as empty, so a mistyped folder would otherwise pass for an answer."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such folder: {path}")
    return path


def _build_load_policy(args: Namespace) -> LoadPolicy:
    return LoadPolicy(args.quarantine, Repeats(args.repeats), args.release_waiting)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append landed order-book responses to the hourly spread lake."""
    responses = spark.read.load(args.responses, args.format, BOOK_RESPONSE)
    lake_jobs.ingest_responses(
        responses, args.lake_root, args.rows_per_file, run=args.name
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Turn responses into lake rows and alerts as they arrive in a landing folder."""
    responses = read_file_stream(spark, args.landing, BOOK_RESPONSE, args.format)
    write_every, alert_every = (
        AVAILABLE_NOW if args.once else timedelta(seconds=seconds)
        for seconds in (args.every, 1)
    )
    thresholds = [*STANDARD_THRESHOLDS, *args.threshold]
    writing = start_spread_monitor(
        responses, args.lake_root, write_every, args.rows_per_file
    )
    await_all(
        [
            writing,
            start_spread_alerts(responses, args.lake_root, thresholds, alert_every),
        ]
    )


def append_run(spark: SparkSession, args: Namespace) -> None:
    """Add a collection run of snapshots to the lake as numbered files, one per batch and hour."""
    snapshots = spark.read.load(args.snapshots, args.format, BOOK_SNAPSHOT)
    lake_jobs.append_run(snapshots, args.lake_root, args.batch_size)


def pool(spark: SparkSession, args: Namespace) -> None:
    """Store one spread per pool of consecutive snapshots, by minute."""
    snapshots = spark.read.load(args.snapshots, args.format, BOOK_SNAPSHOT)
    lake_jobs.upsert_pooled_spreads(snapshots, args.lake_root, args.pool_size)


def _get_managed_lake(spark: SparkSession, root: str) -> SpreadLake | None:
    """The lake that ``ingest`` and ``monitor`` fill under ``root``; ``None`` if inherited."""
    lake = lake_jobs.get_hourly_lake(spark, _require_existing_path(spark, root))
    if exists(spark, lake.path):
        return lake
    if not inherited_lake.has_legacy_layout(spark, root):
        raise FileNotFoundError(f"no spread lake in {root}")
    return None


def scan_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the hourly or an inherited CSV lake by any mix of book, day and hour."""
    filters = {"book": args.book, "day": args.day, "hour": args.hour}
    if lake := _get_managed_lake(spark, args.lake_root):
        return filter_partitions(lake.read(), **filters)
    return inherited_lake.scan_lake(spark, args.lake_root, **filters)


def audit_lake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the faults of every file in the hourly or an inherited CSV lake."""
    if lake := _get_managed_lake(spark, args.lake_root):
        return lake_upkeep.audit_records(lake.records())
    lines = inherited_lake.read_lake_lines(spark, args.lake_root, numbered=True)
    return lake_upkeep.audit_lake(lines)


def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the hourly or an inherited CSV lake as one clean Parquet table."""
    if lake := _get_managed_lake(spark, args.lake_root):
        lake_upkeep.compact_records(lake.records(), args.target_root)
    else:
        lines = inherited_lake.read_lake_lines(spark, args.lake_root)
        lake_upkeep.compact_lake(lines, args.target_root)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Extract one day's raw CSV exports, stage them and load the warehouse."""
    zone = StageZone(spark, args.stage_zone)
    warehouse = Warehouse(spark, args.warehouse)
    raw_root = _require_existing_path(spark, args.raw_root)
    run_daily_job(
        raw_root, zone, warehouse, args.batch_date, policy=_build_load_policy(args)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load one daily batch of the typed source tables, or a backlog of them, into the warehouse."""
    in_batch = F.col("batch_date").between(
        args.since or args.batch_date, args.batch_date
    )
    sources = read_sources(spark, args.data_dir)
    batch = {entity: rows.filter(in_batch) for entity, rows in sources.items()}
    warehouse = Warehouse(spark, args.warehouse)
    load_batch(warehouse, batch, args.batch_date, policy=_build_load_policy(args))


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eight warehouse tables as CSV and show their control totals."""
    export_warehouse(
        Warehouse(spark, _require_existing_path(spark, args.warehouse)),
        args.export_root,
    )
    return compute_control_totals(spark, args.export_root)


def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the answers on which the warehouse and the typed source tables disagree."""
    warehouse = Warehouse(spark, _require_existing_path(spark, args.warehouse))
    answers = reconciliation.reconcile(
        warehouse,
        read_sources(spark, args.data_dir),
        args.day,
        args.logins_from,
        args.min_deposits,
    )
    return answers.filter(~F.col("agrees"))


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a business question from the warehouse."""
    activity = questions.Activity.from_warehouse(
        Warehouse(spark, _require_existing_path(spark, args.warehouse))
    )
    given = {
        name: value for name, value in vars(args).items() if name in _QUESTION_OPTIONS
    }
    return args.question(activity, **given)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables."""
    Warehouse(spark, _require_existing_path(spark, args.warehouse)).register_views()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return args.plan(spark, args.data_dir)


def _add_command(
    commands, name: str, described: Callable, *paths: str
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(described).splitlines()[0].replace("``", "")
    parser = commands.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    for path in paths:
        parser.add_argument(path)
    return parser


def _add_question_commands(parser: argparse.ArgumentParser) -> None:
    commands = parser.add_subparsers(required=True, metavar="question")
    for question in QUESTIONS:
        asked = _add_command(commands, question.__name__, question, "warehouse")
        asked.set_defaults(question=question)
        for name, parameter in list(inspect.signature(question).parameters.items())[1:]:
            asked.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_QUESTION_OPTIONS[name],
            )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--batch-date", required=True, **_DAY)
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid rows aside instead of failing",
    )
    parser.add_argument(
        "--repeats",
        choices=[choice.value for choice in Repeats],
        default=Repeats.KEEP.value,
    )
    parser.add_argument(
        "--release-waiting",
        action="store_true",
        help="load quarantined facts of new users",
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line. Parsed arguments hold the chosen command's function as ``run``."""
    parser = argparse.ArgumentParser(prog="spreadhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the cluster's own setting"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        added = _add_command(commands, run.__name__.replace("_", "-"), run, *paths)
        added.set_defaults(run=run)
        return added

    ingesting = command(ingest, "responses", "lake_root")
    monitoring = command(monitor, "landing", "lake_root")
    appending = command(append_run, "snapshots", "lake_root")
    pooling = command(pool, "snapshots", "lake_root")
    for reading in (ingesting, monitoring, appending, pooling):
        reading.add_argument("--format", choices=["parquet", "json"], default="parquet")
    for writing in (ingesting, monitoring):
        writing.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    ingesting.add_argument(
        "--name", help="a name for the run, so that repeating it adds nothing"
    )
    monitoring.add_argument(
        "--every", type=int, default=600, help="seconds between lake writes"
    )
    monitoring.add_argument("--once", action="store_true", help="catch up, then stop")
    monitoring.add_argument(
        "--threshold",
        type=float,
        action="append",
        default=[],
        help="a further alert percentage",
    )
    appending.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    pooling.add_argument("--pool-size", type=int, default=BATCH_SIZE)

    scanning = command(scan_lake, "lake_root")
    scanning.add_argument("--book")
    scanning.add_argument("--day", **_DAY)
    scanning.add_argument("--hour", type=int, choices=range(24), metavar="0..23")
    command(audit_lake, "lake_root")
    command(compact_lake, "lake_root", "target_root")

    _add_load_options(command(daily, "raw_root", "stage_zone", "warehouse"))
    loading = command(load, "data_dir", "warehouse")
    _add_load_options(loading)
    loading.add_argument(
        "--since", help="also take the batches from this day on", **_DAY
    )
    command(export, "warehouse", "export_root")
    reconciling = command(reconcile, "warehouse", "data_dir")
    reconciling.add_argument("--day", required=True, **_DAY)
    reconciling.add_argument("--logins-from", required=True, **_DAY)
    reconciling.add_argument("--min-deposits", type=int, default=5)
    _add_question_commands(command(ask))
    command(sql, "warehouse", "statement")

    plans = command(query).add_subparsers(required=True, metavar="name")
    for name, plan in PLANS.items():
        _add_command(plans, name, plan, "data_dir").set_defaults(plan=plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    try:
        result = args.run(get_session(args.master), args)
    except (InvalidBatchError, LoadOrderError, FileNotFoundError) as error:
        raise SystemExit(f"spreadhouse: {error}") from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
