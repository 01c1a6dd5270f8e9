"""Run the telemetry jobs from the command line. Secrets come from the environment."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom import queries, schemas
from wattloom.analytics.inspection import read_latest_rows
from wattloom.operators.backfill import DEFAULT_STARTS
from wattloom.parallel import raise_on_failures
from wattloom.plans import load, repair
from wattloom.plans.collector import Collector
from wattloom.plans.export import export_snapshot
from wattloom.plans.history_backfill import BackfillSettings, response_journal
from wattloom.plans.loader import Loader, LoaderSettings
from wattloom.plans.maintenance import ServingMaintenance, merge_small_files
from wattloom.plans.rebuild import rebuild_lake
from wattloom.session import build_session
from wattloom.sources.delta import DELTA_SETTINGS, DeltaTable
from wattloom.sources.device_api import Credentials, DeviceApi
from wattloom.sources.files import Location
from wattloom.sources.jdbc import Database, JdbcTable
from wattloom.sources.layouts import SubdividedDayChunks
from wattloom.sources.snapshot import Snapshot
from wattloom.sources.topics import ConsumerSettings, FileTopics, KafkaTopics, Topics
from wattloom.sources.warehouse import Warehouse
from wattloom.streaming import views
from wattloom.streaming.poller import POLL_INTERVAL_SECONDS, poll_journal
from wattloom.tiers import DAILY, INTRADAY, TIERS, Tier, get_tier_by_name

_KAFKA_SCHEME = "kafka://"
_JDBC_LOGIN = {"user": "WATTLOOM_JDBC_USER", "password": "WATTLOOM_JDBC_PASSWORD"}

_VIEW_CLASSES = {
    "versions": views.ReadingVersions,
    "status": views.DeviceStatus,
    "power-windows": views.PowerWindows,
    "sessions": views.ReportingSessions,
    "history-match": views.LiveHistoryMatch,
    "daily-summary": views.DailySummary,
}

_SHARED_OPTIONS = {
    "devices": {"required": True, "help": "Parquet table with one device_sn per row"},
    "state": {
        "required": True,
        "help": "the collector's folder for cursors, landed responses and dead letters",
    },
    "topics": {
        "required": True,
        "help": f"a shared folder, or {_KAFKA_SCHEME}host:port",
    },
    "warehouse": {
        "required": True,
        "help": "folder of the lake, serving and the quarantine",
    },
    "snapshot": {"required": True, "help": "folder of a snapshot"},
    "delta": {
        "action": "store_true",
        "help": "the lake is in Delta Lake instead of Parquet",
    },
    "jdbc-url": {"help": "serving is in this database instead of Parquet"},
    "jdbc-tables": {
        "nargs": len(TIERS),
        "metavar": tuple(tier.name.upper() for tier in TIERS),
        "default": [f"serving_{tier.name}" for tier in TIERS],
        "help": "names of the serving tables in the database",
    },
    "part-hours": {
        "type": int,
        "default": SubdividedDayChunks.hours,
        "help": "the hours of intraday readings that one correction rewrites; fixed once the warehouse exists",
    },
    "kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "passed to the connector",
    },
    "first-position": {
        "choices": ["earliest", "latest"],
        "default": ConsumerSettings.first_position,
        "help": "where a new stream joins a Kafka topic",
    },
    "tolerate-loss": {
        "action": "store_true",
        "help": "carry on if the saved Kafka offsets have expired",
    },
    "unkeyed": {
        "action": "store_true",
        "help": "Kafka messages are not keyed by device, so order them by time",
    },
    "once": {
        "action": "store_true",
        "help": "stop when all published messages are handled",
    },
    "batch-seconds": {"type": float, "default": LoaderSettings.batch_seconds},
}
_STORE_OPTIONS = ("warehouse", "delta", "jdbc-url", "jdbc-tables", "part-hours")
_TOPIC_OPTIONS = ("topics", "kafka-option")
_STREAM_OPTIONS = (
    *_TOPIC_OPTIONS,
    "first-position",
    "tolerate-loss",
    "once",
    "batch-seconds",
)


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        settings=DELTA_SETTINGS if args.delta else None
    )


def _read_devices(args: argparse.Namespace) -> DataFrame:
    return _get_spark(args).read.schema(schemas.DEVICE).parquet(args.devices)


def _open_topics(args: argparse.Namespace) -> Topics:
    settings = ConsumerSettings(args.first_position, bool(args.tolerate_loss))
    if args.topics.startswith(_KAFKA_SCHEME):
        options = dict(option.split("=", 1) for option in args.kafka_option)
        return KafkaTopics(
            _get_spark(args),
            args.topics.removeprefix(_KAFKA_SCHEME),
            options,
            settings,
            not args.unkeyed,
        )
    if settings != ConsumerSettings() or args.kafka_option or args.unkeyed:
        raise SystemExit(f"options for Kafka were given, but {args.topics} is a folder")
    return FileTopics(Location(_get_spark(args), args.topics))


def _open_warehouse(args: argparse.Namespace, may_be_new: bool = False) -> Warehouse:
    root = Location(_get_spark(args), args.warehouse)
    if not (may_be_new or root.exists()):
        raise SystemExit(f"there is no warehouse in {root}")

    def open_delta_table(tier: Tier) -> DeltaTable:
        return DeltaTable(root / "delta" / tier.name, tier.lake_schema)

    def open_jdbc_table(tier: Tier) -> JdbcTable:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _JDBC_LOGIN.items()
            if env_var in os.environ
        }
        database = Database(root.spark, args.jdbc_url, credentials)
        return JdbcTable(
            database, args.jdbc_tables[TIERS.index(tier)], tier.serving_schema
        )

    lake_factory = open_delta_table if args.delta else None
    serving_factory = open_jdbc_table if args.jdbc_url else None
    return Warehouse(root, lake_factory, serving_factory, part_hours=args.part_hours)


def _resolve_start_dates(args: argparse.Namespace) -> dict[int, date]:
    """Return the backfill start date per granularity. A tier-specific date overrides the global one."""
    since_by_tier = {
        name: date.fromisoformat(day)
        for name, _, day in (spec.rpartition("=") for spec in args.since)
    }
    overrides = {
        get_tier_by_name(name).granularity: day
        for name, day in since_by_tier.items()
        if name
    }
    granularities = (get_tier_by_name(name).granularity for name in args.tiers)
    return {
        granularity: overrides.get(granularity)
        or since_by_tier.get("")
        or DEFAULT_STARTS[granularity]
        for granularity in granularities
    }


def _collect(args: argparse.Namespace) -> None:
    """Backfill history, then poll the fleet and publish its readings."""
    api = DeviceApi(args.api_url, Credentials.from_environment(), tasks=args.tasks)
    api.sign_in()
    settings = BackfillSettings(default_starts=_resolve_start_dates(args))
    collector = Collector(
        Location(_get_spark(args), args.state), api, _open_topics(args), settings
    )
    collector.follow(
        api, lambda: _read_devices(args), args.poll_seconds
    ).awaitTermination()


def _load(args: argparse.Namespace) -> None:
    """Load the topics into the lake and serving tables."""
    settings = LoaderSettings(
        args.batch_seconds, args.sync_seconds, args.reconcile, args.patch_history
    )
    loader = Loader(
        _open_warehouse(args, may_be_new=True), _open_topics(args), settings
    )
    if args.once:
        raise_on_failures(loader.catch_up())
    else:
        loader.follow()


def _update_view(args: argparse.Namespace) -> None:
    """Keep a materialized view of the live topic up to date."""
    view = _VIEW_CLASSES[args.name](Location(_get_spark(args), args.folder))
    if args.once:
        view.catch_up(_open_topics(args))
    else:
        view.follow(_open_topics(args), args.batch_seconds).awaitTermination()


def _repair(args: argparse.Namespace) -> None:
    """Replay dead letters and derive missing daily totals in the lake."""
    warehouse = _open_warehouse(args)
    warehouse.ensure()
    load.replay_dead_letters(warehouse, _open_topics(args))
    repair.fill_daily_totals(
        warehouse.lake[INTRADAY],
        warehouse.lake[DAILY],
        _read_devices(args),
        args.now.date(),
        args.since,
    )


def _maintain(args: argparse.Namespace) -> None:
    """Apply retention, repair serving tables from the lake and compact. Print expired folders to delete manually."""
    maintenance = ServingMaintenance(_open_warehouse(args), args.now)
    failures = maintenance.run() | merge_small_files(maintenance.warehouse)
    for folder in sorted(folder.uri for folder in maintenance.undeleted):
        print(folder)
    raise_on_failures(failures)


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the lake from every response that the collector has landed."""
    state_dir = Location(_get_spark(args), args.state)
    warehouse = _open_warehouse(args, may_be_new=True)
    raise_on_failures(
        rebuild_lake(
            warehouse,
            response_journal(state_dir).read(),
            poll_journal(state_dir).read(),
        )
    )


def _latest(args: argparse.Namespace) -> None:
    """Show the latest rows of a lake tier."""
    tier = get_tier_by_name(args.tier)
    read_latest_rows(_open_warehouse(args).lake[tier], tier, args.count).show(
        args.count, truncate=False
    )


def _export(args: argparse.Namespace) -> None:
    """Copy all tables into a new snapshot."""
    target = Snapshot(_get_spark(args), args.snapshot)
    export_snapshot(
        target,
        _read_devices(args),
        Location(target.spark, args.state),
        _open_topics(args),
        _open_warehouse(args),
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a snapshot."""
    query = queries.by_name()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in ("now", "store")
        if name in query_params and (value := getattr(args, name))
    }
    result_df = query(_get_spark(args), args.snapshot, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in queries.by_name().items():
        print(f"{name:<30}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattloom", description=__doc__)
    # Subcommands that do not expose a shared option still get its default.
    defaults = {
        option.replace("-", "_"): spec.get("default")
        for option, spec in _SHARED_OPTIONS.items()
    }
    parser.set_defaults(**defaults)
    subparsers = parser.add_subparsers(required=True)
    tier_names = [tier.name for tier in TIERS]

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser

    collect_parser = add_command(
        "collect", _collect, "devices", "state", *_TOPIC_OPTIONS
    )
    collect_parser.add_argument(
        "--api-url", required=True, help="base address of the device service"
    )
    collect_parser.add_argument(
        "--tiers",
        nargs="*",
        choices=tier_names,
        default=tier_names,
        help="tiers to backfill",
    )
    collect_parser.add_argument(
        "--since",
        nargs="+",
        default=[],
        metavar="[TIER=]DAY",
        help="where new devices start",
    )
    collect_parser.add_argument(
        "--tasks", type=int, help="tasks that call the service at once"
    )
    collect_parser.add_argument(
        "--poll-seconds", type=float, default=POLL_INTERVAL_SECONDS
    )

    load_parser = add_command(
        "load", _load, *_STREAM_OPTIONS, "unkeyed", *_STORE_OPTIONS
    )
    load_parser.add_argument(
        "--reconcile",
        action="store_true",
        help="also repair serving below its high-water mark",
    )
    load_parser.add_argument(
        "--patch-history",
        action="store_true",
        help="let history fill holes but replace no value",
    )
    load_parser.add_argument(
        "--sync-seconds", type=float, default=LoaderSettings.sync_seconds
    )

    view_parser = add_command("view", _update_view, *_STREAM_OPTIONS)
    view_parser.add_argument("name", choices=_VIEW_CLASSES)
    view_parser.add_argument(
        "--folder", required=True, help="where the view and its position are stored"
    )

    repair_parser = add_command(
        "repair", _repair, "devices", *_TOPIC_OPTIONS, *_STORE_OPTIONS
    )
    repair_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="derive no daily total for an earlier day",
    )
    for command_parser in (
        repair_parser,
        add_command("maintain", _maintain, *_STORE_OPTIONS),
    ):
        command_parser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="act as of this time",
        )

    add_command("rebuild", _rebuild, "state", "warehouse", "delta", "part-hours")

    latest_parser = add_command("latest", _latest, "warehouse", "delta")
    latest_parser.add_argument(
        "tier", nargs="?", choices=tier_names, default=INTRADAY.name
    )
    latest_parser.add_argument("--count", type=int, default=5)

    add_command(
        "export",
        _export,
        "devices",
        "state",
        *_TOPIC_OPTIONS,
        *_STORE_OPTIONS,
        "snapshot",
    )

    query_parser = add_command("query", _run_query, "snapshot")
    query_parser.add_argument(
        "name",
        choices=queries.by_name(),
        metavar="name",
        help="see the command `queries`",
    )
    query_parser.add_argument(
        "--output",
        help="write the result as a new Parquet table instead of showing its first rows",
    )
    query_parser.add_argument(
        "--store", help="keep the model or table that the query makes in this folder"
    )
    query_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="when the snapshot was taken"
    )
    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    args.run(args)
