"""Command-line interface: ``python -m signalmill <command>``, run locally or with ``spark-submit``.

A job exits with status 1 if it finished but needs attention: a failed poll, a halted org load, a failed
build, stale data or files remaining after an erasure. Any work that succeeded is still committed.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from signalmill import schemas
from signalmill.operators import monitoring
from signalmill.operators import reports as rankings
from signalmill.plans import (
    archive,
    daily,
    delivery,
    erasure,
    ingest,
    load,
    models,
    views,
)
from signalmill.queries import (
    audiences,
    builds,
    campaigns,
    ingestion,
    loading,
    modelling,
    network,
    predictions,
    quality,
    reports,
    streams,
)
from signalmill.queries.common import SNAPSHOT
from signalmill.session import build_session
from signalmill.settings import Settings
from signalmill.sources.catalog import Catalog
from signalmill.sources.dataset import LiveDataset
from signalmill.sources.jdbc import Database
from signalmill.sources.lake import BYTES_PER_TASK, FolderLake
from signalmill.sources.suppression import read_suppression_list
from signalmill.sources.warehouse import Warehouse
from signalmill.streaming import feed as feed_streams, lake as lake_streams
from signalmill.streaming.arrivals import Stream, catch_up, keep_running, watch_folder

Arguments = argparse.Namespace

_QUERY_MODULES = (
    *(ingestion, loading, modelling, builds, streams),
    *(audiences, campaigns, reports, quality, network, predictions),
)

# Flags that override the location of individual warehouse tables.
_TABLE_FLAGS = {
    "--checkpoints": "ingest_checkpoints",
    "--ledger": "file_ledger",
    "--raw-table": "raw_events",
}

_PASSWORD_VARIABLE = "SIGNALMILL_JDBC_PASSWORD"


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_FLAGS = {
    "--pages": {"required": True, "help": "Parquet files with the captured feed pages"},
    "--lake": {"required": True, "help": "root folder of the NDJSON lake"},
    "--warehouse": {"required": True, "help": "folder that holds the tables"},
    "--suppression-list": {
        "required": True,
        "help": "CSV with the header user_id,user_login,reason",
    },
    "--as-of": {
        "type": _instant,
        "help": "time of the run, UTC unless it names a zone (default: now)",
    },
    "--window-days": {
        "type": int,
        "help": "days of activity that count for high intent",
    },
    "--score-threshold": {
        "type": int,
        "help": "window score that makes a user high-intent",
    },
    "--action-threshold": {
        "type": int,
        "help": "meaningful actions that make a user high-intent",
    },
    "--new-user-days": {
        "type": int,
        "help": "days for which a user counts as newly engaged",
    },
    "--lookback-days": {
        "type": int,
        "help": "days of earlier loads that an incremental run reads again",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the incremental tables too",
    },
    "--gated": {
        "action": "store_true",
        "help": "publish nothing downstream of a failed check",
    },
    "--screen": {
        "action": "store_true",
        "help": "quarantine incomplete input rows first",
    },
    "--skip-bad-lines": {
        "action": "store_true",
        "help": "set bad lines aside instead of stopping their org",
    },
    "--first-hour": {
        "required": True,
        "type": _instant,
        "help": "first landing hour to replay",
    },
    "--last-hour": {
        "required": True,
        "type": _instant,
        "help": "last landing hour to replay",
    },
    "--archive": {
        "required": True,
        "help": "folder of the Parquet archive, which is replaced",
    },
    "--jdbc-url": {"required": True, "help": "the database to deliver to"},
    "--jdbc-user": {
        "help": f"database user; the password is read from {_PASSWORD_VARIABLE}"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections to open at once",
    },
    "--stream-checkpoint": {
        "required": True,
        "help": "folder for the stream's progress",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running, and look for input at this interval",
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed at its first start",
    },
    "--org": {"help": "load only this org, and list no other"},
    "--files-per-step": {
        "type": int,
        "help": "commit and record after this many files of each org",
    },
    "--bytes-per-task": {
        "type": int,
        "default": BYTES_PER_TASK,
        "help": "how much of the lake one task reads",
    },
    "--schema": {
        "help": "keep each table's SQL name current in this schema of the catalog"
    },
    "--raw-schema": {
        "default": "raw",
        "help": "the schema for the raw table's name (default: raw)",
    },
    "--users": {
        "required": True,
        "help": "CSV with the header user_id,user_login,reason; only the ids count",
    },
    "--live-fact": {
        "action": "store_true",
        "help": "refresh the live_engagement table after each micro-batch",
    },
    "table": {"choices": list(_TABLE_FLAGS.values()), "help": "the table to start"},
    "--parquet": {
        "required": True,
        "help": "the table's rows, which must stay where they are",
    },
    "name": {"help": "the query to run; 'list' shows them all"},
    "--data": {"help": "folder with the dataset's Parquet tables"},
    "--output": {
        "help": "new folder to write the whole result to, instead of showing its first rows"
    },
    **{
        flag: {"dest": name, "metavar": "FOLDER", "help": f"where {name} lies"}
        for flag, name in _TABLE_FLAGS.items()
    },
}

_SETTING_FLAGS = "--as-of --window-days --score-threshold --action-threshold --new-user-days --lookback-days"
_STREAM_FLAGS = "--stream-checkpoint --every"

# A command that accepts one of these flags also accepts its related flags.
_RELATED_FLAGS = {
    "--warehouse": ["--schema", "--raw-schema"],
    "--lake": ["--bytes-per-task"],
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_settings(args: Arguments) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    overrides = {table: getattr(args, table, None) for table in _TABLE_FLAGS.values()}
    catalog = Catalog(args.schema, args.raw_schema) if args.schema else None
    return Warehouse(
        spark,
        args.warehouse,
        {table: path for table, path in overrides.items() if path},
        catalog,
    )


def _lake(spark: SparkSession, args: Arguments) -> FolderLake:
    return FolderLake(spark, args.lake, args.bytes_per_task)


def _read_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.FEED_PAGES).parquet(args.pages)


def _ingest(spark: SparkSession, args: Arguments) -> bool:
    """Ingest new events from captured feed pages into the lake."""
    polls = ingest.ingest_feed(
        _read_pages(spark, args), _lake(spark, args), _warehouse(spark, args)
    )
    return polls.filter("outcome = 'failed'").isEmpty()


def _load(spark: SparkSession, args: Arguments) -> bool:
    """Upsert unprocessed lake files into the raw table."""
    inputs = _lake(spark, args), _warehouse(spark, args), _build_settings(args).as_of
    options = {"stop_at_bad_file": not args.skip_bad_lines, "org": args.org}
    if args.files_per_step is None:
        return not load.load_lake(*inputs, **options).failed_files
    return not sum(
        batch.failed_files
        for batch in load.load_in_batches(*inputs, args.files_per_step, **options)
    )


def _build(spark: SparkSession, args: Arguments) -> bool:
    """Refresh and validate the models, marts and audiences."""
    warehouse = _warehouse(spark, args)
    inputs = warehouse.read(models.RAW), read_suppression_list(
        spark, args.suppression_list
    )
    if args.screen:
        inputs = models.quarantine_invalid_inputs(*inputs, warehouse)
    try:
        models.build_models(
            *inputs,
            warehouse,
            _build_settings(args),
            full_refresh=args.full_refresh,
            gated=args.gated,
        )
    except models.BuildFailed as error:
        logging.getLogger(__name__).error("%s", error)
        return False
    return True


def _run_all(spark: SparkSession, args: Arguments) -> bool:
    """Ingest, load and build in one run."""
    suppression_list = read_suppression_list(spark, args.suppression_list)
    result = daily.run_all(
        _read_pages(spark, args),
        suppression_list,
        _lake(spark, args),
        _warehouse(spark, args),
        _build_settings(args),
    )
    return (
        result.polls.filter("outcome = 'failed'").isEmpty()
        and not result.load.failed_files
    )


def _adopt(spark: SparkSession, args: Arguments) -> bool:
    """Create a table from existing Parquet data without copying it."""
    _warehouse(spark, args).adopt(args.table, args.parquet)
    return True


def _replay(spark: SparkSession, args: Arguments) -> bool:
    """Reload a range of landing hours."""
    lake = _lake(spark, args)
    warehouse = _warehouse(spark, args)
    replayed = load.replay_window(
        lake, warehouse, args.first_hour, args.last_hour, _build_settings(args).as_of
    )
    replayed.groupBy("effect").count().show()
    return True


def _compact(spark: SparkSession, args: Arguments) -> bool:
    """Compact the lake into a deduplicated Parquet archive."""
    archive.compact_lake(_lake(spark, args), args.archive)
    return True


def _export(spark: SparkSession, args: Arguments) -> bool:
    """Export the stored marts to a relational database and reconcile the result against the source."""
    credentials = {
        "user": args.jdbc_user,
        "password": os.environ.get(_PASSWORD_VARIABLE),
    }
    database = Database(
        args.jdbc_url,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )
    marts = {name: _warehouse(spark, args).read(name) for name in models.MARTS}
    delivery.export_tables(marts, database)
    target_fingerprints = delivery.delivery_receipt(marts, database).collect()
    print(*target_fingerprints, sep="\n")
    return sorted(target_fingerprints) == sorted(delivery.fingerprints(marts).collect())


def _report(spark: SparkSession, args: Arguments) -> bool:
    """Show daily totals, top users and top repositories from the stored marts."""
    fact, users, repos = map(
        _warehouse(spark, args).read, (models.FACT, "dim_users", "dim_repos")
    )
    rankings.daily_event_totals(fact).show(30)
    rankings.top_users_by_score(rankings.with_total_score(users, fact)).show(
        truncate=False
    )
    rankings.top_repos_by_events(fact, repos).show(truncate=False)
    return True


def _freshness(spark: SparkSession, args: Arguments) -> bool:
    """Publish data freshness per org, and fail if the raw table as a whole is stale."""
    warehouse = _warehouse(spark, args)
    freshness = warehouse.publish(
        "freshness",
        monitoring.check_freshness(
            warehouse.read(models.RAW), _build_settings(args).as_of
        ),
    )
    freshness.groupBy("scope", "status").count().show()
    return freshness.filter("scope = 'table' AND status = 'error'").isEmpty()


def _name(spark: SparkSession, args: Arguments) -> bool:
    """Register all stored tables in the catalog, and create views for the layers and the standard reports."""
    warehouse = _warehouse(spark, args)
    names = [
        *views.register_tables(warehouse),
        *views.publish_layer_views(warehouse).values(),
    ]
    if all(warehouse.table(mart).exists() for mart in models.MARTS):
        names += views.publish_report_views(warehouse).values()
    print(*names, sep="\n")
    return True


def _erase(spark: SparkSession, args: Arguments) -> bool:
    """Erase users from the lake and all tables, and list the old files that still need to be deleted."""
    users = read_suppression_list(spark, args.users)
    result = erasure.erase_users(
        users, _lake(spark, args), _warehouse(spark, args), _build_settings(args)
    )
    print(*result.leftovers, sep="\n")
    return not result.leftovers


def _optimize(spark: SparkSession, args: Arguments) -> bool:
    """Compact the tables that receive upserts into evenly sized files."""
    warehouse = _warehouse(spark, args)
    for table in map(warehouse.table, warehouse.table_names()):
        if table.key:
            table.compact()
    return True


def _expired(spark: SparkSession, args: Arguments) -> bool:
    """List the unreferenced files and directories of old table versions."""
    for location in _warehouse(spark, args).superseded_locations():
        print(location)
    return True


def _stream_ingest(spark: SparkSession, args: Arguments) -> bool:
    """Ingest feed pages as they arrive in a directory."""
    pages = watch_folder(spark, args.pages, schemas.FEED_PAGES, args.state_partitions)
    lake = _lake(spark, args)
    return _run_stream(
        feed_streams.ingest_polls(
            pages, lake, _warehouse(spark, args), args.stream_checkpoint
        ),
        args,
    )


def _stream_load(spark: SparkSession, args: Arguments) -> bool:
    """Load lake files as they arrive."""
    build_stream = (
        lake_streams.engagement_fact if args.live_fact else lake_streams.load_new_files
    )
    return _run_stream(
        build_stream(
            _lake(spark, args), _warehouse(spark, args), args.stream_checkpoint
        ),
        args,
    )


def _run_stream(stream: Stream, args: Arguments) -> bool:
    if args.every:
        keep_running(stream, args.every)
    else:
        catch_up(stream)
    return True


def _query(spark: SparkSession, args: Arguments) -> bool:
    """Run a predefined query against a dataset, or against a live warehouse and lake without modifying them."""
    query = available_queries()[args.name]
    source = args.data
    if args.warehouse:
        source = LiveDataset(
            _warehouse(spark, args),
            _lake(spark, args) if args.lake else None,
            args.data,
        )
    elif args.as_of is None:
        args.as_of = SNAPSHOT.as_of
    options = (
        {"settings": _build_settings(args)}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)
    return True


_COMMANDS = {
    "ingest": (_ingest, "--pages --lake --warehouse --checkpoints"),
    "load": (
        _load,
        "--lake --warehouse --ledger --raw-table --as-of --skip-bad-lines --org --files-per-step",
    ),
    "build": (
        _build,
        f"--warehouse --raw-table --suppression-list {_SETTING_FLAGS} --full-refresh --gated --screen",
    ),
    "run": (
        _run_all,
        f"--pages --lake --warehouse {' '.join(_TABLE_FLAGS)} --suppression-list {_SETTING_FLAGS}",
    ),
    "adopt": (_adopt, "table --parquet --warehouse"),
    "replay": (
        _replay,
        "--lake --warehouse --raw-table --first-hour --last-hour --as-of",
    ),
    "compact": (_compact, "--lake --archive"),
    "export": (_export, "--warehouse --jdbc-url --jdbc-user --connections"),
    "report": (_report, "--warehouse"),
    "freshness": (_freshness, "--warehouse --raw-table --as-of"),
    "name": (_name, f"--warehouse {' '.join(_TABLE_FLAGS)}"),
    "erase": (_erase, f"--users --lake --warehouse --raw-table {_SETTING_FLAGS}"),
    "optimize": (_optimize, f"--warehouse {' '.join(_TABLE_FLAGS)}"),
    "expired": (_expired, f"--warehouse {' '.join(_TABLE_FLAGS)}"),
    "stream-ingest": (
        _stream_ingest,
        f"--pages --lake --warehouse --checkpoints {_STREAM_FLAGS} --state-partitions",
    ),
    "stream-load": (
        _stream_load,
        f"--lake --warehouse --ledger --raw-table {_STREAM_FLAGS} --live-fact",
    ),
    "query": (
        _query,
        f"name --data --warehouse --lake {' '.join(_TABLE_FLAGS)} --output {_SETTING_FLAGS}",
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalmill", description="Engagement analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in flags.split():
            is_optional = name == "query" and flag in _RELATED_FLAGS
            subparser.add_argument(
                flag, **_FLAGS[flag] | ({"required": False} if is_optional else {})
            )
            for related_flag in _RELATED_FLAGS.get(flag, ()):
                subparser.add_argument(related_flag, **_FLAGS[related_flag])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in available_queries().items()
        }
        print("\n".join(f"{name:30}{summary}" for name, summary in summaries.items()))
        return 0
    if args.command == "query" and args.name not in available_queries():
        parser.error(
            f"no query is named {args.name!r}; 'signalmill list' shows them all"
        )
    if args.command == "query" and not (args.data or args.warehouse):
        parser.error("a query needs --data or --warehouse")
    if args.command == "name" and not args.schema:
        parser.error("naming the tables needs --schema")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("signalmill").setLevel(logging.INFO)
    return (
        0
        if args.handler(SparkSession.getActiveSession() or build_session(), args)
        else 1
    )
