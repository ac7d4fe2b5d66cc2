"""The command line: ``python -m kerbline --help``, or the same module under ``spark-submit``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.errors import KerblineError
from kerbline.functions.clock import as_instant, utc_now
from kerbline.plans import joined_refresh, upkeep
from kerbline.plans.environment import FEEDS, LAYERS, Environment, Locations
from kerbline.plans.layered_load import LayeredLoad
from kerbline.queries import all_queries
from kerbline.schemas import BRONZE_TRAFFIC
from kerbline.session import build_session
from kerbline.streaming.drift import (
    OnNewColumns,
    promote_rescued_columns,
    build_ingestion_flow,
)
from kerbline.streaming.flows import Schedule, run_flows
from kerbline.tables.cleanup import list_replaced_generations
from kerbline.tables.compaction import TARGET_FILE_BYTES
from kerbline.tables.schema_log import SchemaLog
from kerbline.tables.versioned import VersionedTable
from kerbline.workspace import temporary_workspaces

logger = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        options.command(options)
    except KerblineError as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _setup(options: argparse.Namespace) -> None:
    """Create an environment's layers, bronze tables and landing folders."""
    environment = _init_environment(options)
    for feed in FEEDS:
        print(f"{feed} files go to {environment.landing(feed)}")


def _load(options: argparse.Namespace) -> None:
    """Load newly landed traffic and road files through bronze and silver to gold."""
    environment = _init_environment(options)
    load = LayeredLoad(environment, options.clock, Schedule.drain(options.max_files))
    progress = load.run(options.layers, options.feeds)
    for batch in progress:
        print(
            f"{batch.stream_name}: batch {batch.batch_id} read {batch.input_rows} rows"
        )
    if not progress:
        print("Nothing new to load")


def _refresh(options: argparse.Namespace) -> None:
    """Apply the quality rules to newly landed files and join traffic to roads."""
    environment = _init_environment(options)
    joined_refresh.refresh(environment, Schedule.drain(options.max_files))
    joined_refresh.quality_report(environment).show()


def _ingest(options: argparse.Namespace) -> None:
    """Load any CSV feed into bronze by its headers, inferring its schema on the first run."""
    environment = _init_environment(options)
    table = environment.feed_table("bronze", options.feed)
    schemas = SchemaLog(environment.spark, f"{table.path}_schemas", options.hints)
    schedule = Schedule.drain(options.max_files)
    choice = OnNewColumns(options.new_columns)
    flow = build_ingestion_flow(
        environment.landing(options.feed), table, schemas, choice, schedule
    )
    run_flows(flow, schedule=schedule)
    print(f"{table.name}: {table.read().schema.toDDL()}")


def _admit(options: argparse.Namespace) -> None:
    """Turn values that an ingested feed has been rescuing into columns, in stored rows too."""
    environment = _init_environment(options)
    table = environment.feed_table("bronze", options.feed)
    schemas = SchemaLog(environment.spark, f"{table.path}_schemas")
    run_flows(
        build_ingestion_flow(
            environment.landing(options.feed), table, schemas, OnNewColumns.RESCUE
        )
    )
    schema = promote_rescued_columns(
        table, schemas, StructType.fromDDL(options.columns)
    )
    print(f"{table.name}: {schema.toDDL()}")


def _optimize(options: argparse.Namespace) -> None:
    """Compact the bronze, silver and gold tables of the load."""
    compactions = upkeep.compact_layers(
        LayeredLoad(_init_environment(options)), options.file_bytes
    )
    for name, compaction in compactions.items():
        print(f"{name}: {compaction.before} -> {compaction.after}")


def _withdraw(options: argparse.Namespace) -> None:
    """Take wrongly delivered traffic files back out of all layers."""
    load = LayeredLoad(_init_environment(options))
    file_ids = load.environment.spark.tvf.explode(F.lit(options.file_ids)).toDF(
        "file_id"
    )
    upkeep.rollback_deliveries(load, file_ids)


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild silver and gold traffic from bronze, with a new rule for what counts as a repeat."""
    compared = [name for name in BRONZE_TRAFFIC.names if name not in options.ignore]
    upkeep.refresh_layers(LayeredLoad(_init_environment(options)), compared)


def _leftovers(options: argparse.Namespace) -> None:
    """List the replaced contents of a table without history. Nothing is removed."""
    retention = timedelta(hours=options.hours)
    states = list_replaced_generations(
        _get_session(options), options.path, utc_now(), retention
    )
    states.orderBy("folder").show(options.rows, truncate=False)


def _history(options: argparse.Namespace) -> None:
    """Show the latest versions of a versioned table."""
    summary = VersionedTable(_get_session(options), options.path).history().summary()
    summary.orderBy("version_no", ascending=False).show(options.rows, truncate=False)


def _restore(options: argparse.Namespace) -> None:
    """Make an earlier version of a versioned table current again."""
    version = VersionedTable(_get_session(options), options.path).restore(
        options.version
    )
    print(f"Restored version {options.version} as version {version}")


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the current rows of a versioned table as few large files."""
    print(
        f"Compacted as version {VersionedTable(_get_session(options), options.path).compact()}"
    )


def _expire(options: argparse.Namespace) -> None:
    """Discard the versions of a versioned table that are older than the retention."""
    table = VersionedTable(_get_session(options), options.path)
    retention = timedelta(hours=options.hours)
    if options.dry_run:
        table.expiring(retention).orderBy("version_no").show(
            options.rows, truncate=False
        )
        return
    for folder in table.expire(retention, allow_short=options.allow_short):
        print(f"No longer read: {folder}")


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a query on a folder of Parquet datasets."""
    with temporary_workspaces():
        result = all_queries()[options.name](_get_session(options), options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _init_environment(options: argparse.Namespace) -> Environment:
    defaults = dataclasses.asdict(Locations.under(options.root))
    chosen = {
        name: getattr(options, name) or default for name, default in defaults.items()
    }
    return Environment(_get_session(options), options.env, Locations(**chosen)).set_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    located = argparse.ArgumentParser(add_help=False)
    located.add_argument("--env", required=True, help="environment name, such as dev")
    located.add_argument(
        "--root", required=True, help="parent of the five storage locations"
    )
    for location in dataclasses.fields(Locations):
        located.add_argument(
            f"--{location.name}", help=f"instead of ROOT/{location.name}"
        )
    batched = argparse.ArgumentParser(add_help=False)
    batched.add_argument(
        "--max-files", type=int, help="most files to take in one batch"
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=20, help="number of rows to print")
    versioned = argparse.ArgumentParser(add_help=False)
    versioned.add_argument("path", help="folder of the versioned table")

    add(_setup, located)
    load = add(_load, located, batched)
    load.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    load.add_argument("--feeds", nargs="+", choices=FEEDS, default=FEEDS)
    load.add_argument(
        "--clock", type=as_instant, help="audit time to stamp instead of now"
    )
    add(_refresh, located, batched)
    ingest = add(_ingest, located, batched)
    ingest.add_argument(
        "feed", help="files are read from raw_FEED in the landing location"
    )
    ingest.add_argument(
        "--hints", default="", help='column types, such as "citizens BIGINT"'
    )
    choices = [choice.value for choice in OnNewColumns]
    ingest.add_argument(
        "--new-columns", choices=choices, default=OnNewColumns.ADD.value
    )
    admit = add(_admit, located)
    admit.add_argument("feed")
    admit.add_argument("columns", help='names and types, such as "city STRING"')
    add(_optimize, located).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add(_withdraw, located).add_argument("file_ids", nargs="+", type=int)
    add(_rebuild, located).add_argument(
        "--ignore",
        nargs="*",
        choices=BRONZE_TRAFFIC.names,
        default=[],
        metavar="COLUMN",
        help="columns in which repeats may differ, such as extract_time",
    )
    leftovers = add(_leftovers, shown)
    leftovers.add_argument("path", help="folder of the table")
    leftovers.add_argument(
        "--hours", type=float, default=168, help="retention (default: 168)"
    )
    add(_history, versioned, shown)
    add(_restore, versioned).add_argument("version", type=int)
    add(_compact, versioned)
    expire = add(_expire, versioned, shown)
    expire.add_argument(
        "--hours", type=float, default=168, help="retention (default: 168)"
    )
    expire.add_argument(
        "--allow-short", action="store_true", help="accept under 168 hours"
    )
    expire.add_argument(
        "--dry-run", action="store_true", help="only show what would go"
    )
    add(_list)
    query = add(_query, shown)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="folder that holds the datasets")
    query.add_argument("--output", help="new folder to write the result to as Parquet")
    return parser
