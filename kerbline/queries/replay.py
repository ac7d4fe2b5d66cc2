"""Helpers that replay stored datasets as incremental deliveries to simulate production input."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import TimestampLike, timestamp_or_now
from kerbline.functions.columns import holds
from kerbline.plans.environment import Environment, Locations
from kerbline.sources.datasets import read_dataset
from kerbline.sources.landing import write_to_landing
from kerbline.storage import make_folder
from kerbline.streaming.flows import Flow, run_flows
from kerbline.streaming.tables import StreamTable
from kerbline.tables.folders import append_files
from kerbline.tables.managed import Table
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)

# Timestamps of the two scheduled runs that the landed files are split between.
FIRST_RUN = "2024-03-05"
SECOND_RUN = "2024-03-09"


def create_scratch_environment(spark: SparkSession) -> Environment:
    """Create and set up a ``dev`` environment in an isolated workspace."""
    workspace = Workspace(spark)
    return Environment(
        spark, "dev", Locations.under(workspace.root), workspace.name("")
    ).set_up()


def create_scratch_table(workspace: Workspace, name: str) -> StreamTable:
    """Return a handle to a workspace table for use as a streaming source or sink."""
    checkpoint = workspace.path(f"checkpoints/{name}")
    return StreamTable(
        workspace.spark, workspace.name(name), workspace.path(name), checkpoint
    )


def create_scratch_landing(workspace: Workspace) -> str:
    """Create an empty landing folder and return its path."""
    folder = workspace.path("landing")
    make_folder(workspace.spark, folder)
    return folder


def copy_dataset_to_table(workspace: Workspace, data_dir: str, name: str) -> Table:
    """Copy a dataset into a writable workspace table."""
    df = read_dataset(workspace.spark, data_dir, name)
    table = Table(
        workspace.spark, workspace.name(name), workspace.path(name), df.schema
    )
    table.append(df)
    return table


def split_by_conditions(df: DataFrame, *conditions: Column) -> list[DataFrame]:
    """Split rows by their first matching condition, with unmatched rows in a final DataFrame."""
    splits = []
    for condition in conditions:
        splits.append(df.filter(condition))
        df = df.filter(~holds(condition))
    return [*splits, df]


def split_by_time(
    df: DataFrame, column: str, *cutoffs: TimestampLike
) -> list[DataFrame]:
    """Split rows at the given exclusive cutoff times, with remaining rows in a final DataFrame."""
    return split_by_conditions(
        df, *(F.col(column) < timestamp_or_now(cutoff) for cutoff in cutoffs)
    )


def read_file_deliveries(
    spark: SparkSession, data_dir: str, name: str
) -> list[DataFrame]:
    """Read a dataset as two deliveries: files that landed before the first run, and the rest."""
    return split_by_time(read_dataset(spark, data_dir, name), "landed_at", FIRST_RUN)


def read_bronze_deliveries(
    spark: SparkSession, data_dir: str, feed: str
) -> list[DataFrame]:
    """Read a bronze feed as two deliveries, splitting traffic by extract time and roads by region."""
    if feed == "traffic":
        traffic_df = read_dataset(spark, data_dir, "traffic_counts")
        return split_by_time(traffic_df, "extract_time", "2023-01-01")
    return split_by_conditions(
        read_dataset(spark, data_dir, "road_stats"), F.col("region_id") <= 4
    )


def append_delivery(
    df: DataFrame, table: StreamTable, cluster: Column | None = None
) -> None:
    """Append a delivery to a flow's source table, clustering files by ``cluster`` if given."""
    append_files(df, table.append_folder(), cluster)


def replay_rows(
    deliveries: Iterable[DataFrame], source: StreamTable, flow: Flow
) -> None:
    """Append deliveries to the source table, running ``flow`` after each one."""
    for df in deliveries:
        append_delivery(df, source)
        run_flows(flow)


def replay_files(deliveries: Iterable[DataFrame], landing: str, flow: Flow) -> None:
    """Write deliveries to the landing folder, running ``flow`` after each one."""
    for files_df in deliveries:
        write_to_landing(files_df, landing)
        run_flows(flow)


@contextmanager
def refused(kind: type[Exception]) -> Iterator[None]:
    """Assert that the block raises ``kind``, then log and suppress the exception."""
    try:
        yield
    except kind as exc:
        logger.info("Refused as it should be: %s", exc)
    else:
        raise RuntimeError(
            f"The step was carried out instead of raising {kind.__name__}"
        )
