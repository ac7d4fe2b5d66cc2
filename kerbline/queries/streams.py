"""Streaming joins, deduplication, aggregations and upserts on table sources."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.vehicles import MOTOR_COUNTS
from kerbline.operators.refining import add_road_attributes
from kerbline.plans.environment import FEEDS
from kerbline.plans.joined_refresh import CATEGORY, build_category_join_flow
from kerbline.plans.layered_load import EXTRACT_TIME, choose_clustered_column
from kerbline.plans.running_totals import (
    daily_region_totals,
    build_employment_summary_flow,
)
from kerbline.queries.replay import (
    read_bronze_deliveries,
    split_by_time,
    append_delivery,
    split_by_conditions,
    replay_rows,
    create_scratch_table,
)
from kerbline.schemas import EMPLOYMENT, TRAFFIC
from kerbline.sources.datasets import read_dataset
from kerbline.streaming.dedup import build_dedup_append_flow
from kerbline.streaming.flows import Flow, run_flows
from kerbline.streaming.joins import key_bucket
from kerbline.streaming.tables import StreamTable
from kerbline.streaming.upserts import build_upsert_flow
from kerbline.tables.keyed import KeyedTable
from kerbline.workspace import Workspace

TRAFFIC_DATA_COLUMNS = tuple(TRAFFIC.names)


def traffic_roads_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of valid traffic and roads on category, including late roads."""
    workspace = Workspace(spark)
    columns = (
        "record_id",
        "count_point_id",
        "year",
        "road_category_id",
        "extract_time",
    )
    deliveries = {
        "traffic": _read_traffic_deliveries(spark, data_dir, *columns),
        "roads": read_bronze_deliveries(spark, data_dir, "roads"),
    }
    sources = [
        create_scratch_table(workspace, feed).create(deliveries[feed][0].schema)
        for feed in FEEDS
    ]
    joined_table = create_scratch_table(workspace, "pairs")
    flow = build_category_join_flow(*sources, joined_table, columns)
    for traffic_df, roads_df in zip(*deliveries.values()):
        append_delivery(traffic_df, sources[0], cluster=key_bucket([CATEGORY]))
        append_delivery(roads_df, sources[1])
        run_flows(flow)
    return joined_table.read()


def traffic_static_roads_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich traffic with a stream-static join to one road record per category and region."""
    roads_df = read_dataset(spark, data_dir, "road_stats")
    columns = ("record_id", "extract_time", "region_id", "road_category_id")
    return _replay(
        _read_traffic_deliveries(spark, data_dir, *columns),
        lambda traffic_df, target: target.appending(
            add_road_attributes(traffic_df, roads_df)
        ),
    )


def traffic_stream_dedup(
    spark: SparkSession,
    data_dir: str,
    key_columns: Sequence[str] = TRAFFIC_DATA_COLUMNS,
) -> DataFrame:
    """Deduplicate the traffic stream on ``key_columns`` across all loads."""
    return _replay(
        _read_traffic_deliveries(spark, data_dir, *TRAFFIC_DATA_COLUMNS),
        lambda df, target: build_dedup_append_flow(
            df, target, key_columns, choose_clustered_column(key_columns)
        ),
    )


def stream_dedup_expiring_state(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Deduplicate traffic rows redelivered within ``horizon``, keeping streaming state bounded."""
    return _replay(
        read_bronze_deliveries(spark, data_dir, "traffic"),
        lambda df, target: build_dedup_append_flow(
            df, target, TRAFFIC_DATA_COLUMNS, along=EXTRACT_TIME, horizon=horizon
        ),
    )


def stream_daily_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the traffic stream into vehicle totals per day and region."""
    columns = ("count_date", "region_id", "pedal_cycles", *MOTOR_COUNTS, "extract_time")
    return _replay(
        _read_traffic_deliveries(spark, data_dir, *columns), daily_region_totals
    )


def stream_change_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain employment totals per industry and education level from a signed change feed."""
    workspace = Workspace(spark)
    version = F.col("version_no")
    changes_df = read_dataset(spark, data_dir, "employment_changes")
    commits_df = read_dataset(spark, data_dir, "employment_commits")
    change_feed = create_scratch_table(workspace, "changes").create(changes_df.schema)
    commit_feed = create_scratch_table(workspace, "commits").create(commits_df.schema)
    summary = create_scratch_table(workspace, "summary")
    flow = build_employment_summary_flow(
        change_feed.stream(), commit_feed.stream(), summary
    )
    # Simulate a real writer: the first run sees a version's changes before its commit record.
    for change_batch, commit_batch in zip(
        split_by_conditions(changes_df, version <= 2),
        split_by_conditions(commits_df, version <= 1),
    ):
        append_delivery(change_batch, change_feed)
        append_delivery(commit_batch, commit_feed)
        run_flows(flow)
    return summary.read()


def stream_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into the employment table, keeping the latest per ``line_number``."""
    workspace = Workspace(spark)
    order_columns = ("changed_at", "update_id")
    updates_df = read_dataset(spark, data_dir, "employment_updates").select(
        *EMPLOYMENT.names, *order_columns
    )
    target = create_scratch_table(workspace, "employment")
    table = KeyedTable(
        spark, target.path, updates_df.schema, "line_number", order_columns
    )
    table.seed(read_dataset(spark, data_dir, "employment"))
    source = create_scratch_table(workspace, "updates").create(updates_df.schema)
    flow = build_upsert_flow(target.name, source.stream(), table, target.checkpoint)
    replay_rows(split_by_time(updates_df, "changed_at", "2023-11-16"), source, flow)
    return table.read().drop("changed_at")


def _read_traffic_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    return [
        df.select(*columns) for df in read_bronze_deliveries(spark, data_dir, "traffic")
    ]


def _replay(
    deliveries: Sequence[DataFrame],
    build_flow: Callable[[DataFrame, StreamTable], Flow],
) -> DataFrame:
    """Build a flow, run it after each delivery, and return the target table's contents."""
    workspace = Workspace(deliveries[0].sparkSession)
    source = create_scratch_table(workspace, "source").create(deliveries[0].schema)
    target = create_scratch_table(workspace, "target")
    replay_rows(deliveries, source, build_flow(source.stream(), target))
    return target.read()
