"""Streaming ingestion of the population feeds: output modes, triggers, schema inference and drift."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from kerbline.errors import NewColumnsError
from kerbline.functions.columns import quoted, sum_or_zero
from kerbline.operators.conforming import select_text_columns
from kerbline.plans.running_totals import population_totals
from kerbline.queries.replay import (
    split_by_time,
    read_file_deliveries,
    replay_files,
    create_scratch_landing,
    create_scratch_table,
)
from kerbline.schemas import POPULATION, build_schema
from kerbline.sources.csv import stream_csv
from kerbline.sources.datasets import from_records, read_dataset
from kerbline.sources.landing import write_to_landing
from kerbline.streaming.drift import (
    RESCUED_COLUMN,
    OnNewColumns,
    promote_rescued_columns,
    build_ingestion_flow,
    build_schema_tracking_flow,
)
from kerbline.streaming.flows import Schedule, run_flows
from kerbline.tables.schema_log import SchemaLog
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)

POPULATION_HINTS = "Citizens BIGINT"
_RUNS_SCHEMA = build_schema(
    trigger_name=StringType(),
    rows_added=LongType(),
    table_rows=LongType(),
    table_citizens=LongType(),
)


def population_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records from the landed population files into an append-only table."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    table = create_scratch_table(workspace, "population")
    flow = table.appending(stream_csv(spark, landing, POPULATION))
    replay_files(
        read_file_deliveries(spark, data_dir, "population_files"), landing, flow
    )
    return table.read()


def population_complete_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population by country, overwriting the totals table on each micro-batch."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    table = create_scratch_table(workspace, "population_totals")
    flow = population_totals(stream_csv(spark, landing, POPULATION), table)
    replay_files(
        read_file_deliveries(spark, data_dir, "population_files"), landing, flow
    )
    return table.read()


def population_trigger_switch(
    spark: SparkSession, data_dir: str, interval: str = "2 minutes"
) -> DataFrame:
    """Report load totals for one stream under default, processing-time and available-now triggers."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    table = create_scratch_table(workspace, "population")
    flow = table.appending(stream_csv(spark, landing, POPULATION))
    triggers = {
        "default": Schedule.back_to_back(),
        "processing_time": Schedule.every(interval),
        "available_now": Schedule.drain(),
    }
    files_df = read_dataset(spark, data_dir, "population_files")
    runs, previous_count = [], 0
    for name, delivery in zip(
        triggers, split_by_time(files_df, "landed_at", "2024-03-03", "2024-03-06")
    ):
        write_to_landing(delivery, landing)
        run_flows(flow, schedule=triggers[name])
        row_count, citizens = (
            table.read().agg(F.count("*"), sum_or_zero("citizens")).first()
        )
        runs.append(
            dict(
                zip(
                    _RUNS_SCHEMA.names,
                    (name, row_count - previous_count, row_count, citizens),
                )
            )
        )
        previous_count = row_count
    return from_records(spark, runs, _RUNS_SCHEMA)


def population_infer_schema(
    spark: SparkSession, data_dir: str, hints: str = POPULATION_HINTS
) -> DataFrame:
    """Return the drift feed's inferred column types, before and after applying schema hints."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    write_to_landing(read_dataset(spark, data_dir, "population_drift_files"), landing)
    schema_log = SchemaLog(spark, workspace.path("schemas"), hints)
    schema_log.start_by_inference(landing)
    columns_df = schema_log.read().select(F.inline("columns"))
    return columns_df.withColumnRenamed("unhinted_type", "inferred_type")


def drift_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drift feed with a fixed schema, rescuing nonconforming values as JSON."""
    return _ingest_drifting_feed(spark, data_dir, OnNewColumns.RESCUE)


def drift_rescue_backfill(
    spark: SparkSession,
    data_dir: str,
    promoted_ddl: str = "city STRING, census_year INT",
) -> DataFrame:
    """Ingest the drift feed in two loads, promoting and backfilling rescued columns in between."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    table = create_scratch_table(workspace, "census")
    schema_log = SchemaLog(spark, workspace.path("schemas"), POPULATION_HINTS)
    schema_log.start_with(POPULATION)
    files_df = read_dataset(spark, data_dir, "population_drift_files")
    earlier_df, later_df = split_by_time(files_df, "landed_at", "2024-03-08")
    replay_files(
        [earlier_df],
        landing,
        build_ingestion_flow(landing, table, schema_log, OnNewColumns.RESCUE),
    )
    schema = promote_rescued_columns(
        table, schema_log, StructType.fromDDL(promoted_ddl)
    )
    replay_files(
        [later_df],
        landing,
        build_ingestion_flow(landing, table, schema_log, OnNewColumns.RESCUE),
    )
    return table.read().select(*map(quoted, schema.names), RESCUED_COLUMN)


def drift_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drift feed, adding new columns to the schema, and return the census columns."""
    df = _ingest_drifting_feed(spark, data_dir, OnNewColumns.ADD)
    census_columns = [
        *POPULATION.names,
        "city",
        "census_year",
        "area_km2",
        "register_no",
    ]
    return select_text_columns(df, census_columns)


def drift_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows ingested before the first file with a new column fails the stream."""
    return _ingest_drifting_feed(spark, data_dir, OnNewColumns.FAIL)


def drift_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drift feed with a fixed schema, dropping new columns."""
    return _ingest_drifting_feed(spark, data_dir, OnNewColumns.IGNORE)


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift feed's schema versions and the file that introduced each change."""
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    schema_log = SchemaLog(spark, workspace.path("schemas"), POPULATION_HINTS)
    schema_log.start_with(POPULATION)
    target = create_scratch_table(workspace, "schemas")
    flow = build_schema_tracking_flow(
        target.name, landing, schema_log, target.checkpoint
    )
    replay_files(
        read_file_deliveries(spark, data_dir, "population_drift_files"), landing, flow
    )
    return schema_log.read().select(
        "version_no",
        "file_id",
        "landed_at",
        F.array_join("added_columns", ",").alias("added_columns"),
        F.array_join("columns.column_name", ",").alias("all_columns"),
    )


def _ingest_drifting_feed(
    spark: SparkSession, data_dir: str, evolution_mode: OnNewColumns
) -> DataFrame:
    workspace = Workspace(spark)
    landing = create_scratch_landing(workspace)
    table = create_scratch_table(workspace, "census")
    schema_log = SchemaLog(spark, workspace.path("schemas"), POPULATION_HINTS)
    schema_log.start_with(POPULATION)
    for delivery in read_file_deliveries(spark, data_dir, "population_drift_files"):
        write_to_landing(delivery, landing)
        try:
            run_flows(build_ingestion_flow(landing, table, schema_log, evolution_mode))
        except NewColumnsError as exc:
            logger.warning("%s", exc)
    return table.read()
