"""Queries that write, update, merge, sort and compact tables."""

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.errors import SchemaMismatchError
from kerbline.functions.columns import file_position_hash, sum_or_zero
from kerbline.operators.edits import merge_actions
from kerbline.operators.history import VERSION
from kerbline.operators.quality import refusals
from kerbline.queries.replay import (
    read_bronze_deliveries,
    refused,
    create_scratch_landing,
    copy_dataset_to_table,
)
from kerbline.schemas import BRONZE_TRAFFIC, EMPLOYMENT, TYPED_EMPLOYMENT
from kerbline.session import overriding
from kerbline.sources.csv import read_csv
from kerbline.sources.datasets import read_dataset, count_scan_partitions
from kerbline.sources.headed_csv import headed_csv
from kerbline.sources.landing import (
    LANDED_FILE_GLOB,
    write_to_landing,
    list_landed_files,
)
from kerbline.tables.folders import rewrite_folder
from kerbline.tables.keyed import KeyedTable
from kerbline.tables.managed import Table
from kerbline.tables.sorted_export import read_sorted, write_sorted
from kerbline.tables.versioned import VersionedTable
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)

# Files to write per input split, to fragment the traffic table before compaction.
_FILES_PER_SPLIT = 32


def employment_head_rows(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Preview up to ``num_rows`` rows of the employment table without a full scan."""
    return read_dataset(spark, data_dir, "employment").limit(num_rows)


def employment_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landed employment CSV files to Parquet and publish them as a table."""
    workspace = Workspace(spark)
    landing_dir = create_scratch_landing(workspace)
    parquet_dir = workspace.path("converted")
    write_to_landing(read_dataset(spark, data_dir, "employment_files"), landing_dir)
    read_csv(spark, landing_dir, EMPLOYMENT, LANDED_FILE_GLOB).write.mode(
        "overwrite"
    ).parquet(parquet_dir)
    table = Table(
        spark, workspace.name("employment"), workspace.path("employment"), EMPLOYMENT
    )
    table.overwrite(spark.read.parquet(parquet_dir))
    return table.read()


def employment_filter_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite an employment Parquet directory in place, keeping only high-school rows."""
    path = Workspace(spark).path("employment")
    read_dataset(spark, data_dir, "employment").write.parquet(path)
    is_high_school = F.col("Education_Level") == "High School"
    rewrite_folder(spark, path, lambda df: df.filter(is_high_school))
    return spark.read.parquet(path)


def employment_insert_update_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed employment table after a validated insert, an update and a delete."""
    table = VersionedTable(spark, Workspace(spark).path("typed"))
    _populate_and_edit(table, read_dataset(spark, data_dir, "employment"))
    return table.read()


def employment_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modify, compact and restore a named, typed table, then return totals per version."""
    workspace = Workspace(spark)
    table = VersionedTable(spark, workspace.path("typed"), name=workspace.name("typed"))
    _populate_and_edit(table, read_dataset(spark, data_dir, "employment"))
    table.compact()
    table.restore(1)

    named_table = VersionedTable.named(spark, workspace.name("typed"))
    totals = (
        named_table.read(version)
        .groupBy(F.lit(version).cast("long").alias(VERSION), "industry")
        .agg(
            F.lit(operation).alias("operation"),
            F.count("*").alias("row_count"),
            sum_or_zero("employed").alias("employed"),
            F.max("date_inserted").alias("last_date"),
        )
        for version, operation in named_table.commits()
        .select(VERSION, "operation")
        .collect()
    )
    return functools.reduce(DataFrame.union, totals)


def employment_insert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each update value that the typed employment table would reject, with the reason."""
    updates = read_dataset(spark, data_dir, "employment_updates")
    rejected_values = refusals(
        updates.select(*TYPED_EMPLOYMENT.names), TYPED_EMPLOYMENT
    )
    return updates.select("update_id", F.inline(rejected_values))


def employment_schema_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a typed table's data and schema with CSV columns read by header as strings."""
    workspace = Workspace(spark)
    table = copy_dataset_to_table(workspace, data_dir, "employment")
    landing_dir = create_scratch_landing(workspace)
    write_to_landing(read_dataset(spark, data_dir, "employment_files"), landing_dir)
    expected_columns = [*EMPLOYMENT.names, "max_salary_usd"]
    with headed_csv(list_landed_files(spark, landing_dir)) as files:
        records = files.read(files.text_schema(always=expected_columns))
        with refused(SchemaMismatchError):
            table.overwrite(records)
        table.overwrite(records, replace_schema=True)
    return table.read().select(*expected_columns)


def employment_merge_upsert(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert the updates into the employment table by line number, skipping conflicts."""
    table = VersionedTable(spark, Workspace(spark).path("employment"))
    table.create(read_dataset(spark, data_dir, "employment"))
    updates = read_dataset(spark, data_dir, "employment_updates").select(
        *EMPLOYMENT.names
    )
    table.merge(updates, "line_number", strict=strict)
    return table.read()


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each source line number as an insert, update or conflict."""
    target = read_dataset(spark, data_dir, "employment")
    return merge_actions(
        target, read_dataset(spark, data_dir, "employment_updates"), "line_number"
    )


def traffic_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the traffic deliveries and return the latest row for each record."""
    path = Workspace(spark).path("current_traffic")
    table = KeyedTable(spark, path, BRONZE_TRAFFIC, "record_id", order=["extract_time"])
    for batch_id, batch in enumerate(
        read_bronze_deliveries(spark, data_dir, "traffic")
    ):
        table.upsert(batch, delivery=f"portion-{batch_id}")
    return table.read()


def traffic_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all traffic rows sorted by record ID and read them back with their sort positions."""
    workspace = Workspace(spark)
    path = workspace.path("export")
    traffic = read_dataset(spark, data_dir, "traffic_counts")
    write_sorted(traffic, "record_id", path, tie_breaker=file_position_hash())
    return read_sorted("record_id", path, traffic.schema, workspace)


def compact_traffic_files(
    spark: SparkSession, data_dir: str, target_file_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Write the traffic table as many small files, compact it and return its rows."""
    workspace = Workspace(spark)
    table = Table(
        spark, workspace.name("traffic"), workspace.path("traffic"), BRONZE_TRAFFIC
    )
    traffic = read_dataset(spark, data_dir, "traffic_counts")
    rows_per_file = (
        traffic.count() // (_FILES_PER_SPLIT * max(count_scan_partitions(traffic), 1))
        + 1
    )
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        table.append(traffic)
    compaction = table.compact(target_file_bytes)
    logger.info(
        "Compacted %s from %s to %s", table.name, compaction.before, compaction.after
    )
    return table.read()


def _populate_and_edit(table: VersionedTable, employment: DataFrame) -> None:
    table.declare(TYPED_EMPLOYMENT)
    table.insert(employment)
    table.update(F.col("education_level") == "PhD", {"industry": "Finance"})
    table.delete(F.col("dense_rank") == 2)
