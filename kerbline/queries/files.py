"""Inspect landed files and write logs without loading them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import TimestampLike
from kerbline.queries.replay import create_scratch_landing
from kerbline.reports.deliveries import (
    count_malformed_records,
    normalize_header_columns,
    find_header_mismatches,
)
from kerbline.reports.write_logs import (
    find_expired_files,
    summarize_logged_versions,
    count_small_files_per_table,
)
from kerbline.schemas import TRAFFIC
from kerbline.sources.datasets import read_dataset
from kerbline.sources.landing import (
    LANDED_FILE_GLOB,
    extract_delivery_id,
    write_to_landing,
    list_files,
    read_lines,
)
from kerbline.sources.write_logs import create_log_view, flatten_entries, parse_entries
from kerbline.workspace import Workspace


def landing_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the landed traffic files as raw text to inspect the data as delivered."""
    landing_dir = create_scratch_landing(Workspace(spark))
    deliveries_df = read_dataset(spark, data_dir, "traffic_files")
    # Skip empty deliveries: the newline appended on write would produce a spurious blank line.
    write_to_landing(deliveries_df.filter(F.col("csv_text") != ""), landing_dir)
    lines_df = read_lines(spark, landing_dir, LANDED_FILE_GLOB)
    return lines_df.select(extract_delivery_id(F.col("file_path")), "line").toDF(
        "file_id", "value"
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path, size and modification time of each landed traffic file without opening it."""
    landing_dir = create_scratch_landing(Workspace(spark))
    write_to_landing(read_dataset(spark, data_dir, "traffic_files"), landing_dir)
    return list_files(spark, landing_dir).select(
        extract_delivery_id(F.col("file_path")).alias("file_id"), "*"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both feeds' CSV headers into valid column names and flag name collisions."""

    def normalize_feed_headers(feed: str, dataset: str) -> DataFrame:
        columns_df = normalize_header_columns(read_dataset(spark, data_dir, dataset))
        return columns_df.select(F.lit(feed).alias("feed"), "*")

    return normalize_feed_headers("traffic", "traffic_files").union(
        normalize_feed_headers("roads", "road_files")
    )


def landing_header_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions where traffic file headers differ from the column order the load expects."""
    return find_header_mismatches(
        read_dataset(spark, data_dir, "traffic_files"), TRAFFIC
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each traffic file for wrong field counts, unparseable numbers and redelivery."""
    return count_malformed_records(
        read_dataset(spark, data_dir, "traffic_files"), TRAFFIC
    )


def log_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the JSON Lines write logs in SQL as flattened rows, including malformed lines."""
    workspace = Workspace(spark)
    log_dir = workspace.path("logs")
    view_name = workspace.name("write_log")
    read_dataset(spark, data_dir, "storage_log").select("log_line").write.text(log_dir)
    create_log_view(spark, log_dir, view_name)
    return spark.sql(f"SELECT * FROM {view_name}")


def log_small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, small and removed files of each table in the write logs."""
    return count_small_files_per_table(_read_log_entries(spark, data_dir))


def log_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table version in the write logs, with counts of files added and removed."""
    return summarize_logged_versions(_read_log_entries(spark, data_dir))


def log_expired_files(
    spark: SparkSession, data_dir: str, now: TimestampLike = "2023-12-15"
) -> DataFrame:
    """List logged files removed over a week before ``now``, as a dry run of file cleanup."""
    return find_expired_files(_read_log_entries(spark, data_dir), now)


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_dataset(spark, data_dir, "storage_log")
    return flatten_entries(parse_entries(lines_df, "log_line"))
