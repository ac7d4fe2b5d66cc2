"""Reports on flattened write log entries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import TimestampLike, as_instant, timestamp_or_now
from kerbline.functions.columns import holds, sum_or_zero
from kerbline.operators.history import SAFE_RETENTION

SMALL_FILE_BYTES = 16 * 1024 * 1024


def get_logged_files(entries_df: DataFrame) -> DataFrame:
    """Return one row per file ever added to a table, ``is_live`` unless removed since last added."""
    is_add = F.col("action") == "add"
    is_remove = F.col("action") == "remove"
    actions_df = entries_df.filter(F.col("version_no").isNotNull())
    files_df = actions_df.groupBy("table_name", "file_path").agg(
        F.max(F.when(is_add, F.col("version_no"))).alias("added_in"),
        F.max(F.when(is_remove, F.col("version_no"))).alias("removed_in"),
        F.max(F.when(is_remove, F.col("event_time"))).alias("removed_at"),
        F.zeroifnull(F.max("size_bytes")).alias("size_bytes"),
    )
    added_df = files_df.dropna(subset=["table_name", "file_path", "added_in"])
    return added_df.withColumn(
        "is_live", ~holds(F.col("removed_in") >= F.col("added_in"))
    )


def count_small_files_per_table(
    entries_df: DataFrame, threshold_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count live, small and removed files per table to assess compaction and cleanup needs."""
    is_live = F.col("is_live")
    size = F.col("size_bytes")
    files_by_table = get_logged_files(entries_df).groupBy("table_name")
    return files_by_table.agg(
        F.count_if(is_live).alias("live_files"),
        sum_or_zero(F.when(is_live, size)).alias("live_bytes"),
        F.count_if(is_live & (size < threshold_bytes)).alias("small_files"),
        F.count_if(~is_live).alias("dead_files"),
        sum_or_zero(F.when(~is_live, size)).alias("dead_bytes"),
    )


def find_expired_files(
    entries_df: DataFrame, now: TimestampLike, retention: timedelta = SAFE_RETENTION
) -> DataFrame:
    """Find removed files that are safe to vacuum: no version within ``retention`` reads them."""
    is_past_retention = F.col("removed_at") <= timestamp_or_now(
        as_instant(now) - retention
    )
    expired_df = get_logged_files(entries_df).filter(
        ~F.col("is_live") & is_past_retention
    )
    return expired_df.select("table_name", "file_path", "size_bytes", "removed_at")


def summarize_logged_versions(entries_df: DataFrame) -> DataFrame:
    """Summarize the file changes in each table version after deduplicating log entries."""
    action = F.col("action")
    deduplicated_df = entries_df.dropna(subset=["table_name", "version_no"]).distinct()
    return deduplicated_df.groupBy("table_name", "version_no").agg(
        F.max(F.when(action == "commitInfo", F.col("event_time"))).alias(
            "committed_at"
        ),
        F.max("operation").alias("operation"),
        F.count_if(action == "add").alias("files_added"),
        F.count_if(action == "remove").alias("files_removed"),
        sum_or_zero("size_bytes").alias("bytes_added"),
        sum_or_zero("record_count").alias("records_added"),
    )
