"""Table storage statistics and small-file compaction."""

import math
import secrets
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.columns import sum_or_zero
from kerbline.session import SMALL_ROW_GROUP_OPTIONS, overriding
from kerbline.sources.landing import list_files
from kerbline.storage import OwnedFolders

TARGET_FILE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class StorageStats:
    """File count and total size of a table."""

    files: int
    size_bytes: int


@dataclass(frozen=True)
class CompactionResult:
    """Storage statistics before and after compaction."""

    before: StorageStats
    after: StorageStats


def get_storage_stats(spark: SparkSession, folders: Sequence[str]) -> StorageStats:
    """Return the count and total size of the data files under ``folders``."""
    files_df = list_files(spark, *folders)
    return StorageStats(*files_df.agg(F.count("*"), sum_or_zero("size_bytes")).first())


def compact_files(
    spark: SparkSession,
    stats: StorageStats,
    rewrite_fn: Callable[[int], None],
    target_file_bytes: int,
) -> None:
    """Call ``rewrite_fn`` with the target file count if it is below the current file count."""
    num_files = math.ceil(stats.size_bytes / target_file_bytes)
    if num_files >= stats.files:
        return
    with _configure_equal_splits(spark, target_file_bytes):
        rewrite_fn(num_files)


def write_compacted(df: DataFrame, folder: str, target_file_bytes: int) -> None:
    """Overwrite ``folder`` with ``df``, in files of roughly ``target_file_bytes``.

    Grouping an entire output file's rows in one task would need many times the file's size in
    memory. Instead, normal-sized tasks write to a sibling staging directory, and their files are
    then coalesced. Row groups stay small so that multiple tasks can read a file in parallel.
    """
    spark = df.sparkSession
    owned_folders = OwnedFolders(df.sparkSession)
    staging_path = f"{folder.rpartition('/')[0]}/staged-{secrets.token_hex(6)}"
    df.write.parquet(staging_path)
    owned_folders.add(staging_path)
    try:
        num_files = math.ceil(
            get_storage_stats(spark, [staging_path]).size_bytes / target_file_bytes
        )
        with _configure_equal_splits(spark, target_file_bytes):
            coalesced_df = spark.read.parquet(staging_path).coalesce(num_files)
            coalesced_df.write.mode("overwrite").options(
                **SMALL_ROW_GROUP_OPTIONS
            ).parquet(folder)
    finally:
        owned_folders.remove_all_but()


def _configure_equal_splits(
    spark: SparkSession, target_file_bytes: int
) -> AbstractContextManager[None]:
    """Use several equal-sized input splits per output file to coalesce evenly without a shuffle."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(math.ceil(target_file_bytes / 4)),
        "spark.sql.files.openCostInBytes": "1",
    }
    return overriding(spark, split_conf)
