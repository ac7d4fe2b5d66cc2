"""Spark session creation and temporary, per-job configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Parsing many columns makes Spark generate methods too large for the JVM to JIT-compile, so they
# run interpreted. This limit makes Spark generate smaller methods instead.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Unlike the default INT96 encoding, this one has the statistics needed for data skipping.
TIMESTAMP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Parquet writer options. A scan cannot split a row group, which defaults to 128 MB.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "250000"}

# Let a task write to two partitions concurrently instead of sorting its rows. Spark falls back
# to sorting as soon as this limit is reached, so it must be one more than the writers needed.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# With the default open cost of 4 MB per file, Spark packs only a few small files into each task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

SESSION_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    **TIMESTAMP_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

# For sessions that checkpoint to local disk, where Spark's default checkpoint file manager spawns
# several subprocesses for every file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for this library; ``spark-submit`` sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("kerbline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`overriding`, but apply only the settings not already set on the session."""
    unset_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overriding(spark, unset_settings)


def use_batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List folders with one task per core; by default Spark starts one task per path."""
    cores = str(spark.sparkContext.defaultParallelism)
    return use_default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input splits, since grouping full rows takes about 25x their stored size."""
    return use_default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"})


def use_min_split_size(
    spark: SparkSession, offset: int
) -> AbstractContextManager[None]:
    """Ensure the first split of every scanned file extends past byte ``offset``."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bounds = {
        "spark.sql.files.maxPartitionBytes": sql_conf.filesMaxPartitionBytes(),
        "spark.sql.files.openCostInBytes": sql_conf.filesOpenCostInBytes(),
    }
    return overriding(
        spark, {key: str(max(bound, offset + 1)) for key, bound in bounds.items()}
    )
