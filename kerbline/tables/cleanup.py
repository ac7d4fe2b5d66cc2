"""Dry-run cleanup for unversioned tables. No files are modified or deleted."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from kerbline.functions.clock import TimestampLike, as_instant, timestamp_or_now
from kerbline.operators.history import SAFE_RETENTION
from kerbline.schemas import build_schema
from kerbline.sources.datasets import from_records, read_parquet_folders
from kerbline.sources.landing import list_files
from kerbline.tables.folders import Generation, GenerationStore

_REPLACED_GENERATIONS_SCHEMA = build_schema(
    generation=LongType(),
    folder=StringType(),
    written_at=TimestampType(),
    replaced_at=TimestampType(),
)
_METRIC_COLUMNS = ("row_count", "file_count", "size_bytes")


def list_replaced_generations(
    spark: SparkSession,
    path: str,
    now: TimestampLike,
    retention: timedelta = SAFE_RETENTION,
) -> DataFrame:
    """List the generations that a ``Table``, ``KeyedTable`` or totals table no longer reads.

    Each row includes the write and replacement timestamps, ``row_count``, ``file_count``,
    ``size_bytes`` and an ``expired`` flag. A generation is expired if it was replaced at least
    ``retention`` ago, so that no running job can still be reading it.
    """
    records = list(_iter_replaced_generations(GenerationStore(spark, path)))
    generations_df = from_records(spark, records, _REPLACED_GENERATIONS_SCHEMA)
    if folders := [record["folder"] for record in records]:
        grouped_rows = read_parquet_folders(spark, folders, StructType()).groupBy(
            _extract_generation_number("_metadata.file_path")
        )
        grouped_files = list_files(spark, *folders).groupBy(
            _extract_generation_number("file_path")
        )
        for metrics_df in (
            grouped_rows.agg(F.count("*").alias("row_count")),
            grouped_files.agg(
                F.count("*").alias("file_count"),
                F.sum("size_bytes").alias("size_bytes"),
            ),
        ):
            generations_df = generations_df.join(metrics_df, "generation", "left")
    else:
        generations_df = generations_df.withColumns(
            dict.fromkeys(_METRIC_COLUMNS, F.lit(0).cast("long"))
        )
    is_expired = F.col("replaced_at") <= timestamp_or_now(as_instant(now) - retention)
    return generations_df.fillna(0).withColumn("expired", is_expired).drop("generation")


def _iter_replaced_generations(store: GenerationStore) -> Iterator[dict]:
    replaced_at = None
    for folder in reversed(store.complete()):
        generation = Generation.at(folder)
        if replaced_at:
            values = generation.number, folder, generation.written_at, replaced_at
            yield dict(zip(_REPLACED_GENERATIONS_SCHEMA.names, values))
        if not generation.is_increment:
            replaced_at = generation.written_at


def _extract_generation_number(path_column: str) -> Column:
    digits = F.regexp_extract(path_column, r".*/generation-([0-9]+)-", 1)
    return digits.cast("long").alias("generation")
