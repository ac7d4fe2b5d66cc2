"""Exports that are globally sorted when their files are read in path order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.joins import lookup_join
from kerbline.sources.datasets import read_parquet_folders
from kerbline.workspace import Workspace


def write_sorted(df: DataFrame, sort_key: str, path: str, tie_breaker: Column) -> None:
    """Write ``df`` to a new directory, sorted by ``sort_key`` ascending with nulls first.

    ``tie_breaker`` lets a skewed key be split across tasks. It must be deterministic across
    task retries, as ``file_position_hash`` is.
    """
    partitioned_df = df.withColumn("_tie", tie_breaker).repartitionByRange(
        sort_key, "_tie"
    )
    # Spark zero-pads part file numbers to only a few digits, so larger numbers sort incorrectly.
    # Each task therefore writes one file to a directory whose ID cannot overflow its padding.
    numbered_df = partitioned_df.withColumn(
        "_range", F.format_string("%010d", F.spark_partition_id())
    )
    writer = numbered_df.sortWithinPartitions("_range", sort_key).drop("_tie").write
    writer.option("maxRecordsPerFile", 0).partitionBy("_range").parquet(path)


def read_sorted(
    sort_key: str, path: str, schema: StructType, workspace: Workspace
) -> DataFrame:
    """Read a sorted export and add ``sort_position``, equivalent to ``rank()`` over ``sort_key``.

    A global ranking window would move all rows to a single partition. Instead, each position is
    computed from the row's index in its file and the row counts of the preceding files. Only
    duplicate keys are looked up, to assign tied rows their minimum position.
    """
    export_df = read_parquet_folders(workspace.spark, [path], schema)
    indexed_df = export_df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_index": F.col("_metadata.row_index")}
    )
    # This unpartitioned window processes only one row per file.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", file_offset.alias("_offset"))
    )
    with_offsets_df = lookup_join(
        indexed_df, workspace.materialize(offsets_df), ["_file"]
    )

    position = F.col("_offset") + F.col("_index") + 1
    key_stats_df = with_offsets_df.groupBy(sort_key).agg(
        F.min(position).alias("_first"), F.count("*").alias("_rows")
    )
    ties_df = workspace.materialize(key_stats_df.filter(F.col("_rows") > 1))
    ranked_df = lookup_join(with_offsets_df, ties_df, [sort_key], nulls_match=True)
    return ranked_df.select(
        *export_df.columns, F.coalesce("_first", position).alias("sort_position")
    )
