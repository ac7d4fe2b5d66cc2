"""A stream-stream inner join in which rows never expire.

Without a time bound, Spark's built-in stream-stream join keeps both inputs in state indefinitely,
partitioned by the join key. With low-cardinality keys, the whole feed ends up in a few tasks and
is downloaded again on every restart. This module leaves the rows in their source tables and only
indexes which keys each file contains. Each batch then runs regular batch joins between its new
files and the older files that share a key, so Spark can broadcast a small side or otherwise split
skewed keys.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.sources.datasets import read_parquet_folders
from kerbline.storage import escape_glob
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable

NUM_KEY_BUCKETS = 1024
_INDEX_SCHEMA = "is_left BOOLEAN, file_path STRING, bucket BIGINT, batch_id BIGINT"


@dataclass(frozen=True)
class JoinSide:
    """A table that retains its appended files, and a filter or projection that preserves keys."""

    table: StreamTable
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows


def key_bucket(join_keys: Sequence[str]) -> Column:
    """Return the key's hash bucket. Cluster by it so a late row reads only its key's files."""
    return F.pmod(F.xxhash64(*join_keys), F.lit(NUM_KEY_BUCKETS))


def build_join_flow(
    left: JoinSide,
    right: JoinSide,
    join_keys: Sequence[str],
    table: StreamTable,
    **options: str,
) -> Flow:
    """Build a flow that joins on ``join_keys`` and appends each match to ``table`` exactly once.

    The output has the left columns followed by the right non-key columns. Null keys never match.
    ``options`` are passed to both stream readers.
    """
    left_stream = left.table.stream(**options)
    right_stream = right.table.stream(**options)
    table.create(
        join_batch(
            left.prepare(left_stream), right.prepare(right_stream), join_keys
        ).schema
    )
    index_path = f"{table.checkpoint}/files_by_key"

    def select_file_keys(rows: DataFrame, is_left: bool) -> DataFrame:
        return rows.select(
            F.lit(is_left).alias("is_left"), "_metadata.file_path", *join_keys
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df.distinct().write.mode("overwrite").parquet(
            f"{index_path}/batch_id={batch_id}"
        )
        files = _find_files_to_join(
            spark.read.schema(_INDEX_SCHEMA).parquet(index_path), batch_id
        )

        def join_files(left_files: list[str], right_files: list[str]) -> DataFrame:
            left_df = left.prepare(
                read_parquet_folders(spark, left_files, left_stream.schema)
            )
            right_df = right.prepare(
                read_parquet_folders(spark, right_files, right_stream.schema)
            )
            return join_batch(left_df, right_df, join_keys)

        new_left, old_left, new_right, old_right = files
        join_inputs = [(new_left, old_right + new_right), (old_left, new_right)]
        if joined_dfs := [
            join_files(left_files, right_files)
            for left_files, right_files in join_inputs
            if left_files and right_files
        ]:
            table.put_batch(functools.reduce(DataFrame.union, joined_dfs), batch_id)

    file_keys_df = select_file_keys(left_stream, True).union(
        select_file_keys(right_stream, False)
    )
    for key in join_keys:
        file_keys_df = file_keys_df.filter(F.col(key).isNotNull())
    index_df = file_keys_df.select(
        "is_left", "file_path", key_bucket(join_keys).alias("bucket")
    )
    return table.handling(index_df, write_batch)


def join_batch(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames on ``join_keys``. They must have no other columns in common."""
    right_columns = [name for name in right_df.columns if name not in join_keys]
    if shared_columns := set(right_columns) & set(left_df.columns):
        raise ValueError(
            f"Both sides have columns that are no keys: {sorted(shared_columns)}"
        )
    return left_df.join(right_df, list(join_keys)).select(
        *left_df.columns, *right_columns
    )


def _find_files_to_join(index_df: DataFrame, batch_id: int) -> list[list[str]]:
    """Return the new left, old left, new right and old right files that may yield new matches."""
    entries = index_df.withColumn("is_new", F.col("batch_id") == batch_id)
    lookup_df = entries.filter("is_new").select(
        (~F.col("is_left")).alias("is_left"), "bucket"
    )
    candidates_df = entries.filter("is_new").unionByName(
        entries.join(lookup_df, lookup_df.columns, "left_semi")
    )
    files = candidates_df.select("is_left", "is_new", "file_path").distinct().collect()
    return [
        [
            escape_glob(unquote(row.file_path))
            for row in files
            if row[:2] == (is_left, is_new)
        ]
        for is_left in (True, False)
        for is_new in (True, False)
    ]
