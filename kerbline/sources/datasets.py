"""Read Parquet datasets and build small DataFrames of job metadata."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.schemas import DATASETS
from kerbline.session import use_batched_listing


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``<name>.parquet``, either a file or a folder, from ``data_dir``."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")


def count_scan_partitions(scan_df: DataFrame) -> int:
    """Return the number of partitions in a file scan without reading any data."""
    return scan_df.rdd.getNumPartitions()


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet ``folders`` with ``schema``, or return an empty DataFrame if none are given."""
    if not folders:
        return from_records(spark, [], schema)
    with use_batched_listing(spark):
        return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid a Python worker."""
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
