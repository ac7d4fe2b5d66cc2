"""Read CSV files with an explicit schema.

Fields are mapped by position, regardless of the header. Empty, missing or unparseable fields
become null and the record is kept; fields beyond the schema are dropped. Lines containing only
spaces and control characters are blank and are never treated as a header or record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kerbline.functions.columns import named
from kerbline.functions.values import try_parse
from kerbline.session import use_batched_listing
from kerbline.sources.landing import UNLIMITED_FILE_AGE_OPTIONS, extract_delivery_id

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType, file_id_as: str | None
) -> DataFrame:
    columns = [
        try_parse(named(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    if file_id_as:
        columns.append(
            extract_delivery_id(F.col("_metadata.file_path")).alias(file_id_as)
        )
    return raw_df.select(*columns)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    pattern: str = "*",
    *,
    file_id_as: str | None = None,
) -> DataFrame:
    """Read the CSV files at or under ``paths`` whose names match ``pattern``.

    Args:
        file_id_as: If set, append a column with this name containing each record's delivery ID.
    """
    with use_batched_listing(spark):
        raw_df = spark.read.csv(
            paths, _to_string_schema(schema), pathGlobFilter=pattern, **CSV_OPTIONS
        )
    return _cast_to_schema(raw_df, schema, file_id_as)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    file_id_as: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream CSV files as they arrive in ``folder``, parsing them like :func:`read_csv`."""
    with use_batched_listing(spark):
        reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        return _cast_to_schema(
            reader.csv(folder, _to_string_schema(schema), **CSV_OPTIONS),
            schema,
            file_id_as,
        )
