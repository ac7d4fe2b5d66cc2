"""Audits of delivered CSV files, given as rows of ``file_id``, ``landed_at`` and ``csv_text``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from kerbline.functions.columns import is_string_type
from kerbline.functions.csv import (
    field_at,
    header_line,
    is_non_blank,
    lines_after_header,
    split_fields,
    sanitize_column_name,
)
from kerbline.functions.values import is_unparseable
from kerbline.operators.joins import lookup_join
from kerbline.operators.quality import any_true


def normalize_header_columns(deliveries: DataFrame) -> DataFrame:
    """List the sanitized column name at each position of each distinct header and flag collisions."""
    headers = (
        deliveries.groupBy(header_line(F.col("csv_text")).alias("header"))
        .agg(F.count("*").alias("file_count"))
        .select(
            "*", F.posexplode(split_fields(F.col("header"))).alias("index", "raw_name")
        )
    )
    column_name = sanitize_column_name(F.col("raw_name"))
    name_count = F.count("*").over(Window.partitionBy("header", F.lower(column_name)))
    return headers.select(
        "header",
        (F.col("index") + 1).alias("position"),
        "raw_name",
        column_name.alias("column_name"),
        (name_count > 1).alias("collides"),
        "file_count",
    )


def find_header_mismatches(deliveries: DataFrame, schema: StructType) -> DataFrame:
    """Return each ``position`` where a file's header does not match the column name in ``schema``.

    A positional load silently puts these fields in the wrong column or drops them.
    ``expected`` is null past the end of the schema, and ``found`` past the end of the header.
    """
    header_names = split_fields(header_line(F.col("csv_text")))
    pairs = F.arrays_zip(
        F.lit(schema.names).alias("expected"), header_names.alias("found")
    )
    positions = deliveries.select("file_id", F.posexplode(pairs).alias("index", "pair"))
    comparison = positions.select(
        "file_id", (F.col("index") + 1).alias("position"), "pair.*"
    )
    return comparison.filter(
        ~F.lower(sanitize_column_name(F.col("found"))).eqNullSafe(F.lower("expected"))
    )


def count_malformed_records(deliveries: DataFrame, schema: StructType) -> DataFrame:
    """Count the malformed records per file that a permissive load with ``schema`` would hide.

    Counts all records, those with fewer or more fields than the header, and those with an
    unparseable value. For duplicate files, ``duplicate_of`` is the first file with the same text.
    """
    text = F.col("csv_text")
    files = deliveries.select(
        F.struct("landed_at", "file_id").alias("arrival"),
        F.sha2(text, 256).alias("digest"),
        F.array_size(split_fields(header_line(text))).alias("width"),
        lines_after_header(text).alias("lines"),
    )
    lines = files.select(
        "arrival", "digest", "width", F.explode_outer("lines").alias("line")
    )
    line, fields = F.col("line"), F.col("fields")
    records = lines.withColumn("fields", F.when(is_non_blank(line), split_fields(line)))
    counts = {
        "record_count": F.count(fields),
        "short_records": F.count_if(F.array_size(fields) < F.col("width")),
        "long_records": F.count_if(F.array_size(fields) > F.col("width")),
        "unreadable_records": F.count_if(_has_cast_error(fields, schema)),
    }
    file_stats = records.groupBy("arrival", "digest").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    originals = files.groupBy("digest").agg(F.min("arrival").alias("original"))
    duplicate_of = F.nullif(F.col("original.file_id"), F.col("arrival.file_id"))
    return lookup_join(file_stats, originals, ["digest"], nulls_match=True).select(
        "arrival.file_id", *counts, duplicate_of.alias("duplicate_of")
    )


def _has_cast_error(fields: Column, schema: StructType) -> Column:
    def has_error_for_type(data_type: DataType) -> Column:
        indexes = [
            index for index, field in enumerate(schema) if field.dataType == data_type
        ]
        raw_values = F.transform(F.lit(indexes), lambda index: field_at(fields, index))
        return F.exists(raw_values, lambda value: is_unparseable(value, data_type))

    types = dict.fromkeys(
        field.dataType for field in schema if not is_string_type(field.dataType)
    )
    return any_true(map(has_error_for_type, types))
