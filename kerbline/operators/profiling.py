"""Exact column profiling, with cheaper approximations for when exact results are not needed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from kerbline.functions.columns import is_floating_type, named, sum_or_zero
from kerbline.operators.cleaning import is_missing

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with missing and distinct counts, and its range or maximum length.

    All columns are counted in one scan and one large shuffle, keyed by column and value, so
    frequent values are combined map-side. Non-numeric columns are profiled as strings.
    """
    cells = F.array(
        *(_to_typed_cell(index, field) for index, field in enumerate(df.schema))
    )
    value_counts = (
        df.select(F.inline(cells)).groupBy("index", "whole", "real", "text").count()
    )
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_present = numeric_value.isNotNull() | F.col("text").isNotNull()
    profiles = value_counts.groupBy("index").agg(
        sum_or_zero(F.when(~is_present, F.col("count"))).alias("missing_count"),
        F.count_if(is_present).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "index", "column_name"
    )
    named_profiles = column_names.join(profiles, "index", "left").drop("index")
    return named_profiles.fillna(0, ["missing_count", "distinct_count"])


def _to_typed_cell(index: int, field: StructField) -> Column:
    """Put a value in the struct field for its type, as large integers lose precision as doubles."""
    if isinstance(field.dataType, IntegralType):
        target_name = "whole"
    else:
        target_name = "real" if is_floating_type(field.dataType) else "text"
    value = F.when(~is_missing(field), named(field.name))
    typed_values = [
        (value if name == target_name else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in (
            ("whole", "long"),
            ("real", "double"),
            ("text", "string"),
        )
    ]
    return F.struct(F.lit(index).alias("index"), *typed_values)


def most_frequent(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the mode of a column's non-null values per ``key``, taking the smallest on a tie."""
    counts = df.filter(named(column).isNotNull()).groupBy(key, column).count()
    mode = F.min_by(column, F.struct(-F.col("count"), column))
    return counts.groupBy(key).agg(mode.alias(column))


def group_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact ``median``, ``size`` and ``max`` of a column's non-null values per group.

    Rows are first counted per distinct value, which combines them before the shuffle. Only those
    counts are sorted, spilling to disk if needed; Spark's built-in median holds them all in memory.
    """
    value, count = named(column), F.col("count")
    histogram = df.filter(value.isNotNull()).groupBy(*keys, value).count()
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "through": F.sum(count).over(window.orderBy(value)),
            "half": F.sum(count).over(window) / 2,
        }
    )
    is_middle = F.col("half").between(F.col("through") - count, F.col("through"))
    return cumulative.groupBy(*keys).agg(
        F.avg(F.when(is_middle, value)).alias("median"),
        F.sum(count).alias("size"),
        F.max(value).alias("max"),
    )


def estimate_distinct(column: str) -> Column:
    """Return an aggregate that estimates the count of distinct non-null values with HyperLogLog."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(named(column).isNotNull(), F.xxhash64(named(column)))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column, with ``approx_rows``.

    Each task keeps a fixed-size frequent-items sketch, so no raw values are shuffled. The error is
    less than a quarter of ``min_share``; every value that reaches the threshold is returned, and
    none below half of it. ``total_rows`` is the exact number of non-null values.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    # Merge sketches in two stages so that no single task has to combine all of them.
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("_group")
    values = df.filter(named(column).isNotNull()).select(
        named(column).alias("value"), merge_group
    )
    partial_sketches = values.groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so empty input yields no rows; Spark fails when combining zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    items = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates = merged_sketch.select(F.inline(items), "total_rows")
    frequent = estimates.filter(F.col("count") >= F.col("total_rows") * threshold)
    return frequent.toDF(column, "approx_rows", "total_rows")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row count, null count and maximum as a string."""
    column_stats = [
        F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count_if(named(field.name).isNull()).alias("null_count"),
            F.max(named(field.name)).cast("string").alias("max_value"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
