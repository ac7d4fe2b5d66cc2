"""Fill missing values. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbline.functions.columns import is_floating_type, named, quoted

MISSING_TEXT = "Unknown"
MISSING_NUMBER = 0


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN. Empty strings do not count as missing."""
    column = named(field.name)
    return (
        column.isNull() | F.isnan(column)
        if is_floating_type(field.dataType)
        else column.isNull()
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null strings with ``Unknown``, and null or NaN numbers with 0."""
    return df.fillna(MISSING_TEXT).fillna(MISSING_NUMBER)


def missing_value_mask(schema: StructType) -> Column:
    """Return a bitmask of which columns are null and which are NaN.

    Computed before :func:`fill_missing`, it preserves the information that filling loses: two rows
    were equal if and only if both their filled values and their masks are equal.
    """
    checks = [f"isnull({quoted(name)})" for name in schema.names]
    checks += [
        f"isnan({quoted(field.name)})"
        for field in schema
        if is_floating_type(field.dataType)
    ]
    if len(checks) > 63:
        raise ValueError(f"{len(checks)} kinds of gap do not fit into one mask")
    return F.expr(
        " | ".join(f"if({check}, {1 << bit}L, 0L)" for bit, check in enumerate(checks))
    )


def between_after_fill(col_name: str, low: int, high: int) -> Column:
    """Check whether an integer column will be in an inclusive range after :func:`fill_missing`.

    Unlike a filter on the filled column, this predicate can be pushed down to a Parquet scan.
    """
    in_range = named(col_name).between(low, high)
    return (
        in_range | named(col_name).isNull()
        if low <= MISSING_NUMBER <= high
        else in_range
    )
