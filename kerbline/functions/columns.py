"""Helpers for referencing dynamically named columns and checking column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    VarcharType,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def is_string_type(data_type: DataType) -> bool:
    """Return whether the type is STRING, VARCHAR or CHAR."""
    return isinstance(data_type, StringType | VarcharType | CharType)


def is_floating_type(data_type: DataType) -> bool:
    """Return whether the type is FLOAT or DOUBLE, and can therefore hold NaN."""
    return isinstance(data_type, DoubleType | FloatType)


def holds(condition: Column) -> Column:
    """Coalesce ``condition`` to false, so that negating it keeps the rows where it was null."""
    return F.coalesce(condition, F.lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def file_position_hash() -> Column:
    """Hash the Parquet file path and row index to distinguish duplicate rows deterministically."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
