"""Named data quality rules and schema validation for rows written to typed tables."""

import functools
import operator
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VarcharType

from kerbline.functions.columns import holds, is_string_type, named
from kerbline.functions.values import try_parse

# Maps rule names to conditions. A row passes only if the condition is true; null is a failure.
Rules = Mapping[str, Column]


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation, which together cover the whole input."""

    accepted: DataFrame
    set_aside: DataFrame


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return holds(functools.reduce(operator.or_, conditions, F.lit(False)))


def drop_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the rows that pass every rule."""
    return functools.reduce(DataFrame.where, rules.values(), df)


def has_text_longer_than(max_length: int, schema: StructType) -> Column:
    """Return whether any string column in ``schema`` exceeds ``max_length`` characters."""
    string_cols = (
        named(field.name) for field in schema if is_string_type(field.dataType)
    )
    return any_true(F.length(column) > max_length for column in string_cols)


def split_invalid_rows(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> ValidationResult:
    """Reject the rows that match any error condition, adding one flag column per condition."""
    is_invalid = any_true(error_conditions.values())
    flags = {name: holds(condition) for name, condition in error_conditions.items()}
    return ValidationResult(
        df.filter(~is_invalid), df.filter(is_invalid).withColumns(flags)
    )


def try_convert(source: StructField, target_type: DataType) -> Column:
    """Convert the ``source`` column to ``target_type``, returning null where conversion fails."""
    value = named(source.name)
    if is_string_type(source.dataType):
        return try_parse(value, target_type)
    return value.try_cast("string" if is_string_type(target_type) else target_type)


def _rejection_reason(source: StructField, target_type: DataType) -> Column:
    converted = try_convert(source, target_type)
    if isinstance(target_type, VarcharType):
        return F.when(F.length(converted) > target_type.length, "too_long")
    return F.when(
        named(source.name).isNotNull() & converted.isNull(),
        f"bad_{target_type.typeName()}",
    )


def _pair_fields_by_position(
    df: DataFrame, schema: StructType
) -> list[tuple[StructField, StructField]]:
    if len(df.schema) != len(schema):
        raise ValueError(f"Expected {len(schema)} columns but got {len(df.schema)}")
    return list(zip(df.schema, schema, strict=True))


def refusals(df: DataFrame, schema: StructType) -> Column:
    """Return an array of each row's ``schema`` violations, matching columns by position.

    Each is a struct of ``column_name``, ``reason`` and ``bad_value``. The reason is ``too_long``
    or ``bad_<type>``, such as ``bad_date``. Trailing spaces count towards the length, and nulls
    always pass.
    """
    checks = [
        F.struct(
            F.lit(target.name).alias("column_name"),
            _rejection_reason(source, target.dataType).alias("reason"),
            named(source.name).cast("string").alias("bad_value"),
        )
        for source, target in _pair_fields_by_position(df, schema)
    ]
    return F.filter(F.array(*checks), lambda check: check["reason"].isNotNull())


def validate_insert(df: DataFrame, schema: StructType) -> ValidationResult:
    """Convert rows to ``schema`` by position, splitting off invalid rows with their violations."""
    pairs = _pair_fields_by_position(df, schema)
    is_rejected = any_true(
        _rejection_reason(source, target.dataType).isNotNull()
        for source, target in pairs
    )
    converted = [
        try_convert(source, target.dataType).alias(target.name)
        for source, target in pairs
    ]
    return ValidationResult(
        df.filter(~is_rejected).select(*converted),
        df.filter(is_rejected).withColumn("refusals", refusals(df, schema)),
    )


def fail_on_overlong_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Add checks that raise at execution time if a string exceeds its declared VARCHAR length."""
    checked_cols = {
        field.name: F.when(
            F.length(named(field.name)) > field.dataType.length,
            F.raise_error(
                f"{field.name} takes at most {field.dataType.length} characters"
            ),
        ).otherwise(named(field.name))
        for field in schema
        if isinstance(field.dataType, VarcharType)
    }
    return df.withColumns(checked_cols)
