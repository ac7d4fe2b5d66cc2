"""Schema enforcement and schema evolution helpers. Column names match case-insensitively."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from kerbline.errors import SchemaMismatchError
from kerbline.functions.columns import is_string_type, named


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    counts = Counter(name.lower() for name in schema.names)
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise ValueError(f"Column names collide: {', '.join(duplicates)}")
    return {field.name.lower(): field for field in schema}


def _value_type(field: StructField) -> DataType:
    return StringType() if is_string_type(field.dataType) else field.dataType


def strip_length_limits(schema: StructType) -> StructType:
    """Return ``schema`` with length-limited strings as plain strings, as in a DataFrame."""
    return StructType([StructField(field.name, _value_type(field)) for field in schema])


def new_fields(
    target_schema: StructType, source_schema: StructType
) -> list[StructField]:
    """Return the source fields missing from the target, made nullable for existing rows."""
    target_fields = _fields_by_name(target_schema)
    return [
        StructField(field.name, field.dataType)
        for name, field in _fields_by_name(source_schema).items()
        if name not in target_fields
    ]


def merge_schemas(target_schema: StructType, source_schema: StructType) -> StructType:
    """Return ``target_schema`` with the new columns from ``source_schema`` appended."""
    return StructType([*target_schema, *new_fields(target_schema, source_schema)])


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder the columns of ``df`` to match ``target_schema``, adding missing ones as nulls.

    Raises:
        SchemaMismatchError: if ``df`` has a column that is absent from the target or has a
            different type there, even if the values could be cast.
    """
    source_fields = _fields_by_name(df.schema)
    columns, type_mismatches = [], []
    for target in target_schema:
        source = source_fields.get(target.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(_value_type(target)).alias(target.name))
        elif _value_type(source).simpleString() == _value_type(target).simpleString():
            columns.append(named(source.name).alias(target.name))
        else:
            type_mismatches.append(target.name)
    extra_columns = [field.name for field in new_fields(target_schema, df.schema)]
    if extra_columns or type_mismatches:
        raise SchemaMismatchError(extra_columns, type_mismatches)
    return df.select(*columns)


def select_text_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select a fixed set of columns from an evolving table, using null strings for missing ones."""
    existing_fields = _fields_by_name(df.schema)
    null_string = F.lit(None).cast("string")
    return df.select(
        *(
            (named(name) if name.lower() in existing_fields else null_string).alias(
                name
            )
            for name in names
        )
    )


def override_types(schema: StructType, overrides: StructType) -> StructType:
    """Return ``schema``, using the type from ``overrides`` for each column present in both."""
    override_fields = _fields_by_name(overrides)
    types = [
        override_fields.get(field.name.lower(), field).dataType for field in schema
    ]
    return StructType(list(map(StructField, schema.names, types)))


def apply_schema_hints(schema: StructType, hints: str) -> StructType:
    """Override column types in ``schema`` with DDL ``hints``, such as ``Citizens BIGINT``."""
    return override_types(schema, StructType.fromDDL(hints)) if hints else schema
