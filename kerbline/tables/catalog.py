"""Catalog helpers for Parquet directories. Tables are external, so dropping one keeps its files."""

import hashlib
import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from kerbline.operators.conforming import (
    new_fields,
    override_types,
    strip_length_limits,
)
from kerbline.storage import make_folder, qualify_path

_PART_INFIX = "__part_"
_LOCATION_PROPERTY = "kerbline.location"


def validate_identifier(name: str) -> str:
    """Validate that a database or table name is safe to interpolate into SQL, and return it."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, flags=re.ASCII):
        raise ValueError(f"Not a plain catalog name: {name!r}")
    return name


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at ``path`` if it does not already exist."""
    if not spark.catalog.databaseExists(validate_identifier(name)):
        statement = f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path"
        spark.sql(statement, args={"path": qualify_path(spark, path)})


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> None:
    """Register an external table over ``path`` if the table does not already exist."""
    if not spark.catalog.tableExists(validate_identifier(name)):
        make_folder(spark, path)
        location = qualify_path(spark, path)
        spark.catalog.createTable(
            name, location, file_format, schema, recursiveFileLookup="true"
        )


def reregister_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Drop and re-register a table, which is the only way to change a Parquet column's type."""
    _drop_table(spark, name)
    register_external_table(spark, name, path, schema)


def register_view_part(
    spark: SparkSession, view: str, path: str, schema: StructType
) -> str:
    """Register a backing table for ``view`` over ``path`` and return its name."""
    digest = hashlib.sha256(f"{path} {schema.simpleString()}".encode()).hexdigest()
    name = f"{view}{_PART_INFIX}{digest[:12]}"
    register_external_table(spark, name, path, strip_length_limits(schema))
    return name


def publish_view(
    spark: SparkSession, name: str, query: str, location: str = ""
) -> None:
    """Create or replace a view, and drop the backing tables that ``query`` no longer references.

    Args:
        location: a path to store in the view's properties, returned by :func:`get_view_location`.
    """
    if (
        spark.catalog.tableExists(validate_identifier(name))
        and _get_table_details(spark, name)["Type"] != "VIEW"
    ):
        _drop_table(spark, name)
    properties = f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{quote(location)}')"
    spark.sql(f"CREATE OR REPLACE VIEW {name} {properties} AS {query}")
    for part in _list_view_parts(spark, name):
        if part.lower() in query.lower():
            spark.catalog.refreshTable(part)
        else:
            _drop_table(spark, part)


def get_view_location(spark: SparkSession, name: str) -> str | None:
    """Return the location stored in a view's properties, if any."""
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {validate_identifier(name)}").collect()
    )
    return unquote(properties.get(_LOCATION_PROPERTY, "")) or None


def refresh_table(spark: SparkSession, name: str) -> None:
    """Invalidate the cached file listing of a table, or of a view and its backing tables."""
    for table in (*_list_view_parts(spark, name), name):
        spark.catalog.refreshTable(table)


def get_declared_schema(spark: SparkSession, name: str) -> StructType:
    """Return a table's schema, restoring CHAR/VARCHAR lengths from Spark's column metadata."""

    def get_declared_type(field: StructField) -> DataType:
        char_varchar_ddl = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
        return (
            DataType.fromDDL(char_varchar_ddl) if char_varchar_ddl else field.dataType
        )

    fields = spark.table(name).schema
    return StructType(
        [StructField(field.name, get_declared_type(field)) for field in fields]
    )


def evolve_schema(spark: SparkSession, name: str, schema: StructType) -> None:
    """Update a table's column types to match ``schema`` and append any new columns."""
    declared_schema = get_declared_schema(spark, name)
    updated_schema = override_types(declared_schema, schema)
    if updated_schema != declared_schema:
        reregister_table(spark, name, get_table_location(spark, name), updated_schema)
    if added_fields := new_fields(declared_schema, schema):
        spark.sql(
            f"ALTER TABLE {validate_identifier(name)} ADD COLUMNS ({StructType(added_fields).toDDL()})"
        )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    return _get_table_details(spark, name)["Location"]


def _list_view_parts(spark: SparkSession, view: str) -> list[str]:
    database, dot, name = validate_identifier(view).rpartition(".")
    parts_df = spark.sql(
        f"SHOW TABLES {database and 'IN'} {database} LIKE '{name}{_PART_INFIX}*'"
    )
    return [f"{database}{dot}{part.tableName}" for part in parts_df.collect()]


def _drop_table(spark: SparkSession, name: str) -> None:
    if _get_table_details(spark, name)["Type"] != "EXTERNAL":
        raise ValueError(
            f"Replacing the entry of the managed table {name} would remove its files"
        )
    spark.sql(f"DROP TABLE {name}")


def _get_table_details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {validate_identifier(name)}").collect()
    return {key: value for key, value, _ in rows}
