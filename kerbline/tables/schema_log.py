"""A feed's schema version history, persisted across runs in a small Parquet table."""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbline.errors import SchemaMismatchError
from kerbline.operators.conforming import apply_schema_hints, new_fields
from kerbline.schemas import build_schema
from kerbline.sources.datasets import from_records, read_parquet_folders
from kerbline.sources.headed_csv import LandedFile, headed_csv
from kerbline.sources.landing import list_landed_files
from kerbline.storage import glob_paths
from kerbline.tables.folders import append_files

_SCHEMA_LOG_SCHEMA = build_schema(
    version_no=LongType(),
    file_id=LongType(),
    file_path=StringType(),
    landed_at=TimestampType(),
    added_columns=ArrayType(StringType()),
    columns=ArrayType(
        build_schema(
            column_name=StringType(),
            unhinted_type=StringType(),
            final_type=StringType(),
        )
    ),
)
_ColumnSpec = tuple[str, str, str]
# Lossless type widenings that Spark applies when reading older Parquet files.
_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double")}


def find_new_columns_by_file(
    schema: StructType, first_file_by_column: Mapping[str, LandedFile]
) -> list[tuple[LandedFile, list[str]]]:
    """Group columns missing from ``schema`` by the file that introduced them, preserving order."""
    known_columns = {name.lower() for name in schema.names}
    new_columns = [name for name in first_file_by_column if name not in known_columns]
    return [
        (file, list(names))
        for file, names in itertools.groupby(new_columns, first_file_by_column.get)
    ]


class SchemaLog:
    """A schema evolution log. Version 0 is the initial schema; later ones add a file's new columns.

    Schema hints, such as ``Citizens BIGINT``, override a column's type. A hint that changes an
    existing column also creates a version. It may only widen an integer type, because
    previously loaded rows must remain readable.
    """

    def __init__(self, spark: SparkSession, path: str, hints: str = ""):
        self.spark = spark
        self._path = path
        self._hints = hints

    def read(self) -> DataFrame:
        """Return all versions, each with its source file, ``added_columns`` and full ``columns``."""
        return read_parquet_folders(
            self.spark, glob_paths(self.spark, self._path), _SCHEMA_LOG_SCHEMA
        )

    def start_with(self, schema: StructType) -> StructType:
        """Return the stored schema, saving ``schema`` as version 0 if the log is empty."""
        return self._resume() or self._store_first(schema)

    def start_by_inference(self, landing_path: str) -> StructType:
        """Return the stored schema, inferring version 0 from all landed files if the log is empty.

        If there are no files to infer from, return an empty schema and store nothing.
        """
        if stored_schema := self._resume():
            return stored_schema
        with headed_csv(list_landed_files(self.spark, landing_path)) as files:
            inferred_schema = files.infer_schema()
        return (
            self._store_first(inferred_schema) if inferred_schema else inferred_schema
        )

    def extend(self, first_file_by_column: Mapping[str, LandedFile]) -> StructType:
        """Add a version per file with new columns (strings by default); return the latest schema."""
        latest = self._latest_to_extend()
        columns, versions = latest.columns, []
        for file, names in find_new_columns_by_file(
            _build_schema(columns), first_file_by_column
        ):
            columns = [
                *columns,
                *self._hinted(build_schema(**dict.fromkeys(names, StringType()))),
            ]
            versions.append(
                {
                    "version_no": latest.version_no + len(versions) + 1,
                    "file_id": file.file_id,
                    "file_path": file.file_path,
                    "landed_at": file.landed_micros,
                    "added_columns": names,
                    "columns": columns,
                }
            )
        if versions:
            self._store(versions)
        return _build_schema(columns)

    def admit(self, schema: StructType) -> StructType:
        """Record any new columns in ``schema`` as a single version and return the merged schema."""
        latest = self._latest_to_extend()
        lowercase_schema = build_schema(
            **{field.name.lower(): field.dataType for field in schema}
        )
        added_fields = StructType(
            new_fields(_build_schema(latest.columns), lowercase_schema)
        )
        merged_columns = [*latest.columns, *self._hinted(added_fields)]
        if added_fields:
            change = {"added_columns": added_fields.names, "columns": merged_columns}
            self._store([{"version_no": latest.version_no + 1, **change}])
        return _build_schema(merged_columns)

    def _latest_to_extend(self) -> Row:
        latest = self._latest()
        if latest is None:
            raise ValueError(f"{self._path} holds no schema to extend")
        return latest

    def _resume(self) -> StructType | None:
        latest = self._latest()
        if latest is None:
            return None
        stored_columns = latest.columns
        hinted_columns = self._hinted(_build_schema(stored_columns))
        type_changes = {
            name: (old, new) for name, old, new in hinted_columns if old != new
        }
        if incompatible_columns := [
            name
            for name, change in type_changes.items()
            if change not in _TYPE_WIDENINGS
        ]:
            raise SchemaMismatchError(extra=[], retyped=incompatible_columns)
        if type_changes:
            columns = [
                (name, unhinted, new)
                for (name, unhinted, _), (*_, new) in zip(
                    stored_columns, hinted_columns
                )
            ]
            self._store([{"version_no": latest.version_no + 1, "columns": columns}])
        return _build_schema(hinted_columns)

    def _latest(self) -> Row | None:
        return (
            self.read()
            .select("version_no", "columns")
            .orderBy(F.desc("version_no"))
            .first()
        )

    def _hinted(self, schema: StructType) -> list[_ColumnSpec]:
        return [
            (
                field.name,
                field.dataType.simpleString(),
                hinted_field.dataType.simpleString(),
            )
            for field, hinted_field in zip(
                schema, apply_schema_hints(schema, self._hints), strict=True
            )
        ]

    def _store_first(self, schema: StructType) -> StructType:
        columns = self._hinted(schema)
        self._store([{"version_no": 0, "columns": columns}])
        return _build_schema(columns)

    def _store(self, versions: list[dict]) -> None:
        # Write a single file so that all versions are committed atomically.
        append_files(
            from_records(self.spark, versions, _SCHEMA_LOG_SCHEMA).coalesce(1),
            self._path,
        )


def _build_schema(columns: list[_ColumnSpec]) -> StructType:
    return StructType(
        [
            StructField(name, DataType.fromDDL(final_type))
            for name, _, final_type in columns
        ]
    )
