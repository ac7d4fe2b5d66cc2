"""Unversioned catalog tables with schema enforcement, supporting append and full overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.functions.clock import Clock, utc_now
from kerbline.functions.columns import is_string_type
from kerbline.operators.conforming import conform_to_schema, merge_schemas
from kerbline.operators.quality import fail_on_overlong_text
from kerbline.tables.catalog import (
    validate_identifier,
    get_declared_schema,
    evolve_schema,
    register_external_table,
    reregister_table,
    get_table_location,
)
from kerbline.tables.compaction import (
    TARGET_FILE_BYTES,
    CompactionResult,
    StorageStats,
    compact_files,
    get_storage_stats,
)
from kerbline.tables.folders import GenerationStore, append_files


class Table:
    """A Parquet table in the session's catalog. Concurrent writers are not supported.

    Appends add files. All other writes create a snapshot in a new directory and then update the
    table location, so readers see a complete snapshot and a failed write changes nothing.
    Snapshots written by this instance are deleted after two further overwrites. To update, delete
    or merge rows without rewriting the whole table, use a ``VersionedTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        clock: Clock = utc_now,
    ):
        """Open the table; if neither the catalog nor ``path`` has it, create it with ``schema``."""
        self.spark = spark
        self.name = validate_identifier(name)
        self._generations = GenerationStore(spark, path, clock)
        if not spark.catalog.tableExists(name):
            folder = self._generations.latest()
            if self._generations.complete():
                schema = _align_stored_schema(
                    schema, spark.read.parquet(folder, mergeSchema=True).schema
                )
            register_external_table(spark, name, folder, schema)

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return get_declared_schema(self.spark, self.name)

    @property
    def location(self) -> str:
        """The current storage location."""
        return get_table_location(self.spark, self.name)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, *, merge_schema: bool = False) -> None:
        """Append rows, matching columns by name and filling missing columns with null.

        With ``merge_schema``, new columns are appended to the schema and are null for existing
        rows. Otherwise they are rejected. Type mismatches are always rejected.
        """
        schema = merge_schemas(self.schema, df.schema) if merge_schema else self.schema
        append_files(
            fail_on_overlong_text(conform_to_schema(df, schema), schema), self.location
        )
        evolve_schema(self.spark, self.name, schema)
        self.spark.catalog.refreshTable(self.name)

    def overwrite(
        self, df: DataFrame, *, replace_schema: bool = False, label: str = "overwrite"
    ) -> None:
        """Overwrite all rows, enforcing the table schema unless ``replace_schema`` is set.

        ``label`` identifies the write for :meth:`was_last_written_by`.
        """
        if not replace_schema:
            schema = self.schema
            df = fail_on_overlong_text(conform_to_schema(df, schema), schema)
        previous_location = self.location
        folder = self._generations.write(df.write, label)
        if replace_schema:
            reregister_table(self.spark, self.name, folder, df.schema)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :path", args={"path": folder}
            )
        self._generations.own.remove_all_but(previous_location, folder)

    def was_last_written_by(self, label: str) -> bool:
        """Return whether the current snapshot was created by an overwrite with this label."""
        return self.location.endswith(f"-{label}")

    def footprint(self) -> StorageStats:
        """Return the count and total size of the current data files."""
        return get_storage_stats(self.spark, [self.location])

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact into files of roughly ``target_file_bytes`` if that reduces the file count."""
        stats_before = self.footprint()
        compact_files(
            self.spark,
            stats_before,
            lambda num_files: self.overwrite(
                self.read().coalesce(num_files), label="compact"
            ),
            target_file_bytes,
        )
        return CompactionResult(stats_before, self.footprint())


def _align_stored_schema(
    declared_schema: StructType, stored_schema: StructType
) -> StructType:
    """Restore the declared column order and CHAR/VARCHAR lengths, which the files do not record."""
    aligned_fields = [
        (
            field
            if is_string_type(field.dataType) and is_string_type(stored_field.dataType)
            else stored_field
        )
        for field in declared_schema
        for stored_field in stored_schema
        if stored_field.name == field.name
    ]
    return merge_schemas(StructType(aligned_fields), stored_schema)
