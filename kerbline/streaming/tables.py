"""Tables that one flow appends to and downstream flows can read as a stream.

Streams track the files they have read, so appended files are never moved or merged in place. To
compact or correct a table, its rows are rewritten to a sibling folder. The table name then resolves
to a view over those rows and any later appends, and downstream streams are unaffected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from kerbline.errors import TableBusyError
from kerbline.operators.conforming import merge_schemas, override_types
from kerbline.session import (
    SMALL_ROW_GROUP_OPTIONS,
    CONCURRENT_WRITER_SETTINGS,
    use_batched_listing,
    use_default_settings,
)
from kerbline.sources.datasets import read_parquet_folders
from kerbline.sources.landing import UNLIMITED_FILE_AGE_OPTIONS
from kerbline.storage import make_folder
from kerbline.streaming.flows import BatchHandler, Flow, has_unfinished_batch
from kerbline.tables import catalog
from kerbline.tables.compaction import (
    TARGET_FILE_BYTES,
    CompactionResult,
    StorageStats,
    compact_files,
    get_storage_stats,
)
from kerbline.tables.folders import (
    INCREMENT,
    Generation,
    GenerationStore,
    create_clustered_writer,
)


@dataclass(frozen=True)
class StreamTable:
    """A catalog table, its storage path, and the checkpoint of the single flow that writes to it.

    Attributes:
        hidden: internal columns that are stored in the files but not exposed in the catalog.
    """

    spark: SparkSession
    name: str
    path: str
    checkpoint: str
    hidden: Sequence[StructField] = ()

    def create(self, schema: StructType) -> Self:
        """Register the table in the catalog if it does not exist. Existing data is preserved."""
        if not self.rewritten():
            catalog.register_external_table(
                self.spark, self.name, self.path, self._visible(schema)
            )
        elif self.spark.catalog.tableExists(self.name):
            self._publish(self.read().schema)
        else:
            self._publish(schema)
        return self

    def evolve(self, schema: StructType) -> None:
        """Apply the column types in ``schema`` and append any new columns to the table."""
        if self.rewritten():
            self._publish(
                merge_schemas(override_types(self.read().schema, schema), schema)
            )
        else:
            catalog.evolve_schema(self.spark, self.name, schema)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        with use_batched_listing(self.spark):
            catalog.refresh_table(self.spark, self.name)
            return self.spark.table(self.name)

    def read_with_hidden(self) -> DataFrame:
        """Return the table's current rows with the hidden columns appended."""
        return self._appended_and(self.rewritten())

    def stream(self, **options: str) -> DataFrame:
        """Return a stream of every row ever appended. Rewrites are not reflected in it."""
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        if not self.rewritten():
            return reader.table(self.name)
        return reader.table(
            catalog.register_view_part(
                self.spark, self.name, self.path, self.read().schema
            )
        )

    def appending(self, rows: DataFrame) -> Flow:
        """Build a flow that appends a stream to this table with exactly-once semantics."""
        self.create(rows.schema)
        return Flow(
            self.name, rows, self.checkpoint, self.path, partition=self._partition
        )

    def handling(self, rows: DataFrame, batch_handler: BatchHandler) -> Flow:
        """Build a flow that writes to this table by passing each batch to ``batch_handler``."""
        return Flow(self.name, rows, self.checkpoint, batch_handler)

    def put_batch(
        self, rows: DataFrame, batch_id: int, cluster_by: Column | None = None
    ) -> None:
        """Write a batch to its own folder, which is overwritten on replay.

        A replay changes file names, so stream from such a table only while its flow is caught up.

        Args:
            cluster_by: a low-cardinality expression. Each file holds at most one of its values.
        """
        folder = f"{self.append_folder()}/batch-{batch_id}"
        create_clustered_writer(rows, cluster_by).mode("overwrite").parquet(folder)

    def append_folder(self) -> str:
        """Return the folder for new rows, which holds all appends since the last rewrite."""
        return self.path + self._subfolder()

    def rewritten(self) -> list[str]:
        """Return the folders holding the rows as of the last rewrite; empty if never rewritten."""
        return self._rewrites().current()

    def rewrite(
        self, rows: DataFrame, label: str, split_by: Column | None = None
    ) -> None:
        """Replace all rows and the schema. The old rows stay readable until the write completes.

        Downstream flows do not see the rewrite, so let them catch up first.

        Args:
            split_by: a non-null predicate whose matching rows are written to separate files. A
                scan that filters on it or its negation can then skip files using their statistics.
        """
        is_running = any(query.name == self.name for query in self.spark.streams.active)
        if is_running or has_unfinished_batch(self.spark, self.checkpoint):
            raise TableBusyError(
                f"Let the flow of {self.name} finish before rewriting the table"
            )
        writer = (
            rows.write
            if split_by is None
            else create_clustered_writer(rows, split_by).options(
                **SMALL_ROW_GROUP_OPTIONS
            )
        )
        with use_default_settings(self.spark, CONCURRENT_WRITER_SETTINGS):
            self._rewrites().write(writer, label)
        self._publish(rows.schema)

    def footprint(self) -> StorageStats:
        """Return the count and total size of the table's current data files."""
        return get_storage_stats(self.spark, [*self.rewritten(), self.append_folder()])

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact small files to the target size, if that reduces the file count.

        Files from earlier rewrites are left in place if they average at least half that size.
        """
        stats_before, rewritten_folders, label = (
            self.footprint(),
            self.rewritten(),
            "compact",
        )
        if rewritten_folders:
            rewritten_stats = get_storage_stats(self.spark, rewritten_folders)
            if (
                2 * rewritten_stats.size_bytes
                >= rewritten_stats.files * target_file_bytes
            ):
                rewritten_folders, label = [], f"{INCREMENT}-{label}"
        compact_files(
            self.spark,
            get_storage_stats(self.spark, [*rewritten_folders, self.append_folder()]),
            lambda num_files: self.rewrite(
                self._appended_and(rewritten_folders).coalesce(num_files), label
            ),
            target_file_bytes,
        )
        return CompactionResult(stats_before, self.footprint())

    def _appended_and(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.read().schema, *self.hidden])
        appended_df = read_parquet_folders(self.spark, [self.path], schema).filter(
            self._is_current()
        )
        return read_parquet_folders(self.spark, folders, schema).union(appended_df)

    def _rewrites(self) -> GenerationStore:
        return GenerationStore(self.spark, f"{self.path}_rewritten")

    def _partition(self) -> dict[str, int]:
        return {
            "after_rewrite": Generation.at(folder).number
            for folder in self.rewritten()[-1:]
        }

    def _subfolder(self) -> str:
        return "".join(
            f"/{column}={value}" for column, value in self._partition().items()
        )

    def _is_current(self) -> str:
        """Return a predicate that prunes the file listing, so superseded files are never read."""
        return f"contains(_metadata.file_path, '{self._subfolder()}/')"

    def _visible(self, schema: StructType) -> StructType:
        hidden_names = {field.name for field in self.hidden}
        return StructType([field for field in schema if field.name not in hidden_names])

    def _publish(self, schema: StructType) -> None:
        make_folder(self.spark, self.append_folder())
        *rewritten_tables, append_table = (
            catalog.register_view_part(
                self.spark, self.name, folder, self._visible(schema)
            )
            for folder in (*self.rewritten(), self.path)
        )
        parts = [*rewritten_tables, f"{append_table} WHERE {self._is_current()}"]
        query = " UNION ALL ".join(f"SELECT * FROM {part}" for part in parts)
        catalog.publish_view(self.spark, self.name, query)
