"""A merge-on-read table of the latest row per key, where upserts write only the incoming batch."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.functions.clock import Clock, utc_now
from kerbline.functions.columns import named
from kerbline.operators.conforming import conform_to_schema
from kerbline.operators.edits import merge_latest
from kerbline.sources.datasets import read_parquet_folders
from kerbline.storage import glob_paths, qualify_path
from kerbline.tables.folders import INCREMENT, Generation, GenerationStore

COMPACTION_INTERVAL = 64


class KeyedTable:
    """A base snapshot plus incremental batches. Concurrent writers are not supported.

    Reads merge the batches with the snapshot, and compaction writes the result as a new snapshot.
    Upserts are idempotent and can be applied in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        order: Sequence[str],
        *,
        compact_every: int = COMPACTION_INTERVAL,
        clock: Clock = utc_now,
    ):
        """Open the table at ``path``.

        Args:
            order: the ordering columns that determine the latest row for each key.
            compact_every: the number of pending batches at which an upsert triggers compaction.
        """
        self._spark = spark
        self._path = qualify_path(spark, path)
        self._schema = schema
        self._key = key
        self._order = order
        self._compact_every = compact_every
        self._generations = GenerationStore(spark, path, clock)

    def read(self) -> DataFrame:
        """Return the base snapshot merged with any pending batches."""
        base_folders, batch_folders = self._current_folders()
        base_df = self._read(base_folders)
        if not batch_folders:
            return base_df
        return merge_latest(base_df, self._read(batch_folders), self._key, self._order)

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null key."""
        return self._read(glob_paths(self._spark, f"{self._path}/quarantine"))

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot if nothing is stored yet, keeping duplicate and null keys."""
        if not self._generations.complete():
            self._generations.write(conform_to_schema(df, self._schema).write, "seed")

    def upsert(self, df: DataFrame, delivery: str) -> None:
        """Upsert a batch, reading it once and without a shuffle.

        Rows with a null key are quarantined, overwriting any from the same ``delivery``.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", delivery):
            raise ValueError(f"A delivery needs a plain name, not {delivery!r}")
        writer = conform_to_schema(df, self._schema).write
        folder = self._generations.write(writer, f"{INCREMENT}-{delivery}")
        null_key_df = self._read([folder]).filter(named(self._key).isNull())
        if not null_key_df.isEmpty():
            null_key_df.write.mode("overwrite").parquet(
                f"{self._path}/quarantine/{delivery}"
            )
        _, batch_folders = self._current_folders()
        if len(batch_folders) >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge pending batches into a new snapshot, so reads need no merge until the next upsert."""
        base_folders, batch_folders = self._current_folders()
        if batch_folders:
            folder = self._generations.write(self.read().write, "compact")
            self._generations.own.remove_all_but(*base_folders, *batch_folders, folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet_folders(self._spark, folders, self._schema)

    def _current_folders(self) -> tuple[list[str], list[str]]:
        folders = self._generations.current()
        base_folders = [
            folder for folder in folders if not Generation.at(folder).is_increment
        ]
        return base_folders, folders[len(base_folders) :]
