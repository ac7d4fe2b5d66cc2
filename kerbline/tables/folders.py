"""Parquet write helpers that prevent data loss and duplicate rows when a job fails."""

import secrets
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from kerbline.functions.clock import Clock, utc_now
from kerbline.session import SMALL_ROW_GROUP_OPTIONS
from kerbline.storage import SUCCESS_MARKER, OwnedFolders, glob_paths, qualify_path

# Label prefix for incremental generations. Any other generation replaces all earlier ones.
INCREMENT = "increment"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def create_clustered_writer(
    df: DataFrame, cluster_by: Column | None
) -> DataFrameWriter:
    """Return a writer, optionally partitioned by ``cluster_by``, which should be low-cardinality."""
    if cluster_by is None:
        return df.write
    return df.withColumn("_cluster", cluster_by).write.partitionBy("_cluster")


def append_files(df: DataFrame, path: str, cluster_by: Column | None = None) -> None:
    """Append to a directory without committing staged files left by a failed append.

    Hadoop's committer stages task output by attempt ID, and Spark always uses ID 0.
    """
    attempt_options = {
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
    }
    options = attempt_options | _SUCCESS_MARKER_OPTIONS | SMALL_ROW_GROUP_OPTIONS
    create_clustered_writer(df, cluster_by).mode("append").options(**options).parquet(
        path
    )


def rewrite_folder(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the data at ``path`` and overwrite it with the result.

    An overwrite clears its target before reading, so the result is first written to a sibling
    staging directory. If copying it back fails, the staging directory is kept for recovery.
    """
    staging_path = f"{path.rstrip('/')}.staged-{secrets.token_hex(6)}"
    transform(spark.read.parquet(path)).write.parquet(staging_path)
    owned_folders = OwnedFolders(spark)
    owned_folders.add(staging_path)
    try:
        spark.read.parquet(staging_path).write.mode("overwrite").parquet(path)
    except Exception as error:
        error.add_note(f"The new rows for {path} are complete in {staging_path}")
        raise
    owned_folders.remove_all_but()


class Generation(NamedTuple):
    """Metadata encoded in a generation's directory name."""

    number: int
    written_at: datetime
    label: str

    @classmethod
    def at(cls, folder: str) -> Self:
        """Parse generation metadata from the name of ``folder``."""
        _, number, timestamp, label = folder.rpartition("/")[2].split("-", 3)
        return cls(int(number), datetime.fromisoformat(timestamp), label)

    @property
    def is_increment(self) -> bool:
        """Whether this generation is incremental rather than a full snapshot."""
        return self.label.startswith(INCREMENT)


class GenerationStore:
    """Numbered, write-once subdirectories that become visible only when committed.

    Writing each generation to a new directory lets a job replace its own input in a single
    write, and leaves the current generation intact if that write fails.
    """

    def __init__(self, spark: SparkSession, path: str, clock: Clock = utc_now):
        self._spark = spark
        self._clock = clock
        self._path = qualify_path(spark, path)
        self.own = OwnedFolders(spark)

    def complete(self) -> list[str]:
        """Return the paths of all committed generations, oldest first."""
        markers = glob_paths(self._spark, f"{self._path}/generation-*/{SUCCESS_MARKER}")
        return sorted(marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers)

    def current(self) -> list[str]:
        """Return the paths of committed generations that have not been replaced, oldest first."""
        folders = []
        for folder in self.complete():
            folders = (
                [*folders, folder] if Generation.at(folder).is_increment else [folder]
            )
        return folders

    def latest(self) -> str:
        """Return the latest committed generation's path, or a path for an empty generation 0."""
        return max(self.complete(), default=self._folder(0, "start"))

    def write(self, writer: DataFrameWriter, label: str) -> str:
        """Write the next generation and return its path, which ends in ``label``."""
        existing_folders = glob_paths(self._spark, f"{self._path}/generation-*")
        numbers = (Generation.at(folder).number for folder in existing_folders)
        folder = self._folder(max(numbers, default=0) + 1, label)
        writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder)
        self.own.add(folder)
        return folder

    def _folder(self, number: int, label: str) -> str:
        timestamp = self._clock().astimezone(UTC)
        return f"{self._path}/generation-{number:010d}-{timestamp:%Y%m%dT%H%M%S.%fZ}-{label}"
