"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import itertools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.storage import OwnedFolders, qualify_path

SCRATCH_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "workspace_cleanup", default=None
)


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="kerbline-", ignore_cleanup_errors=True)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode."""
    context = spark.sparkContext
    configured = (
        spark.conf.get(SCRATCH_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SCRATCH_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{_get_process_temp_folder().name}"


class Workspace:
    """A scratch folder and catalog name prefix unique to one job run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.prefix = f"run_{uuid.uuid4().hex[:12]}"
        self.root = f"{get_scratch_folder(spark)}/kerbline/{self.prefix}"
        self._steps = itertools.count()
        self._own = OwnedFolders(spark)
        self._own.add(self.root)
        if cleanup := _cleanup_stack.get():
            cleanup.callback(self.discard)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside this workspace."""
        return f"{self.root}/{name}"

    def name(self, name: str) -> str:
        """Prefix ``name`` to form a catalog name unique to this run."""
        return f"{self.prefix}_{name}"

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` and read it back to truncate lineage and get accurate size statistics."""
        path = self.path(f"steps/{next(self._steps)}")
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Drop this workspace's catalog entries and delete its folder."""
        spark, name_pattern = self.spark, self.name("*")
        for view in spark.sql(f"SHOW VIEWS LIKE '{name_pattern}'").collect():
            spark.sql(f"DROP VIEW {view.viewName}")
        for table in spark.sql(f"SHOW TABLES LIKE '{name_pattern}'").collect():
            spark.sql(f"DROP TABLE {table.tableName}")
        root_prefix = f"{qualify_path(spark, self.root)}/"
        for (database,) in spark.sql(f"SHOW DATABASES LIKE '{name_pattern}'").collect():
            # Dropping a database deletes its folder, so skip those located outside the workspace.
            if spark.catalog.getDatabase(database).locationUri.startswith(root_prefix):
                spark.sql(f"DROP DATABASE {database} CASCADE")
        self._own.remove_all_but()


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """Clean up workspaces created in the block on exit; consume their results inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield
