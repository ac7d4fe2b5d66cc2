"""Define streaming writes and run them until they have caught up with their input."""

import threading
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.session import (
    TIMESTAMP_SETTINGS,
    WIDE_ROW_SETTINGS,
    use_batched_listing,
    use_default_settings,
    overriding,
    use_small_splits,
)
from kerbline.storage import glob_paths
from kerbline.tables.catalog import refresh_table

# Writes one micro-batch, given its DataFrame and id. Spark counts a batch's rows on every scan, so
# the progress metrics are correct only if the handler reads the batch once.
BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.05
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STREAM_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    **TIMESTAMP_SETTINGS,
    # Keep state on the executors' disks rather than in memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
}


@dataclass(frozen=True)
class Schedule:
    """A flow's trigger and the maximum number of files per batch."""

    trigger: Mapping[str, str | bool]
    max_files_per_batch: int | None = None

    @classmethod
    def drain(cls, max_files_per_batch: int | None = None) -> "Schedule":
        """Process all data available at startup, then stop."""
        return cls({"availableNow": True}, max_files_per_batch)

    @classmethod
    def back_to_back(cls, max_files_per_batch: int | None = None) -> "Schedule":
        """Start each batch as soon as the previous one finishes."""
        return cls({}, max_files_per_batch)

    @classmethod
    def every(
        cls, interval: str = "2 minutes", max_files_per_batch: int | None = None
    ) -> "Schedule":
        """Start a batch immediately and then at a fixed interval."""
        return cls({"processingTime": interval}, max_files_per_batch)

    @property
    def drains(self) -> bool:
        """Whether a flow on this schedule terminates on its own."""
        return "availableNow" in self.trigger

    @property
    def source_options(self) -> dict[str, str]:
        """The file source options that this schedule requires."""
        limit = self.max_files_per_batch
        return {"maxFilesPerTrigger": str(limit)} if limit else {}


DRAIN = Schedule.drain()


@dataclass(frozen=True)
class Flow:
    """A restartable streaming query definition, with its own sink and checkpoint.

    Attributes:
        name: the query name; by convention the name of the target table.
        sink: a folder to append Parquet files to, or a function that writes one batch. A failed
            batch is replayed, so the function must be idempotent.
        partition: called on each start to get the partition of the folder to write to.
        state_partitions: the number of state stores to use instead of one per shuffle partition,
            for state that is known to stay small. The checkpoint fixes it on the first run.
        groups_rows: whether tasks buffer their input in memory and so need small input splits.
    """

    name: str
    rows: DataFrame
    checkpoint: str
    sink: str | BatchHandler
    output_mode: str = "append"
    partition: Callable[[], Mapping[str, int]] = dict
    state_partitions: int | None = None
    groups_rows: bool = False

    def start(self, schedule: Schedule = DRAIN) -> StreamingQuery:
        """Start the streaming query and return it without blocking."""
        spark = self.rows.sparkSession
        partition = self.partition()
        rows = self.rows.withColumns(
            {name: F.lit(value) for name, value in partition.items()}
        )
        writer = rows.writeStream.queryName(self.name).outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if schedule.trigger:
            writer = writer.trigger(**schedule.trigger)
        state_settings = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with (
            use_default_settings(spark, _build_stream_settings(schedule)),
            overriding(spark, state_settings if self.state_partitions else {}),
            use_batched_listing(spark),
        ):
            if isinstance(self.sink, str):
                return writer.start(
                    self.sink, "parquet", partitionBy=list(partition) or None
                )
            return writer.foreachBatch(self.sink).start()


@dataclass(frozen=True)
class BatchProgress:
    """Progress metrics for one micro-batch of a stream."""

    stream_name: str
    batch_id: int
    started_at: datetime
    input_rows: int
    duration_ms: int
    state_rows: int
    state_bytes: int


def run_flows(
    *flows: Flow,
    schedule: Schedule = DRAIN,
    on_batch: Callable[[BatchProgress], None] = lambda batch: None,
) -> list[BatchProgress]:
    """Run independent flows concurrently until each has processed its backlog, then stop them.

    If one fails, all are stopped. An exception from a batch handler is re-raised unchanged.

    Args:
        on_batch: called as soon as each batch completes, even if a later batch fails.
    """
    with ExitStack() as cleanup:
        runs = []
        for flow in flows:
            spark, run = flow.rows.sparkSession, _FlowRun(flow, schedule, on_batch)
            # A file source lists its folder using the settings of the session that created it.
            cleanup.enter_context(use_batched_listing(spark))
            if flow.groups_rows:
                cleanup.enter_context(use_small_splits(spark))
            run.start()
            cleanup.callback(run.stop)
            runs.append(run)
        for run in runs:
            run.await_backlog()
    return [batch for run in runs for batch in run.batches]


def has_unfinished_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Check whether the checkpoint has an uncommitted batch that the next run will replay."""

    def get_last_batch_id(log_name: str) -> int:
        entries = glob_paths(spark, f"{checkpoint}/{log_name}/[0-9]*")
        return max((int(entry.rpartition("/")[2]) for entry in entries), default=-1)

    return get_last_batch_id("offsets") != get_last_batch_id("commits")


class _FlowRun:
    """A single run of a flow and its progress reports."""

    def __init__(
        self, flow: Flow, schedule: Schedule, on_batch: Callable[[BatchProgress], None]
    ):
        self.batches: list[BatchProgress] = []
        self._flow = flow
        self._schedule = schedule
        self._on_batch = on_batch
        self._spark = flow.rows.sparkSession
        self._failure: Exception | None = None
        self._stopped = threading.Event()
        self._watcher = ThreadPoolExecutor(1)
        # With a processing-time trigger, skip waiting an interval for an empty batch if the first
        # batch covers the whole backlog, i.e. it has no file limit and is not a replay.
        self._needs_one_batch = (
            "processingTime" in schedule.trigger
            and not schedule.max_files_per_batch
            and not has_unfinished_batch(self._spark, flow.checkpoint)
        )

    def start(self) -> None:
        flow = self._flow
        monitored_flow = (
            flow if isinstance(flow.sink, str) else replace(flow, sink=self._handle)
        )
        self._query = monitored_flow.start(self._schedule)
        self._watching = self._watcher.submit(self._watch)

    def await_backlog(self) -> None:
        try:
            if self._schedule.drains:
                self._query.awaitTermination()
            elif self._needs_one_batch:
                self._await_first_trigger()
            else:
                self._query.processAllAvailable()
        except StreamingQueryException as error:
            if self._failure:
                raise self._failure from error
            raise

    def stop(self) -> None:
        try:
            self._query.stop()
        finally:
            self._stopped.set()
            self._watcher.shutdown()
        if self._spark.catalog.tableExists(self._flow.name):
            refresh_table(self._spark, self._flow.name)
        self._watching.result()

    def _watch(self) -> None:
        """Poll for new progress reports, since Spark retains only the last 100."""
        last_timestamp, has_stopped = None, False
        while not has_stopped:
            has_stopped = self._stopped.wait(_POLL_SECONDS)
            # Fetching one field from the JVM is far cheaper than converting a whole report.
            last_progress = self._query._jsq.lastProgress()
            if (
                last_progress is not None
                and last_progress.timestamp() != last_timestamp
            ):
                last_timestamp = last_progress.timestamp()
                self._take_reports()

    def _take_reports(self) -> None:
        for progress in self._query.recentProgress:
            is_new = not self.batches or progress.batchId > self.batches[-1].batch_id
            if is_new and "addBatch" in progress.durationMs:
                batch = BatchProgress(
                    stream_name=progress.name,
                    batch_id=progress.batchId,
                    started_at=datetime.fromisoformat(progress.timestamp),
                    input_rows=progress.numInputRows,
                    duration_ms=progress.batchDuration,
                    state_rows=sum(
                        state.numRowsTotal for state in progress.stateOperators
                    ),
                    state_bytes=sum(
                        state.memoryUsedBytes for state in progress.stateOperators
                    ),
                )
                self.batches.append(batch)
                self._on_batch(batch)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self._flow.sink(batch_df, batch_id)
        except Exception as error:
            # Save the original exception, since Spark propagates only its text.
            self._failure = error
            raise

    def _await_first_trigger(self) -> None:
        while self._query.isActive and self._query.lastProgress is None:
            time.sleep(_POLL_SECONDS)
        if error := self._query.exception():
            raise error


def _build_stream_settings(schedule: Schedule) -> dict[str, str]:
    settings = dict(_STREAM_SETTINGS)
    if not schedule.drains:
        # Changelog checkpointing speeds up commits, but the log must be replayed on each start.
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return settings
