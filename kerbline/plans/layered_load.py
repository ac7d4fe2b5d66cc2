"""Scheduled medallion load of traffic counts and road statistics: landing, bronze, silver, gold.

Layers exchange data only through persisted tables, and each of the six flows has its own
checkpoint, so any flow can fail or run independently and resume where it left off. Setting
``clock`` fixes a run's audit timestamps; otherwise each batch uses its own processing time.
"""

import dataclasses
import functools
import json
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from kerbline.functions.clock import TimestampLike, timestamp_or_now
from kerbline.operators.cleaning import MISSING_NUMBER, fill_missing, missing_value_mask
from kerbline.operators.refining import (
    add_intensity,
    add_road_classes,
    add_vehicle_totals,
)
from kerbline.plans.environment import FEEDS, FILE_ID, GAPS, LAYERS, Environment
from kerbline.schemas import BRONZE_TRAFFIC, ROADS, TRAFFIC, build_schema
from kerbline.session import (
    CONCURRENT_WRITER_SETTINGS,
    use_batched_listing,
    use_default_settings,
)
from kerbline.sources.csv import stream_csv
from kerbline.sources.datasets import read_parquet_folders
from kerbline.storage import glob_paths, read_text_file, write_text_file
from kerbline.streaming.dedup import (
    build_dedup_append_flow,
    deduplicate,
    least_of_equals,
)
from kerbline.streaming.flows import DRAIN, BatchProgress, Flow, Schedule, run_flows
from kerbline.streaming.tables import StreamTable
from kerbline.tables.catalog import register_external_table
from kerbline.tables.folders import append_files

EXTRACT_TIME = "extract_time"
RECORD_ID = "record_id"

# Columns on which new rows are naturally clustered, in order of preference.
_CLUSTERED_COLUMNS = (EXTRACT_TIME, RECORD_ID)
# Road statistics have one row per category and region, regardless of traffic volume.
_ROAD_STATE_PARTITIONS = 2
_PROGRESS_SCHEMA = build_schema(
    stream_name=StringType(),
    batch_id=LongType(),
    started_at=TimestampType(),
    input_rows=LongType(),
    duration_ms=LongType(),
    state_rows=LongType(),
    state_bytes=LongType(),
)


def choose_clustered_column(dedup_columns: Sequence[str]) -> str | None:
    """Return the traffic deduplication column that best narrows duplicate lookups, if any."""
    names = {name.lower() for name in dedup_columns}
    return next((name for name in _CLUSTERED_COLUMNS if name in names), None)


@dataclasses.dataclass(frozen=True)
class LayeredLoad:
    """A single run of the layered load in a given environment."""

    environment: Environment
    clock: TimestampLike | None = None
    schedule: Schedule = DRAIN

    def run(
        self, layers: Iterable[str] = LAYERS, feeds: Sequence[str] = FEEDS
    ) -> list[BatchProgress]:
        """Set up the environment if needed, then load layers in order and feeds concurrently."""
        self.environment.set_up()
        progress = []
        for layer in sorted(layers, key=LAYERS.index):
            flows = [self.flow(layer, feed) for feed in feeds]
            # After a rewrite all new rows go to one partition, so avoid Spark's pre-write sort.
            with use_default_settings(
                self.environment.spark, CONCURRENT_WRITER_SETTINGS
            ):
                progress += run_flows(
                    *flows, schedule=self.schedule, on_batch=self._record_progress
                )
        return progress

    def flow(self, layer: str, feed: str) -> Flow:
        """Build the flow that writes the table for the given layer and feed."""
        builders = {
            ("bronze", "traffic"): self._bronze_traffic,
            ("bronze", "roads"): self._bronze_roads,
            ("silver", "traffic"): self._silver_traffic,
            ("silver", "roads"): self._silver_roads,
            ("gold", "traffic"): self._gold_traffic,
            ("gold", "roads"): self._gold_roads,
        }
        return builders[layer, feed](self.environment.feed_table(layer, feed))

    def compared_columns(self) -> list[str]:
        """Return the traffic deduplication columns, defaulting to all bronze columns."""
        columns_json = read_text_file(
            self.environment.spark, self._beside("silver", "compared.json")
        )
        return (
            BRONZE_TRAFFIC.names if columns_json is None else json.loads(columns_json)
        )

    def record_compared_columns(self, columns: Sequence[str]) -> None:
        """Persist the deduplication columns for future runs.

        Use ``upkeep.refresh_layers`` to also reprocess existing rows.
        """
        if not columns or not set(columns) <= set(BRONZE_TRAFFIC.names):
            raise ValueError(f"Not columns of bronze traffic: {list(columns)}")
        columns_json = json.dumps(list(columns))
        write_text_file(
            self.environment.spark,
            self._beside("silver", "compared.json"),
            columns_json,
        )

    def withdrawals(self) -> DataFrame:
        """Return the file IDs of traffic deliveries excluded from loading."""
        spark = self.environment.spark
        folders = glob_paths(spark, self._beside("bronze", "withdrawn"))
        return read_parquet_folders(
            spark, folders, build_schema(**{FILE_ID: LongType()})
        )

    def record_withdrawals(self, file_ids: DataFrame) -> None:
        """Exclude deliveries from future runs.

        Use ``upkeep.rollback_deliveries`` to also delete rows that were already loaded.
        """
        ids_df = file_ids.select(F.col("file_id").cast("long").alias(FILE_ID))
        append_files(
            ids_df.subtract(self.withdrawals()), self._beside("bronze", "withdrawn")
        )

    def silver_traffic_rows(self, bronze_df: DataFrame) -> DataFrame:
        """Transform bronze traffic to silver, as the silver flow would in a single batch."""
        dedup_columns = self.compared_columns()
        return self._finish_silver(
            least_of_equals(
                _fill_with_missing_mask(bronze_df, dedup_columns),
                [*dedup_columns, GAPS],
            )
        )

    def gold_traffic_rows(self, silver_df: DataFrame) -> DataFrame:
        """Transform silver traffic to gold by adding vehicle intensity and the load time."""
        return self._stamp(add_intensity(silver_df), "load_time")

    def _bronze_traffic(self, table: StreamTable) -> Flow:
        landing_dir = self.environment.landing("traffic")
        options = self.schedule.source_options
        raw_df = stream_csv(
            table.spark, landing_dir, TRAFFIC, file_id_as=FILE_ID, **options
        )
        filtered_df = raw_df.join(self.withdrawals(), FILE_ID, "left_anti")
        timestamped_df = self._stamp(filtered_df, EXTRACT_TIME)
        return table.appending(timestamped_df.select(*BRONZE_TRAFFIC.names, FILE_ID))

    def _bronze_roads(self, table: StreamTable) -> Flow:
        landing_dir = self.environment.landing("roads")
        return table.appending(
            stream_csv(table.spark, landing_dir, ROADS, **self.schedule.source_options)
        )

    def _silver_traffic(self, table: StreamTable) -> Flow:
        dedup_columns = self.compared_columns()
        filled_df = _fill_with_missing_mask(
            self._stream("bronze", "traffic"), dedup_columns
        )
        clustered_column = choose_clustered_column(dedup_columns)
        fill_value = MISSING_NUMBER if clustered_column == RECORD_ID else None
        return build_dedup_append_flow(
            filled_df,
            table,
            [*dedup_columns, GAPS],
            clustered_column,
            finish=self._finish_silver,
            filler=fill_value,
        )

    def _silver_roads(self, table: StreamTable) -> Flow:
        deduplicated_df = deduplicate(self._stream("bronze", "roads"))
        flow = table.appending(add_road_classes(fill_missing(deduplicated_df)))
        return dataclasses.replace(flow, state_partitions=_ROAD_STATE_PARTITIONS)

    def _gold_traffic(self, table: StreamTable) -> Flow:
        return table.appending(
            self.gold_traffic_rows(self._stream("silver", "traffic"))
        )

    def _gold_roads(self, table: StreamTable) -> Flow:
        return table.appending(
            self._stamp(self._stream("silver", "roads"), "load_time")
        )

    def _stream(self, layer: str, feed: str) -> DataFrame:
        table = self.environment.feed_table(layer, feed)
        if not table.spark.catalog.tableExists(table.name):
            # An in-memory catalog loses tables on restart; building the flow re-registers this one.
            self.flow(layer, feed)
        return table.stream(**self.schedule.source_options)

    def _stamp(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, timestamp_or_now(self.clock))

    def _finish_silver(self, filled_df: DataFrame) -> DataFrame:
        return self._stamp(add_vehicle_totals(filled_df), "transformed_time")

    def _beside(self, layer: str, suffix: str) -> str:
        return f"{self.environment.feed_table(layer, 'traffic').path}_{suffix}"

    def _record_progress(self, batch: BatchProgress) -> None:
        folder = self.environment.table("gold", "load_progress").path
        progress_json = json.dumps(
            dataclasses.asdict(batch), default=datetime.isoformat
        )
        path = f"{folder}/{batch.stream_name}-{batch.batch_id}.json"
        write_text_file(self.environment.spark, path, progress_json)


def _fill_with_missing_mask(
    bronze_df: DataFrame, dedup_columns: Sequence[str]
) -> DataFrame:
    """Add a missing-value mask for ``dedup_columns``, then fill missing values.

    Deduplication compares values as they were before filling, so silver files also store the mask.
    """
    return fill_missing(
        bronze_df.withColumn(
            GAPS, missing_value_mask(bronze_df.select(*dedup_columns).schema)
        )
    )


def count_rows_per_layer(environment: Environment) -> DataFrame:
    """Return the ``row_count`` per ``feed`` and ``layer`` for load reconciliation."""

    def count_rows(feed: str, layer: str) -> DataFrame:
        df = environment.feed_table(layer, feed).read()
        return df.agg(F.lit(feed), F.lit(layer), F.count("*")).toDF(
            "feed", "layer", "row_count"
        )

    count_dfs = [count_rows(feed, layer) for feed in FEEDS for layer in LAYERS]
    return functools.reduce(DataFrame.union, count_dfs)


def traffic_per_layer(environment: Environment, keys: Sequence[str]) -> DataFrame:
    """Return row and car totals by ``layer`` and ``keys``, treating numeric nulls as 0."""
    layer_dfs = (
        environment.feed_table(layer, "traffic")
        .read()
        .select(F.lit(layer).alias("layer"), *keys, "cars_and_taxis")
        for layer in LAYERS
    )
    grouped = fill_missing(functools.reduce(DataFrame.union, layer_dfs)).groupBy(
        "layer", *keys
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.sum("cars_and_taxis").alias("cars_and_taxis")
    )


def progress_report(environment: Environment) -> DataFrame:
    """Return the row count, duration, throughput and state size of every completed batch."""
    spark = environment.spark
    table = environment.table("gold", "load_progress")
    with use_batched_listing(spark):
        register_external_table(
            spark, table.name, table.path, _PROGRESS_SCHEMA, file_format="json"
        )
    progress_df = table.read()
    return progress_df.withColumns(
        {
            "stream_name": F.substring_index("stream_name", ".", -1),
            "rows_per_second": F.try_divide(F.col("input_rows") * 1000, "duration_ms"),
        }
    )
