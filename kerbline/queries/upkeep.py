"""Table maintenance between scheduled runs: compaction, rollback, full refresh and cleanup."""

import functools
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import TimestampLike, as_instant, timestamp_or_now
from kerbline.operators.history import SAFE_RETENTION
from kerbline.plans.layered_load import EXTRACT_TIME, LayeredLoad, traffic_per_layer
from kerbline.plans.upkeep import compact_layers, refresh_layers, rollback_deliveries
from kerbline.queries.replay import (
    FIRST_RUN,
    SECOND_RUN,
    read_bronze_deliveries,
    split_by_time,
    append_delivery,
    read_file_deliveries,
    create_scratch_environment,
)
from kerbline.schemas import TRAFFIC
from kerbline.sources.datasets import read_dataset
from kerbline.sources.landing import write_to_landing
from kerbline.tables.cleanup import list_replaced_generations
from kerbline.tables.compaction import TARGET_FILE_BYTES
from kerbline.tables.managed import Table
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)

_THREE_RUNS = ("2024-03-03", "2024-03-06", "2024-03-09")
_WEEKLY_RUNS = ("2023-11-10", "2023-11-17", "2023-11-24", "2023-12-01")


def layer_compaction_run(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Count rows and cars per layer, load and count point, compacting before the third load."""
    environment = create_scratch_environment(spark)
    loads = [LayeredLoad(environment, run_time) for run_time in _THREE_RUNS]
    batches = split_by_time(
        read_dataset(spark, data_dir, "traffic_files"), "landed_at", *_THREE_RUNS[:2]
    )
    _land_and_load(batches[0], loads[0])
    _land_and_load(batches[1], loads[1])
    for name, compaction in compact_layers(
        loads[1], target_file_bytes, ["traffic"]
    ).items():
        logger.info(
            "Compacted %s from %s to %s", name, compaction.before, compaction.after
        )
    _land_and_load(batches[2], loads[2])
    return traffic_per_layer(environment, [EXTRACT_TIME, "count_point_id"])


def layer_delivery_withdrawal(
    spark: SparkSession, data_dir: str, landed_before: TimestampLike = "2024-03-02"
) -> DataFrame:
    """Roll back the earliest files and count rows and cars per layer, load and count point."""
    environment = create_scratch_environment(spark)
    first_batch, second_batch = read_file_deliveries(spark, data_dir, "traffic_files")
    first_load = LayeredLoad(environment, FIRST_RUN)
    _land_and_load(first_batch, first_load)
    files = read_dataset(spark, data_dir, "traffic_files")
    rollback_deliveries(
        first_load, files.filter(F.col("landed_at") < timestamp_or_now(landed_before))
    )
    _land_and_load(second_batch, LayeredLoad(environment, SECOND_RUN))
    return traffic_per_layer(environment, [EXTRACT_TIME, "count_point_id"])


def layer_full_refresh(
    spark: SparkSession,
    data_dir: str,
    dedup_columns: Sequence[str] = tuple(TRAFFIC.names),
) -> DataFrame:
    """Return gold traffic after a full refresh with new deduplication columns between two loads."""
    load = LayeredLoad(create_scratch_environment(spark), SECOND_RUN)
    bronze, gold = (
        load.environment.feed_table(layer, "traffic") for layer in ("bronze", "gold")
    )
    first_batch, second_batch = read_bronze_deliveries(spark, data_dir, "traffic")
    append_delivery(first_batch, bronze)
    load.run(["silver", "gold"], ["traffic"])
    refresh_layers(load, dedup_columns)
    append_delivery(second_batch, bronze)
    load.run(["silver", "gold"], ["traffic"])
    return gold.read().drop("transformed_time", "load_time")


def table_cleanup_preview(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = SAFE_RETENTION,
    now: TimestampLike = _WEEKLY_RUNS[-1],
) -> DataFrame:
    """List two tables' replaced generations after four weekly runs, and which can be deleted."""
    workspace = Workspace(spark)
    updates = read_dataset(spark, data_dir, "employment_updates")
    changed_at = F.col("changed_at")
    for run_time in _WEEKLY_RUNS:
        run_updates = updates.filter(
            changed_at.isNull() | (changed_at < timestamp_or_now(run_time))
        )
        outputs = {
            "updates": run_updates,
            "industry_totals": run_updates.groupBy("industry").count(),
        }
        for name, df in outputs.items():
            name_and_path = workspace.name(name), workspace.path(name)
            Table(
                spark,
                *name_and_path,
                df.schema,
                functools.partial(as_instant, run_time)
            ).overwrite(df)

    def preview_cleanup(name: str) -> DataFrame:
        generations = list_replaced_generations(
            spark, workspace.path(name), now, retention
        )
        return generations.select(F.lit(name).alias("table_name"), "*").drop("folder")

    return preview_cleanup("updates").union(preview_cleanup("industry_totals"))


def _land_and_load(files: DataFrame, load: LayeredLoad) -> None:
    write_to_landing(files, load.environment.landing("traffic"))
    load.run(feeds=["traffic"])
