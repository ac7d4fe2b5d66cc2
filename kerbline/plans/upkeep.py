"""Table maintenance jobs to run between runs of the layered load.

Each job first brings silver and gold up to date with bronze, then rewrites tables under their
existing names. The load resumes from its checkpoints afterwards. If a job is interrupted, rerun it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import holds
from kerbline.operators.cleaning import MISSING_NUMBER
from kerbline.plans.environment import FEEDS, FILE_ID, LAYERS
from kerbline.plans.layered_load import (
    EXTRACT_TIME,
    RECORD_ID,
    LayeredLoad,
    choose_clustered_column,
)
from kerbline.session import (
    TIMESTAMP_SETTINGS,
    WIDE_ROW_SETTINGS,
    use_default_settings,
    use_small_splits,
)
from kerbline.tables.compaction import TARGET_FILE_BYTES, CompactionResult


def compact_layers(
    load: LayeredLoad,
    target_file_bytes: int = TARGET_FILE_BYTES,
    feeds: Sequence[str] = FEEDS,
) -> dict[str, CompactionResult]:
    """Compact the feeds' tables in all layers; return file counts and sizes before and after."""
    load.run(["silver", "gold"], feeds)
    tables = (
        load.environment.feed_table(layer, feed) for feed in feeds for layer in LAYERS
    )
    return {table.name: table.compact(target_file_bytes) for table in tables}


def rollback_deliveries(load: LayeredLoad, file_ids: DataFrame) -> None:
    """Rewrite the traffic tables as if the files with these ``file_id`` values had never landed.

    Silver and gold are rebuilt for the loads that included the files, so rows also delivered by
    another file are retained. These file IDs are excluded from all future runs.
    """
    load.record_withdrawals(file_ids)
    load.run(["silver", "gold"], ["traffic"])
    bronze_table = load.environment.feed_table("bronze", "traffic")
    bronze_df = bronze_table.read_with_hidden()
    excluded_ids_df = load.withdrawals()
    extract_micros = F.unix_micros(EXTRACT_TIME)
    min_micros, max_micros = (
        bronze_df.join(excluded_ids_df, FILE_ID, "left_semi")
        .agg(F.min(extract_micros), F.max(extract_micros))
        .first()
    )
    if min_micros is None:
        return
    remaining_df = bronze_df.join(excluded_ids_df, FILE_ID, "left_anti").select(
        *bronze_df.columns
    )
    # With cross-load deduplication, a removed row may have suppressed duplicates in any later load.
    dedup_per_load = EXTRACT_TIME in load.compared_columns()
    _rebuild_affected_rows(
        load,
        remaining_df,
        (
            extract_micros.between(min_micros, max_micros)
            if dedup_per_load
            else F.lit(True)
        ),
    )
    # Rewrite bronze last: a retry needs its rows to determine what to rebuild.
    bronze_table.rewrite(remaining_df, "withdraw")


def refresh_layers(load: LayeredLoad, dedup_columns: Sequence[str]) -> None:
    """Rebuild silver and gold traffic from bronze, deduplicating on ``dedup_columns``.

    Among duplicates, the row with the earliest extract time is kept. Future runs use the same
    deduplication columns.
    """
    load.run(["silver", "gold"], ["traffic"])
    load.record_compared_columns(dedup_columns)
    _rebuild_affected_rows(
        load, load.environment.feed_table("bronze", "traffic").read(), F.lit(True)
    )


def _rebuild_affected_rows(
    load: LayeredLoad, bronze_df: DataFrame, is_affected: Column
) -> None:
    silver_table, gold_table = (
        load.environment.feed_table(layer, "traffic") for layer in ("silver", "gold")
    )
    spark = load.environment.spark
    # Isolate rows with placeholder IDs. If every file contained one, each later load that looks
    # one up would need a full scan of silver.
    is_clustered_by_id = choose_clustered_column(load.compared_columns()) == RECORD_ID
    has_placeholder_id = (
        F.col(RECORD_ID) == MISSING_NUMBER if is_clustered_by_id else None
    )
    with use_default_settings(spark, WIDE_ROW_SETTINGS | TIMESTAMP_SETTINGS):
        rebuilt_df = load.silver_traffic_rows(
            bronze_df.drop(FILE_ID).filter(is_affected)
        )
        unaffected_df = silver_table.read_with_hidden().filter(~holds(is_affected))
        with use_small_splits(spark):
            silver_table.rewrite(
                unaffected_df.unionByName(rebuilt_df), "derive", has_placeholder_id
            )
        rebuilt_df = load.gold_traffic_rows(silver_table.read().filter(is_affected))
        gold_table.rewrite(
            gold_table.read().filter(~holds(is_affected)).unionByName(rebuilt_df),
            "derive",
        )
