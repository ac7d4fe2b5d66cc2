"""Streaming deduplication. Null equals null, NaN equals NaN, and strings are compared exactly.

There are two ways to track the rows already seen:

* :func:`build_dedup_append_flow` is stateless and checks the target table, reading only the part
  that can contain a duplicate. Duplicates are pre-aggregated before the shuffle, so a heavily
  duplicated row does not cause skew.
* :func:`deduplicate` keeps a digest of every row in Spark's state store indefinitely. All
  duplicates of a row are shuffled to one task, so it suits small feeds.
"""

import functools
import operator
import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, TimestampType

from kerbline.functions.columns import is_floating_type, is_string_type, named, quoted
from kerbline.session import (
    SMALL_ROW_GROUP_OPTIONS,
    CONCURRENT_WRITER_SETTINGS,
    use_default_settings,
)
from kerbline.sources.datasets import read_parquet_folders
from kerbline.storage import OwnedFolders, escape_glob, glob_paths
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable
from kerbline.tables.folders import create_clustered_writer

_ValueRange = tuple[int, int] | None

_DIGEST = "_digest"
_UNPLACED = "_unplaced"
_CHEAP_TO_HASH = (IntegralType, TimestampType)
# Hashes are mapped to this many slots, which bounds the broadcast size regardless of the data.
_SLOTS = 1 << 21
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def deduplicate(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows, comparing ``columns`` (all columns by default)."""
    return (
        _digested(rows, columns or rows.columns).dropDuplicates([_DIGEST]).drop(_DIGEST)
    )


def least_of_equals(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum by the other columns, timestamps first."""
    key_names = {name.lower() for name in columns}
    value_fields = [
        field for field in rows.schema if field.name.lower() not in key_names
    ]
    if not value_fields:
        return rows.distinct()
    value_fields.sort(key=lambda field: field.dataType != TimestampType())
    grouped = rows.groupBy(*map(quoted, columns))
    order_cols = [quoted(field.name) for field in value_fields]
    if len(value_fields) == 1:
        # A scalar can use hash aggregation, whereas a struct needs sort aggregation.
        deduped_df = grouped.agg(F.min(order_cols[0]).alias(value_fields[0].name))
    else:
        deduped_df = grouped.agg(F.min(F.struct(*order_cols)).alias("_least")).select(
            "*", "_least.*"
        )
    return deduped_df.select(*map(quoted, rows.columns))


def build_dedup_append_flow(
    rows: DataFrame,
    table: StreamTable,
    columns: Sequence[str],
    along: str | None = None,
    horizon: timedelta = timedelta(0),
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    filler: int | None = None,
) -> Flow:
    """Build a flow that deduplicates ``rows`` on ``columns`` and appends those not in ``table``.

    Each batch is written to a folder named after its min/max range of ``along``, and is compared
    only with folders whose range overlaps it. Rows with no value in that column go to a second
    folder in the same write. A staged folder is not read back if no existing row is near its
    range. A replayed batch finds the rows it wrote before the failure and appends only the rest.
    Late rows are never dropped for being late.

    Args:
        along: an integer or timestamp column in which new rows have similar values. If it is one
            of ``columns``, no duplicate is missed. Without it, each batch scans the whole table.
        horizon: if ``along`` is a timestamp that is not in ``columns``, duplicates are guaranteed
            to be detected when they are no further apart than this.
        finish: adds columns to the new rows. It must leave ``columns`` unchanged.
        filler: the sentinel that marks a missing value in ``along``. Its rows are stored with the
            nulls, since they would otherwise extend every batch's range to the sentinel.
    """
    schema = finish(rows).schema
    table.create(schema)
    range_col = named(along) if along else F.lit(0)
    range_type = rows.select(range_col).schema[0].dataType
    range_value = (
        F.unix_micros(range_col) if range_type == TimestampType() else range_col
    )
    is_missing = (
        range_col.isNull()
        if filler is None
        else range_col.isNull() | (range_value == filler)
    )
    range_value = F.when(~is_missing, range_value)
    horizon_micros = horizon // timedelta(microseconds=1)
    folder_prefix = "by_" + re.sub(
        r"\W", "_", (along or "nothing").lower(), flags=re.ASCII
    )

    def build_range_filter(bounds: _ValueRange) -> Column:
        if bounds is None:
            return is_missing
        padded_bounds = bounds[0] - horizon_micros, bounds[1] + horizon_micros
        return range_col.between(
            *(_to_typed_literal(bound, range_type) for bound in padded_bounds)
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        owned_folders = OwnedFolders(batch_df.sparkSession)
        observation = Observation()
        append_path = table.append_folder()
        attempt_id = secrets.token_hex(6)
        existing_folders = [
            *table.rewritten(),
            *glob_paths(spark, f"{append_path}/by_*"),
        ]

        def stage(df: DataFrame, label: str) -> dict[str, _ValueRange]:
            staging_path = f"{append_path}/_{label}-{attempt_id}"
            with use_default_settings(spark, CONCURRENT_WRITER_SETTINGS):
                create_clustered_writer(df, is_missing).options(
                    **SMALL_ROW_GROUP_OPTIONS
                ).parquet(staging_path)
            partitions = glob_paths(spark, f"{escape_glob(staging_path)}/*=*")
            owned_folders.add(staging_path, *partitions)
            bounds = tuple(observation.get.values())
            return {
                path: None if path.endswith("=true") else bounds for path in partitions
            }

        def publish(path: str, bounds: _ValueRange) -> None:
            owned_folders.move(
                path,
                f"{append_path}/{folder_prefix}~{'~'.join(map(str, bounds or ['null']))}~{attempt_id}",
            )

        def find_overlapping_folders(*ranges: _ValueRange) -> list[str]:
            if None in ranges and filler is not None:
                # A folder written without ``filler`` includes the sentinel rows in its range.
                ranges = (*ranges, (filler, filler))
            return [
                path
                for path in existing_folders
                if any(
                    _may_overlap(path, folder_prefix, bounds, horizon_micros)
                    for bounds in ranges
                )
            ]

        def read_existing_rows(*ranges: _ValueRange) -> DataFrame:
            in_any_range = functools.reduce(
                operator.or_, map(build_range_filter, ranges)
            )
            return read_parquet_folders(
                spark, find_overlapping_folders(*ranges), rows.schema
            ).filter(in_any_range)

        deduped_df = finish(least_of_equals(batch_df, columns))
        partitions = stage(
            deduped_df.observe(observation, F.min(range_value), F.max(range_value)),
            "staged",
        )
        overlapping = {}
        for path, bounds in partitions.items():
            if find_overlapping_folders(bounds) and (
                bounds is None or read_existing_rows(bounds).select(range_value).take(1)
            ):
                overlapping[path] = bounds
            else:
                publish(path, bounds)
        if overlapping:
            sides = read_parquet_folders(
                spark, list(overlapping), schema
            ), read_existing_rows(*overlapping.values())
            # Even if ``along`` is not a key, a row with a value never duplicates one without.
            staged_df, existing_df = (
                side.withColumn(_UNPLACED, is_missing) for side in sides
            )
            new_df = _unseen(staged_df, existing_df, [*columns, _UNPLACED]).drop(
                _UNPLACED
            )
            for path, bounds in stage(new_df, "unseen").items():
                publish(path, bounds)
        owned_folders.remove_all_but()

    return replace(table.handling(rows, write_batch), groups_rows=True)


def _may_overlap(folder: str, kind: str, bounds: _ValueRange, tolerance: int) -> bool:
    """Check whether a folder may have rows within ``tolerance`` of ``bounds`` (None for nulls)."""
    folder_kind, *folder_bounds = folder.rpartition("/")[2].split("~")
    if folder_kind != kind:
        return True
    if bounds is None or folder_bounds[0] == "null":
        return bounds is None and folder_bounds[0] == "null"
    return (
        int(folder_bounds[0]) - tolerance <= bounds[1]
        and bounds[0] <= int(folder_bounds[1]) + tolerance
    )


def _to_typed_literal(number: int, data_type: DataType) -> Column:
    return (
        F.timestamp_micros(F.lit(number))
        if data_type == TimestampType()
        else F.lit(number)
    )


def _unseen(rows: DataFrame, seen: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``rows`` that have no match in ``seen`` on ``columns``.

    Computing a digest costs far more than reading a row, so both sides are prefiltered on a cheap
    hash of their integer and timestamp keys, which is the same for equal rows. Digests are computed
    only for rows whose hash may occur on both sides. The prefilter never drops a row: a collision
    only costs an extra digest.
    """
    key_schema = rows.select(*map(named, columns)).schema
    probe_columns = [
        field.name for field in key_schema if isinstance(field.dataType, _CHEAP_TO_HASH)
    ]
    probe_hash = F.xxhash64(F.lit(0), *map(named, probe_columns))
    new_hashes, seen_hashes = (
        side.select(probe_hash.alias("_probe")).distinct() for side in (rows, seen)
    )
    shared_hashes = new_hashes.join(seen_hashes, "_probe", "left_semi")
    slots = shared_hashes.select(_slot(F.col("_probe")).alias("_slot")).distinct()

    def join_on_slot(side: DataFrame, how: str) -> DataFrame:
        # All three joins reuse one broadcast. Caching the slots would rebroadcast them for each.
        return side.join(F.broadcast(slots), _slot(probe_hash) == F.col("_slot"), how)

    unmatched_df = _anti_join_seen(
        join_on_slot(rows, "left_semi"), join_on_slot(seen, "left_semi"), columns
    )
    return join_on_slot(rows, "left_anti").unionByName(unmatched_df)


def _slot(probe_hash: Column) -> Column:
    return probe_hash.bitwiseAND(_SLOTS - 1)


def _anti_join_seen(
    rows: DataFrame, seen: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # With a nullable join key, Spark would also compute it in the scan just for a null check.
    digests = _digested(seen, columns).select(
        F.coalesce(_DIGEST, F.lit(b"")).alias(_DIGEST)
    )
    return _digested(rows, columns).join(digests, _DIGEST, "left_anti").drop(_DIGEST)


def _digested(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a SHA-256 digest of ``columns``. 0.0 and -0.0 hash the same, as do all NaNs."""

    def normalize(field: StructField) -> Column:
        if is_floating_type(field.dataType):
            return named(field.name) + 0.0
        return (
            named(field.name).cast("binary")
            if is_string_type(field.dataType)
            else named(field.name)
        )

    key_schema = rows.select(*map(named, columns)).schema
    values = F.struct(
        *(normalize(field).alias(str(index)) for index, field in enumerate(key_schema))
    )
    return rows.withColumn(
        _DIGEST, F.unhex(F.sha2(F.to_json(values, _EXACT_TIMES), 256))
    )
