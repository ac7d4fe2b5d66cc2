"""Update, delete and merge operations implemented as DataFrame transformations."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.errors import MergeConflictError
from kerbline.functions.columns import holds, named, quoted
from kerbline.operators.joins import lookup_join, measured

# Maps each column name to its new value, either a literal or a Column.
Assignments = Mapping[str, Any]


class MergeResult(NamedTuple):
    """The merged rows and conflicting source rows produced by :func:`merging`."""

    rows: DataFrame
    conflicts: DataFrame

    def refuse_conflicts(self, key: str) -> None:
        """Raise :class:`MergeConflictError` with a sample key if there are any conflicts."""
        if conflict := self.conflicts.select(key).first():
            raise MergeConflictError(f"Several source rows match {key} {conflict[0]}")


def update_where(
    df: DataFrame, condition: Column, assignments: Assignments
) -> DataFrame:
    """Update rows matching ``condition``, evaluating all expressions against the original row."""
    target_fields = df.select(*map(quoted, assignments)).schema
    column_by_lower_name = {name.lower(): name for name in df.columns}
    return df.withColumns(
        {
            column_by_lower_name[field.name.lower()]: F.when(
                condition, F.lit(value).cast(field.dataType)
            ).otherwise(named(field.name))
            for field, value in zip(target_fields, assignments.values(), strict=True)
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true, keeping those where it is false or null."""
    return df.filter(~holds(condition))


def merge_actions(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Determine the action that :func:`merging` takes for each key in ``source``.

    Returns the key, its ``source_rows`` and ``target_rows`` counts, and the ``action``:
    ``insert``, ``update`` or ``conflict``. Null keys never match.
    """
    source_counts = source.groupBy(key).agg(F.count("*").alias("source_rows"))
    target_counts = target.groupBy(key).agg(F.count("*").alias("target_rows"))
    # With few source keys, Spark pushes this join down to the scan and shuffles only the matches.
    target_counts = target_counts.join(source_counts.select(key), key, "left_semi")
    action = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(F.col("source_rows") == 1, "update")
        .otherwise("conflict")
    )
    key_counts = source_counts.join(target_counts, key, "left").fillna(
        {"target_rows": 0}
    )
    return key_counts.withColumn("action", action)


@contextmanager
def merging(target: DataFrame, source: DataFrame, key: str) -> Iterator[MergeResult]:
    """Upsert ``source`` into ``target``, overwriting all columns of the matched rows.

    Multiple source rows matching one target row are a conflict, even if identical: they are
    returned separately and the target rows are left unchanged. Each source row's action is computed
    from the keys alone and cached until the context exits, so a small source is merged without
    shuffling the target rows.
    """
    actions = merge_actions(target, source, key).select(
        key, F.col("action").alias("_action")
    )
    source = source.select(*map(quoted, target.columns))
    with measured(lookup_join(source, actions, [key], nulls_match=True)) as classified:
        inserts, updates, conflicts = (
            classified.filter(F.col("_action") == action).drop("_action")
            for action in ("insert", "update", "conflict")
        )
        updated = _replace_matches(target, updates, key, F.lit(True))
        yield MergeResult(updated.unionByName(inserts), conflicts)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls rank lowest. Spark selects each task's top row per key before the shuffle, so a hot key
    shuffles only one row per task.
    """
    sort_order = [F.desc(quoted(name)) for name in _ranking_columns(df, keys, order_by)]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def merge_latest(
    target: DataFrame, source: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest row per key, tolerating out-of-order and duplicate delivery.

    The latest ``source`` row for a key replaces every target row that ranks below it, or is
    inserted once if the key is new. Source rows with a null key are ignored.
    """
    valid_source = source.select(*map(quoted, target.columns)).filter(
        named(key).isNotNull()
    )
    latest = latest_per_key(valid_source, [key], order_by)
    sort_cols = _ranking_columns(target, [key], order_by)
    source_rank = F.struct(*(f"_source.{quoted(name)}" for name in sort_cols))
    updated = _replace_matches(
        target, latest, key, source_rank > F.struct(*map(quoted, sort_cols))
    )
    return updated.unionByName(
        latest.join(target.select(key).distinct(), key, "left_anti")
    )


def _ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def _replace_matches(
    target: DataFrame, source: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Replace matched rows in full where ``condition`` is true, so source nulls overwrite too."""
    candidates = source.select(
        key, F.struct(*map(quoted, target.columns)).alias("_source")
    )
    joined = lookup_join(target, candidates, [key])
    flagged = joined.withColumn("_replace", F.col("_source").isNotNull() & condition)
    return flagged.select(
        *(
            F.when(F.col("_replace"), F.col("_source")[name])
            .otherwise(named(name))
            .alias(name)
            for name in target.columns
        )
    )
