"""Join helpers that handle skewed keys."""

import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import named, quoted


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key, usually an aggregate.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, but only when both sides come directly from a shuffle, not when one is
    still partitioned by an aggregation or an earlier join on the same key. Adding a hash of the
    keys to the join condition forces a new shuffle on both sides and speeds up sorting long keys.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: use null-safe equality, so null keys match each other, unlike with SQL ``=``.
    """
    if not nulls_match:
        for key in keys:
            lookup = lookup.filter(named(key).isNotNull())
    # Seed the hash with the lookup's column names so it differs from that of an earlier lookup.
    seed = F.lit(zlib.crc32(",".join(lookup.columns).encode()))
    key_hash = F.hash(seed, *_cast_keys_to_common_types(rows, lookup, keys))
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    lookup = lookup.withColumn("_lookup_hash", key_hash).withColumnsRenamed(key_aliases)
    keys_match = F.expr(
        " AND ".join(f"{quoted(key)} <=> {key_aliases[key]}" for key in keys)
    )
    joined = rows.join(lookup, (key_hash == F.col("_lookup_hash")) & keys_match, how)
    return joined.drop("_lookup_hash", *key_aliases.values())


def _cast_keys_to_common_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Coerce join keys to common types, as equal numbers of different types hash differently."""
    left_schema, right_schema = (
        df.select(*map(quoted, keys)).schema for df in (rows, lookup)
    )
    return [
        (
            F.coalesce(
                named(key), *(F.lit(None).cast(field.dataType) for field in fields)
            )
            if fields[0].dataType != fields[1].dataType
            else named(key)
        )
        for key, *fields in zip(keys, left_schema, right_schema, strict=True)
    ]


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context, so joins are planned with its actual size.

    AQE also switches to a broadcast join when one side turns out to be small, but by then it has
    already started shuffling the large side.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
