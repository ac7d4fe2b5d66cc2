"""Change rows with a signed ``weight``: the number of copies that a write added or removed.

Weights represent changes to tables without a primary key. An update is the old row with a negative
weight plus the new row with a positive one; summing weights per row replays any range of writes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import quoted

WEIGHT = "weight"
MAX_INLINE_COPIES = 10
COPIES_PER_CHUNK = 100_000


def weighted(df: DataFrame, weight: int = 1) -> DataFrame:
    """Convert rows to changes by adding a constant weight column."""
    return df.withColumn(WEIGHT, F.lit(weight).cast("long"))


def negate_weights(changes: DataFrame) -> DataFrame:
    """Negate each weight to produce the changes that undo ``changes``."""
    return changes.withColumn(WEIGHT, -F.col(WEIGHT))


def net(changes: DataFrame) -> DataFrame:
    """Sum the weights per distinct row, dropping rows whose net weight is zero."""
    data_cols = [quoted(name) for name in changes.columns if name != WEIGHT]
    return (
        changes.groupBy(*data_cols)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .filter(F.col(WEIGHT) != 0)
    )


def expand_by_weight(
    net_changes: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``weight`` times and drop that column. Negative weights produce no rows.

    Low-weight rows are expanded without a shuffle. The rest are first split into chunks and
    repartitioned, so no single task has to produce all copies of a high-weight row.
    """
    copies = F.col(WEIGHT)
    chunk_offsets = F.sequence(F.lit(0), copies - 1, F.lit(copies_per_chunk))
    chunks = (
        net_changes.filter(copies > MAX_INLINE_COPIES)
        .withColumn("_start", F.explode(chunk_offsets))
        .repartition(net_changes.sparkSession.sparkContext.defaultParallelism)
        .withColumn(WEIGHT, F.least(copies - F.col("_start"), F.lit(copies_per_chunk)))
        .drop("_start")
    )
    bounded = net_changes.filter(copies.between(1, MAX_INLINE_COPIES)).unionByName(
        chunks
    )
    explode_expr = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return bounded.withColumn("_copy", explode_expr).drop(WEIGHT, "_copy")


def expand_changes_sql(
    changes_sql: str, columns: Sequence[str], num_partitions: int
) -> str:
    """Return ``expand_by_weight(net(changes))`` as SQL, the only form a catalog can store."""
    column_list = ", ".join(map(quoted, columns))
    return f"""
        WITH netted AS (
            SELECT {column_list}, sum({WEIGHT}) AS {WEIGHT} FROM ({changes_sql}) GROUP BY {column_list}
        ), bounded AS (
            SELECT * FROM netted WHERE {WEIGHT} BETWEEN 1 AND {MAX_INLINE_COPIES}
            UNION ALL
            SELECT /*+ REPARTITION({num_partitions}) */
                {column_list}, least({WEIGHT} - _start, {COPIES_PER_CHUNK})
            FROM (SELECT * FROM netted WHERE {WEIGHT} > {MAX_INLINE_COPIES})
            LATERAL VIEW explode(sequence(0, {WEIGHT} - 1, {COPIES_PER_CHUNK})) AS _start
        )
        SELECT {column_list} FROM bounded LATERAL VIEW explode(sequence(1, {WEIGHT})) AS _copy
    """
