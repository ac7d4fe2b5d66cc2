"""Aggregate tables maintained from a stream. Late rows are always counted.

After each batch, the catalog entry is switched to a complete new snapshot of the totals, so
readers never see a partially written table.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.history import VERSION
from kerbline.operators.joins import measured
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable
from kerbline.tables.managed import Table

# Maps each measure column to its aggregate function. The function must give the same result when
# applied to its own partial aggregates, as sum, min and max do.
Combiners = Mapping[str, Callable[[str], Column]]


def build_complete_totals_flow(totals_df: DataFrame, target: StreamTable) -> Flow:
    """Build a flow that overwrites ``target`` with the full result of a streaming aggregation."""
    table = Table(target.spark, target.name, target.path, totals_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.overwrite(batch_df, label=f"batch-{batch_id}")

    return Flow(
        target.name, totals_df, target.checkpoint, write_batch, output_mode="complete"
    )


def build_incremental_totals_flow(
    rows: DataFrame,
    combiners: Combiners,
    target: StreamTable,
    keep: Column | None = None,
) -> Flow:
    """Build a flow that merges each batch into the existing totals in ``target``.

    The table is the only state, so a group that fails ``keep`` is evicted entirely, which a
    streaming aggregation cannot do. Columns of ``rows`` not in ``combiners`` are the grouping keys.
    """
    table = Table(target.spark, target.name, target.path, rows.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not table.was_last_written_by(label):
            totals_df = _aggregate_totals(batch_df.unionByName(table.read()), combiners)
            table.overwrite(
                totals_df if keep is None else totals_df.filter(keep), label=label
            )

    return target.handling(rows, write_batch)


def build_committed_totals_flow(
    rows: DataFrame,
    commits: DataFrame,
    combiners: Combiners,
    target: StreamTable,
    keep: Column,
) -> Flow:
    """Like :func:`build_incremental_totals_flow`, but count a row only once it is committed.

    ``commits`` is a stream of committed ``version_no`` values, which may arrive before or after
    their rows. A separate ledger table holds the versions committed so far, the pending totals per
    version, and the committed totals, whose version is null. Each batch updates it in one write.
    """
    version = F.col(VERSION)
    is_commit = F.col("_is_commit")
    commit_markers = commits.select(VERSION, F.lit(True).alias("_is_commit"))
    events_df = rows.withColumn("_is_commit", F.lit(False))
    events_df = events_df.unionByName(commit_markers, allowMissingColumns=True).filter(
        version.isNotNull()
    )
    table = Table(target.spark, target.name, target.path, rows.drop(VERSION).schema)
    ledger = Table(
        target.spark, f"{target.name}_ledger", f"{target.path}_ledger", events_df.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not ledger.was_last_written_by(label):
            with measured(
                _aggregate_totals(batch_df.unionByName(ledger.read()), combiners)
            ) as entries:
                known_commits = entries.filter(is_commit)
                totals_df = entries.filter(~is_commit)
                committed_versions = known_commits.select(version.alias("_committed"))
                resolved_df = totals_df.join(
                    committed_versions, version == F.col("_committed"), "left"
                )
                resolved_df = resolved_df.withColumn(
                    VERSION, F.nullif(version, F.col("_committed"))
                )
                merged_df = _aggregate_totals(resolved_df.drop("_committed"), combiners)
                retained_df = merged_df.filter(version.isNotNull() | keep)
                ledger.overwrite(retained_df.unionByName(known_commits), label=label)
        table.overwrite(
            ledger.read().filter(version.isNull()).drop(version, is_commit), label=label
        )

    return target.handling(events_df, write_batch)


def _aggregate_totals(rows: DataFrame, combiners: Combiners) -> DataFrame:
    group_keys = [name for name in rows.columns if name not in combiners]
    agg_exprs = [combine(name).alias(name) for name, combine in combiners.items()]
    return rows.groupBy(*group_keys).agg(*agg_exprs)
