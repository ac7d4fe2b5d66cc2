"""Materialize lookup tables in as few files as needed and broadcast them based on their size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.workspace import Workspace

MAX_BROADCAST_BYTES = 64 << 20
FILE_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48


def materialize_with_size(
    rows: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its estimated in-memory size in bytes."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    rows.persist()
    try:
        size_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        return (
            workspace.materialize(rows.coalesce(1 + size_bytes // FILE_BYTES)),
            size_bytes,
        )
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if small enough; otherwise joins will shuffle.

    Spark's auto-broadcast threshold is meant for join sides of comparable cost. When joining to
    every word or document in a corpus, a much larger broadcast is still cheaper than a shuffle.
    """
    materialized, size_bytes = materialize_with_size(rows, workspace)
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )
