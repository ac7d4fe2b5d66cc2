"""Streaming upserts into a keyed table."""

from pyspark.sql import DataFrame

from kerbline.streaming.flows import Flow
from kerbline.tables.keyed import KeyedTable


def build_upsert_flow(
    name: str, updates: DataFrame, table: KeyedTable, checkpoint: str
) -> Flow:
    """Build a flow that upserts each batch into ``table``.

    The table keeps the latest row for each key, so replayed batches and stale out-of-order
    updates have no effect.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, delivery=f"batch-{batch_id}")

    return Flow(name, updates, checkpoint, upsert_batch)
