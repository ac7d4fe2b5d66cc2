"""Streaming data quality rules: drop failing rows and record pass/fail counts for each batch."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from kerbline.functions.columns import holds
from kerbline.operators.quality import Rules, drop_violations
from kerbline.schemas import build_schema
from kerbline.sources.datasets import from_records
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable

_METRICS_SCHEMA = build_schema(
    batch_id=LongType(), rule_name=StringType(), passed=LongType(), failed=LongType()
)


def build_expectations_flow(
    rows: DataFrame,
    rules: Rules,
    cleaned_table: StreamTable,
    metrics_table: StreamTable,
    cluster_by: Column | None = None,
) -> Flow:
    """Build a flow that appends valid rows to ``cleaned_table`` and counts to ``metrics_table``.

    A row is valid if it passes all rules. The counts are observed during the write, which avoids
    a second scan. ``cluster_by`` is forwarded to ``StreamTable.put_batch``.
    """
    cleaned_table.create(rows.schema)
    metrics_table.create(_METRICS_SCHEMA)
    count_exprs = [F.count_if(holds(rule)).alias(name) for name, rule in rules.items()]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        observed_df = batch_df.observe(
            observation, F.count("*").alias("_rows"), *count_exprs
        )
        cleaned_table.put_batch(
            drop_violations(observed_df, rules), batch_id, cluster_by
        )
        pass_counts = dict(observation.get)
        total = pass_counts.pop("_rows")
        records = [
            {
                "batch_id": batch_id,
                "rule_name": name,
                "passed": count,
                "failed": total - count,
            }
            for name, count in pass_counts.items()
        ]
        metrics_table.put_batch(
            from_records(batch_df.sparkSession, records, _METRICS_SCHEMA), batch_id
        )

    return cleaned_table.handling(rows, write_batch)


def aggregate_rule_metrics(metrics_table: StreamTable, rules: Rules) -> DataFrame:
    """Sum ``passed`` and ``failed`` per ``rule_name`` over all batches; zeros if none has run."""
    zero_counts = [{"rule_name": name, "passed": 0, "failed": 0} for name in rules]
    metrics_df = metrics_table.read().unionByName(
        from_records(metrics_table.spark, zero_counts, _METRICS_SCHEMA)
    )
    return metrics_df.groupBy("rule_name").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )
