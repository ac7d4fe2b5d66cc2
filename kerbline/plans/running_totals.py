"""Summary tables maintained by streaming aggregations."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.values import try_parse_date
from kerbline.functions.vehicles import motor_vehicles
from kerbline.operators.history import VERSION
from kerbline.operators.quality import any_true
from kerbline.operators.weights import WEIGHT
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable
from kerbline.streaming.totals import (
    build_committed_totals_flow,
    build_incremental_totals_flow,
    build_complete_totals_flow,
)

# State holds only one sum per country, and each task partially aggregates before the shuffle.
_COUNTRY_STATE_PARTITIONS = 8


def population_totals(population_df: DataFrame, target: StreamTable) -> Flow:
    """Build the flow that maintains ``total_population`` per country."""
    totals_df = population_df.groupBy("country").agg(
        F.sum("citizens").alias("total_population")
    )
    return replace(
        build_complete_totals_flow(totals_df, target),
        state_partitions=_COUNTRY_STATE_PARTITIONS,
    )


def daily_region_totals(traffic: DataFrame, target: StreamTable) -> Flow:
    """Build the flow that maintains vehicle totals per day and region.

    Late-arriving rows update the totals for their count date.
    """
    metrics_df = traffic.select(
        try_parse_date(F.col("count_date")).alias("count_day"),
        "region_id",
        F.lit(1).cast("long").alias("row_count"),
        motor_vehicles().alias("motor_vehicles"),
        F.zeroifnull("pedal_cycles").cast("long").alias("pedal_cycles"),
        F.col("extract_time").alias("last_extract_time"),
    )
    aggregations = {
        "row_count": F.sum,
        "motor_vehicles": F.sum,
        "pedal_cycles": F.sum,
        "last_extract_time": F.max,
    }
    return build_incremental_totals_flow(metrics_df, aggregations, target)


def build_employment_summary_flow(
    changes_df: DataFrame, commits_df: DataFrame, target: StreamTable
) -> Flow:
    """Build the flow that maintains totals per industry and education level from a change feed.

    Deletes are subtracted from the totals, so the source table is never read. A change is applied
    once its version appears in the ``commits_df`` stream, regardless of which arrives first.
    """
    weight = F.col(WEIGHT)
    weighted_df = changes_df.select(
        VERSION,
        "industry",
        "education_level",
        weight.alias("net_rows"),
        (weight * F.zeroifnull("employed")).alias("employed"),
        (weight * F.zeroifnull("unemployed")).alias("unemployed"),
    )
    metric_columns = ("net_rows", "employed", "unemployed")
    has_nonzero_total = any_true(F.col(name) != 0 for name in metric_columns)
    return build_committed_totals_flow(
        weighted_df,
        commits_df,
        dict.fromkeys(metric_columns, F.sum),
        target,
        has_nonzero_total,
    )
