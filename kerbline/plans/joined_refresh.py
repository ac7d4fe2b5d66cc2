"""An alternative pipeline: ingest both feeds, apply quality rules and join traffic to roads.

The raw tables use the declared column names, which are the feed headers in lower case with spaces
replaced by underscores. Unlike the layered load, this pipeline does not deduplicate or fill nulls.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.quality import Rules, drop_violations
from kerbline.plans.environment import FEEDS, Environment
from kerbline.schemas import ROADS, TRAFFIC
from kerbline.sources.csv import stream_csv
from kerbline.streaming.expectations import (
    build_expectations_flow,
    aggregate_rule_metrics,
)
from kerbline.streaming.flows import DRAIN, Flow, Schedule, run_flows
from kerbline.streaming.joins import JoinSide, build_join_flow, key_bucket
from kerbline.streaming.tables import StreamTable

CATEGORY = "road_category_id"
RULE_NAME = "valid_Record1"
REQUIRED_COLUMN_BY_FEED = {"traffic": "year", "roads": "region_name"}
# The joined table keeps the traffic columns up to and including lgv_type (light goods vehicles).
JOINED_TRAFFIC_COLUMNS = tuple(TRAFFIC.names[: TRAFFIC.names.index("lgv_type") + 1])

_LANDED_SCHEMAS = {"traffic": TRAFFIC, "roads": ROADS}


def feed_rules(feed: str) -> Rules:
    """Return the quality rules that rows of ``feed`` must pass to be included in the join."""
    return {RULE_NAME: F.col(REQUIRED_COLUMN_BY_FEED[feed]).isNotNull()}


def refresh(environment: Environment, schedule: Schedule = DRAIN) -> StreamTable:
    """Refresh the raw, cleaned and joined tables, and return the joined table."""
    spark = environment.set_up().spark
    options = schedule.source_options
    raw = {feed: environment.table("bronze", f"{feed}_landed") for feed in FEEDS}
    ingest_flows = [
        raw[feed].appending(
            stream_csv(spark, environment.landing(feed), schema, **options)
        )
        for feed, schema in _LANDED_SCHEMAS.items()
    ]
    run_flows(*ingest_flows, schedule=schedule)

    cleaning_flows = [
        build_cleaning_flow(environment, feed, raw[feed].stream(**options))
        for feed in FEEDS
    ]
    run_flows(*cleaning_flows, schedule=schedule)

    joined = environment.table("gold", "final_gold")
    traffic, roads = (cleaned_table(environment, feed) for feed in FEEDS)
    run_flows(
        build_category_join_flow(traffic, roads, joined, **options), schedule=schedule
    )
    return joined


def cleaned_table(environment: Environment, feed: str) -> StreamTable:
    """Return the silver table holding the rows that passed a feed's quality rules."""
    return environment.table("silver", f"{feed}_cleaned")


def build_cleaning_flow(environment: Environment, feed: str, stream: DataFrame) -> Flow:
    """Build the flow that applies a feed's quality rules to ``stream``.

    Traffic is clustered by category, so a late-arriving road can be joined without scanning the
    other categories.
    """
    cleaned = cleaned_table(environment, feed)
    metrics = _metrics_table(environment, feed)
    cluster_by = key_bucket([CATEGORY]) if feed == "traffic" else None
    return build_expectations_flow(
        stream, feed_rules(feed), cleaned, metrics, cluster_by
    )


def build_category_join_flow(
    traffic: StreamTable,
    roads: StreamTable,
    table: StreamTable,
    traffic_columns: Sequence[str] = JOINED_TRAFFIC_COLUMNS,
    **options: str,
) -> Flow:
    """Build the flow that joins valid traffic to valid roads on category, adding ``road_id``."""

    def build_side(feed: str, source: StreamTable, columns: Sequence[str]) -> JoinSide:
        return JoinSide(
            source, lambda df: drop_violations(df, feed_rules(feed)).select(*columns)
        )

    left = build_side("traffic", traffic, traffic_columns)
    return build_join_flow(
        left,
        build_side("roads", roads, [CATEGORY, "road_id"]),
        [CATEGORY],
        table,
        **options,
    )


def quality_report(environment: Environment) -> DataFrame:
    """Return cumulative ``passed`` and ``failed`` row counts per feed and rule."""
    totals = [
        aggregate_rule_metrics(
            _metrics_table(environment, feed), feed_rules(feed)
        ).select(F.lit(feed).alias("feed"), "*")
        for feed in FEEDS
    ]
    return functools.reduce(DataFrame.union, totals)


def _metrics_table(environment: Environment, feed: str) -> StreamTable:
    return environment.table("silver", f"{feed}_rule_metrics")
