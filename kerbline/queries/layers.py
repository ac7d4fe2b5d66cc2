"""Queries that run the medallion pipeline and the joined refresh, end to end or by layer."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import timestamp_or_now
from kerbline.operators.cleaning import between_after_fill
from kerbline.operators.refining import build_silver_traffic
from kerbline.plans import joined_refresh
from kerbline.plans.backfill import backfill_year, read_yearly_gold, write_yearly_gold
from kerbline.plans.environment import FEEDS, LAYERS, Environment, Locations
from kerbline.plans.layered_load import (
    LayeredLoad,
    count_rows_per_layer,
    progress_report,
)
from kerbline.queries.replay import (
    FIRST_RUN,
    SECOND_RUN,
    read_bronze_deliveries,
    append_delivery,
    read_file_deliveries,
    create_scratch_environment,
)
from kerbline.schemas import TRAFFIC
from kerbline.sources.datasets import read_dataset
from kerbline.sources.landing import write_to_landing
from kerbline.streaming.flows import run_flows
from kerbline.streaming.resends import build_file_dedup_flow
from kerbline.workspace import Workspace

_FILE_DATASETS = {"traffic": "traffic_files", "roads": "road_files"}
_BRONZE_DATASETS = {"traffic": "traffic_counts", "roads": "road_stats"}


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up dev and uat, load dev's bronze tables, rerun both setups, and describe the tables.

    Setup is idempotent and preserves existing rows, and uat is isolated from dev.
    """
    workspace = Workspace(spark)
    dev, uat = (
        Environment(
            spark, name, Locations.under(workspace.root), workspace.name("")
        ).set_up()
        for name in ("dev", "uat")
    )
    for feed, dataset in _BRONZE_DATASETS.items():
        append_delivery(
            read_dataset(spark, data_dir, dataset), dev.feed_table("bronze", feed)
        )
    environments = (dev.set_up(), uat.set_up())
    descriptions = [
        _describe_table(environment, feed)
        for environment in environments
        for feed in FEEDS
    ]
    return functools.reduce(DataFrame.union, descriptions)


def bronze_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed traffic files into bronze exactly once, adding the run timestamp."""
    environment = _load_files(spark, data_dir, ["bronze"], ["traffic"])
    return environment.feed_table("bronze", "traffic").read()


def bronze_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed road files into bronze exactly once."""
    environment = _load_files(spark, data_dir, ["bronze"], ["roads"])
    return environment.feed_table("bronze", "roads").read()


def silver_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze traffic into silver: deduplicate, fill nulls and add vehicle totals."""
    environment = _load_from_bronze(spark, data_dir, ["silver"], ["traffic"])
    return environment.feed_table("silver", "traffic").read()


def silver_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze roads into silver: deduplicate, fill nulls and decode categories."""
    environment = _load_from_bronze(spark, data_dir, ["silver"], ["roads"])
    return environment.feed_table("silver", "roads").read()


def gold_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver traffic into gold, adding vehicles per kilometre and a load timestamp."""
    environment = _load_from_bronze(spark, data_dir, ["silver", "gold"], ["traffic"])
    return environment.feed_table("gold", "traffic").read()


def gold_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver roads into gold, adding a load timestamp."""
    environment = _load_from_bronze(spark, data_dir, ["silver", "gold"], ["roads"])
    return environment.feed_table("gold", "roads").read()


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per feed and layer after a load; gold and silver counts must match."""
    return count_rows_per_layer(
        _load_from_bronze(spark, data_dir, ["silver", "gold"], FEEDS)
    )


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold traffic after three end-to-end runs, the last of which has no new input."""
    environment = _load_files(spark, data_dir, LAYERS, FEEDS)
    LayeredLoad(environment).run()
    return environment.feed_table("gold", "traffic").read()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, duration, throughput and state size per micro-batch for all six streams."""
    return progress_report(_load_files(spark, data_dir, LAYERS, FEEDS))


def landing_resent_files_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed traffic files, skipping any whose content duplicates an earlier file."""
    environment = create_scratch_environment(spark)
    landing = environment.landing("traffic")
    table = environment.table("bronze", "traffic_once")
    flow = build_file_dedup_flow(landing, TRAFFIC, table)
    for files_df in read_file_deliveries(spark, data_dir, "traffic_files"):
        write_to_landing(files_df, landing, verbatim=True)
        run_flows(flow)
    return table.read()


def final_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid traffic records to all valid roads in the same category, over two refreshes."""
    environment = create_scratch_environment(spark)
    for delivery in zip(
        *(read_file_deliveries(spark, data_dir, _FILE_DATASETS[feed]) for feed in FEEDS)
    ):
        for feed, files_df in zip(FEEDS, delivery):
            write_to_landing(files_df, environment.landing(feed))
        joined_table = joined_refresh.refresh(environment)
    return joined_table.read()


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passed and dropped row counts for each feed's streaming data quality rule."""
    environment = create_scratch_environment(spark)
    sources = [environment.feed_table("bronze", feed) for feed in FEEDS]
    flows = [
        joined_refresh.build_cleaning_flow(environment, feed, source.stream())
        for feed, source in zip(FEEDS, sources)
    ]
    for delivery in zip(
        *(read_bronze_deliveries(spark, data_dir, feed) for feed in FEEDS)
    ):
        for source, df in zip(sources, delivery):
            append_delivery(df, source)
        run_flows(*flows)
    return joined_refresh.quality_report(environment)


def silver_record_range(
    spark: SparkSession, data_dir: str, min_id: str = "37086", max_id: str = "37096"
) -> DataFrame:
    """Return silver rows in an inclusive record ID range, ordered by ID, for spot checks."""
    in_range = between_after_fill("record_id", int(min_id), int(max_id))
    bronze_df = read_dataset(spark, data_dir, "traffic_counts").filter(in_range)
    return build_silver_traffic(bronze_df).orderBy("record_id")


def gold_year_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    initial_load_time: str = "2023-01-01",
) -> DataFrame:
    """Return yearly gold totals after backfilling one year to include its late-arriving rows."""
    bronze_df = read_dataset(spark, data_dir, "traffic_counts")
    path = Workspace(spark).path("gold_by_year")
    write_yearly_gold(
        bronze_df.filter(F.col("extract_time") < timestamp_or_now(initial_load_time)),
        path,
    )
    backfill_year(bronze_df, path, year)
    grouped_by_year = read_yearly_gold(spark, path).groupBy("year")
    return grouped_by_year.agg(
        F.count("*").alias("row_count"),
        F.sum("motor_vehicles_count").alias("motor_vehicles"),
        F.max("extract_time").alias("last_extract_time"),
    )


def _load_files(
    spark: SparkSession, data_dir: str, layers: Sequence[str], feeds: Sequence[str]
) -> Environment:
    environment = create_scratch_environment(spark)
    deliveries = zip(
        *(read_file_deliveries(spark, data_dir, _FILE_DATASETS[feed]) for feed in feeds)
    )
    for run_time, delivery in zip((FIRST_RUN, SECOND_RUN), deliveries):
        for feed, files_df in zip(feeds, delivery):
            write_to_landing(files_df, environment.landing(feed))
        LayeredLoad(environment, run_time).run(layers, feeds)
    return environment


def _load_from_bronze(
    spark: SparkSession, data_dir: str, layers: Sequence[str], feeds: Sequence[str]
) -> Environment:
    environment = create_scratch_environment(spark)
    for delivery in zip(
        *(read_bronze_deliveries(spark, data_dir, feed) for feed in feeds)
    ):
        for feed, df in zip(feeds, delivery):
            append_delivery(df, environment.feed_table("bronze", feed))
        LayeredLoad(environment, SECOND_RUN).run(layers, feeds)
    return environment


def _describe_table(environment: Environment, feed: str) -> DataFrame:
    table = environment.feed_table("bronze", feed)
    df = table.read()
    return df.agg(
        F.lit(environment.name).alias("environment"),
        F.lit(table.name.rpartition(".")[2]).alias("table_name"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
    )
