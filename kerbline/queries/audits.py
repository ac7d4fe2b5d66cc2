"""Data quality checks for the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.profiling import frequent_values, profile_columns
from kerbline.operators.quality import drop_violations
from kerbline.plans.joined_refresh import feed_rules
from kerbline.plans.quarantine import quarantine_traffic
from kerbline.queries.replay import create_scratch_environment
from kerbline.reports import loads
from kerbline.schemas import TRAFFIC
from kerbline.sources.datasets import read_dataset


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic rows quarantined for a null year or oversized string, with violation flags."""
    _, quarantine_table = quarantine_traffic(
        create_scratch_environment(spark), _read_traffic(spark, data_dir)
    )
    return quarantine_table.read()


def traffic_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each traffic column: count missing values and summarize the non-missing ones."""
    return profile_columns(_read_traffic(spark, data_dir).select(*TRAFFIC.names))


def traffic_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, redelivered (retained in silver) and new rows per load."""
    return loads.count_duplicates_per_load(_read_traffic(spark, data_dir))


def traffic_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's arrival delay and how many rows a 30-day cutoff would drop."""
    return loads.compute_lateness_per_load(_read_traffic(spark, data_dir))


def traffic_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections that later loads made to traffic records, with the changed columns."""
    return loads.find_corrections(_read_traffic(spark, data_dir))


def traffic_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete count days and the hours missing from each."""
    return loads.missing_hours(_read_traffic(spark, data_dir))


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fan-out and unmatched rows in the traffic-to-roads join, per road category."""
    traffic_df = drop_violations(_read_traffic(spark, data_dir), feed_rules("traffic"))
    roads_df = drop_violations(
        read_dataset(spark, data_dir, "road_stats"), feed_rules("roads")
    )
    return loads.compute_join_coverage(traffic_df, roads_df)


def approx_distinct_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records, count points and roads per region and year."""
    return loads.estimate_distinct_counts(_read_traffic(spark, data_dir))


def approx_frequent_roads(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent roads in the feed to detect data skew before it slows a load."""
    return frequent_values(_read_traffic(spark, data_dir), "road_name", min_share)


def _read_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "traffic_counts")
