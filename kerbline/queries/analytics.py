"""Reports and models built on gold traffic data and the road network."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import day_profiles, flow_forecast, road_categories
from kerbline.operators.refining import build_gold_traffic
from kerbline.reports import traffic
from kerbline.reports.network import RoadNetwork
from kerbline.sources.datasets import read_dataset
from kerbline.workspace import Workspace

logger = logging.getLogger(__name__)


def gold_region_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by region and year, with region subtotals and a grand total."""
    return traffic.rollup_by_region_year(_gold(spark, data_dir))


def gold_road_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yearly traffic and vehicle mix on major and minor roads, counting each row once."""
    roads_df = read_dataset(spark, data_dir, "road_stats")
    return traffic.summarize_by_road_type(_gold(spark, data_dir), roads_df)


def gold_electric_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the electric share of motor traffic year over year for each local authority."""
    return traffic.compute_electric_share_trend(_gold(spark, data_dir))


def gold_busiest_count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten count points per region by peak vehicle intensity."""
    return traffic.find_busiest_count_points(_gold(spark, data_dir))


def gold_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour of the day for each count point and direction of travel."""
    return traffic.find_peak_hours(_gold(spark, data_dir))


def gold_yearly_day_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily flow per count point, direction and year, using only complete days."""
    return traffic.compute_daily_flow_by_year(_gold(spark, data_dir))


def gold_flow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly counts above five times the median flow for their count point and hour."""
    return traffic.find_flow_outliers(_gold(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of vehicle intensity per road category."""
    return traffic.estimate_intensity_quantiles(_gold(spark, data_dir))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with its connected component to identify roads outside the main network."""
    return _build_road_network(spark, data_dir).networks()


def road_hops_from_motorway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the junctions on the shortest path from each road to a motorway."""
    roads_df = read_dataset(spark, data_dir, "road_stats")
    return _build_road_network(spark, data_dir).hops_from_motorways(roads_df)


def hourly_flow_forecast(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return actual and forecast hourly flow per count point for ``year``.

    The model is trained on earlier years.
    """
    result = flow_forecast.backtest(_gold(spark, data_dir), year, Workspace(spark))
    logger.info(
        "Mean absolute error in %d: model %s, baseline %s",
        year,
        result.model_error,
        result.baseline_error,
    )
    return result.forecasts


def road_category_prediction(
    spark: SparkSession, data_dir: str, trained_before: int = 2021
) -> DataFrame:
    """Predict the road category of new and unlabelled count points from their vehicle mix."""
    traffic_df = read_dataset(spark, data_dir, "traffic_counts")
    result = road_categories.evaluate(traffic_df, trained_before, Workspace(spark))
    logger.info("Accuracy on the held-out labelled points: %s", result.accuracy)
    return result.predictions


def count_point_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group count points into four clusters by daily profile (e.g. commuter, leisure, freight)."""
    profiles_df = day_profiles.build_day_profiles(_gold(spark, data_dir))
    return day_profiles.cluster_profiles(profiles_df, Workspace(spark)).drop("profile")


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_gold_traffic(read_dataset(spark, data_dir, "traffic_counts"))


def _build_road_network(spark: SparkSession, data_dir: str) -> RoadNetwork:
    return RoadNetwork(
        read_dataset(spark, data_dir, "traffic_counts"), Workspace(spark)
    )
