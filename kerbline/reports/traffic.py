"""Reports on the gold traffic table, where a missing ID, year or link length is stored as 0."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.columns import sum_or_zero
from kerbline.functions.values import try_parse_date
from kerbline.operators.cleaning import MISSING_NUMBER
from kerbline.operators.joins import lookup_join
from kerbline.operators.profiling import group_medians
from kerbline.operators.refining import (
    COUNTING_HOURS,
    add_category_type,
    filter_to_counting_hours,
)

FLOW_COLUMN = "motor_vehicles_count"


def rollup_by_region_year(gold_df: DataFrame) -> DataFrame:
    """Roll up traffic by region and year, by region, and overall; ``level`` gives the grain."""
    # Every level is derived from this aggregate, so Spark runs its shuffle once and reuses it.
    region_year_df = gold_df.groupBy("region_id", "year").agg(
        F.count("*").alias("row_count"),
        F.sum(FLOW_COLUMN).alias("motor_vehicles"),
        F.sum("electric_vehicles_count").alias("electric_vehicles"),
        F.sum("vehicle_intensity").alias("intensity"),
        F.count("vehicle_intensity").alias("measured"),
    )
    metrics = [
        sum_or_zero("row_count").alias("row_count"),
        F.sum("motor_vehicles").alias("motor_vehicles"),
        F.sum("electric_vehicles").alias("electric_vehicles"),
        F.try_divide(F.sum("intensity"), F.sum("measured")).alias("mean_intensity"),
    ]
    grouping_sets = {
        "region_year": ["region_id", "year"],
        "region": ["region_id"],
        "total": [],
    }
    level_dfs = [
        region_year_df.groupBy(*keys)
        .agg(*metrics)
        .select(F.lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    ]
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), level_dfs
    )


def summarize_by_road_type(gold_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Summarize yearly traffic and vehicle mix on major, minor and unclassified roads."""
    category_df = gold_df.groupBy("road_category_id", "year").agg(
        F.count("*").alias("row_count"),
        F.sum(FLOW_COLUMN).alias("motor_vehicles"),
        F.sum("hgv_type").alias("heavy_goods_vehicles"),
        F.sum("pedal_cycles").alias("pedal_cycles"),
    )
    sums = [F.sum(name).alias(name) for name in category_df.columns[2:]]
    return (
        add_category_type(category_df, roads_df).groupBy("road_type", "year").agg(*sums)
    )


def compute_electric_share_trend(gold_df: DataFrame) -> DataFrame:
    """Compute each authority's yearly electric share of motor traffic and its prior-year share."""
    dated_df = gold_df.filter(F.col("year") != MISSING_NUMBER)
    yearly_df = dated_df.groupBy("local_authority_name", "year").agg(
        F.sum("electric_vehicles_count").alias("electric_vehicles"),
        F.sum(FLOW_COLUMN).alias("motor_vehicles"),
    )
    share = F.try_divide("electric_vehicles", "motor_vehicles")
    window = Window.partitionBy("local_authority_name").orderBy("year")
    is_consecutive_year = F.lag("year").over(window) + 1 == F.col("year")
    previous_share = F.when(is_consecutive_year, F.lag(share).over(window))
    return yearly_df.withColumns(
        {"electric_share": share, "previous_share": previous_share}
    )


def find_busiest_count_points(gold_df: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` count points in each region, ranked by peak vehicle intensity."""
    valid_df = gold_df.filter(
        (F.col("count_point_id") != MISSING_NUMBER)
        & (F.col("link_length_km") != MISSING_NUMBER)
    )
    points_df = valid_df.groupBy("region_id", "count_point_id").agg(
        F.max("vehicle_intensity").alias("peak_intensity"),
        F.count("*").alias("row_count"),
    )
    # Spark applies the rank limit in each task before the shuffle, so large regions cause no skew.
    window = Window.partitionBy("region_id").orderBy(
        F.desc("peak_intensity"), "count_point_id"
    )
    ranked_df = points_df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= top
    )
    return ranked_df.select(
        "region_id", "rank_no", "count_point_id", "peak_intensity", "row_count"
    )


def find_peak_hours(gold_df: DataFrame) -> DataFrame:
    """Find the hour of highest mean flow per count point and direction; ties go to the earliest."""
    keys = ("count_point_id", "direction_of_travel")
    hourly_df = (
        filter_to_counting_hours(gold_df)
        .groupBy(*keys, "hour")
        .agg(F.avg(FLOW_COLUMN).alias("flow"))
    )
    return hourly_df.groupBy(*keys).agg(
        F.max_by("hour", F.struct("flow", -F.col("hour"))).alias("peak_hour"),
        F.max("flow").alias("peak_flow"),
        F.count("*").cast("int").alias("hours_counted"),
    )


def compute_daily_flow_by_year(gold_df: DataFrame) -> DataFrame:
    """Compute the mean daily vehicle flow per count point, direction and year.

    ``day_flow`` only includes days with data for every counting hour, since partial days would
    bias the mean downward. Multiple records for the same hour are averaged.
    """
    keys = ("count_point_id", "direction_of_travel")
    dated_df = filter_to_counting_hours(gold_df).withColumn(
        "day", try_parse_date(F.col("count_date"))
    )
    hourly_df = dated_df.groupBy(*keys, "day", "hour").agg(
        F.avg(FLOW_COLUMN).alias("flow")
    )
    daily_df = hourly_df.groupBy(*keys, "day").agg(
        F.sum("flow").alias("flow"), F.count("day").alias("hours")
    )
    complete_days_df = daily_df.filter(F.col("hours") == len(COUNTING_HOURS))
    return complete_days_df.groupBy(*keys, F.year("day").alias("year")).agg(
        F.count("*").alias("days_counted"), F.avg("flow").alias("day_flow")
    )


def find_flow_outliers(
    gold_df: DataFrame, factor: float = 5.0, min_group_size: int = 5
) -> DataFrame:
    """Find rows whose flow exceeds ``factor`` times the exact median for their point and hour."""
    keys = ["count_point_id", "hour"]
    valid_df = gold_df.filter(F.col("count_point_id") != MISSING_NUMBER)
    median = F.col("median")
    # Join back only the few groups that contain an outlier.
    medians_df = (
        group_medians(valid_df, keys, FLOW_COLUMN)
        .filter(
            (F.col("size") >= min_group_size)
            & (median > 0)
            & (F.col("max") > median * factor)
        )
        .select(*keys, median.alias("median_flow"))
    )
    joined_df = lookup_join(valid_df, medians_df, keys, how="inner")
    return joined_df.filter(F.col(FLOW_COLUMN) > F.col("median_flow") * factor).select(
        "record_id",
        "count_point_id",
        "count_date",
        "hour",
        "extract_time",
        FLOW_COLUMN,
        "median_flow",
    )


def estimate_intensity_quantiles(
    gold_df: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of vehicle intensity per road category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "vehicle_intensity", list(quantiles.values()), accuracy=int(1 / relative_error)
    )
    valid_df = gold_df.filter(F.col("link_length_km") != MISSING_NUMBER)
    return valid_df.groupBy("road_category_id").agg(
        F.count("*").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
