"""Silver and gold layer transformations for traffic counts and road statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.roads import ROAD_TYPES, UNCLASSIFIED, category_name, road_type
from kerbline.functions.vehicles import (
    electric_vehicles,
    motor_vehicles,
    vehicle_intensity,
)
from kerbline.operators.cleaning import MISSING_NUMBER, fill_missing

COUNTING_HOURS = range(7, 19)


def add_vehicle_totals(traffic: DataFrame) -> DataFrame:
    """Add ``electric_vehicles_count`` and ``motor_vehicles_count``."""
    return traffic.withColumns(
        {
            "electric_vehicles_count": electric_vehicles(),
            "motor_vehicles_count": motor_vehicles(),
        }
    )


def add_intensity(silver: DataFrame) -> DataFrame:
    """Add ``vehicle_intensity``."""
    return silver.withColumn("vehicle_intensity", vehicle_intensity())


def add_road_classes(roads: DataFrame) -> DataFrame:
    """Add ``road_category_name`` and ``road_type``."""
    code = F.col("road_category")
    return roads.withColumns(
        {"road_category_name": category_name(code), "road_type": road_type(code)}
    )


def build_silver_traffic(bronze: DataFrame) -> DataFrame:
    """Transform a batch of bronze traffic rows to silver, without audit timestamps.

    Deduplication runs before nulls are filled, so rows that differ only by null versus 0 are both
    kept.
    """
    return add_vehicle_totals(fill_missing(bronze.distinct()))


def build_gold_traffic(bronze: DataFrame) -> DataFrame:
    """Transform a batch of bronze traffic rows to gold, without audit timestamps."""
    return add_intensity(build_silver_traffic(bronze))


def filter_to_counting_hours(gold: DataFrame) -> DataFrame:
    """Keep the rows recorded at a known count point during traffic counting hours."""
    in_counting_hours = F.col("hour").between(COUNTING_HOURS[0], COUNTING_HOURS[-1])
    return gold.filter((F.col("count_point_id") != MISSING_NUMBER) & in_counting_hours)


def add_category_type(gold: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the highest-priority ``road_type`` found in ``roads`` for each row's category."""
    priority_order = F.lit([*ROAD_TYPES.values(), UNCLASSIFIED])
    type_col = road_type(F.col("road_category"))
    type_lookup = (
        roads.filter(F.col("road_category_id") != MISSING_NUMBER)
        .groupBy("road_category_id")
        .agg(
            F.min_by(type_col, F.array_position(priority_order, type_col)).alias(
                "road_type"
            )
        )
    )
    joined = gold.join(type_lookup, "road_category_id", "left").select(
        *gold.columns, "road_type"
    )
    return joined.fillna({"road_type": UNCLASSIFIED})


def add_road_attributes(traffic: DataFrame, roads: DataFrame) -> DataFrame:
    """Add ``road_id``, ``road_category`` and ``road_type`` without duplicating traffic rows.

    When several road rows share a category and region, the one with the smallest id and then the
    smallest code is used, with nulls sorted last. ``traffic`` may be a streaming DataFrame.
    """
    join_keys = ["road_category_id", "region_id"]
    road_id = F.col("road_id")
    code = F.col("road_category")
    sort_key = F.struct(road_id.isNull(), road_id, code.isNull(), code)
    deduplicated = roads.groupBy(*join_keys).agg(F.min(sort_key).alias("entry"))
    road_lookup = deduplicated.select(
        *join_keys, "entry.road_id", "entry.road_category"
    )
    joined = traffic.join(road_lookup, join_keys, "left")
    return joined.select(
        *traffic.columns, road_id, code, road_type(code).alias("road_type")
    )
