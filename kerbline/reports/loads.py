"""Audits of bronze traffic. A load is the set of rows with the same ``extract_time``."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions.clock import to_utc_date
from kerbline.functions.columns import quoted, sum_or_zero
from kerbline.functions.values import try_parse_date
from kerbline.functions.vehicles import motor_vehicles
from kerbline.operators.edits import latest_per_key
from kerbline.operators.joins import lookup_join
from kerbline.operators.profiling import estimate_distinct
from kerbline.operators.refining import COUNTING_HOURS, filter_to_counting_hours

LOAD_COLUMN = "extract_time"


def count_duplicates_per_load(bronze: DataFrame) -> DataFrame:
    """Count the within-load duplicates, redelivered rows and new rows in each load."""
    data_columns = [quoted(name) for name in bronze.columns if name != LOAD_COLUMN]
    row_counts = bronze.groupBy(*data_columns, LOAD_COLUMN).agg(
        F.count("*").alias("copies")
    )
    # After aggregation, each window partition has one row per load regardless of duplicates.
    is_first = (
        F.row_number().over(Window.partitionBy(*data_columns).orderBy(LOAD_COLUMN)) == 1
    )
    return (
        row_counts.withColumn("is_first", is_first)
        .groupBy(LOAD_COLUMN)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if(~F.col("is_first")).alias("redelivered_rows"),
            F.count_if("is_first").alias("new_rows"),
        )
    )


def compute_lateness_per_load(bronze: DataFrame, cutoff_days: int = 30) -> DataFrame:
    """Compute each load's arrival delay and the number of rows a watermark would have dropped.

    A row is late if its date is more than ``cutoff_days`` before the latest date in prior loads.
    """
    day, row_count = F.col("day"), F.col("count")
    daily_counts = bronze.groupBy(LOAD_COLUMN, "count_date").count()
    daily_counts = daily_counts.withColumn("day", try_parse_date(F.col("count_date")))
    watermarks = _compute_prior_max_date(
        daily_counts.groupBy(LOAD_COLUMN).agg(F.max(day).alias("newest"))
    )
    is_late = F.date_diff("newest_before", day) > cutoff_days
    return (
        lookup_join(daily_counts, watermarks, [LOAD_COLUMN], nulls_match=True)
        .groupBy(LOAD_COLUMN)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(day.isNull(), row_count)).alias("undated_rows"),
            F.max("newest_before").alias("newest_before"),
            sum_or_zero(F.when(is_late, row_count)).alias("late_rows"),
            F.max(F.date_diff(to_utc_date(F.col(LOAD_COLUMN)), day)).alias(
                "max_delay_days"
            ),
        )
    )


def _compute_prior_max_date(loads: DataFrame) -> DataFrame:
    """Compute the running maximum of ``newest`` over all prior loads.

    The maximum is computed within each load day and then across days, so the only unpartitioned
    window has one row per day regardless of load frequency.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    loads = loads.withColumn("load_day", to_utc_date(F.col(LOAD_COLUMN)))
    prior_days_max = loads.groupBy("load_day").agg(
        F.max(F.max("newest"))
        .over(preceding_rows(Window.orderBy("load_day")))
        .alias("carried")
    )
    same_day_max = F.max("newest").over(
        preceding_rows(Window.partitionBy("load_day").orderBy(LOAD_COLUMN))
    )
    return lookup_join(loads, prior_days_max, ["load_day"], nulls_match=True).select(
        LOAD_COLUMN, F.greatest("carried", same_day_max).alias("newest_before")
    )


def find_corrections(bronze: DataFrame) -> DataFrame:
    """Return each load that changed a record, with the changed columns and the change in flow.

    If a load has several rows for a record, the one that sorts highest is used, as in an upsert.
    """
    data_columns = [
        name for name in bronze.columns if name not in ("record_id", LOAD_COLUMN)
    ]
    keyed_rows = bronze.filter(F.col("record_id").isNotNull())
    record_versions = latest_per_key(
        keyed_rows, ["record_id", LOAD_COLUMN], data_columns
    ).select(
        "record_id",
        LOAD_COLUMN,
        F.struct(*data_columns, LOAD_COLUMN, motor_vehicles().alias("flow")).alias(
            "now"
        ),
    )
    # After deduplication, each window partition has one row per load regardless of redeliveries.
    record_window = Window.partitionBy("record_id").orderBy(LOAD_COLUMN)
    with_previous = record_versions.withColumn("was", F.lag("now").over(record_window))
    current, previous = F.col("now"), F.col("was")
    changed_columns = (
        F.when(~current[name].eqNullSafe(previous[name]), name) for name in data_columns
    )
    diffs = with_previous.filter(previous.isNotNull()).select(
        "record_id",
        LOAD_COLUMN,
        previous[LOAD_COLUMN].alias("previous_extract_time"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        (current["flow"] - previous["flow"]).alias("motor_vehicles_change"),
    )
    return diffs.filter(F.col("changed_columns") != "")


def missing_hours(bronze: DataFrame) -> DataFrame:
    """List the missing counting hours for each count point, direction and day that has gaps."""
    expected_hours = F.lit(list(COUNTING_HOURS))
    grouped = filter_to_counting_hours(bronze).groupBy(
        "count_point_id",
        "direction_of_travel",
        try_parse_date(F.col("count_date")).alias("count_day"),
    )
    hour_bitmasks = grouped.agg(F.expr("bit_or(shiftleft(1, hour))").alias("seen"))
    missing = F.filter(expected_hours, lambda hour: F.bit_get("seen", hour) == 0).cast(
        "array<string>"
    )
    daily_gaps = hour_bitmasks.withColumn(
        "missing_hours", F.array_join(missing, ",")
    ).drop("seen")
    return daily_gaps.filter(
        F.col("count_day").isNotNull() & (F.col("missing_hours") != "")
    )


def compute_join_coverage(traffic: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute join cardinality and match status per road category without joining the feeds."""
    join_key, traffic_rows, road_rows = map(
        F.col, ("road_category_id", "traffic_rows", "road_rows")
    )
    tagged_keys = traffic.select(join_key, F.lit(True).alias("is_traffic")).union(
        roads.select(join_key, F.lit(False))
    )
    counts = tagged_keys.groupBy(join_key).agg(
        F.count_if("is_traffic").alias("traffic_rows"),
        F.count_if(~F.col("is_traffic")).alias("road_rows"),
    )
    status = (
        F.when(join_key.isNull(), "null_key")
        .when(road_rows == 0, "no_roads")
        .when(traffic_rows == 0, "no_traffic")
        .otherwise("matched")
    )
    joined_rows = F.when(join_key.isNull(), 0).otherwise(traffic_rows * road_rows)
    return counts.withColumns({"joined_rows": joined_rows, "status": status})


def estimate_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate the number of distinct records, count points and roads per region and year."""
    return bronze.groupBy("region_id", "year").agg(
        F.count("*").alias("row_count"),
        estimate_distinct("record_id").alias("approx_records"),
        estimate_distinct("count_point_id").alias("approx_count_points"),
        estimate_distinct("road_name").alias("approx_roads"),
    )
