"""Schema definitions. Column order matters because landed CSV fields are mapped by position."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``, in the order given."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


TRAFFIC = build_schema(
    record_id=LongType(),
    count_point_id=LongType(),
    direction_of_travel=StringType(),
    year=IntegerType(),
    count_date=StringType(),
    hour=IntegerType(),
    region_id=LongType(),
    region_name=StringType(),
    local_authority_name=StringType(),
    road_name=StringType(),
    road_category_id=LongType(),
    start_junction_road_name=StringType(),
    end_junction_road_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    link_length_km=DoubleType(),
    pedal_cycles=IntegerType(),
    two_wheeled_motor_vehicles=IntegerType(),
    cars_and_taxis=IntegerType(),
    buses_and_coaches=IntegerType(),
    lgv_type=IntegerType(),
    hgv_type=IntegerType(),
    ev_car=IntegerType(),
    ev_bike=IntegerType(),
)

BRONZE_TRAFFIC = build_schema(*TRAFFIC, extract_time=TimestampType())

ROADS = build_schema(
    road_id=LongType(),
    road_category_id=LongType(),
    road_category=StringType(),
    region_id=LongType(),
    region_name=StringType(),
    total_link_length_km=DoubleType(),
    total_link_length_miles=DoubleType(),
    all_motor_vehicles=DoubleType(),
)

EMPLOYMENT = build_schema(
    education_level=StringType(),
    line_number=LongType(),
    employed=IntegerType(),
    unemployed=IntegerType(),
    industry=StringType(),
    gender=StringType(),
    date_inserted=StringType(),
    dense_rank=IntegerType(),
)

TYPED_EMPLOYMENT = build_schema(
    education_level=VarcharType(50),
    line_number=LongType(),
    employed=IntegerType(),
    unemployed=IntegerType(),
    industry=VarcharType(50),
    gender=VarcharType(10),
    date_inserted=DateType(),
    dense_rank=IntegerType(),
)

POPULATION = build_schema(country=StringType(), citizens=IntegerType())

# One row per delivered CSV file. Senders reuse file names, so only ``file_id`` is a unique key.
DELIVERIES = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    csv_text=StringType(),
)

COMMITS = build_schema(
    version_no=LongType(), committed_at=TimestampType(), operation=StringType()
)

# Schemas of the query input datasets, keyed by dataset name.
DATASETS = {
    "traffic_counts": BRONZE_TRAFFIC,
    "road_stats": ROADS,
    "employment": EMPLOYMENT,
    "employment_updates": build_schema(
        *build_schema(update_id=LongType()),
        *EMPLOYMENT,
        max_salary_usd=IntegerType(),
        changed_at=TimestampType(),
    ),
    "employment_changes": build_schema(
        *build_schema(version_no=LongType(), weight=LongType()), *EMPLOYMENT
    ),
    "employment_commits": COMMITS,
    "storage_log": build_schema(entry_id=LongType(), log_line=StringType()),
    "traffic_files": DELIVERIES,
    "road_files": DELIVERIES,
    "employment_files": DELIVERIES,
    "population_files": DELIVERIES,
    "population_drift_files": DELIVERIES,
}
