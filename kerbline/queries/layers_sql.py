"""DuckDB SQL that computes the expected results of the queries in ``layers``."""

from kerbline.queries import shared_sql as shared
from kerbline.schemas import ROADS, TRAFFIC

_LANDED_TRAFFIC = shared.parse_by_position("traffic_files", TRAFFIC)

LAYER_SETUP = f"""
    WITH dev (table_name, column_names, row_count) AS (
        SELECT 'raw_traffic', '{",".join(TRAFFIC.names)},extract_time', count(*) FROM traffic_counts
        UNION ALL
        SELECT 'raw_roads', '{",".join(ROADS.names)}', count(*) FROM road_stats
    )
    SELECT 'dev' AS environment, * FROM dev
    UNION ALL
    SELECT 'uat', table_name, column_names, 0 FROM dev
"""

BRONZE_TRAFFIC = f"""
    SELECT * EXCLUDE (landed_at),
        if(landed_at < {shared.FIRST_RUN}, {shared.FIRST_RUN}, {shared.SECOND_RUN}) AS extract_time
    FROM ({_LANDED_TRAFFIC})
"""

BRONZE_ROADS = f"SELECT * EXCLUDE (landed_at) FROM ({shared.parse_by_position('road_files', ROADS)})"

SILVER_TRAFFIC = f"""
    SELECT * EXCLUDE (vehicle_intensity), {shared.SECOND_RUN} AS transformed_time
    FROM ({shared.GOLD_ROWS})
"""

SILVER_ROADS = shared.SILVER_ROAD_ROWS

GOLD_TRAFFIC = f"""
    SELECT * EXCLUDE (vehicle_intensity), {shared.SECOND_RUN} AS transformed_time,
        vehicle_intensity, {shared.SECOND_RUN} AS load_time
    FROM ({shared.GOLD_ROWS})
"""

GOLD_ROADS = f"SELECT *, {shared.SECOND_RUN} AS load_time FROM ({SILVER_ROADS})"

LAYER_COUNTS = """
    WITH counts (feed, bronze, silver) AS (
        SELECT 'traffic', count(*), count(DISTINCT t) FROM traffic_counts t
        UNION ALL
        SELECT 'roads', count(*), count(DISTINCT r) FROM road_stats r
    )
    SELECT feed, unnest(['bronze', 'silver', 'gold']) AS layer,
        unnest([bronze, silver, silver]) AS row_count
    FROM counts
"""

LANDING_TO_GOLD = f"""
    WITH bronze AS ({BRONZE_TRAFFIC})
    SELECT * EXCLUDE (vehicle_intensity), extract_time AS transformed_time, vehicle_intensity,
        extract_time AS load_time
    FROM ({shared.gold_traffic_sql("bronze")})
"""

LANDING_RESENT_FILES_SKIP = f"""
    WITH firsts AS (
        SELECT * FROM traffic_files
        QUALIFY row_number() OVER (PARTITION BY csv_text ORDER BY landed_at, file_id) = 1
    )
    SELECT file_id, * EXCLUDE (file_id) FROM ({shared.parse_by_position("firsts", TRAFFIC, "file_id")})
"""

FINAL_GOLD = f"""
    SELECT t.* EXCLUDE (hgv_type, ev_car, ev_bike, landed_at), r.road_id
    FROM ({_LANDED_TRAFFIC}) t JOIN ({BRONZE_ROADS}) r ON t.road_category_id = r.road_category_id
    WHERE t.year IS NOT NULL AND r.region_name IS NOT NULL
"""

EXPECTATION_METRICS = """
    SELECT 'traffic' AS feed, 'valid_Record1' AS rule_name, count(year) AS passed,
        count(*) - count(year) AS failed
    FROM traffic_counts
    UNION ALL
    SELECT 'roads', 'valid_Record1', count(region_name), count(*) - count(region_name)
    FROM road_stats
"""

SILVER_RECORD_RANGE = f"""
    SELECT * EXCLUDE (vehicle_intensity)
    FROM ({shared.GOLD_ROWS})
    WHERE record_id BETWEEN 37086 AND 37096
    ORDER BY record_id
"""

GOLD_YEAR_BACKFILL = f"""
    SELECT year, count(*) AS row_count, sum(motor_vehicles_count)::BIGINT AS motor_vehicles,
        max(extract_time) AS last_extract_time
    FROM ({shared.GOLD_ROWS})
    WHERE year = 2022 OR extract_time < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    GROUP BY year
"""
