"""DuckDB SQL that computes the expected results of the queries in ``streams``."""

from kerbline.queries import shared_sql as shared

TRAFFIC_ROADS_STREAM_JOIN = """
    SELECT record_id, count_point_id, year, road_category_id, extract_time, road_id
    FROM traffic_counts t JOIN road_stats r USING (road_category_id)
    WHERE t.year IS NOT NULL AND r.region_name IS NOT NULL
"""

TRAFFIC_STATIC_ROADS_JOIN = f"""
    WITH chosen AS (
        SELECT * FROM road_stats
        QUALIFY row_number() OVER (
            PARTITION BY road_category_id, region_id
            ORDER BY road_id NULLS LAST, road_category NULLS LAST
        ) = 1
    )
    SELECT record_id, extract_time, region_id, road_category_id, road_id, road_category,
        {shared.ROAD_TYPE} AS road_type
    FROM traffic_counts LEFT JOIN chosen USING (road_category_id, region_id)
"""

TRAFFIC_STREAM_DEDUP = f"SELECT DISTINCT {shared.TRAFFIC_COLUMNS} FROM traffic_counts"

STREAM_DAILY_REGION_TOTALS = f"""
    SELECT {shared.strict_date("count_date")} AS count_day, region_id, count(*) AS row_count,
        sum({shared.MOTOR_VEHICLES})::BIGINT AS motor_vehicles,
        sum(coalesce(pedal_cycles, 0))::BIGINT AS pedal_cycles,
        max(extract_time) AS last_extract_time
    FROM traffic_counts
    GROUP BY 1, 2
"""

STREAM_CHANGE_FEED_TOTALS = """
    SELECT *
    FROM (
        SELECT industry, education_level, sum(weight)::BIGINT AS net_rows,
            sum(weight * coalesce(employed, 0))::BIGINT AS employed,
            sum(weight * coalesce(unemployed, 0))::BIGINT AS unemployed
        FROM employment_changes SEMI JOIN employment_commits USING (version_no)
        GROUP BY 1, 2
    )
    WHERE net_rows <> 0 OR employed <> 0 OR unemployed <> 0
"""

STREAM_MERGE_UPSERT = f"""
    WITH winners AS (
        SELECT {shared.EMPLOYMENT_COLUMNS}, update_id
        FROM employment_updates
        WHERE line_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY line_number ORDER BY changed_at DESC NULLS LAST, update_id DESC
        ) = 1
    )
    SELECT winners.* FROM winners LEFT JOIN employment USING (line_number)
    UNION ALL
    SELECT *, NULL FROM employment ANTI JOIN winners USING (line_number)
"""
