"""DuckDB SQL reference implementations of the queries in ``analytics``."""

from kerbline.queries import shared_sql as shared

_GOLD = f"gold AS ({shared.GOLD_ROWS})"
_ROAD_GRAPH = """
    roads AS (
        SELECT DISTINCT road_name
        FROM (
            SELECT unnest([road_name, start_junction_road_name, end_junction_road_name])
                AS road_name
            FROM traffic_counts
        )
        WHERE road_name <> ''
    ),
    junctions (a, b) AS (
        SELECT road_name, unnest([start_junction_road_name, end_junction_road_name])
        FROM traffic_counts
    ),
    links AS (
        SELECT * FROM (SELECT a, b FROM junctions UNION SELECT b, a FROM junctions)
        WHERE a <> '' AND b <> ''
    )
"""

GOLD_REGION_YEAR_ROLLUP = f"""
    WITH {_GOLD}
    SELECT CASE grouping(region_id, year) WHEN 0 THEN 'region_year' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
        region_id, year, count(*) AS row_count,
        sum(motor_vehicles_count)::BIGINT AS motor_vehicles,
        sum(electric_vehicles_count)::BIGINT AS electric_vehicles,
        avg(vehicle_intensity) AS mean_intensity
    FROM gold
    GROUP BY ROLLUP (region_id, year)
"""

GOLD_ROAD_TYPE_SUMMARY = f"""
    WITH {_GOLD},
    categories AS (
        SELECT road_category_id, list({shared.ROAD_TYPE}) AS types
        FROM road_stats
        WHERE road_category_id <> 0
        GROUP BY 1
    )
    SELECT CASE WHEN list_contains(types, 'Major') THEN 'Major'
            WHEN list_contains(types, 'Minor') THEN 'Minor' ELSE 'NA' END AS road_type,
        year, count(*) AS row_count, sum(motor_vehicles_count)::BIGINT AS motor_vehicles,
        sum(hgv_type)::BIGINT AS heavy_goods_vehicles, sum(pedal_cycles)::BIGINT AS pedal_cycles
    FROM gold LEFT JOIN categories USING (road_category_id)
    GROUP BY 1, 2
"""

GOLD_ELECTRIC_SHARE_TREND = f"""
    WITH {_GOLD},
    yearly AS (
        SELECT local_authority_name, year,
            sum(electric_vehicles_count)::BIGINT AS electric_vehicles,
            sum(motor_vehicles_count)::BIGINT AS motor_vehicles,
            electric_vehicles / nullif(motor_vehicles, 0) AS electric_share
        FROM gold
        WHERE year <> 0
        GROUP BY 1, 2
    )
    SELECT y.*, p.electric_share AS previous_share
    FROM yearly y
    LEFT JOIN yearly p ON p.local_authority_name = y.local_authority_name AND p.year = y.year - 1
"""

GOLD_BUSIEST_COUNT_POINTS = f"""
    WITH {_GOLD}
    SELECT region_id,
        row_number() OVER (
            PARTITION BY region_id ORDER BY max(vehicle_intensity) DESC, count_point_id
        )::INT AS rank_no,
        count_point_id, max(vehicle_intensity) AS peak_intensity, count(*) AS row_count
    FROM gold
    WHERE count_point_id <> 0 AND link_length_km <> 0
    GROUP BY region_id, count_point_id
    QUALIFY rank_no <= 10
"""

GOLD_PEAK_HOURS = f"""
    WITH {_GOLD}
    SELECT count_point_id, direction_of_travel, first(hour ORDER BY flow DESC, hour) AS peak_hour,
        max(flow) AS peak_flow, count(*)::INT AS hours_counted
    FROM (
        SELECT count_point_id, direction_of_travel, hour,
            sum(motor_vehicles_count)::DOUBLE / count(*) AS flow
        FROM gold
        WHERE count_point_id <> 0 AND hour BETWEEN 7 AND 18
        GROUP BY ALL
    )
    GROUP BY 1, 2
"""

GOLD_YEARLY_DAY_FLOW = f"""
    WITH {_GOLD},
    hours AS (
        SELECT count_point_id, direction_of_travel, {shared.strict_date("count_date")} AS day, hour,
            avg(motor_vehicles_count) AS flow
        FROM gold
        WHERE count_point_id <> 0 AND hour BETWEEN 7 AND 18 AND day IS NOT NULL
        GROUP BY 1, 2, 3, 4
        QUALIFY count(*) OVER (PARTITION BY count_point_id, direction_of_travel, day) = 12
    )
    SELECT count_point_id, direction_of_travel, year(day)::INT AS year,
        count(DISTINCT day) AS days_counted, sum(flow) / days_counted AS day_flow
    FROM hours
    GROUP BY 1, 2, 3
"""

GOLD_FLOW_OUTLIERS = f"""
    WITH {_GOLD}
    SELECT record_id, count_point_id, count_date, hour, extract_time, motor_vehicles_count,
        median(motor_vehicles_count::DOUBLE) OVER peers AS median_flow
    FROM gold
    WHERE count_point_id <> 0
    WINDOW peers AS (PARTITION BY count_point_id, hour)
    QUALIFY count(*) OVER peers >= 5 AND median_flow > 0 AND motor_vehicles_count > 5 * median_flow
"""

ROAD_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE {_ROAD_GRAPH},
    reach (road_name, origin) AS (
        SELECT road_name, road_name FROM roads
        UNION
        SELECT b, origin FROM reach JOIN links ON a = road_name WHERE origin < b
    )
    SELECT road_name, min(origin) AS network,
        count(*) OVER (PARTITION BY min(origin)) AS network_size
    FROM reach
    GROUP BY road_name
"""

ROAD_HOPS_FROM_MOTORWAY = f"""
    WITH RECURSIVE {_ROAD_GRAPH},
    reached (road_name, hops) USING KEY (road_name) AS (
        SELECT DISTINCT road_name, 0
        FROM traffic_counts
        WHERE road_category_id IN (
            SELECT road_category_id FROM road_stats WHERE road_category IN ('TM', 'PM')
        )
        UNION ALL
        SELECT DISTINCT b, hops + 1
        FROM reached JOIN links ON a = road_name
        WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.road_name = b)
    )
    SELECT road_name, hops FROM roads LEFT JOIN reached USING (road_name)
"""
