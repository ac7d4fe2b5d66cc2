"""DuckDB SQL reference implementations of the queries in ``audits``."""

from pyspark.sql.types import StringType, StructField

from kerbline.queries import shared_sql as shared
from kerbline.schemas import TRAFFIC


def _column_profile_sql(field: StructField) -> str:
    if field.dataType == StringType():
        value_sql = field.name
        stats_sql = "NULL, NULL, max(length(v))::INT"
    else:
        value_sql = f"if(isnan({field.name}), NULL, {field.name})"
        stats_sql = "min(v)::DOUBLE, max(v)::DOUBLE, NULL"
    return f"""
        SELECT '{field.name}', count(*) - count(v), count(DISTINCT v), {stats_sql}
        FROM (SELECT {value_sql} AS v FROM traffic_counts)
    """


_TEXT_LENGTHS = [
    f"length({field.name})" for field in TRAFFIC if field.dataType == StringType()
]
_ORDER_BY_DESC = [f"{name} DESC NULLS LAST" for name in TRAFFIC.names]
_CHANGED_COLUMN_EXPRS = [
    f"if(n.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)" for name in TRAFFIC.names
]

TRAFFIC_QUARANTINE = f"""
    SELECT *, year IS NULL AS missing_year,
        greatest(0, {", ".join(_TEXT_LENGTHS)}) > 255 AS text_too_long
    FROM traffic_counts
    WHERE missing_year OR text_too_long
"""

TRAFFIC_COLUMN_PROFILE = f"""
    WITH profile (column_name, missing_count, distinct_count, min_value, max_value, max_length) AS (
        {"UNION ALL".join(map(_column_profile_sql, TRAFFIC))}
    )
    SELECT * FROM profile
"""

TRAFFIC_DUPLICATE_REPORT = f"""
    SELECT extract_time, count(*) AS row_count,
        count(*) FILTER (copy_no > 1) AS repeated_rows,
        count(*) FILTER (copy_no = 1 AND first_load < extract_time) AS redelivered_rows,
        count(*) FILTER (copy_no = 1 AND first_load = extract_time) AS new_rows
    FROM (
        SELECT extract_time,
            row_number() OVER (PARTITION BY {shared.TRAFFIC_COLUMNS}, extract_time) AS copy_no,
            min(extract_time) OVER (PARTITION BY {shared.TRAFFIC_COLUMNS}) AS first_load
        FROM traffic_counts
    )
    GROUP BY extract_time
"""

TRAFFIC_LATE_ROWS = f"""
    WITH dated AS (
        SELECT extract_time, {shared.strict_date("count_date")} AS day FROM traffic_counts
    ),
    loads AS (
        SELECT extract_time,
            (SELECT max(day) FROM dated d WHERE d.extract_time < l.extract_time) AS newest_before
        FROM (SELECT DISTINCT extract_time FROM dated) l
    )
    SELECT extract_time, count(*) AS row_count, count(*) - count(day) AS undated_rows,
        newest_before, count(*) FILTER (newest_before - day > 30) AS late_rows,
        max(make_timestamp(epoch_us(extract_time))::DATE - day)::INT AS max_delay_days
    FROM dated JOIN loads USING (extract_time)
    GROUP BY extract_time, newest_before
"""

TRAFFIC_CORRECTION_LOG = f"""
    WITH states AS (
        SELECT *, {shared.MOTOR_VEHICLES} AS flow,
            dense_rank() OVER (PARTITION BY record_id ORDER BY extract_time) AS turn
        FROM traffic_counts
        QUALIFY row_number() OVER (
            PARTITION BY record_id, extract_time ORDER BY {", ".join(_ORDER_BY_DESC)}
        ) = 1
    )
    SELECT n.record_id, n.extract_time, o.extract_time AS previous_extract_time,
        concat_ws(',', {", ".join(_CHANGED_COLUMN_EXPRS)}) AS changed_columns,
        (n.flow - o.flow)::BIGINT AS motor_vehicles_change
    FROM states n JOIN states o ON o.record_id = n.record_id AND o.turn = n.turn - 1
    WHERE changed_columns <> ''
"""

TRAFFIC_MISSING_HOURS = f"""
    WITH days AS (
        SELECT count_point_id, direction_of_travel,
            {shared.strict_date("count_date")} AS count_day, list(hour) AS counted
        FROM traffic_counts
        WHERE count_point_id <> 0 AND hour BETWEEN 7 AND 18 AND count_day IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT * EXCLUDE (counted),
        array_to_string([h FOR h IN range(7, 19) IF h NOT IN counted], ',') AS missing_hours
    FROM days
    WHERE list_unique(counted) < 12
"""

JOIN_COVERAGE_AUDIT = """
    WITH traffic AS (
        SELECT road_category_id AS id, count(*) AS n FROM traffic_counts
        WHERE year IS NOT NULL GROUP BY 1
    ),
    roads AS (
        SELECT road_category_id AS id, count(*) AS n FROM road_stats
        WHERE region_name IS NOT NULL GROUP BY 1
    )
    SELECT coalesce(t.id, r.id) AS road_category_id, coalesce(t.n, 0) AS traffic_rows,
        coalesce(r.n, 0) AS road_rows, if(t.id = r.id, t.n * r.n, 0) AS joined_rows,
        CASE WHEN road_category_id IS NULL THEN 'null_key' WHEN r.n IS NULL THEN 'no_roads'
            WHEN t.n IS NULL THEN 'no_traffic' ELSE 'matched' END AS status
    FROM traffic t FULL JOIN roads r ON t.id IS NOT DISTINCT FROM r.id
"""
