"""Shared DuckDB SQL fragments for computing expected query results.

They reimplement the rules in SQL and share only the declared schemas with the Spark code.
"""

from pyspark.sql.types import StructType

from kerbline.schemas import EMPLOYMENT, ROADS, TRAFFIC

TRAFFIC_COLUMNS = ", ".join(TRAFFIC.names)
EMPLOYMENT_COLUMNS = ", ".join(EMPLOYMENT.names)
FIRST_RUN = "TIMESTAMPTZ '2024-03-05 00:00:00+00'"
SECOND_RUN = "TIMESTAMPTZ '2024-03-09 00:00:00+00'"


def typed(expr: str, type_name: str) -> str:
    """Build SQL that casts a CSV field to ``type_name``, or null if it is empty or malformed."""
    if type_name == "string":
        return f"nullif({expr}, '')"
    pattern = r"\d+(\.\d+)?([eE][+-]?\d+)?" if type_name == "double" else r"\d+"
    return f"if(regexp_full_match({expr}, '[+-]?{pattern}'), try_cast({expr} AS {type_name}), NULL)"


def strict_date(expr: str) -> str:
    """Build SQL that strictly parses a yyyy-MM-dd date, returning null for invalid input."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"if({matches_format}, try_cast({expr} AS DATE), NULL)"


def csv_lines(files_table: str) -> str:
    """Build SQL that splits non-blank CSV lines into ``fields``; ``place`` 1 is the header."""
    return rf"""
        SELECT file_id, landed_at, line,
            row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
            [
                if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,])*),', 1)
            ] AS fields
        FROM (
            SELECT file_id, landed_at, unnest(lines) AS line,
                generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {files_table})
        )
        WHERE trim(line, ' ') <> ''
    """


def parse_by_position(
    files_table: str, schema: StructType, metadata_column: str = "landed_at"
) -> str:
    """Build SQL that maps CSV fields to ``schema`` by position and adds a file metadata column."""
    columns = ", ".join(
        f"{typed(f'fields[{position}]', field.dataType.simpleString())} AS {field.name}"
        for position, field in enumerate(schema, 1)
    )
    return f"SELECT {columns}, {metadata_column} FROM ({csv_lines(files_table)}) WHERE place > 1"


def parse_headers(files_table: str) -> str:
    """Build SQL that parses each file's header.

    ``spellings`` holds the original column names, ``names`` the lower-case names, and ``turn``
    the file's arrival order.
    """
    return f"""
        SELECT file_id, landed_at, line AS header, fields AS spellings,
            [lower(f) FOR f IN fields] AS names,
            row_number() OVER (ORDER BY landed_at, file_id) AS turn
        FROM ({csv_lines(files_table)})
        WHERE place = 1
    """


def parse_by_header(files_table: str) -> str:
    """Build SQL that joins each record's ``fields`` to its file's header."""
    return f"""
        SELECT h.*, r.fields
        FROM ({csv_lines(files_table)}) r JOIN ({parse_headers(files_table)}) h USING (file_id)
        WHERE r.place > 1
    """


def field(name: str, type_name: str = "string") -> str:
    """Build SQL that extracts a typed value by column name from a :func:`parse_by_header` row."""
    return typed(f"fields[list_position(names, '{name}')]", type_name)


def _fill_nulls_sql(schema: StructType) -> str:
    def fill_null(name: str, type_name: str) -> str:
        if type_name == "string":
            return f"coalesce({name}, 'Unknown')"
        return f"if({name} IS NULL OR isnan({name}), 0, {name})"

    return ", ".join(
        f"{fill_null(f.name, f.dataType.simpleString())} AS {f.name}" for f in schema
    )


def gold_traffic_sql(bronze_table: str) -> str:
    """Build SQL for gold traffic, excluding the silver and gold audit timestamps."""
    return f"""
        SELECT *,
            ev_car::BIGINT + ev_bike AS electric_vehicles_count,
            electric_vehicles_count + two_wheeled_motor_vehicles + cars_and_taxis
                + buses_and_coaches + lgv_type + hgv_type AS motor_vehicles_count,
            motor_vehicles_count / nullif(link_length_km, 0) AS vehicle_intensity
        FROM (SELECT {_fill_nulls_sql(TRAFFIC)}, extract_time FROM (SELECT DISTINCT * FROM {bronze_table}))
    """


GOLD_ROWS = gold_traffic_sql("traffic_counts")

MOTOR_VEHICLES = """
    list_sum([
        0, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgv_type, hgv_type,
        ev_car, ev_bike
    ])
"""

ROAD_TYPE = """
    CASE WHEN road_category IN ('TA', 'TM', 'PA', 'PM') THEN 'Major'
        WHEN road_category = 'M' THEN 'Minor' ELSE 'NA' END
"""

SILVER_ROAD_ROWS = f"""
    SELECT *,
        CASE road_category
            WHEN 'TA' THEN 'Class A Trunk Road'
            WHEN 'TM' THEN 'Class A Trunk Motor'
            WHEN 'PA' THEN 'Class A Principal road'
            WHEN 'PM' THEN 'Class A Principal Motorway'
            WHEN 'M' THEN 'Class B road'
            ELSE 'NA'
        END AS road_category_name,
        {ROAD_TYPE} AS road_type
    FROM (SELECT {_fill_nulls_sql(ROADS)} FROM (SELECT DISTINCT * FROM road_stats))
"""
