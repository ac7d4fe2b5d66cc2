"""DuckDB SQL that computes the expected results of the queries in ``ingestion``."""

from kerbline.queries import shared_sql as shared
from kerbline.schemas import POPULATION

_POPULATION = shared.parse_by_position("population_files", POPULATION)
_HEADERS = shared.parse_headers("population_drift_files")
_RECORDS = shared.parse_by_header("population_drift_files")
_KNOWN_COLUMNS = f"{shared.field('country')} AS country, {shared.field('citizens', 'bigint')} AS citizens"

POPULATION_APPEND_STREAM = f"SELECT country, citizens FROM ({_POPULATION})"

POPULATION_COMPLETE_TOTALS = f"""
    SELECT country, sum(citizens)::BIGINT AS total_population FROM ({_POPULATION}) GROUP BY country
"""

POPULATION_TRIGGER_SWITCH = f"""
    WITH records AS (
        SELECT citizens,
            CASE WHEN landed_at < TIMESTAMPTZ '2024-03-03 00:00:00+00' THEN 1
                WHEN landed_at < TIMESTAMPTZ '2024-03-06 00:00:00+00' THEN 2 ELSE 3 END AS loaded_in
        FROM ({_POPULATION})
    ),
    runs (run, trigger_name) AS (
        VALUES (1, 'default'), (2, 'processing_time'), (3, 'available_now')
    )
    SELECT trigger_name, count(*) FILTER (loaded_in = run) AS rows_added,
        count(loaded_in) AS table_rows, coalesce(sum(citizens), 0)::BIGINT AS table_citizens
    FROM runs LEFT JOIN records ON loaded_in <= run
    GROUP BY trigger_name
"""

POPULATION_INFER_SCHEMA = f"""
    WITH cells AS (
        SELECT name, nullif(fields[list_position(names, name)], '') AS text
        FROM (SELECT *, unnest(names) AS name FROM ({_RECORDS}))
        UNION ALL
        SELECT unnest(names), NULL FROM ({_HEADERS})
    )
    SELECT name AS column_name,
        CASE count(text)
            WHEN 0 THEN 'string'
            WHEN count({shared.typed("text", "int")}) THEN 'int'
            WHEN count({shared.typed("text", "bigint")}) THEN 'bigint'
            WHEN count({shared.typed("text", "double")}) THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        if(name = 'citizens', 'bigint', inferred_type) AS final_type
    FROM cells
    GROUP BY name
"""

DRIFT_RESCUE = f"""
    WITH records AS (SELECT *, {_KNOWN_COLUMNS} FROM ({_RECORDS}))
    SELECT country, citizens,
        '{{' || list_aggregate([
            to_json(spellings[i]) || ':' || to_json(fields[i])
            FOR i IN generate_series(1, len(names))
            IF list_position(names, names[i]) = i AND fields[i] <> '' AND names[i] <> 'country'
                AND (names[i] <> 'citizens' OR citizens IS NULL)
        ], 'string_agg', ',') || '}}' AS _rescued_data
    FROM records
"""

DRIFT_RESCUE_BACKFILL = f"""
    WITH records AS (
        SELECT *, {_KNOWN_COLUMNS}, {shared.field("city")} AS city,
            {shared.field("census_year", "int")} AS census_year
        FROM ({_RECORDS})
    )
    SELECT country, citizens, city, census_year,
        '{{' || list_aggregate([
            to_json(spellings[i]) || ':' || to_json(fields[i])
            FOR i IN generate_series(1, len(names))
            IF list_position(names, names[i]) = i AND fields[i] <> ''
                AND names[i] NOT IN ('country', 'city')
                AND (names[i] <> 'citizens' OR citizens IS NULL)
                AND (names[i] <> 'census_year' OR census_year IS NULL)
        ], 'string_agg', ',') || '}}' AS _rescued_data
    FROM records
"""

DRIFT_ADD_COLUMNS = f"""
    SELECT {_KNOWN_COLUMNS}, {shared.field("city")} AS city, {shared.field("census_year")} AS census_year,
        {shared.field("area_km2")} AS area_km2, {shared.field("register_no")} AS register_no
    FROM ({_RECORDS})
"""

DRIFT_FAIL = f"""
    SELECT {_KNOWN_COLUMNS}
    FROM ({_RECORDS})
    WHERE turn < ALL (
        SELECT turn FROM ({_HEADERS}) WHERE NOT list_has_all(['country', 'citizens'], names)
    )
"""

DRIFT_IGNORE = f"SELECT {_KNOWN_COLUMNS} FROM ({_RECORDS})"

SCHEMA_HISTORY = f"""
    WITH debuts AS (
        SELECT *
        FROM (
            SELECT file_id, landed_at, turn, unnest(names) AS name,
                generate_subscripts(names, 1) AS place
            FROM ({_HEADERS})
        )
        WHERE name NOT IN ('country', 'citizens')
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY turn, place) = 1
    ),
    additions AS (
        SELECT turn, file_id, landed_at, string_agg(name, ',' ORDER BY place) AS added_columns
        FROM debuts
        GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY turn) AS version_no, file_id, landed_at, added_columns,
        'country,citizens,' || string_agg(added_columns, ',') OVER (ORDER BY turn) AS all_columns
    FROM additions
    UNION ALL
    SELECT 0, NULL, NULL, NULL, 'country,citizens'
"""
