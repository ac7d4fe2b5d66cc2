"""DuckDB SQL reference implementations of the queries in ``files``."""

from kerbline.queries import shared_sql as shared
from kerbline.schemas import TRAFFIC


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(entry, {path}) IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(json_extract_string(entry, {path}) AS BIGINT), NULL)"


_HAS_CAST_ERROR = " OR ".join(
    f"(fields[{position}] <> '' AND {shared.typed(f'fields[{position}]', type_name)} IS NULL)"
    for position, type_name in enumerate(
        (field.dataType.simpleString() for field in TRAFFIC), 1
    )
)

LANDING_TEXT_SCAN = r"""
    SELECT file_id,
        unnest(regexp_split_to_array(regexp_replace(csv_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
            AS value
    FROM traffic_files
    WHERE csv_text <> ''
"""

NORMALIZE_HEADERS = f"""
    WITH headers AS (
        SELECT feed, header, spellings, count(*) AS file_count
        FROM (
            SELECT 'traffic' AS feed, * FROM ({shared.parse_headers("traffic_files")})
            UNION ALL SELECT 'roads', * FROM ({shared.parse_headers("road_files")})
        )
        GROUP BY ALL
    ),
    names AS (
        SELECT feed, header, generate_subscripts(spellings, 1)::INT AS position,
            unnest(spellings) AS raw_name, file_count
        FROM headers
    )
    SELECT feed, header, position, raw_name, replace(raw_name, ' ', '_') AS column_name,
        count(*) OVER (PARTITION BY feed, header, lower(column_name)) > 1 AS collides, file_count
    FROM names
"""

LANDING_HEADER_MISMATCHES = f"""
    SELECT file_id, place::INT AS position, declared[place] AS expected, spellings[place] AS found
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(declared), len(names)))) AS place
        FROM (SELECT *, {TRAFFIC.names} AS declared FROM ({shared.parse_headers("traffic_files")}))
    )
    WHERE replace(names[place], ' ', '_') IS DISTINCT FROM expected
"""

LANDING_FILE_AUDIT = f"""
    WITH files AS (
        SELECT file_id,
            first_value(file_id) OVER (PARTITION BY csv_text ORDER BY landed_at, file_id) AS origin
        FROM traffic_files
    )
    SELECT file_id, count(fields) AS record_count,
        count(*) FILTER (len(fields) < len(names)) AS short_records,
        count(*) FILTER (len(fields) > len(names)) AS long_records,
        count(*) FILTER ({_HAS_CAST_ERROR}) AS unreadable_records,
        nullif(origin, file_id) AS duplicate_of
    FROM files LEFT JOIN ({shared.parse_by_header("traffic_files")}) USING (file_id)
    GROUP BY file_id, origin
"""

LOG_JSON_SCAN = f"""
    WITH entries AS (
        SELECT try_cast(log_line AS JSON) AS entry FROM storage_log WHERE trim(log_line, ' ') <> ''
    ),
    actions AS (
        SELECT entry,
            CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(entry, '$.add') = 'OBJECT' THEN 'add'
                WHEN json_type(entry, '$.remove') = 'OBJECT' THEN 'remove'
                WHEN json_type(entry, '$.commitInfo') = 'OBJECT' THEN 'commitInfo'
                WHEN json_type(entry, '$.metaData') = 'OBJECT' THEN 'metaData'
                ELSE 'other'
            END AS action
        FROM entries
    )
    SELECT json_extract_string(entry, '$.table') AS table_name,
        {_json_integer_sql("'$.version'")} AS version_no,
        action,
        CASE action
            WHEN 'add' THEN json_extract_string(entry, '$.add.path')
            WHEN 'remove' THEN json_extract_string(entry, '$.remove.path')
        END AS file_path,
        if(action = 'add', {_json_integer_sql("'$.add.size'")}, NULL) AS size_bytes,
        if(action = 'add', {_json_integer_sql("'$.add.stats.numRecords'")}, NULL) AS record_count,
        if(action = 'commitInfo', json_extract_string(entry, '$.commitInfo.operation'), NULL)
            AS operation,
        make_timestamptz(1000 * CASE action
            WHEN 'add' THEN {_json_integer_sql("'$.add.modificationTime'")}
            WHEN 'remove' THEN {_json_integer_sql("'$.remove.deletionTimestamp'")}
            WHEN 'commitInfo' THEN {_json_integer_sql("'$.commitInfo.timestamp'")}
        END) AS event_time
    FROM actions
"""

_LOGGED_FILES = f"""
    WITH entries AS (
        SELECT * FROM ({LOG_JSON_SCAN})
        WHERE table_name IS NOT NULL AND version_no IS NOT NULL AND file_path IS NOT NULL
    ),
    added AS (
        SELECT table_name, file_path, max(version_no) AS last_add,
            coalesce(max(size_bytes), 0) AS size
        FROM entries
        WHERE action = 'add'
        GROUP BY ALL
    )
    SELECT table_name, file_path, size, count(*) FILTER (version_no >= last_add) > 0 AS dead,
        max(event_time) AS removed_at
    FROM added LEFT JOIN (FROM entries WHERE action = 'remove') USING (table_name, file_path)
    GROUP BY 1, 2, 3
"""

LOG_SMALL_FILE_REPORT = f"""
    SELECT table_name, count(*) FILTER (NOT dead) AS live_files,
        sum(if(dead, 0, size))::BIGINT AS live_bytes,
        count(*) FILTER (NOT dead AND size < 16777216) AS small_files,
        count(*) FILTER (dead) AS dead_files,
        sum(if(dead, size, 0))::BIGINT AS dead_bytes
    FROM ({_LOGGED_FILES})
    GROUP BY table_name
"""

LOG_TABLE_HISTORY = f"""
    SELECT table_name, version_no, max(event_time) FILTER (action = 'commitInfo') AS committed_at,
        max(operation) AS operation, count(*) FILTER (action = 'add') AS files_added,
        count(*) FILTER (action = 'remove') AS files_removed,
        coalesce(sum(size_bytes), 0)::BIGINT AS bytes_added,
        coalesce(sum(record_count), 0)::BIGINT AS records_added
    FROM (SELECT DISTINCT * FROM ({LOG_JSON_SCAN}))
    WHERE table_name IS NOT NULL AND version_no IS NOT NULL
    GROUP BY 1, 2
"""

LOG_EXPIRED_FILES = f"""
    SELECT table_name, file_path, size AS size_bytes, removed_at
    FROM ({_LOGGED_FILES})
    WHERE dead AND removed_at <= TIMESTAMPTZ '2023-12-08 00:00:00+00'
"""
