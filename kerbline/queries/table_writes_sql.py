"""DuckDB reference SQL for the queries in ``table_writes``."""

from kerbline.queries import shared_sql as shared
from kerbline.schemas import EMPLOYMENT, TRAFFIC

_INSERTED_ON = shared.strict_date("date_inserted")
_AS_TEXT = [
    f"{shared.field(name)} AS {name}" for name in (*EMPLOYMENT.names, "max_salary_usd")
]
_ORDER_BY_DESC = [
    f"{name} DESC NULLS LAST" for name in ("extract_time", *TRAFFIC.names)
]

EMPLOYMENT_CSV_TO_TABLE = f"""
    SELECT * EXCLUDE (landed_at) FROM ({shared.parse_by_position("employment_files", EMPLOYMENT)})
"""

EMPLOYMENT_FILTER_REWRITE = (
    "SELECT * FROM employment WHERE education_level = 'High School'"
)

_EDITS = f"""
    WITH inserted AS (
        SELECT * REPLACE ({_INSERTED_ON} AS date_inserted)
        FROM employment
        WHERE coalesce(length(education_level), 0) <= 50
            AND coalesce(length(industry), 0) <= 50
            AND coalesce(length(gender), 0) <= 10
            AND (date_inserted IS NULL OR {_INSERTED_ON} IS NOT NULL)
    ), updated AS (
        SELECT * REPLACE (if(education_level = 'PhD', 'Finance', industry) AS industry)
        FROM inserted
    ), deleted AS (SELECT * FROM updated WHERE dense_rank IS DISTINCT FROM 2)
"""

EMPLOYMENT_INSERT_UPDATE_DELETE = f"{_EDITS} SELECT * FROM deleted"

EMPLOYMENT_TABLE_LIFECYCLE = f"""
    {_EDITS}
    SELECT version_no::BIGINT AS version_no, industry, operation, count(*) AS row_count,
        sum(coalesce(employed, 0))::BIGINT AS employed, max(date_inserted) AS last_date
    FROM (
        SELECT 1 AS version_no, 'INSERT' AS operation, * FROM inserted
        UNION ALL SELECT 2, 'UPDATE', * FROM updated
        UNION ALL SELECT 3, 'DELETE', * FROM deleted
        UNION ALL SELECT 4, 'OPTIMIZE', * FROM deleted
        UNION ALL SELECT 5, 'RESTORE', * FROM inserted
    )
    GROUP BY ALL
"""

EMPLOYMENT_INSERT_REJECTS = f"""
    SELECT update_id, column_name,
        if(column_name = 'date_inserted', 'bad_date', 'too_long') AS reason, bad_value
    FROM employment_updates
    UNPIVOT (bad_value FOR column_name IN (education_level, industry, gender, date_inserted))
    WHERE CASE column_name
        WHEN 'date_inserted' THEN {shared.strict_date("bad_value")} IS NULL
        WHEN 'gender' THEN length(bad_value) > 10
        ELSE length(bad_value) > 50
    END
"""

EMPLOYMENT_SCHEMA_OVERWRITE = f"""
    SELECT {", ".join(_AS_TEXT)} FROM ({shared.parse_by_header("employment_files")})
"""

MERGE_PREVIEW = """
    SELECT *,
        (SELECT count(*) FROM employment t WHERE t.line_number = s.line_number) AS target_rows,
        CASE WHEN NOT EXISTS (FROM employment t WHERE t.line_number = s.line_number) THEN 'insert'
            WHEN source_rows = 1 THEN 'update' ELSE 'conflict' END AS action
    FROM (SELECT line_number, count(*) AS source_rows FROM employment_updates GROUP BY 1) s
"""

EMPLOYMENT_MERGE_UPSERT = f"""
    WITH source AS (SELECT {shared.EMPLOYMENT_COLUMNS} FROM employment_updates),
    unrivalled AS (SELECT * FROM source QUALIFY count(*) OVER (PARTITION BY line_number) = 1)
    SELECT * FROM employment ANTI JOIN unrivalled USING (line_number)
    UNION ALL
    SELECT unrivalled.* FROM unrivalled JOIN employment USING (line_number)
    UNION ALL
    SELECT * FROM source ANTI JOIN employment USING (line_number)
"""

TRAFFIC_CORRECTIONS_UPSERT = f"""
    SELECT * FROM traffic_counts
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {", ".join(_ORDER_BY_DESC)}) = 1
"""

TRAFFIC_SORTED_EXPORT = """
    SELECT *, rank() OVER (ORDER BY record_id NULLS FIRST) AS sort_position FROM traffic_counts
"""

COMPACT_TRAFFIC_FILES = "SELECT * FROM traffic_counts"
