"""DuckDB reference SQL for the queries in ``versions``.

The Spark implementation uses running sums, whereas this SQL rebuilds the table at every version.
"""

from kerbline.queries import shared_sql as shared
from kerbline.queries.streams_sql import STREAM_MERGE_UPSERT

_DATA_COLUMNS = shared.EMPLOYMENT_COLUMNS
_APPENDED = (
    f"SELECT * FROM employment UNION ALL SELECT {_DATA_COLUMNS} FROM employment_updates"
)
_HISTORY = f"""
    changes AS (
        SELECT version_no, weight, struct_pack({_DATA_COLUMNS}) AS data
        FROM employment_changes SEMI JOIN employment_commits USING (version_no)
    ),
    balances AS (
        SELECT v.version_no, data, sum(weight)::BIGINT AS copies
        FROM employment_commits v JOIN changes c ON c.version_no <= v.version_no
        GROUP BY 1, 2
    ),
    states AS (SELECT * FROM balances WHERE copies > 0)
"""
_FIFTH_VERSION = "(SELECT max(version_no) FROM (FROM employment_commits ORDER BY version_no LIMIT 5))"
_SECOND_VERSION = "(SELECT max(version_no) FROM (FROM employment_commits ORDER BY version_no LIMIT 2))"
_LATEST_VERSION = "(SELECT max(version_no) FROM employment_commits)"
_BASE_VERSION = """(
    SELECT max(version_no) FROM employment_commits
    WHERE committed_at <= (SELECT max(committed_at) FROM employment_commits) - INTERVAL 168 HOURS
)"""
_SUMMARY = """
    SELECT version_no, committed_at, operation, count(weight) AS change_rows,
        coalesce(sum(weight) FILTER (weight > 0), 0)::BIGINT AS rows_added,
        coalesce(sum(-weight) FILTER (weight < 0), 0)::BIGINT AS rows_removed
    FROM employment_commits LEFT JOIN employment_changes USING (version_no)
    GROUP BY 1, 2, 3
"""

EMPLOYMENT_TIME_TRAVEL_RESTORE = f"""
    WITH appended AS ({_APPENDED}),
    states AS (
        SELECT 0::BIGINT AS version_no, * FROM employment
        UNION ALL SELECT 1, * FROM appended
        UNION ALL
        SELECT 2, * REPLACE (if(industry = 'Networking', 'PhD', education_level) AS education_level)
        FROM appended
        UNION ALL SELECT 3, * FROM appended
    )
    SELECT version_no, industry, education_level, count(*) AS row_count,
        sum(coalesce(employed, 0))::BIGINT AS employed
    FROM states
    GROUP BY 1, 2, 3
"""

EMPLOYMENT_RETENTION_RUN = f"""
    SELECT * FROM ({_APPENDED})
    WHERE industry IS DISTINCT FROM 'Networking' AND education_level IS DISTINCT FROM 'Phd'
"""

EMPLOYMENT_RENAME_ADOPT = "SELECT * RENAME (line_number AS lno) FROM employment"

EMPLOYMENT_COMPACTION_RUN = """
    WITH kept AS (SELECT * FROM employment WHERE line_number IS DISTINCT FROM 101)
    SELECT 4::BIGINT AS version_no, * FROM kept
    UNION ALL
    SELECT 6, * REPLACE (if(line_number = 102, 99, line_number) AS line_number) FROM kept
"""

VERSION_CHANGES = f"""
    WITH appended AS ({_APPENDED}),
    filtered AS (SELECT * FROM appended WHERE education_level = 'High School'),
    states AS (
        SELECT 0::BIGINT AS version_no, * FROM employment
        UNION ALL SELECT 1, * FROM appended
        UNION ALL SELECT 2, * FROM filtered
        UNION ALL SELECT 3, * REPLACE ('School' AS education_level) FROM filtered
    ),
    signed AS (
        SELECT 1 AS sign, * FROM states
        UNION ALL SELECT -1, * REPLACE (version_no + 1 AS version_no) FROM states
    )
    SELECT version_no, sum(sign)::BIGINT AS weight, {_DATA_COLUMNS}
    FROM signed
    WHERE version_no BETWEEN 1 AND 3
    GROUP BY ALL
    HAVING sum(sign) <> 0
"""

EMPLOYMENT_VERSIONED_MERGE = f"""
    SELECT 1::BIGINT AS version_no, sum(sign)::BIGINT AS weight, {_DATA_COLUMNS}
    FROM (
        SELECT 1 AS sign, {_DATA_COLUMNS} FROM ({STREAM_MERGE_UPSERT})
        UNION ALL SELECT -1, * FROM employment
    )
    GROUP BY {_DATA_COLUMNS}
    HAVING sum(sign) <> 0
"""

AS_OF_VERSION = f"""
    WITH {_HISTORY}
    SELECT data.* FROM (SELECT data, unnest(range(copies)) FROM states WHERE version_no = {_FIFTH_VERSION})
"""

AS_OF_TIMESTAMP = f"""
    WITH {_HISTORY}
    SELECT version_no, data.*
    FROM (
        SELECT version_no, data, unnest(range(copies))
        FROM states
        WHERE version_no = (
            SELECT max(version_no) FROM employment_commits
            WHERE committed_at <= TIMESTAMPTZ '2023-12-08 05:06:44+00'
        )
    )
"""

TABLE_HISTORY = f"SELECT * EXCLUDE (change_rows) FROM ({_SUMMARY})"

RESTORE_VERSION = f"""
    SELECT {_LATEST_VERSION} + 1 AS version_no, *
    FROM (
        SELECT -sum(weight)::BIGINT AS weight, {_DATA_COLUMNS}
        FROM employment_changes SEMI JOIN employment_commits USING (version_no)
        WHERE version_no > {_SECOND_VERSION}
        GROUP BY ALL
    )
    WHERE weight <> 0
"""

RETENTION_PREVIEW = (
    f"SELECT * EXCLUDE (operation) FROM ({_SUMMARY}) WHERE version_no < {_BASE_VERSION}"
)

RETENTION_APPLY = f"""
    WITH changes AS (
        SELECT *, {_BASE_VERSION} AS base
        FROM employment_changes SEMI JOIN employment_commits USING (version_no)
    )
    SELECT version_no, weight, {_DATA_COLUMNS} FROM changes WHERE base IS NULL OR version_no > base
    UNION ALL
    SELECT base, sum(weight)::BIGINT, {_DATA_COLUMNS}
    FROM changes
    WHERE version_no <= base
    GROUP BY ALL
    HAVING sum(weight) <> 0
"""

VERSION_DIFF = f"""
    WITH {_HISTORY}
    SELECT data.*, copies_before, copies_after
    FROM (
        SELECT data,
            coalesce(max(copies) FILTER (version_no = {_FIFTH_VERSION}), 0) AS copies_before,
            coalesce(max(copies) FILTER (version_no = {_LATEST_VERSION}), 0) AS copies_after
        FROM states
        GROUP BY data
    )
    WHERE copies_before <> copies_after
"""

ROW_LIFETIMES = f"""
    WITH {_HISTORY},
    numbered AS (SELECT *, row_number() OVER (ORDER BY version_no) AS n FROM employment_commits),
    runs AS (
        SELECT data, min(n) AS first_n, max(n) + 1 AS next_n
        FROM (
            SELECT data, n, n - row_number() OVER (PARTITION BY data ORDER BY n) AS run
            FROM states JOIN numbered USING (version_no)
        )
        GROUP BY data, run
    )
    SELECT data.*, opening.version_no AS from_version, closing.version_no AS to_version,
        opening.committed_at AS valid_from, closing.committed_at AS valid_to
    FROM runs
    JOIN numbered opening ON opening.n = first_n
    LEFT JOIN numbered closing ON closing.n = next_n
"""

INDUSTRY_TOTALS_BY_VERSION = f"""
    WITH {_HISTORY}
    SELECT version_no, data.industry AS industry, sum(copies)::BIGINT AS row_count,
        sum(copies * coalesce(data.employed, 0))::BIGINT AS employed,
        sum(copies * coalesce(data.unemployed, 0))::BIGINT AS unemployed
    FROM states
    GROUP BY 1, 2
"""

HISTORY_INTEGRITY_CHECK = f"""
    WITH {_HISTORY},
    stored AS (
        SELECT version_no, count(*) AS n, count(DISTINCT c) AS different
        FROM employment_changes c
        GROUP BY 1
    ),
    overdrawn AS (
        SELECT version_no, count(*) AS n
        FROM (
            SELECT version_no, data FROM balances WHERE copies < 0
            INTERSECT
            SELECT version_no, data FROM changes
        )
        GROUP BY 1
    )
    SELECT version_no, operation IS NOT NULL AS committed, coalesce(stored.n, 0) AS change_rows,
        coalesce(stored.n - different, 0) AS repeated_rows,
        if(operation IS NULL, NULL, coalesce(overdrawn.n, 0)) AS overdrawn_rows
    FROM employment_commits
    FULL JOIN stored USING (version_no)
    LEFT JOIN overdrawn USING (version_no)
"""
