"""DuckDB reference SQL for the queries in ``upkeep``."""

from kerbline.queries import shared_sql as shared
from kerbline.schemas import TRAFFIC


def _layer_totals_sql(extract_time: str, loaded: str = "true") -> str:
    return f"""
        WITH bronze AS (
            SELECT * EXCLUDE (landed_at), {extract_time} AS extract_time
            FROM ({shared.parse_by_position("traffic_files", TRAFFIC)})
            WHERE {loaded}
        ), stored AS (
            SELECT 'bronze' AS layer, * FROM bronze
            UNION ALL SELECT DISTINCT 'silver', * FROM bronze
            UNION ALL SELECT DISTINCT 'gold', * FROM bronze
        )
        SELECT layer, extract_time, coalesce(count_point_id, 0) AS count_point_id,
            count(*) AS row_count, sum(coalesce(cars_and_taxis, 0))::BIGINT AS cars_and_taxis
        FROM stored
        GROUP BY 1, 2, 3
    """


LAYER_COMPACTION_RUN = _layer_totals_sql(f"""
    CASE WHEN landed_at < '2024-03-03 00:00:00+00' THEN TIMESTAMPTZ '2024-03-03 00:00:00+00'
        WHEN landed_at < '2024-03-06 00:00:00+00' THEN TIMESTAMPTZ '2024-03-06 00:00:00+00'
        ELSE {shared.SECOND_RUN} END
""")

LAYER_DELIVERY_WITHDRAWAL = _layer_totals_sql(
    f"if(landed_at < {shared.FIRST_RUN}, {shared.FIRST_RUN}, {shared.SECOND_RUN})",
    loaded="landed_at >= '2024-03-02 00:00:00+00'",
)

LAYER_FULL_REFRESH = f"""
    WITH firsts AS (
        SELECT {shared.TRAFFIC_COLUMNS}, min(extract_time) AS extract_time
        FROM traffic_counts
        GROUP BY ALL
    )
    {shared.gold_traffic_sql("firsts")}
"""
