"""Parse JSON Lines write logs into flat, typed rows.

Lines are parsed as variants because Spark's JSON file reader expands a top-level array into
multiple rows and marks an entire line as corrupt if a single value has the wrong type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.csv import is_non_blank
from kerbline.sources.landing import read_lines

# The parser ignores anything after the first JSON value. To detect trailing content, each line is
# wrapped in an array ending with this sentinel, which is only reached if the line is one value.
_END_OF_LINE_MARKER = "end of log line"

# Fallback schema for lines with duplicate keys, which variants reject. The last value is kept.
_KNOWN_FIELDS = """
    `table` VARIANT, version VARIANT,
    add STRUCT<
        path: VARIANT, size: VARIANT, modificationTime: VARIANT, stats: STRUCT<numRecords: VARIANT>
    >,
    remove STRUCT<path: VARIANT, deletionTimestamp: VARIANT>,
    commitInfo STRUCT<timestamp: VARIANT, operation: VARIANT>,
    metaData STRUCT<format: STRING>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FLATTEN_ENTRIES_SQL = """
WITH actions AS (
    SELECT entry, CASE
        WHEN try_cast(entry AS MAP<STRING, VARIANT>) IS NULL THEN 'malformed'
        WHEN try_variant_get(entry, '$.add', 'MAP<STRING, VARIANT>') IS NOT NULL THEN 'add'
        WHEN try_variant_get(entry, '$.remove', 'MAP<STRING, VARIANT>') IS NOT NULL THEN 'remove'
        WHEN try_variant_get(entry, '$.commitInfo', 'MAP<STRING, VARIANT>') IS NOT NULL
            THEN 'commitInfo'
        WHEN try_variant_get(entry, '$.metaData', 'MAP<STRING, VARIANT>') IS NOT NULL
            THEN 'metaData'
        ELSE 'other'
    END AS action
    FROM {entries}
),
untyped AS (
    SELECT
        action,
        try_variant_get(entry, '$.table', 'STRING') AS table_name,
        try_variant_get(entry, '$.version') AS version,
        CASE action
            WHEN 'add' THEN try_variant_get(entry, '$.add.path', 'STRING')
            WHEN 'remove' THEN try_variant_get(entry, '$.remove.path', 'STRING')
        END AS file_path,
        if(action = 'add', try_variant_get(entry, '$.add.size'), NULL) AS size,
        if(action = 'add', try_variant_get(entry, '$.add.stats.numRecords'), NULL) AS records,
        if(action = 'commitInfo', try_variant_get(entry, '$.commitInfo.operation', 'STRING'), NULL)
            AS operation,
        CASE action
            WHEN 'add' THEN try_variant_get(entry, '$.add.modificationTime')
            WHEN 'remove' THEN try_variant_get(entry, '$.remove.deletionTimestamp')
            WHEN 'commitInfo' THEN try_variant_get(entry, '$.commitInfo.timestamp')
        END AS millis
    FROM actions
)
SELECT
    table_name,
    if(schema_of_variant(version) = 'BIGINT', version::BIGINT, NULL) AS version_no,
    action,
    file_path,
    if(schema_of_variant(size) = 'BIGINT', size::BIGINT, NULL) AS size_bytes,
    if(schema_of_variant(records) = 'BIGINT', records::BIGINT, NULL) AS record_count,
    operation,
    timestamp_micros(
        try_multiply(if(schema_of_variant(millis) = 'BIGINT', millis::BIGINT, NULL), 1000)
    ) AS event_time
FROM untyped
"""


def parse_entries(lines_df: DataFrame, column: str) -> DataFrame:
    """Parse each non-blank line as a variant ``entry``, or null if not one complete JSON value."""
    line = F.col(column)
    wrapped_line = F.concat(F.lit("["), line, F.lit(f',"{_END_OF_LINE_MARKER}"]'))
    parsed_df = lines_df.filter(is_non_blank(line)).select(
        line, F.try_parse_json(wrapped_line).alias("pair")
    )
    entry = F.when(
        F.try_variant_get("pair", "$[1]", "string") == _END_OF_LINE_MARKER,
        F.try_variant_get("pair", "$[0]", "variant"),
    ).when(
        line.rlike(r"\A\s*\{")
        & (
            F.get(F.from_json(wrapped_line, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 1)
            == _END_OF_LINE_MARKER
        ),
        F.to_variant_object(F.from_json(line, _KNOWN_FIELDS, _STRICT_JSON_OPTIONS)),
    )
    # The explode blocks predicate pushdown, which would re-parse the line for every field.
    return parsed_df.select(F.explode(F.array(entry)).alias("entry"))


def flatten_entries(entries_df: DataFrame) -> DataFrame:
    """Flatten each entry into table, version, action and action detail columns.

    ``action`` is ``malformed`` if the line is not a JSON object and ``other`` if it has no known
    action. A detail column is null if the field is missing, does not apply to the action, or is
    not an integer where one is expected.
    """
    return entries_df.sparkSession.sql(_FLATTEN_ENTRIES_SQL, entries=entries_df)


def create_log_view(spark: SparkSession, folder: str, view_name: str) -> None:
    """Register the JSON Lines files in ``folder`` as a temporary view of flattened entries."""
    entries_df = parse_entries(read_lines(spark, folder), "line")
    flatten_entries(entries_df).createOrReplaceTempView(view_name)
