"""Ingestion of CSV feeds with schema drift."""

import enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kerbline.errors import NewColumnsError
from kerbline.functions.columns import named
from kerbline.functions.values import try_parse
from kerbline.operators.quality import any_true
from kerbline.sources.headed_csv import headed_csv
from kerbline.sources.landing import stream_files
from kerbline.streaming.flows import DRAIN, Flow, Schedule
from kerbline.streaming.tables import StreamTable
from kerbline.tables.schema_log import SchemaLog, find_new_columns_by_file

RESCUED_COLUMN = "_rescued_data"


class OnNewColumns(enum.Enum):
    """How to handle a header column that is not in the feed's schema."""

    ADD = "add"
    """Add it to the schema and the table, as a string unless it has a schema hint."""
    RESCUE = "rescue"
    """Keep its values, and any unparseable values, as JSON in ``_rescued_data``."""
    FAIL = "fail"
    """Load the files that arrived earlier, then raise ``NewColumnsError``."""
    IGNORE = "ignore"
    """Discard its values."""


def build_ingestion_flow(
    landing_path: str,
    table: StreamTable,
    schema_log: SchemaLog,
    on_new_columns: OnNewColumns = OnNewColumns.ADD,
    schedule: Schedule = DRAIN,
) -> Flow:
    """Build a flow that loads each file in ``landing_path`` once, mapping columns by its header.

    The stream carries file names, so its schema never changes and new columns need no restart.
    The feed's schema comes from ``schema_log``, or is inferred from the files if the log is empty.

    A flow that failed on new columns fails at the same file on every rerun. Run it once with a
    different ``on_new_columns`` mode to get past that file.
    """
    if on_new_columns is OnNewColumns.FAIL and schedule.max_files_per_batch:
        raise ValueError(
            "To stop at the first new column, a batch must see the whole backlog"
        )
    initial_schema = schema_log.start_by_inference(landing_path)
    if not initial_schema:
        raise ValueError(
            f"No schema is stored, and {landing_path} has no file to infer one from"
        )
    rescue_column = RESCUED_COLUMN if on_new_columns is OnNewColumns.RESCUE else None
    rescue_fields = [StructField(rescue_column, StringType())] if rescue_column else []
    table.create(StructType([*initial_schema, *rescue_fields]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        schema = initial_schema
        drifted_file = None
        new_columns = []
        with headed_csv(batch_df) as files:
            if on_new_columns is OnNewColumns.ADD:
                schema = schema_log.extend(files.first_arrivals())
            elif on_new_columns is OnNewColumns.FAIL:
                if additions := find_new_columns_by_file(
                    schema, files.first_arrivals()
                ):
                    drifted_file, new_columns = additions[0]
            table.evolve(StructType([*schema, *rescue_fields]))
            table.put_batch(
                files.read(schema, rescue_to=rescue_column, before=drifted_file),
                batch_id,
            )
        if drifted_file:
            raise NewColumnsError(drifted_file.file_path, new_columns)

    return table.handling(
        stream_files(table.spark, landing_path, **schedule.source_options), write_batch
    )


def build_schema_tracking_flow(
    name: str, landing_path: str, schema_log: SchemaLog, checkpoint: str
) -> Flow:
    """Build a flow that updates ``schema_log`` from new files' headers without reading records."""

    def extend_schema(batch_df: DataFrame, _: int) -> None:
        with headed_csv(batch_df) as files:
            schema_log.extend(files.first_arrivals())

    return Flow(
        name, stream_files(schema_log.spark, landing_path), checkpoint, extend_schema
    )


def promote_rescued_columns(
    table: StreamTable, schema_log: SchemaLog, columns: StructType
) -> StructType:
    """Promote rescued ``columns`` to regular columns and return the feed's new schema.

    Existing rows are backfilled by moving parseable values out of ``_rescued_data``, so the source
    files are not needed. Flows built afterwards load the columns directly. This is idempotent.
    """
    schema = schema_log.admit(columns)
    table.evolve(schema)
    promoted_fields = [schema[name.lower()] for name in columns.names]
    entries = F.map_entries(F.from_json(RESCUED_COLUMN, "MAP<STRING, STRING>"))
    rows = table.read().withColumn(RESCUED_COLUMN, entries)

    def parse_entry(entry: Column, field: StructField) -> Column:
        return F.when(
            F.lower(entry["key"]) == field.name,
            try_parse(entry["value"], field.dataType),
        )

    def is_promotable(entry: Column) -> Column:
        return any_true(
            parse_entry(entry, field).isNotNull() for field in promoted_fields
        )

    def backfill_column(field: StructField) -> Column:
        values = F.transform(RESCUED_COLUMN, lambda entry: parse_entry(entry, field))
        return F.coalesce(named(field.name), F.get(F.array_compact(values), 0))

    if rows.filter(F.exists(RESCUED_COLUMN, is_promotable)).isEmpty():
        return schema
    remaining = F.map_from_entries(
        F.filter(RESCUED_COLUMN, lambda entry: ~is_promotable(entry))
    )
    rescued_json = F.nullif(F.to_json(remaining), F.lit("{}")).alias(RESCUED_COLUMN)
    backfilled_df = rows.withColumns(
        {field.name: backfill_column(field) for field in promoted_fields}
    )
    table.rewrite(
        backfilled_df.select(*map(named, schema.names), rescued_json), "admit"
    )
    return schema
