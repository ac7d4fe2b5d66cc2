"""Read CSV files, mapping fields to columns by each file's own header.

A Spark CSV scan applies one header to all files and silently misaligns columns when the headers
differ. This module first reads only the header of each file, then reads the records by position.
Files that share a common header get a dedicated scan with that header as a literal. All other files
share one scan, sized to their widest header, in which each record is joined to its file's header.
Large files stay splittable, and the number of scans is bounded regardless of the number of headers.

Column names are matched case-insensitively, duplicate names resolve to the first occurrence, and
fields beyond the header are dropped.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kerbline.functions.csv import field_at, split_fields
from kerbline.functions.values import try_parse
from kerbline.operators.joins import lookup_join, measured
from kerbline.session import (
    SMALL_FILE_SETTINGS,
    WIDE_ROW_SETTINGS,
    use_batched_listing,
    use_default_settings,
    use_min_split_size,
)
from kerbline.sources.csv import CSV_OPTIONS
from kerbline.sources.datasets import count_scan_partitions
from kerbline.sources.landing import with_headers
from kerbline.storage import escape_glob

# Schema inference picks the first of these types that can parse every value in a column.
INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())

# Splits are sized for full file reads, so a task that reads only headers can handle many of them.
_SPLITS_PER_HEADER_TASK = 32
# A dedicated scan is only worth the planning overhead when many files share the header.
_MIN_FILES_PER_COMMON_HEADER = 100
_MAX_COMMON_HEADERS = 16


@dataclass(frozen=True)
class LandedFile:
    """A landed file. Its fields, in order, form the sort key that defines arrival order."""

    landed_micros: int
    file_id: int | None
    file_path: str

    def literal(self) -> Column:
        """Return a struct literal that is comparable with the headers' ``arrival`` column."""
        return F.struct(
            F.lit(self.landed_micros).cast("long").alias("landed_micros"),
            F.lit(self.file_id).cast("long").alias("file_id"),
            F.lit(self.file_path).alias("file_path"),
        )


class CsvFileSet:
    """A set of CSV files and their headers. Create one with :func:`headed_csv`."""

    def __init__(self, headers_df: DataFrame):
        self._headers = headers_df

    def first_arrivals(self) -> dict[str, LandedFile]:
        """Map each lowercase column name to the first file that has it, in order of appearance."""
        columns_df = self._headers.select("arrival", F.inline("slots"))
        first_seen_df = columns_df.groupBy("name").agg(
            F.min(F.struct("arrival", "position")).alias("first")
        )
        rows = first_seen_df.orderBy("first").select("name", "first.arrival").collect()
        return {name: LandedFile(*arrival) for name, arrival in rows}

    def text_schema(self, always: Sequence[str] = ()) -> StructType:
        """Build a string schema from the lowercase names in ``always`` and all other header names."""
        names = dict.fromkeys([*always, *self.first_arrivals()])
        return StructType([StructField(name, StringType()) for name in names])

    def infer_schema(self) -> StructType:
        """Infer the narrowest type for each column in any header, using all of its values."""
        exploded_df = _read_records(self._headers).select("fields", F.inline("slots"))
        values_df = exploded_df.select(
            "name", field_at(F.col("fields"), F.col("position")).alias("text")
        )
        narrowest_rank = F.coalesce(
            *(
                F.when(try_parse(F.col("text"), data_type).isNotNull(), rank)
                for rank, data_type in enumerate(INFERRED_TYPES)
            )
        )
        widest_rank = F.coalesce(
            F.max(narrowest_rank), F.lit(INFERRED_TYPES.index(StringType()))
        )
        ranks = values_df.groupBy("name").agg(widest_rank).collect()
        types = {name: INFERRED_TYPES[rank] for name, rank in ranks}
        return StructType(
            [
                StructField(name, types.get(name, StringType()))
                for name in self.first_arrivals()
            ]
        )

    def read(
        self,
        schema: StructType,
        *,
        rescue_to: str | None = None,
        before: LandedFile | None = None,
    ) -> DataFrame:
        """Read the records with ``schema``; empty, missing and unparseable fields become null.

        Args:
            rescue_to: If set, add a rescued data column with this name: a JSON object of the
                fields that are not in ``schema`` or fail to parse, or null if there are none.
            before: If set, read only the files that arrived before this one.
        """
        headers_df = self._headers
        if before:
            headers_df = headers_df.filter(F.col("arrival") < before.literal())
        positions = [
            F.array_position("names", name.lower()) - 1 for name in schema.names
        ]
        headers_df = headers_df.withColumn(
            "positions", F.array(*positions).cast("array<int>")
        )
        columns = [
            try_parse(
                field_at(F.col("fields"), F.col("positions")[index]), field.dataType
            )
            for index, field in enumerate(schema)
        ]
        names = list(schema.names)
        if rescue_to:
            columns.append(_build_rescued_data(schema))
            names.append(rescue_to)
        return _read_records(headers_df).select(*columns).toDF(*names)


@contextmanager
def headed_csv(files: DataFrame) -> Iterator[CsvFileSet]:
    """Yield a :class:`CsvFileSet` for ``list_landed_files`` output or a ``stream_files`` batch.

    Write any results before the context exits. The headers are cached, so Spark knows their size
    and broadcasts them when they are small enough, which avoids shuffling the records.
    """
    spark = files.sparkSession
    headers_df = _read_headers(files)
    with use_default_settings(spark, WIDE_ROW_SETTINGS | SMALL_FILE_SETTINGS), measured(
        headers_df
    ):
        (max_offset,) = headers_df.agg(F.max("offset")).first()
        # Spark looks for a header only in the first split of a file.
        with use_min_split_size(spark, max_offset or 0):
            yield CsvFileSet(headers_df.drop("offset"))


def _read_records(headers_df: DataFrame) -> DataFrame:
    """Read each record's ``fields`` from the files in ``headers_df``, with its header metadata.

    With one row per file, the headers of a large backlog are too big to broadcast, and a join would
    shuffle every record. Only records from files with rare headers are therefore joined.
    """
    spark = headers_df.sparkSession
    header_schema = headers_df.drop("path", "arrival", "file_path").schema
    header_json = F.to_json(F.struct(*header_schema.names))
    counts_df = (
        headers_df.groupBy(header_json)
        .count()
        .filter(F.col("count") >= _MIN_FILES_PER_COMMON_HEADER)
    )
    common_headers = [
        header
        for header, _ in counts_df.orderBy(F.desc("count")).take(_MAX_COMMON_HEADERS)
    ]
    scan_id_col = F.array_position(
        F.lit(common_headers).cast("array<string>"), header_json
    )
    file_rows = headers_df.select(
        "path", F.size("names").alias("width"), scan_id_col.alias("scan")
    ).collect()
    files_by_scan = defaultdict(list)
    for file in file_rows:
        files_by_scan[file.scan].append(file)

    def scan_with_common_header(scan_id: int, header: str) -> DataFrame:
        header_literal = F.from_json(F.lit(header), header_schema)
        records_df = _read_fields(spark, files_by_scan[scan_id]).withColumn(
            "header", header_literal
        )
        return records_df.select("fields", "header.*")

    scan_dfs = [
        scan_with_common_header(scan_id, header)
        for scan_id, header in enumerate(common_headers, 1)
    ]
    if files_by_scan[0] or not scan_dfs:
        records_df = _read_fields(spark, files_by_scan[0])
        rare_headers_df = headers_df.filter(scan_id_col == 0)
        joined_df = lookup_join(records_df, rare_headers_df, ["file_path"], how="inner")
        scan_dfs.append(joined_df.select("fields", *header_schema.names))
    return functools.reduce(DataFrame.union, scan_dfs)


def _read_fields(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    paths = [escape_glob(file.path) for file in files]
    width = max((file.width for file in files), default=1)
    schema = StructType(
        [StructField(f"field_{index}", StringType()) for index in range(width)]
    )
    with use_batched_listing(spark):
        records_df = spark.read.csv(paths, schema, **CSV_OPTIONS)
    return records_df.select(
        "_metadata.file_path", F.array(*schema.names).alias("fields")
    )


def _read_headers(files: DataFrame) -> DataFrame:
    """Read one header row per file; ``slots`` describes each column name's first occurrence."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, count_scan_partitions(files) // _SPLITS_PER_HEADER_TASK)
    raw_headers_df = with_headers(files.coalesce(num_partitions)).filter(
        F.col("header").isNotNull()
    )
    headers_df = raw_headers_df.select(
        "path",
        "arrival",
        "arrival.file_path",
        "header.offset",
        split_fields(F.col("header.line")).alias("spellings"),
    ).withColumn("names", F.transform("spellings", lambda raw_name: F.lower(raw_name)))

    def build_column_info(raw_name: Column, position: Column) -> Column:
        name = F.lower(raw_name).alias("name")
        return F.struct(name, raw_name.alias("spelling"), position.alias("position"))

    def is_first_occurrence(column_info: Column) -> Column:
        return (
            F.array_position("names", column_info["name"])
            == column_info["position"] + 1
        )

    unique_columns = F.filter(
        F.transform("spellings", build_column_info), is_first_occurrence
    )
    return headers_df.withColumn("slots", unique_columns).drop("spellings")


def _build_rescued_data(schema: StructType) -> Column:
    def with_raw_value(column_info: Column) -> Column:
        return column_info.withField(
            "text", field_at(F.col("fields"), column_info["position"])
        )

    def needs_rescue(csv_field: Column) -> Column:
        is_unparsed = csv_field["text"].isNotNull()
        for field in schema:
            is_parseable = try_parse(csv_field["text"], field.dataType).isNotNull()
            is_unparsed &= ~((csv_field["name"] == field.name.lower()) & is_parseable)
        return is_unparsed

    rescued_fields = F.filter(F.transform("slots", with_raw_value), needs_rescue)
    entries = F.transform(
        rescued_fields, lambda field: F.struct(field["spelling"], field["text"])
    )
    return F.nullif(F.to_json(F.map_from_entries(entries)), F.lit("{}"))
