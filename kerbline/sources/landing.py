"""Write deliveries to landing folders and read the landed files as raw text.

A delivery is a row with ``file_id``, ``landed_at`` and ``csv_text``. It is written to a partition
folder named after its arrival time and ID, so both can be recovered from the path alone. Files
that senders upload directly to a landing folder are read the same way; they have no ID, and their
modification time is used as the arrival time.
"""

import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from kerbline.functions.clock import format_utc_timestamp
from kerbline.session import use_batched_listing
from kerbline.task_files import open_input_stream

# By default a stream skips files over a week older than the newest, which can miss copied files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}
# Matches the files written by ``write_to_landing``.
LANDED_FILE_GLOB = "part-*.txt"

_DELIVERY_PATH_REGEX = r"/delivery=(-?[0-9]+)_(-?[0-9]+)/[^/]*\z"
_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Spark's CSV reader treats a line containing only these characters as blank.
_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def write_to_landing(
    deliveries_df: DataFrame, folder: str, *, verbatim: bool = False
) -> None:
    """Append each delivery to ``folder`` as one newline-terminated UTF-8 file.

    With ``verbatim``, the newline is added even if the text already ends with one, so distinct
    texts always produce distinct files.
    """
    files_df = deliveries_df.select(
        F.concat_ws("_", F.unix_micros("landed_at"), "file_id").alias("delivery"),
        "csv_text" if verbatim else F.regexp_replace("csv_text", r"\n\z", ""),
    )
    files_df.write.mode("append").partitionBy("delivery").text(
        folder, compression="none"
    )


def extract_delivery_id(file_path: Column) -> Column:
    """Extract the delivery's ``file_id`` from a landed file's path."""
    return F.regexp_extract(file_path, _DELIVERY_PATH_REGEX, 2).try_cast("long")


def get_arrival_time(file_path: Column, modified_at: Column) -> Column:
    """Return the arrival time encoded in a landed file's path, falling back to ``modified_at``."""
    landed_micros = F.regexp_extract(file_path, _DELIVERY_PATH_REGEX, 1).try_cast(
        "long"
    )
    return F.coalesce(F.timestamp_micros(landed_micros), modified_at)


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``folder`` that match ``pattern`` as ``(file_path, line)`` rows."""
    with use_batched_listing(spark):
        lines_df = spark.read.text(
            folder, pathGlobFilter=pattern, recursiveFileLookup=True
        )
    return lines_df.select("_metadata.file_path", F.col("value").alias("line"))


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``arrival`` of each file under ``folder`` without opening any.

    ``arrival`` is the sort key for arrival order: a struct of ``landed_micros``, ``file_id``
    and ``file_path``, which is the path as reported by a scan's ``_metadata`` column.
    """
    with use_batched_listing(spark):
        return _with_arrival(
            spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        )


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the files that arrive in ``folder``, with the schema of :func:`list_landed_files`."""
    with use_batched_listing(spark):
        reader = spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS | options, recursiveFileLookup=True
        )
        return _with_arrival(reader.load(folder, "binaryFile", _FILE_LISTING_SCHEMA))


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` struct with each file's first non-blank ``line`` and its end byte ``offset``.

    Executors stop reading after the header. It is null for files with no non-blank line.
    """

    def read_header(stream: pa.NativeFile) -> dict | None:
        offset = 0
        for line in io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline=""):
            offset += len(line.encode())
            if line.strip(_SPACE_AND_CONTROL_CHARS):
                return {"line": line.rstrip("\r\n"), "offset": offset}
        return None

    return _with_file_derived_column(
        files_df, "header", "STRUCT<line: STRING, offset: BIGINT>", read_header
    )


def with_content_hash(files_df: DataFrame) -> DataFrame:
    """Add the ``sha256`` of each file's content without loading the whole file into memory."""
    return _with_file_derived_column(
        files_df,
        "sha256",
        "BINARY",
        lambda stream: hashlib.file_digest(stream, "sha256").digest(),
    )


def _with_arrival(listing_df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    arrival = F.struct(
        F.unix_micros(get_arrival_time(file_path, F.col("modificationTime"))).alias(
            "landed_micros"
        ),
        extract_delivery_id(file_path).alias("file_id"),
        file_path.alias("file_path"),
    )
    return listing_df.select("path", arrival.alias("arrival"))


def _with_file_derived_column(
    files_df: DataFrame,
    column_name: str,
    type_ddl: str,
    extract: Callable[[pa.NativeFile], object],
) -> DataFrame:
    field = StructField(column_name, DataType.fromDDL(type_ddl))
    arrow_type = to_arrow_type(field.dataType)

    def extract_from_file(path: str) -> object:
        with open_input_stream(path) as stream:
            return extract(stream)

    def append_derived_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [extract_from_file(path) for path in batch["path"].to_pylist()]
            yield batch.append_column(column_name, pa.array(values, arrow_type))

    return files_df.mapInArrow(
        append_derived_column, StructType([*files_df.schema, field])
    )


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and UTC ``modified_at`` for data files under ``folders``.

    No files are opened. Marker, checksum and zero-byte files are excluded.
    """
    with use_batched_listing(spark):
        files_df = spark.read.load(
            list(folders), format="binaryFile", recursiveFileLookup=True
        )
    return files_df.select(
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        format_utc_timestamp(F.col("modificationTime")).alias("modified_at"),
    )
