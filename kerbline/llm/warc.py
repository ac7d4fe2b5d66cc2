"""Read and write WARC archives as a table with one row per record and payload chunk.

Read and write tasks stream payloads in chunks. The reader computes digests incrementally, so an
archive may contain records larger than executor memory. Duplicate payloads are stored once, and
the other pages that share them are written as revisit records.
"""

import gzip
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.broadcasting import broadcast_if_small
from kerbline.llm.warc_format import Chunk, encode_base32, parse_chunks, write_record
from kerbline.llm.words import evaluate_once, index_range, null_to_empty
from kerbline.operators.joins import lookup_join
from kerbline.storage import ensure_empty_folder
from kerbline.task_files import creating, open_input_file
from kerbline.workspace import Workspace

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 16 << 20
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

CHUNK_SCHEMA = """
    record_id STRING, chunk_no BIGINT, data BINARY, bytes_so_far BIGINT, digest_so_far STRING,
    is_last BOOLEAN, file STRING, fields MAP<STRING, STRING>
"""

Record = dict[str, Any]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    workspace: Workspace,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    the response record and the others become revisit records. Null ids sort last, and ties are
    broken by URL. Duplicate rows produce identical records. Null HTML is written as empty, a null
    URL as ``about:blank``, and characters not allowed in a header are percent-encoded. Other
    columns are ignored. ``output_dir`` must be empty, and stays empty if there are no rows. Each
    task writes one ``.warc.gz`` file, which a retry overwrites with the same records.
    """
    output_dir = ensure_empty_folder(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        if first_chunk := next(chunks, None):
            with creating(
                f"{output_dir}/part-{TaskContext.get().partitionId():010d}.warc.gz"
            ) as file:
                count = _write_records(
                    file, itertools.chain([first_chunk], chunks), date
                )
            yield pa.record_batch({"records": [count]})

    records = _mark_revisits(pages, min_revisit_bytes, workspace)
    record_counts = _chunk_payloads(records, chunk_bytes).mapInArrow(
        write_partition, "records BIGINT"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` into ``CHUNK_SCHEMA`` rows.

    Files written by other tools are supported. Every record yields at least one row, and each row
    includes the header ``fields``. The last row's length and SHA-1 cover the whole payload. A
    corrupt file fails the job with an error that names the file.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in itertools.chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            rows = (
                _chunk_to_row(chunk, file_path)
                for chunk in _read_file(file_path, chunk_bytes)
            )
            for batch_rows in itertools.batched(
                rows, max(1, BATCH_BYTES // chunk_bytes)
            ):
                yield pa.RecordBatch.from_pylist(list(batch_rows), arrow_schema)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(read_partition, schema)


def resolve_records(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per record, resolving each revisit to the payload of its referenced response.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, and ``is_intact``
    indicates whether they match the header digest. ``refers_to`` is the response's ``page_id``. All
    four are null for a revisit whose response is missing from ``chunks``.
    """
    fields = F.col("fields")
    records = workspace.materialize(
        chunks.where("is_last").select(
            "record_id",
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            fields["warc-refers-to"].alias("response_id"),
            fields["warc-payload-digest"].alias("stated_digest"),
            F.struct("bytes_so_far", "digest_so_far").alias("payload"),
        )
    )
    responses = records.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("response_id"),
        F.struct("page_id", "payload").alias("response"),
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = lookup_join(
        records.where(is_revisit),
        responses.dropDuplicates(["response_id"]),
        ["response_id"],
    ).withColumn("payload", F.col("response.payload"))
    digest = F.col("payload.digest_so_far")
    return revisits.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "record_id",
        "page_id",
        "url",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("response.page_id").alias("refers_to"),
        (F.concat(F.lit("sha1:"), digest) == F.col("stated_digest")).alias("is_intact"),
    )


def _mark_revisits(
    pages: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each ``page`` and ``payload``, with ``original`` set to the page a revisit refers to."""
    payload = null_to_empty("html").cast("binary")
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted deliberately.
    records = pages.select(
        F.struct(F.isnull("page_id").alias("is_null"), "page_id", "url").alias("page"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("sha256"),
    )
    by_digest = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    duplicates = by_digest.agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    joined = records.join(
        broadcast_if_small(duplicates.drop("n"), workspace), "sha256", "left"
    )
    return joined.withColumn("original", F.nullif("original", "page"))


def _chunk_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into consecutive chunk rows. A revisit gets a single empty chunk."""

    def split_payload(payload: Column) -> Column:
        num_chunks = F.greatest(F.ceil(F.length(payload) / chunk_bytes), F.lit(1)).cast(
            "int"
        )
        return F.transform(
            index_range(num_chunks),
            lambda chunk_no: F.struct(
                chunk_no.alias("chunk_no"),
                num_chunks.alias("n_chunks"),
                F.substring(payload, chunk_no * chunk_bytes + 1, chunk_bytes).alias(
                    "data"
                ),
            ),
        )

    stored_payload = F.when(F.isnull("original"), F.col("payload")).otherwise(
        F.lit(b"")
    )
    with_digest = records.withColumn("sha1", F.unhex(F.sha1("payload")))
    return with_digest.select(
        "*", F.inline(evaluate_once(stored_payload, split_payload))
    ).drop("payload")


def _write_records(file: BinaryIO, chunks: Iterator[Record], date: str) -> int:
    count = 0
    for count, first_chunk in enumerate(chunks, 1):
        http_header = HTTP_HEADER_TEMPLATE.format(first_chunk["payload_bytes"]).encode()
        remaining_data = (
            chunk["data"]
            for chunk in itertools.islice(chunks, first_chunk["n_chunks"] - 1)
        )
        block = itertools.chain([http_header, first_chunk["data"]], remaining_data)
        write_record(file, _header_fields(first_chunk, len(http_header), date), block)
    return count


def _header_fields(record: Record, http_header_bytes: int, date: str) -> Record:
    def build_record_id(page: Record) -> str:
        name = f"{page['page_id']} {record['sha256']} {page['url']!r}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_target_uri(page: Record) -> str:
        return quote(page["url"] or "about:blank", safe=string.punctuation)

    page = record["page"]
    original = record["original"]
    return {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(record['sha1'])}",
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and build_record_id(original),
        "WARC-Refers-To-Target-URI": original and build_target_uri(original),
        "WARC-Refers-To-Date": original and date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": http_header_bytes
        + (0 if original else record["payload_bytes"]),
    }


def _read_file(path: str, chunk_bytes: int) -> Iterable[Chunk]:
    with open_input_file(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            yield from parse_chunks(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"Damaged archive {path}: {error}") from error


def _chunk_to_row(chunk: Chunk, file_path: str) -> Record:
    return {
        "record_id": chunk.fields.get("warc-record-id"),
        "chunk_no": chunk.number,
        "data": chunk.data,
        "bytes_so_far": chunk.end,
        "digest_so_far": chunk.digest,
        "is_last": chunk.is_last,
        "file": file_path,
        "fields": list(chunk.fields.items()),
    }
