"""Read and write a tokenized corpus as Simple-8b encoded binary files, sorted by ``doc_id``.

Each ``part-<number>.s8b`` file is a sequence of frames. A frame consists of little-endian 64-bit
words in this order:

- a header: ``MAGIC``, the document, block and code word counts, and the body's CRC-32
- the document ids, followed by a null flag for each id
- the document offsets into the frame's token ids, including a final end offset
- the block offsets into the code words, including a final end offset
- the code words

The ``index`` Parquet dataset lists the frames so they can be located and read in parallel.
"""

import itertools
import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import simple8b
from kerbline.llm.arrays import to_binary_array, limit_arrow_batch_size
from kerbline.llm.ordering import with_exclusive_prefix_sum
from kerbline.llm.tokenizing import ID_TYPE, TextEncoder
from kerbline.storage import ensure_empty_folder, qualify_path
from kerbline.task_files import creating, open_input_file
from kerbline.workspace import Workspace

MAGIC = b"S8BTOK01"
HEADER_FORMAT = "<8s4Q"
BYTES_PER_TASK = 128 << 20

FRAME_SCHEMA = (
    "file STRING, position BIGINT, size BIGINT, n_tokens BIGINT, "
    "first_doc_id BIGINT, last_doc_id BIGINT"
)
DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


class Frame(NamedTuple):
    """A batch of consecutive documents and their encoded token ids."""

    doc_ids: np.ndarray
    is_null: np.ndarray
    doc_offsets: np.ndarray
    block_offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> "Frame":
        """Build a frame by encoding the documents' token ids."""
        words, block_offsets = simple8b.encode(token_ids)
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        return cls(
            doc_ids.fill_null(0).to_numpy(), is_null, doc_offsets, block_offsets, words
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Frame":
        """Deserialize a frame, raising ``ValueError`` if the magic bytes or checksum do not match."""
        magic, n_docs, n_blocks, _, checksum = struct.unpack_from(HEADER_FORMAT, data)
        body = memoryview(data)[struct.calcsize(HEADER_FORMAT) :]
        if magic != MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("Not a whole frame of token ids")
        split_points = np.cumsum([n_docs, n_docs, n_docs + 1, n_blocks + 1])
        doc_ids, is_null, *offsets, words = np.split(
            np.frombuffer(body, "<i8"), split_points
        )
        return cls(doc_ids, is_null.astype(bool), *offsets, words.view("<u8"))

    def to_bytes(self) -> bytes:
        """Serialize the frame to its on-disk format."""
        body = b"".join(field.astype("<u8", copy=False) for field in self)
        counts = len(self.doc_ids), len(self.block_offsets) - 1, len(self.words)
        return struct.pack(HEADER_FORMAT, MAGIC, *counts, zlib.crc32(body)) + body

    def documents(self, start: int, stop: int, token_offset: int) -> pa.RecordBatch:
        """Decode the documents at positions ``[start, stop)`` in this frame."""
        offsets = self.doc_offsets[start : stop + 1]
        token_ids = simple8b.decode_range(
            self.words, self.block_offsets, offsets[0], offsets[-1]
        )
        columns = {
            "doc_id": pa.array(self.doc_ids[start:stop], mask=self.is_null[start:stop]),
            "start": token_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                token_ids.astype(ID_TYPE), offsets - offsets[0]
            ).cast(pa.binary()),
        }
        return pa.record_batch(columns)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    workspace: Workspace,
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write to ``folder``, which must be empty.

    A null or empty text is written as just ``end_id``. Null document ids sort last, ties on id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty index and
    no token files. Task retries are idempotent: they overwrite the file with identical content.
    """
    folder = ensure_empty_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = itertools.starmap(Frame.of, encoder.encode_documents(batches, end_id))
        if first_frame := next(frames, None):
            file_name = f"part-{TaskContext.get().partitionId():010d}.s8b"
            with creating(f"{folder}/{file_name}") as file:
                index_entries = [
                    _append_frame(frame, file, file_name)
                    for frame in itertools.chain([first_frame], frames)
                ]
            yield from index_entries

    hashed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    sorted_docs = hashed_docs.orderBy(F.asc_nulls_last("doc_id"), "text_hash")
    with limit_arrow_batch_size(docs.sparkSession):
        frame_metadata = workspace.materialize(
            sorted_docs.mapInArrow(write_partition, FRAME_SCHEMA)
        )
    index = with_exclusive_prefix_sum(
        frame_metadata, ["file", "position"], "n_tokens", "start"
    )
    index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.

    Args:
        between: inclusive ``(min, max)`` range of ``doc_id`` values. Only overlapping frames are
            read, and only the required blocks are decoded.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_input_file(f"{folder}/{entry['file']}") as file:
                frame = Frame.from_bytes(file.read_at(entry["size"], entry["position"]))
            start, stop = 0, len(frame.doc_ids)
            if between:
                doc_ids = frame.doc_ids[~frame.is_null]
                start = np.sum(doc_ids < between[0])
                stop = np.sum(doc_ids <= between[1])
            if start < stop:
                yield frame.documents(start, stop, entry["start"])

    index = spark.read.schema(f"{FRAME_SCHEMA}, start BIGINT").parquet(
        f"{folder}/index"
    )
    if between:
        min_doc_id, max_doc_id = between
        index = index.filter(
            (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
        )
    total_bytes = index.agg(F.sum("size")).first()[0] or 0
    n_partitions = spark.sparkContext.defaultParallelism + math.ceil(
        total_bytes / BYTES_PER_TASK
    )
    return index.repartitionByRange(n_partitions, "start").mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _append_frame(frame: Frame, file: pa.NativeFile, file_name: str) -> pa.RecordBatch:
    position = file.tell()
    size = file.write(frame.to_bytes())
    doc_ids = frame.doc_ids[~frame.is_null].tolist() or [None]
    metadata = {
        "position": position,
        "size": size,
        "n_tokens": frame.doc_offsets[-1],
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
    }
    columns = {
        column: pa.array([value], pa.int64()) for column, value in metadata.items()
    }
    return pa.record_batch({"file": [file_name], **columns})
