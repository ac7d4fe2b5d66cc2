"""Format conversations for training, with loss masks, attachments and token counts."""

import hashlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.chat_parts import ChatTemplate, Flattener, parse_part
from kerbline.llm.words import null_to_empty

SEGMENT_SCHEMA = """
    conv_id BIGINT, stretch BIGINT, segment BIGINT, text STRING, n_turns BIGINT, n_tokens BIGINT,
    loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,
    attachments ARRAY<STRUCT<
        kind: STRING, number: INT, uri: STRING, start: BIGINT, end: BIGINT, n_tokens: BIGINT
    >>
"""
DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_tokens BIGINT, n_attachments BIGINT
"""
ROWS_PER_BATCH = 2000
CHARS_PER_BATCH = 4 << 20

Record = dict[str, Any]


def text_to_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text").alias("kind"), null_to_empty(text).alias("text"))
    )


def format_chats(
    turns: DataFrame,
    count_tokens: Callable[[Sequence[str]], Sequence[int]],
    template: ChatTemplate = ChatTemplate(),
    *,
    stretch_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format each conversation as one ``SEGMENT_SCHEMA`` row, or several if it is oversized.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and content. Duplicate
    rows are kept as separate turns. A null role, text or parts array is treated as empty, and an
    attachment of unknown size gets the minimum size. All rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with a ``kind``
            and whichever other fields of ``chat_parts.PART_TYPE`` are needed.
        count_tokens: returns the token count of each text in a batch, e.g. ``TextEncoder.count``.
        stretch_turns: turn numbers per ``stretch``, a chunk that a task formats independently.
        segment_chars: character count at which a ``segment`` stops accepting more turns.
    """
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _iter_segments(_iter_records(batches), template, segment_chars)
        for batch in _batch_segments(segments):
            counts = iter(
                count_tokens([text for row in batch for text in row["plain_texts"]])
            )
            for row in batch:
                row["n_tokens"] += sum(
                    itertools.islice(counts, len(row["plain_texts"]))
                )
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    chunk_id = F.expr(f"greatest(turn, 0) DIV {stretch_turns}")
    keyed_turns = turns.select(
        F.col("conv_id").cast("long"),
        chunk_id.alias("stretch"),
        "turn",
        null_to_empty("role").alias("role"),
        "parts",
    )
    sorted_turns = keyed_turns.repartition("conv_id", "stretch").sortWithinPartitions(
        *keyed_turns.columns
    )
    return sorted_turns.mapInArrow(format_partition, schema)


def digest_chats(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return one ``DIGEST_SCHEMA`` row for each.

    ``turns_sha256`` hashes the role and content of each turn, each followed by a newline. The
    ``loss`` columns cover the unescaped text in the loss spans. Hashing is sequential, so a single
    task processes each conversation, one segment at a time.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(
            _iter_records(batches), key=itemgetter("conv_id")
        )
        digests = (
            {"conv_id": key, **_digest(rows, template)} for key, rows in conversations
        )
        for batch in itertools.batched(digests, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), arrow_schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "segment"
    )
    return sorted_segments.mapInArrow(digest_partition, schema)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _iter_segments(
    turns: Iterable[Record], template: ChatTemplate, max_chars: int
) -> Iterator[Record]:
    for (conv_id, chunk_id), rows in itertools.groupby(
        turns, key=itemgetter("conv_id", "stretch")
    ):
        for segment_index, first_row in enumerate(rows):
            flattener = Flattener(template)
            for row in itertools.chain([first_row], rows):
                parts = [parse_part(part) for part in row["parts"] or () if part]
                flattener.add_turn(row["role"], parts)
                if flattener.length >= max_chars:
                    break
            yield {
                "conv_id": conv_id,
                "stretch": chunk_id,
                "segment": segment_index,
                "text": flattener.text,
                "n_turns": flattener.n_turns,
                "n_tokens": flattener.fixed_tokens,
                "loss_spans": flattener.loss_spans,
                "attachments": flattener.attachments,
                "plain_texts": flattener.plain_texts,
            }


def _batch_segments(segments: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_chars = [], 0
    for segment in segments:
        batch.append(segment)
        batch_chars += len(segment["text"])
        if batch_chars >= CHARS_PER_BATCH or len(batch) >= ROWS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _digest(segments: Iterable[Record], template: ChatTemplate) -> Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(loss_chars=0)
    for segment in segments:
        for role, content in template.parse(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
