"""Pack tokenized documents into fixed-length sequences with bulk-synchronous best-fit bin packing.

Each iteration sorts the pending pieces together with the gaps (each sequence's free capacity) by
descending size. Conceptually, a scan in that order pushes each gap onto a stack and each piece
pops the top one: the smallest gap that fits and is not taken by a higher-ranked piece. The stack
is never materialized. Its height is a prefix sum, and each piece is assigned the preceding gap at
the same height. Gap sizes are then updated, and unassigned pieces carry over to the next
iteration. About seven iterations pack a corpus of any size to within a fraction of a percent of
sequential best-fit decreasing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_array,
    segment_positions,
    lengths_to_offsets,
    limit_arrow_batch_size,
)
from kerbline.llm.ordering import with_exclusive_prefix_sum
from kerbline.llm.tokenizing import TextEncoder
from kerbline.workspace import Workspace

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"

# A piece is large if fewer than this many fit in a sequence. Large pieces are assigned first.
LARGE_FIT = 4
# Extra pieces a gap may accept per iteration, beyond its even share of the pending pieces.
SPARE_SLOTS = 8
ROWS_PER_TASK = 1_000_000


def tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each row contains ``doc_id``,
    the ``piece`` index, its ``start`` offset in the document, its ``length`` and its token ``ids``
    as little-endian uint32. Null or empty text yields only ``eos_id``. Rows with a null id and
    duplicate rows are processed like any other.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in encoder.encode_documents(
            batches, eos_id
        ):
            full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_indices = np.repeat(np.arange(len(doc_ids)), full_pieces + 1)
            piece_indices = segment_positions(full_pieces + 1)
            lengths = np.where(piece_indices == 0, remainder[doc_indices] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split_batches, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int, workspace: Workspace) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Only ``length`` is used, and it must be between 1 and ``capacity``. Other columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. Ties in length are
    broken by input order, and duplicate rows are packed separately. Empty input returns no rows.
    """
    with_ids = pieces.select(F.struct("*"), F.monotonically_increasing_id()).toDF(
        "row", "piece_id"
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized = workspace.materialize(with_ids)
    # Each state row is a pending piece, a sequence's gap or, if both ids are set, an assignment.
    piece_id = F.col("piece_id")
    sequence_id = F.col("sequence_id")
    state = materialized.select(
        piece_id,
        F.lit(None).cast("long").alias("sequence_id"),
        F.col("row.length").cast("long").alias("size"),
    )
    assigned = state.limit(0)
    n_sequences = 0
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    while True:
        pending = state.filter(sequence_id.isNull())
        gaps = state.filter(piece_id.isNull())
        piece_counts, gap_counts = _count_by_size(pending.union(gaps), capacity)
        if not piece_counts.any():
            break
        n_new = _min_new_sequences(piece_counts, gap_counts)
        new_ids = pieces.sparkSession.range(n_sequences, n_sequences + n_new)
        gaps = gaps.union(new_ids.select(F.lit(None), "id", F.lit(capacity)))
        gap_counts[capacity] += n_new
        n_sequences += n_new
        # The state shrinks with each iteration, so it needs fewer tasks and files.
        n_partitions = (
            parallelism + int(piece_counts.sum() + gap_counts.sum()) // ROWS_PER_TASK
        )
        assignments = _assign_pieces_to_slots(
            pending, _expand_gaps_to_slots(gaps, piece_counts, gap_counts)
        ).coalesce(n_partitions)
        state = workspace.materialize(
            _apply_assignments(assignments, gaps).coalesce(n_partitions)
        )
        assigned = assigned.union(
            state.filter(piece_id.isNotNull() & sequence_id.isNotNull())
        )

    end_offset = F.sum("size").over(
        Window.partitionBy(sequence_id).orderBy(F.desc("size"), piece_id)
    )
    positions = assigned.select(
        piece_id, sequence_id, (end_offset - F.col("size")).alias("offset")
    )
    row = (
        F.col("row")
        .withField("sequence_id", sequence_id)
        .withField("offset", F.col("offset"))
    )
    return (
        materialized.join(positions, "piece_id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and source ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of piece sizes and gap sizes."""
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    counts = np.zeros((2, capacity + 1), np.int64)
    by_size = state.groupBy(F.isnull("piece_id"), size).count()
    for is_gap, valid_size, count in by_size.coalesce(1).collect():
        if valid_size is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        counts[int(is_gap), valid_size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, to avoid over-allocating.

    For each size, pieces at least that large need enough slots of that size and enough total
    capacity. While large pieces are pending, only the largest size class is considered, since
    opening sequences early would spread those pieces across too many sequences.
    """

    def suffix_sums(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    gaps_at_least = suffix_sums(gap_counts)
    slot_counts = np.array([gaps_at_least[size::size].sum() for size in sizes])
    pieces_per_sequence = capacity // sizes
    slot_bounds = -(
        (slot_counts - suffix_sums(piece_counts)[sizes]) // pieces_per_sequence
    )
    if pieces_per_sequence[-1] < LARGE_FIT:
        return int(
            slot_bounds[pieces_per_sequence == pieces_per_sequence[-1]].max(initial=0)
        )
    capacity_deficit = suffix_sums(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    return int(max(slot_bounds.max(initial=0), -(-capacity_deficit // capacity)))


def _expand_gaps_to_slots(
    gaps: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Explode each usable gap into one slot, or several if that many pieces are certain to fit."""
    sizes = np.flatnonzero(piece_counts)
    min_size, max_size = int(sizes[0]), int(sizes[-1])
    max_slots = SPARE_SLOTS + int(piece_counts.sum() // gap_counts[max_size:].sum())
    n_slots = F.greatest(
        F.lit(1), F.least(F.floor(F.col("size") / max_size), F.lit(max_slots))
    )
    exploded_size = F.explode(F.array_repeat("size", n_slots.cast("int")))
    return gaps.filter(F.col("size") >= min_size).withColumn("size", exploded_size)


def _assign_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each pending piece with the ``sequence_id`` of its slot, or null if unassigned."""
    is_slot = F.isnull("piece_id")
    order_by = [F.desc("size"), F.asc_nulls_first("piece_id"), F.asc("sequence_id")]
    events = pending.union(slots).withColumn("rise", F.when(is_slot, 1).otherwise(-1))
    with_height = with_exclusive_prefix_sum(events, order_by, "rise", "height")
    # Each size crosses a stack level at most once per direction, bounding the window partitions.
    stack_level = F.col("height") + is_slot.cast("long")
    slot_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy(stack_level).orderBy(*order_by)
    )
    return with_height.select(
        "piece_id", slot_sequence_id.alias("sequence_id"), "size"
    ).filter(~is_slot)


def _apply_assignments(assignments: DataFrame, gaps: DataFrame) -> DataFrame:
    """Compute the next state, subtracting each assigned piece from its gap in the same pass."""
    piece = F.struct("piece_id", "sequence_id", "size")
    null_piece_id = F.lit(None).cast("long").alias("piece_id")
    gap_delta = F.struct(null_piece_id, "sequence_id", (-F.col("size")).alias("size"))
    rows = F.when(F.isnull("sequence_id"), F.array(piece)).otherwise(
        F.array(piece, gap_delta)
    )
    grouped = (
        assignments.select(F.inline(rows))
        .union(gaps)
        .groupBy("piece_id", "sequence_id")
    )
    return grouped.agg(F.sum("size").alias("size")).filter(F.col("size") > 0)
