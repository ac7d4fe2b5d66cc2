"""Test that packing keeps each token once and uses about as few sequences as sequential best fit."""

import bisect
import random
from collections import defaultdict

import pytest

from kerbline.llm.datasets import get_tokenizer_path
from kerbline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from kerbline.llm.queries import BYTE_TOKENIZER
from kerbline.llm.tokenizing import TextEncoder
from kerbline.session import overriding
from tests.comparing import to_multiset
from tests.llm.test_tokens import encode_whole_texts


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_round_trips_edge_case_corpus(spark, corpus, corpus_rows, workspace):
    pieces_df = tokenize_and_split(
        corpus, TextEncoder(spark, get_tokenizer_path(BYTE_TOKENIZER)), 256, 2
    )
    packed_df = workspace.materialize(pack_pieces(pieces_df, 256, workspace))
    expected = []
    encoded_texts = encode_whole_texts(
        BYTE_TOKENIZER, [text for _, text in corpus_rows]
    )
    for (doc_id, _), ids in zip(corpus_rows, encoded_texts):
        end_offsets = range(len(ids), 0, -4 * 256)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece_index, start // 4, (end - start) // 4, ids[start:end])
            )
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert to_multiset(
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset :][: 4 * piece.length],
        )
        for sequence in sequences
        for piece in sequence.pieces
    ) == to_multiset(
        (doc_id, piece_index, ids) for doc_id, piece_index, _, _, ids in expected
    )
    assert count_gapless_sequences(packed_df.collect(), 256) == len(sequences)
    assert len(sequences) <= count_best_fit_bins([row[3] for row in expected], 256) + 1


def test_tied_lengths_across_partitions_pack_close_to_sequential_best_fit(
    spark, frame, workspace
):
    rng = random.Random(2)
    lengths = [1] * 1000 + [
        min(100, 1 + int(rng.lognormvariate(3.3, 0.7))) for _ in range(2000)
    ]
    rows = [(length, "kept", "kept", "replaced") for length in lengths]
    pieces_df = frame("length INT, size STRING, piece_id STRING, offset STRING", *rows)
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with overriding(spark, small_batch_conf):
        packed_rows = pack_pieces(pieces_df, 100, workspace).collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(
        row[:3] for row in rows
    )
    assert count_gapless_sequences(packed_rows, 100) <= 1.005 * count_best_fit_bins(
        lengths, 100
    )


def test_assigns_piece_to_best_fit_sequence(frame, workspace):
    pieces_df = frame("length INT", (6,), (7,), (8,), (3,), (2,))
    sequence_by_length = {
        row.length: row.sequence_id
        for row in pack_pieces(pieces_df, 10, workspace).collect()
    }
    assert (sequence_by_length[3], sequence_by_length[2]) == (
        sequence_by_length[7],
        sequence_by_length[8],
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, workspace, length):
    with pytest.raises(ValueError, match="1 pieces have no length between 1 and 10"):
        pack_pieces(frame("length INT", (5,), (length,)), 10, workspace)
