"""Test per-word encoding against ``tokenizers``, and Simple-8b and token file round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm import simple8b, tokenizing
from kerbline.llm.datasets import read_text_dataset, get_tokenizer_path
from kerbline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_contents
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokenizing import TextEncoder
from kerbline.session import overriding

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ᠎  　﻿.,'!7aZéΣİ×ก中😀́",
    *["?", ";", ":", "÷", "ß", " likeness-a-of-both-ends", " likeness-b-of-both-ends"],
    *["  ", "\n\n", "'s", "'re", "the", " the", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def encode_whole_texts(tokenizer_name: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def compute_expected_token_stream(docs: list[tuple]) -> list[tuple]:
    encoded_texts = encode_whole_texts(WORD_TOKENIZER, [text for _, text in docs])
    start_offsets = np.cumsum([0, *map(len, encoded_texts)]) // 4
    return [
        (doc[0], start, len(ids) // 4, ids)
        for doc, start, ids in zip(docs, start_offsets, encoded_texts)
    ]


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_whole_text_encoding_when_cache_overflows(
    spark, monkeypatch, file, by_word
):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 3000)
    encoder = TextEncoder(spark, get_tokenizer_path(file), by_word=by_word)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file))

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[start:stop].tolist() == expected

    assert_matches_tokenizer()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=12),
    st.randoms(),
)
def test_simple8b_round_trips_with_full_and_range_decoding(runs, rng):
    pattern = [rng.getrandbits(64) for _ in range(7)]
    values = [
        pattern[i % 7] >> 64 - bit_width
        for bit_width, count in runs
        for i in range(count)
    ]
    words, offsets = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words).tolist() == values
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert (
        simple8b.decode_range(words, offsets, start, stop).tolist()
        == values[start:stop]
    )


def test_simple8b_uses_densest_packing():
    values = [0] * 120 + [1] * 60 + [2**15 - 1] * 4 + [2**15, 0, 0] + [2**60 + 5]
    words, offsets = simple8b.encode(np.array(values, np.uint64))
    payload_mask = 2**60 - 1
    expected = [
        1 << 60,
        2 << 60 | payload_mask,
        12 << 60 | payload_mask,
        13 << 60 | 2**15,
        15 << 60 | 5,
        1,
    ]
    assert (words.tolist(), offsets.tolist()) == (expected, [0, 6])


def test_edge_case_corpus_round_trips_across_multiple_token_files(
    spark, corpus, workspace, tmp_path
):
    output_dir = str(tmp_path / "with space")
    encoder = TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with overriding(spark, small_batch_conf):
        write_token_files(corpus, output_dir, encoder, 2, workspace)
    sorted_df = corpus.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    expected = compute_expected_token_stream(
        sorted_df.select("doc_id", "text").collect()
    )
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    expected_in_range = [row for row in expected if row[0] in range(130, 171)]
    assert (
        sorted(read_token_files(spark, output_dir, between=(130, 170)).collect())
        == expected_in_range
    )

    with pytest.raises(FileExistsError):
        write_token_files(corpus, output_dir, encoder, 2, workspace)
    first_file, *other_files = sorted(Path(output_dir).glob("*.s8b"))
    assert other_files
    # Simulate file corruption by zeroing the last 8 bytes.
    first_file.write_bytes(first_file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match="Not a whole frame"):
        read_token_files(spark, output_dir).collect()


def test_query_reports_checksums_in_doc_id_order(spark, small_data):
    docs = sorted(
        read_text_dataset(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in compute_expected_token_stream(docs)
    ]
    assert sorted(token_file_contents(spark, small_data).collect()) == expected


def test_empty_input_returns_no_rows(spark, no_docs, workspace):
    output_dir = workspace.path("tokens")
    encoder = TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    write_token_files(no_docs, output_dir, encoder, 2, workspace)
    assert read_token_files(spark, output_dir).isEmpty()
