"""Test that each pipeline stage removes its injected bad documents and preserves clean ones."""

import zlib

import pytest

import corpus_pipeline
from kerbline.llm.datasets import SCHEMAS, read_text_dataset
from kerbline.llm.queries import BYTE_TOKENIZER
from tests.comparing import to_multiset
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_tokens import encode_whole_texts
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_prose,
    with_conflicting_columns,
)

CLEAN_DOCS = [(100 + n, generate_prose(100 + n, 300)) for n in range(10)] + [
    (None, generate_prose(99, 300))
]
# This low-quality text is synthetic.
LOW_QUALITY_DOC = (
    200,
    "### ".join(generate_prose(200, 300).replace("the ", "the&&& ").split()),
)


@pytest.fixture
def kept_by(spark, frame, medium_data):
    def run_stage(stage, rows: list[tuple]):
        docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows).repartition(2))
        result_df = stage(spark, docs, medium_data)
        assert result_df.dtypes == docs.dtypes
        return to_multiset(result_df.select("doc_id", "text"))

    return run_stage


def test_quality_rules_remove_low_quality_and_short_documents(kept_by):
    valid_length_docs = [
        row for row in EDGE_CASE_DOCS if len((row[1] or "").split()) >= 50
    ]
    actual = kept_by(
        corpus_pipeline.apply_quality_rules,
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, LOW_QUALITY_DOC],
    )
    assert actual == to_multiset(CLEAN_DOCS + valid_length_docs)


def test_classifier_removes_documents_labelled_low_quality(spark, kept_by, medium_data):
    docs, labels = (
        read_text_dataset(spark, medium_data, name) for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").filter("n_chars > 500")
    bad, good = (
        to_multiset(labelled.filter(f"quality = {q}").select("doc_id", "text"))
        for q in (0, 1)
    )
    actual = kept_by(
        corpus_pipeline.apply_quality_classifier, [*good, *bad, *EDGE_CASE_DOCS]
    )
    assert len(actual & good) >= 0.99 * len(good) and len(actual & bad) <= 0.1 * len(
        bad
    )


def test_deduplication_keeps_one_document_per_cluster(kept_by):
    long_text = generate_prose(300, 5000)
    duplicates = [
        CLEAN_DOCS[0],
        CLEAN_DOCS[-1],
        (301, CLEAN_DOCS[1][1].upper()),
        (302, f"{long_text} more"),
        (None, long_text),
    ]
    originals = [*CLEAN_DOCS, (300, long_text), (1, None)]
    actual = kept_by(
        corpus_pipeline.remove_near_duplicates, [*duplicates, *originals, (2, "")]
    )
    assert actual == to_multiset(originals)


def test_removes_documents_containing_benchmark_passages(spark, kept_by, medium_data):
    item = read_text_dataset(spark, medium_data, "benchmark").first().text
    contaminated = [
        (doc_id, f"{generate_prose(400, 500)} {item} end")
        for doc_id in (400, 400, None, 100)
    ]
    actual = kept_by(
        corpus_pipeline.remove_contaminated,
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, *contaminated],
    )
    assert actual == to_multiset(CLEAN_DOCS + EDGE_CASE_DOCS)


def test_pipeline_packs_only_documents_that_pass_every_stage(spark, small_data):
    texts = dict(
        read_text_dataset(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = [
        item.text
        for item in read_text_dataset(spark, small_data, "benchmark").collect()
    ]
    packed = corpus_pipeline.run(spark, small_data).collect()
    retained = [texts[piece.doc_id] for piece in packed if piece.piece == 0]
    assert len(texts) / 2 < len(retained) == len(set(retained))
    assert not any(
        len(t.split()) < 50 or "###" in t or any(i in t for i in items)
        for t in retained
    )

    token_bytes = dict(
        zip(texts, encode_whole_texts(BYTE_TOKENIZER, list(texts.values())))
    )
    for piece in packed:
        piece_bytes = token_bytes[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(piece_bytes)
    assert count_gapless_sequences(packed, 1024) < len(packed)


def test_empty_datasets_pass_through_every_stage(spark, frame, tmp_path):
    for dataset, schema in SCHEMAS.items():
        frame(schema).write.parquet(f"{tmp_path}/{dataset}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
