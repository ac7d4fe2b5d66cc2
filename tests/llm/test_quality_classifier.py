"""Test the quality classifier, including its accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import quality_classifier, random_indexing
from kerbline.llm.datasets import read_text_dataset
from kerbline.llm.network import fit_temperature, fit_network
from kerbline.llm.quality_classifier import fit_classifier, is_held_out
from kerbline.llm.queries import quality_scores
from kerbline.llm.random_indexing import (
    learn_word_vectors,
    pool_word_vectors,
    word_vector_indexes,
)
from tests.llm.texts import DOCS_SCHEMA

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_predicts_held_out_labels(spark, medium_data):
    labels_df = read_text_dataset(spark, medium_data, "labels")
    rows = (
        quality_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        is_correct = [
            row.predicted == quality for row in rows if row.quality == quality
        ]
        assert np.mean(is_correct) >= min_recall
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_scores_ignore_held_out_labels_and_extra_columns(spark, small_data, tmp_path):
    docs_df, labels_df = (
        read_text_dataset(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    baseline_scores, rerun_scores = (
        dict(quality_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_data, str(tmp_path))
    )
    assert rerun_scores == pytest.approx(baseline_scores)


def test_caps_training_sample_and_scores_edge_case_corpus(
    corpus, frame, workspace, monkeypatch
):
    sample_sizes = []

    def fit_network_spy(features, labels, groups):
        sample_sizes.append(len(labels))
        return fit_network(features, labels, groups)

    monkeypatch.setattr(quality_classifier, "fit_network", fit_network_spy)
    edge_case_labels = [(None, 1), (1, 0), (2, None), (4, 1), (4, 1), (4, 0), (99, 1)]
    labels_df = frame(
        LABELS_SCHEMA, *edge_case_labels, *((doc_id, 1) for doc_id in range(100, 140))
    )
    classifier = fit_classifier(corpus, labels_df, workspace, max_training_rows=30)
    rows = corpus.select("text", classifier.score("text").alias("score")).collect()
    assert sample_sizes == [30]
    assert len(rows) == corpus.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.ptp([row.score for row in rows if not (row.text or "").strip()]) < 1e-9


def test_scores_default_to_one_half_without_training_data(frame, no_docs, workspace):
    score_col = fit_classifier(no_docs, frame(LABELS_SCHEMA), workspace).score("text")
    assert frame(DOCS_SCHEMA, (1, "a b"), (2, None)).select(score_col).collect() == [
        (0.5,),
        (0.5,),
    ]
    assert no_docs.select(score_col).isEmpty()


def test_words_with_same_context_have_similar_vectors(frame):
    texts = [
        "my cat purrs",
        "my kitten purrs",
        "one train leaves",
        *["so it goes on"] * 20,
    ]
    vectors = learn_word_vectors(frame(DOCS_SCHEMA, *enumerate(texts)))
    (word_indexes,) = (
        frame(DOCS_SCHEMA, (1, "cat kitten train"))
        .select(word_vector_indexes("text"))
        .first()
    )
    cat, kitten, train = vectors[word_indexes]
    assert cat @ kitten > cat @ train + 0.2


def test_batched_pooling_matches_single_pass(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(10, random_indexing.DIMENSIONS))
    documents = pa.array([[1, 2, 3, 4, 5, 6, 7], [], [9]])
    single_pass = pool_word_vectors(vectors, documents)
    monkeypatch.setattr(random_indexing, "WORDS_PER_STEP", 3)
    assert pool_word_vectors(vectors, documents) == pytest.approx(single_pass)
    padded_mean = vectors[1:8].sum(axis=0) / (7 + random_indexing.NEUTRAL_WORDS)
    assert single_pass[0, : random_indexing.DIMENSIONS] == pytest.approx(padded_mean)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:1500], labels[:1500], [1, 1])
    assert np.mean((network.probabilities(points[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
