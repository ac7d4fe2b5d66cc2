"""Test text metrics against a Python reference, and the label model on votes of known accuracy."""

import itertools
import math
import re
from collections import Counter

import pytest

from kerbline.llm.datasets import read_text_dataset
from kerbline.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    PRIOR_GOOD_SHARE,
    fit_label_model,
)
from kerbline.llm.quality_rules import evaluate_quality_rules
from kerbline.llm.queries import quality_rule_verdicts
from tests.comparing import to_multiset
from tests.llm.texts import DOCS_SCHEMA, generate_prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_python_reference_on_edge_case_corpus(
    corpus, corpus_rows, frame, workspace
):
    repetitive_rows = [
        (7, "a a a a"),
        (8, "a a a"),
        (9, "a b c x a b c\n \n \nx\nx\nx\r\n"),
    ]
    docs_df = corpus.unionByName(
        frame(DOCS_SCHEMA, *repetitive_rows), allowMissingColumns=True
    )
    verdicts = evaluate_quality_rules(docs_df, workspace)
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in corpus_rows + repetitive_rows
    ]
    assert to_multiset(
        verdicts.rows.select("document.doc_id", *METRIC_COLUMNS)
    ) == to_multiset(expected)
    for row in verdicts.rows.drop("document").collect():
        assert row.good_probability == pytest.approx(
            verdicts.model.posterior(tuple(row.votes))
        )
        assert row.kept == (not row.base_failed and row.good_probability >= 0.5)
    assert verdicts.kept_documents().columns == docs_df.columns


def test_keeps_document_with_one_bad_vote_and_drops_with_several(
    corpus, frame, workspace
):
    repetitive_text = generate_prose(5, 200).replace("\n", "\nAmen.\n")
    all_caps_text = "!! ".join(generate_prose(6, 200).upper().split())
    docs_df = corpus.select("doc_id", "text").union(
        frame(DOCS_SCHEMA, (7, repetitive_text), (8, all_caps_text))
    )
    verdicts_df = evaluate_quality_rules(docs_df, workspace).rows.filter(
        "document.doc_id IN (7, 8)"
    )
    repetitive_row, all_caps_row = verdicts_df.orderBy("document.doc_id").collect()
    assert repetitive_row.votes.repeated_lines == BAD and repetitive_row.kept
    assert not all_caps_row.base_failed and not all_caps_row.kept


def test_verdicts_match_unseen_labels(spark, medium_data):
    verdicts_df = quality_rule_verdicts(spark, medium_data).filter("n_words >= 50")
    labelled_rows = verdicts_df.join(
        read_text_dataset(spark, medium_data, "labels"), "doc_id"
    ).collect()
    assert (
        sum(row.kept == bool(row.quality) for row in labelled_rows)
        >= 0.99 * len(labelled_rows)
        > 0
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    accuracy_on_good = (0.97, 0.9, 0.7, 0.95, 0.85)
    accuracy_on_bad = (0.8, 0.6, 0.9, 0.7, 0.75)

    def likelihood(votes: tuple, true_label: int, accuracies: tuple) -> float:
        return math.prod(
            (
                0.2
                if vote == ABSTAIN
                else 0.8 * (accuracy if vote == true_label else 1 - accuracy)
            )
            for vote, accuracy in zip(votes, accuracies)
        )

    vote_counts = {
        votes: round(
            1e7
            * (
                0.6 * likelihood(votes, GOOD, accuracy_on_good)
                + 0.4 * likelihood(votes, BAD, accuracy_on_bad)
            )
        )
        for votes in itertools.product((GOOD, ABSTAIN, BAD), repeat=5)
    }
    model = fit_label_model(vote_counts, 5, prior_weight=1e-6)
    assert model.good_share == pytest.approx(0.6, abs=0.001)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.001)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.001)
    scaled_counts = {votes: 1024 * count for votes, count in vote_counts.items()}
    assert fit_label_model(scaled_counts, 5) == fit_label_model(vote_counts, 5)


def test_empty_input_returns_no_rows_and_falls_back_to_prior(no_docs, workspace):
    verdicts = evaluate_quality_rules(no_docs, workspace)
    assert verdicts.rows.isEmpty()
    assert verdicts.model.good_share == pytest.approx(PRIOR_GOOD_SHARE)
