"""Test the filtered join against a brute-force comparison of every block with every template."""

import random
from fractions import Fraction

import pytest

from kerbline.llm.license_notices import PHRASES
from kerbline.llm.licenses import scan_licenses
from kerbline.llm.queries import license_findings
from tests.comparing import to_multiset
from tests.llm.test_decontamination import tokenize_words
from tests.llm.texts import DOCS_SCHEMA


@pytest.mark.parametrize("threshold", ["0.3", "0.8"])
def test_filtered_join_matches_brute_force(frame, workspace, threshold):
    rng = random.Random(1)

    def random_words(max_words: int) -> list[str]:
        return rng.choices(
            "abcdefghijklmnop", range(1, 17), k=rng.randint(1, max_words)
        )

    templates = {f"t{i}": set(random_words(14)) | set("mnop") for i in range(8)}
    docs = [[random_words(25) + ["z"] for _ in range(5)] for _ in range(40)]
    docs_df = frame(
        DOCS_SCHEMA,
        *((doc_id, ".\n".join(map(" ".join, doc))) for doc_id, doc in enumerate(docs)),
    )
    template_texts = [(label, " ".join(words)) for label, words in templates.items()]
    scanned_df = scan_licenses(docs_df, workspace, template_texts, [], float(threshold))
    expected = [
        (doc_id, block_index, label, float(containment))
        for doc_id, doc in enumerate(docs)
        for block_index, block in enumerate(doc)
        for label, words in templates.items()
        if (containment := Fraction(len(words & set(block)), len(words)))
        >= Fraction(threshold)
    ]
    assert expected and to_multiset(
        scanned_df.selectExpr("doc_id", "inline(notices)")
    ) == to_multiset(expected)


def test_finds_phrases_in_edge_case_corpus(corpus, corpus_rows, workspace):
    def find_phrase_matches(words: list[str]) -> tuple:
        return tuple(
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        )

    expected = [
        (doc_id, len(words), find_phrase_matches(words))
        for doc_id, text in corpus_rows
        for words in [tokenize_words(text)]
    ]
    scanned_rows = scan_licenses(corpus, workspace).collect()
    assert any(row.phrases for row in scanned_rows)
    assert to_multiset(
        (*row[:2], tuple(row.phrases)) for row in scanned_rows
    ) == to_multiset(expected)


def test_license_findings_match_hand_computed_results(spark, frame, tmp_path):
    wrapped_notice = "Redistribution and use in source and\nbinary form, with or without modification,\n"
    frame(
        DOCS_SCHEMA,
        (1, "See CC BY-NC. All rights.\nRESERVED, cc by"),
        (
            2,
            wrapped_notice
            + "are allowed provided that the following conditions are met.",
        ),
        (3, "Mit dir.\nLicensed under the Apache License."),
        (4, None),
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(license_findings(spark, str(tmp_path)).collect()) == [
        (1, 9, 3, 1, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 21, 0, None, None, "", "bsd", 17 / 19),
        (3, 7, 0, None, None, "", "apache", 1.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_no_rows(no_docs, workspace):
    assert scan_licenses(no_docs, workspace).isEmpty()
