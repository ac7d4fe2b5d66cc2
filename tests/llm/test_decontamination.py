"""Test the filtered decontamination join against a brute-force sliding-window search."""

import random
import re

import pytest

from kerbline.llm import broadcasting
from kerbline.llm.decontamination import (
    BLOCK_WORDS,
    summarize_contamination,
    find_contaminated_passages,
)
from kerbline.llm.queries import benchmark_overlap
from kerbline.llm.queries_sql import BENCHMARK_OVERLAP
from kerbline.session import overriding
from tests.comparing import assert_same_result, to_multiset, connect_duckdb
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
MATCH_COLUMNS = ("doc_id", "start", "end", "item_id", "item_start")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_matches_brute_force(
    text: str | None, items: list[tuple], window_words: int, wrong: int = 0
) -> set[tuple]:
    words, matches = tokenize_words(text), set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        length = min(window_words, len(item_words))
        for item_start in range(len(item_words) - length + 1) if length else ():
            window = item_words[item_start : item_start + length]
            for start in range(len(words) - length + 1):
                span = words[start : start + length]
                if (
                    span == window
                    or wrong
                    and sum(map(str.__ne__, span, window)) <= wrong
                ):
                    matches.add((start, start + length, item_id, item_start))
    return matches


def test_benchmark_overlap_matches_reference_sql(spark, small_data):
    result = benchmark_overlap(spark, small_data).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_result(
        result, connect_duckdb(small_data).sql(BENCHMARK_OVERLAP).to_arrow_table()
    )


def test_finds_matches_for_edge_cases_short_items_and_block_boundaries(
    frame, workspace
):
    passage = generate_prose(7, 14)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, "two, WORDS"),
        (2, "École"),
        (3, None),
    ]
    items += [
        (4, "..."),
        (5, " ".join(tokenize_words(generate_prose(2, 80))[5:20])),
        (None, generate_prose(1, 10)),
    ]
    boundary_offsets = range(BLOCK_WORDS - 15, BLOCK_WORDS + 2)
    docs = EDGE_CASE_DOCS + [
        (100 + n, f"{generate_prose(8, n)} {passage.upper()}") for n in boundary_offsets
    ]
    docs += [
        (7, generate_prose(7, 9)),
        (8, f"{generate_prose(7, 11)} x {' '.join(tokenize_words(passage)[3:])}"),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, *docs).repartition(2))
    actual = summarize_contamination(
        docs_df,
        find_contaminated_passages(docs_df, frame(ITEMS_SCHEMA, *items), workspace),
    ).collect()

    def compute_expected_summary(text: str | None) -> tuple:
        matches = find_matches_brute_force(text, items, 10)
        matched_indices = {
            index for start, end, *_ in matches for index in range(start, end)
        }
        return (
            len(tokenize_words(text)),
            len(matched_indices),
            tuple(sorted({match[2] for match in matches} - {None})),
        )

    assert to_multiset(
        (*row[:3], tuple(row.item_ids)) for row in actual
    ) == to_multiset((doc_id, *compute_expected_summary(text)) for doc_id, text in docs)
    containment = {row.doc_id: row.item_containment for row in actual}
    assert [containment[doc_id] for doc_id in (7, 8, 100 + BLOCK_WORDS)] == [
        0,
        2 / 5,
        1,
    ]


@pytest.mark.parametrize("max_broadcast", [broadcasting.MAX_BROADCAST_BYTES, 0])
def test_lower_containment_threshold_finds_all_matches(
    spark, frame, workspace, monkeypatch, max_broadcast
):
    monkeypatch.setattr(broadcasting, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(0)
    docs = [
        (n, " ".join(rng.choices("aaabbcd", k=rng.randint(0, 300)))) for n in range(12)
    ]
    items = [(n, " ".join(rng.choices("aaabbcd", k=8))) for n in range(4)]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        options = {"window_words": 5, "shingle_words": 1, "min_containment": 0.8}
        actual = find_contaminated_passages(
            frame(DOCS_SCHEMA, *docs), frame(ITEMS_SCHEMA, *items), workspace, **options
        )
    expected = [
        (n, *match)
        for n, text in docs
        for match in find_matches_brute_force(text, items, 5, wrong=1)
    ]
    assert expected and to_multiset(actual.select(*MATCH_COLUMNS)) == to_multiset(
        expected
    )


def test_matches_very_long_item_in_full(frame, workspace):
    item = generate_prose(11, 60_000)
    docs = frame(DOCS_SCHEMA, (1, f"before {item} after"))
    summary = summarize_contamination(
        docs,
        find_contaminated_passages(docs, frame(ITEMS_SCHEMA, (5, item)), workspace),
    )
    assert summary.collect() == [(1, 60_002, 60_000, [5], 1.0)]


def test_empty_benchmark_or_corpus_returns_no_matches(frame, no_docs, workspace):
    docs = frame(DOCS_SCHEMA, (1, "a b"))
    summary = summarize_contamination(
        docs, find_contaminated_passages(docs, frame(ITEMS_SCHEMA), workspace)
    )
    assert summary.collect() == [(1, 2, 0, [], 0.0)]
    passages = find_contaminated_passages(
        no_docs, frame(ITEMS_SCHEMA, (1, "a b")), workspace
    )
    assert summarize_contamination(no_docs, passages).isEmpty()
