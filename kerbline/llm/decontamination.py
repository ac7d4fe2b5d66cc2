"""Detect benchmark contamination in documents with a prefix-filtered set-similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span that matches enough of them must contain one of the rarest few, so only that prefix is joined
to the corpus. Candidates are pruned by length and position, then verified word by word. Text is
processed with built-in functions only, and only counts and matches are shuffled unless the
benchmark is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.broadcasting import broadcast_if_small, materialize_with_size
from kerbline.llm.documents import DOCUMENT_KEY, document_key
from kerbline.llm.words import (
    PLAIN_WORD_PATTERN,
    evaluate_once,
    index_range,
    min_required_overlap,
    extract_matches,
    plain_words,
    shingle,
    shingle_starts,
)
from kerbline.operators.joins import lookup_join
from kerbline.workspace import Workspace

# Text is split into overlapping blocks so that exploded rows never copy an entire long document.
BLOCK_WORDS = 256


def find_contaminated_passages(
    docs: DataFrame,
    items: DataFrame,
    workspace: Workspace,
    *,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find every occurrence of a benchmark item's windows in the documents.

    Each row contains the document key, the word span from ``start`` to ``end`` (exclusive), the
    ``item_id``, the window's offset ``item_start`` and the item's window count ``item_windows``.
    Word offsets are 0-based, and ASCII case and punctuation are ignored. Null and empty texts
    never match. Null ids are treated as regular ids, and duplicate rows produce each match once.

    Args:
        items: ``item_id`` and ``text``. An item shorter than ``window_words`` is a single window.
        min_containment: the fraction of a window's shingles that must match at their offsets.
            Values below 1 also match passages with some words substituted.
    """
    windows, _ = materialize_with_size(_item_windows(items, window_words), workspace)
    window_shingles = _window_shingles(
        windows.select("window").distinct(), shingle_words
    )
    shingle_sizes = [
        size for (size,) in window_shingles.select("shingle_words").distinct().collect()
    ]
    doc_shingles = _document_shingles(
        docs, sorted(shingle_sizes) or [shingle_words], window_words
    )

    prefixes = broadcast_if_small(
        _select_rarest_shingles(
            window_shingles,
            _count_shingle_frequencies(doc_shingles, window_shingles, workspace),
            min_containment,
        ),
        workspace,
    )
    # The hashes alone can still be broadcast when the windows are many times too large.
    prefix_tokens = broadcast_if_small(prefixes.select("token").distinct(), workspace)
    candidates = doc_shingles.join(prefix_tokens, "token", "left_semi").join(
        prefixes, "token"
    )

    start = F.col("at") - F.col("offset")
    length = F.size("words")
    in_bounds = candidates.filter(
        (start >= 0) & (start + length <= F.col("block_words"))
    )
    span_words = F.slice(
        "context", F.greatest(start - F.col("context_start"), F.lit(0)) + 1, length
    )
    verified = in_bounds.filter(_count_aligned_shingles(span_words) >= F.col("needed"))

    start_in_doc = (F.col("block_start") + start).cast("long")
    matches = verified.select(
        *DOCUMENT_KEY,
        start_in_doc.alias("start"),
        (start_in_doc + length).alias("end"),
        "window",
    )
    passages = matches.distinct().join(windows, "window").drop("window")
    return materialize_with_size(passages, workspace)[0]


def summarize_contamination(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_contaminated_passages` for each row of ``docs``.

    Each row contains ``doc_id``, ``n_words``, ``n_hit`` (words covered by a passage), the sorted
    ``item_ids`` and ``item_containment``: the largest fraction of an item's windows that match at
    their original offsets within one item-length span. Without passages, the last three are 0,
    empty and 0. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    by_start = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    item_offset = F.col("start") - F.col("item_start")
    by_alignment = Window.partitionBy(
        *DOCUMENT_KEY, "item_id", "item_windows", item_offset
    )
    n_aligned = F.count("*").over(by_alignment)
    passage_stats = passages.withColumns(
        {"newly_hit": newly_covered, "together": n_aligned}
    )
    doc_stats = passage_stats.groupBy(*DOCUMENT_KEY).agg(
        F.sum("newly_hit").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.col("together") / F.col("item_windows")).alias("item_containment"),
    )
    word_counts = docs.select(
        *document_key(),
        F.size(extract_matches("text", PLAIN_WORD_PATTERN)).alias("n_words"),
    )
    return lookup_join(word_counts, doc_stats, DOCUMENT_KEY, nulls_match=True).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("item_containment", F.lit(0.0)).alias("item_containment"),
    )


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = shingle_starts(words, window_words)
        return F.transform(starts, lambda start: shingle(words, start, window_words))

    windowed = items.select(
        "item_id",
        evaluate_once(plain_words(F.col("text")), build_windows).alias("windows"),
    )
    return windowed.select(
        "item_id",
        F.size("windows").alias("item_windows"),
        F.posexplode("windows").alias("item_start", "window"),
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    words = F.col("words")
    shingle_slice = F.slice(words, F.col("offset") + 1, F.col("shingle_words"))
    return (
        windows.withColumn("words", F.split("window", " "))
        .withColumn("shingle_words", F.least(F.size(words), F.lit(shingle_words)))
        .withColumn("offset", F.explode(index_range(_shingle_count())))
        .withColumn("token", F.xxhash64(F.concat_ws(" ", shingle_slice)))
    )


def _shingle_count() -> Column:
    return F.size("words") - F.col("shingle_words") + 1


def _document_shingles(
    docs: DataFrame, shingle_sizes: Sequence[int], window_words: int
) -> DataFrame:
    """Return one row per shingle, with a ``context`` that covers every window containing it."""
    overlap = window_words - 1

    def split_into_blocks(words: Column) -> Column:
        block_indices = index_range(F.ceil(F.size(words) / BLOCK_WORDS).cast("int"))
        return F.transform(
            block_indices,
            lambda i: F.slice(words, i * BLOCK_WORDS + 1, BLOCK_WORDS + overlap),
        )

    keyed_docs = docs.select(*document_key(), "text")
    blocks = keyed_docs.select(
        *DOCUMENT_KEY,
        F.posexplode(
            evaluate_once(plain_words(F.col("text")), split_into_blocks)
        ).alias("number", "block"),
    )
    block, pos = F.col("block"), F.col("at")
    context_start = F.greatest(pos - overlap, F.lit(0))
    tokens = F.array(*(F.xxhash64(shingle(block, pos, size)) for size in shingle_sizes))
    return blocks.withColumn("at", F.explode(index_range(F.size(block)))).select(
        *DOCUMENT_KEY,
        (F.col("number") * BLOCK_WORDS).alias("block_start"),
        F.size(block).alias("block_words"),
        "at",
        F.explode(tokens).alias("token"),
        context_start.alias("context_start"),
        F.slice(block, context_start + 1, 2 * overlap + 1).alias("context"),
    )


def _count_shingle_frequencies(
    doc_shingles: DataFrame, window_shingles: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    benchmark_tokens = broadcast_if_small(
        window_shingles.select("token").distinct(), workspace
    )
    corpus_tokens = doc_shingles.filter(F.col("at") < BLOCK_WORDS).select("token")
    return (
        corpus_tokens.join(benchmark_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, at least one of which is in any match."""
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "token", "offset"
    )
    ranked = window_shingles.join(frequencies, "token", "left").withColumns(
        {
            "rank": F.row_number().over(by_rarity),
            "needed": min_required_overlap(_shingle_count(), min_containment),
        }
    )
    prefix_size = _shingle_count() - F.col("needed") + 1
    return ranked.filter(F.col("rank") <= prefix_size).drop("rank", "count")


def _count_aligned_shingles(span_words: Column) -> Column:
    def shingle_at(words: Column, offset: Column) -> Column:
        return F.slice(words, offset + 1, F.col("shingle_words"))

    def count_matches(words: Column) -> Column:
        offsets = index_range(_shingle_count())
        return F.size(
            F.filter(
                offsets, lambda i: shingle_at(words, i) == shingle_at(F.col("words"), i)
            )
        )

    return evaluate_once(span_words, count_matches)
