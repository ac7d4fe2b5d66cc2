"""Detect license notices with an exact set-similarity join.

A text block matches a template if it contains a given fraction of the template's distinct words.
The join follows Xiao, Wang, Lin and Yu (WWW 2008): words are ordered by corpus frequency, only the
rarest words on each side are joined (prefix filtering), and length and positional filters prune
candidates before the overlap is computed. None of the filters introduces false negatives.
Text is read once, never shuffled, and processed with built-in functions only.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.broadcasting import broadcast_if_small
from kerbline.llm.license_notices import PHRASES, TEMPLATES
from kerbline.llm.words import (
    evaluate_once,
    index_range,
    min_required_overlap,
    null_to_empty,
    plain_words,
)
from kerbline.workspace import Workspace

# A block ends at a blank line or at a line that ends a sentence, so wrapped lines stay together.
BLOCK_DELIMITER = r"\n(?<=[.!?\n]\r?\n)"

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    workspace: Workspace,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = PHRASES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and two sorted arrays of matches for each row of ``docs``.

    ``phrases`` lists the start offset (``word``) and ``label`` of each phrase match. ``notices``
    lists each ``block`` that matches a template, with its ``label`` and ``containment``; all
    matching labels are included, not just the best. Word and block indices are 0-based, and ASCII
    case and punctuation are ignored. Null or empty text yields zero words and empty arrays.
    ``doc_id`` is not used as a key, so null-id and duplicate rows each get their own result.
    """
    spark = docs.sparkSession
    template_sets = _tokenize_labeled_texts(spark, templates).withColumn(
        "words", F.array_distinct("words")
    )
    vocabulary = sorted(
        {word for template in template_sets.collect() for word in template.words}
    )
    features = _extract_text_features(
        F.col("text"), vocabulary, _tokenize_labeled_texts(spark, phrases).collect()
    )
    doc_features = workspace.materialize(
        docs.select("doc_id", F.inline(F.array(features))).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    blocks = doc_features.select("row", F.posexplode("blocks").alias("block", "words"))
    # Only template words are counted, since no other word can contribute to an overlap.
    word_counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    tokens = _to_rarity_ranks(
        sorted(vocabulary, key=lambda word: -word_counts.get(word, 0))
    )
    matches = _match_templates(
        blocks.select("row", "block", tokens.alias("tokens")),
        template_sets.select("label", tokens.alias("template")),
        min_containment,
        workspace,
    )
    best_matches = matches.groupBy("row", "block", "label").agg(
        F.max("containment").alias("containment")
    )
    notices = best_matches.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("block", "label", "containment"))).alias(
            "notices"
        )
    )
    return doc_features.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _tokenize_labeled_texts(
    spark: SparkSession, labeled_texts: LabeledTexts
) -> DataFrame:
    pairs = F.array(
        *(F.struct(F.lit(label), F.lit(text)) for label, text in labeled_texts)
    )
    df = spark.tvf.inline(pairs.cast("ARRAY<STRUCT<label: STRING, text: STRING>>"))
    tokenized = df.select("label", plain_words(F.col("text")).alias("words"))
    return tokenized.filter(F.size("words") > 0)


def _extract_text_features(
    text: Column, vocabulary: Sequence[str], phrases: Sequence[Row]
) -> Column:
    """Extract a struct of the word count, phrase matches and template words in each block."""

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    def build_features(blocks: Column, words: Column) -> Column:
        empty_array = F.array().cast("ARRAY<STRUCT<word: BIGINT, label: STRING>>")
        positions = F.concat(
            empty_array, *(_find_phrase_positions(words, phrase) for phrase in phrases)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(positions).alias("phrases"),
            F.transform(blocks, filter_to_vocabulary).alias("blocks"),
        )

    return evaluate_once(
        F.transform(F.split(null_to_empty(text), BLOCK_DELIMITER), plain_words),
        lambda blocks: evaluate_once(
            F.flatten(blocks), lambda words: build_features(blocks, words)
        ),
    )


def _find_phrase_positions(words: Column, phrase: Row) -> Column:
    def matches_at(start: Column) -> Column:
        conditions = (
            words[start + offset] == word for offset, word in enumerate(phrase.words)
        )
        return functools.reduce(operator.and_, conditions)

    n_starts = F.when(
        F.array_contains(words, phrase.words[0]), F.size(words) - len(phrase.words) + 1
    )
    return F.transform(
        F.filter(index_range(n_starts), matches_at),
        lambda pos: F.struct(
            pos.cast("long").alias("word"), F.lit(phrase.label).alias("label")
        ),
    )


def _to_rarity_ranks(words_by_frequency_desc: Sequence[str]) -> Column:
    """Map ``words`` to ranks, rarest first. Lookups are fast as common words are searched first."""
    vocabulary = F.lit(list(words_by_frequency_desc)).cast("ARRAY<STRING>")
    return F.sort_array(
        F.transform("words", lambda word: F.array_position(vocabulary, word)), asc=False
    )


def _match_templates(
    blocks: DataFrame,
    templates: DataFrame,
    min_containment: float,
    workspace: Workspace,
) -> DataFrame:
    block_size = F.size("tokens")
    template_size = F.size("template")
    min_overlap = F.col("needed")
    templates = templates.withColumn(
        "needed", min_required_overlap(template_size, min_containment)
    )
    template_prefix = F.slice("template", 1, template_size - min_overlap + 1)
    index = templates.select(
        "*", F.posexplode(template_prefix).alias("template_at", "token")
    )

    global_min_overlap = templates.agg(F.min(min_overlap)).first()[0] or 1
    block_prefix = F.slice(
        "tokens", 1, F.greatest(block_size - global_min_overlap + 1, F.lit(0))
    )
    probes = blocks.select("*", F.posexplode(block_prefix).alias("block_at", "token"))

    length_filter = block_size >= min_overlap
    # Positional filter: all shared tokens are at or after the rarest shared token on both sides.
    max_overlap = F.least(
        block_size - F.col("block_at"), template_size - F.col("template_at")
    )
    candidates = probes.join(broadcast_if_small(index, workspace), "token")
    overlap = F.size(F.array_intersect("tokens", "template"))
    verified = candidates.filter(
        length_filter & (max_overlap >= min_overlap) & (overlap >= min_overlap)
    )
    return verified.select(
        "row", "block", "label", (overlap / template_size).alias("containment")
    )
