"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours throughout the corpus. Words are hashed to a fixed number of rows, so model size
is independent of corpus size. Tokenization is case-sensitive and treats each run of punctuation as
a separate word.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import flatten_list_array, limit_arrow_batch_size
from kerbline.llm.words import PLAIN_WORD_PATTERN, extract_matches

ROWS = 1 << 15
DIMENSIONS = 64
SIGNS = (1, -1, 1, -1)
# Sizes of the pooled feature groups: two vectors and four scalars.
FEATURE_GROUPS = (DIMENSIONS, DIMENSIONS, 1, 1, 1, 1)
# Pooling pads every text with this many neutral words so that very short texts are not outliers.
NEUTRAL_WORDS = 10
WORDS_PER_STEP = 1 << 15


def word_vector_indexes(text: Column | str) -> Column:
    """Hash each word in a text to its row index in the word vector matrix, preserving order."""
    words = extract_matches(text, rf"{PLAIN_WORD_PATTERN}|\p{{Punct}}+")
    return F.transform(
        words, lambda word: F.hash(word).bitwiseAND(ROWS - 1).cast("short")
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn L2-normalized word vectors from adjacent-word co-occurrences in ``docs``.

    Each task pre-aggregates its partition before the shuffle, and at most ``ROWS`` rows are
    collected to the driver.
    """
    dimension_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ROWS, DIMENSIONS), np.int64)
        index_dimensions = _index_vector_dimensions()
        for batch in batches:
            _accumulate_context_vectors(
                sums, index_dimensions, *flatten_list_array(batch["words"])
            )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], names=["row", *dimension_cols]
        )

    schema = ", ".join(f"{name} BIGINT" for name in ["row", *dimension_cols])
    partial_sums = docs.select(word_vector_indexes("text").alias("words")).mapInArrow(
        aggregate_partition, schema
    )
    with limit_arrow_batch_size(docs.sparkSession):
        row_indexes, *sums = (
            partial_sums.groupBy("row").sum(*dimension_cols).toArrow().columns
        )
    context_vectors = np.zeros((ROWS, DIMENSIONS))
    context_vectors[row_indexes.to_numpy()] = np.column_stack(sums)

    # Remove the common component: all words co-occur with the most frequent ones, so it is uninformative.
    common_direction = _l2_normalize(context_vectors.sum(axis=0))
    context_vectors -= np.outer(context_vectors @ common_direction, common_direction)
    index_vectors = np.zeros((ROWS, DIMENSIONS))
    np.put_along_axis(index_vectors, _index_vector_dimensions().T, SIGNS, axis=1)
    return _l2_normalize(
        _l2_normalize(context_vectors) + _l2_normalize(index_vectors)
    ).astype(np.float32)


def pool_word_vectors(vectors: np.ndarray, documents: pa.ListArray) -> np.ndarray:
    """Pool word vectors into one feature row per document, given as a list of word indexes.

    The features are the per-dimension mean and standard deviation of the word vectors, the mean
    similarity of adjacent vectors, the squared norm of the mean, the standard deviation of the
    per-dimension standard deviations, and the log of the padded word count.
    """
    word_indexes, offsets = flatten_list_array(documents)
    sums = np.zeros((len(documents), DIMENSIONS))
    similarity_sums = np.zeros((len(documents), 1))
    sum_squares = np.full_like(sums, NEUTRAL_WORDS / DIMENSIONS)
    for doc_index, (doc_start, doc_end) in enumerate(
        itertools.pairwise(offsets.tolist())
    ):
        for start in range(doc_start, doc_end, WORDS_PER_STEP):
            chunk_with_overlap = vectors.take(
                word_indexes[start : min(start + WORDS_PER_STEP + 1, doc_end)], axis=0
            )
            chunk = chunk_with_overlap[:WORDS_PER_STEP]
            sums[doc_index] += np.einsum("ij->j", chunk)
            sum_squares[doc_index] += np.einsum("ij,ij->j", chunk, chunk)
            similarity_sums[doc_index] += np.einsum(
                "ij,ij->", chunk_with_overlap[:-1], chunk_with_overlap[1:]
            )
    lengths = np.diff(offsets)[:, None] + NEUTRAL_WORDS
    mean = sums / lengths
    stddev = np.sqrt(np.maximum(sum_squares / lengths - mean**2, 0))
    scalar_features = (
        similarity_sums / lengths,
        (mean**2).sum(axis=1),
        stddev.std(axis=1),
        np.log(lengths),
    )
    return np.column_stack([mean, stddev, *scalar_features])


def _index_vector_dimensions() -> np.ndarray:
    """Return the dimension assigned to each sign in each index vector, shaped ``(len(SIGNS), ROWS)``."""
    dimensions = np.tile(np.arange(DIMENSIONS, dtype=np.uint8), (ROWS, 1))
    return (
        np.random.default_rng(0).permuted(dimensions, axis=1)[:, : len(SIGNS)].T.copy()
    )


def _accumulate_context_vectors(
    sums: np.ndarray,
    index_dimensions: np.ndarray,
    word_indexes: np.ndarray,
    offsets: np.ndarray,
) -> None:
    has_previous = np.ones(len(word_indexes) + 1, bool)
    has_previous[offsets] = False
    for start in range(0, len(word_indexes), WORDS_PER_STEP):
        positions = start + np.flatnonzero(has_previous[start : start + WORDS_PER_STEP])
        for targets, neighbours in itertools.permutations(
            [word_indexes[positions - 1], word_indexes[positions]]
        ):
            row_offsets = targets.astype(np.intp) * DIMENSIONS
            for sign, dimensions in zip(SIGNS, index_dimensions):
                np.add.at(
                    sums.reshape(-1), row_offsets + dimensions.take(neighbours), sign
                )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
