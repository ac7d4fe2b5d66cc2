"""Text quality scoring with pooled random-indexing vectors and a small calibrated network.

Word vectors are learned from the full corpus, and the network is trained on a bounded sample of
labelled rows. Scoring reads each full text once and requires no shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.broadcasting import broadcast_if_small
from kerbline.llm.network import Network, fit_network
from kerbline.llm.random_indexing import (
    FEATURE_GROUPS,
    learn_word_vectors,
    pool_word_vectors,
    word_vector_indexes,
)
from kerbline.workspace import Workspace

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. The broadcast ``word_vectors`` use 8 MB regardless of corpus size."""

    word_vectors: Broadcast
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based only on the text itself.

        Identical texts get the same score. Null, empty and blank texts have no words, so they
        also share a score.
        """

        @F.arrow_udf("double")
        def predict_probability(word_indexes: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(
                    pool_word_vectors(self.word_vectors.value, word_indexes)
                )
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it in every expression that uses it.
        return predict_probability.asNondeterministic()(word_vector_indexes(text))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    workspace: Workspace,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Train a classifier on the texts in ``docs`` and their ``quality`` (0 or 1) in ``labels``.

    Null labels and labels with a null or unmatched id are ignored. Duplicate labels and documents
    are deduplicated in the sample, and a document with conflicting labels appears once per label.
    If there are no valid labels, every score is 0.5.

    Args:
        max_training_rows: maximum number of labelled rows collected to train the network. Rows
            are sampled by a hash of their id.
    """
    word_vectors = docs.sparkSession.sparkContext.broadcast(learn_word_vectors(docs))

    @F.arrow_udf("array<float>")
    def extract_features(word_indexes: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(word_vectors.value, word_indexes)),
            pa.list_(pa.float32()),
        )

    def sample_by_hash(df: DataFrame) -> DataFrame:
        sort_keys = F.xxhash64("doc_id"), *df.columns
        return df.distinct().orderBy(*sort_keys).limit(max_training_rows)

    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, workspace), "doc_id"
    )
    training_df = sample_by_hash(
        labelled_docs.select(
            "doc_id",
            "quality",
            extract_features(word_vector_indexes("text")).alias("features"),
        )
    )
    training_table = training_df.toArrow()
    flat_features = (
        training_table["features"].combine_chunks().flatten().to_numpy().astype(float)
    )
    feature_matrix = flat_features.reshape(-1, sum(FEATURE_GROUPS))
    network = fit_network(
        feature_matrix, training_table["quality"].to_numpy(), FEATURE_GROUPS
    )
    return QualityClassifier(word_vectors, network)
