"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
the similarity search, so exact duplicates add nothing to the search cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    flatten_list_array,
    slice_by_budget,
    limit_arrow_batch_size,
)
from kerbline.llm.broadcasting import broadcast_if_small
from kerbline.llm.byte_index import cluster_fingerprints
from kerbline.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    document_join_condition,
    exclude_documents,
)
from kerbline.llm.words import (
    WHITESPACE_WORD_PATTERN,
    evaluate_once,
    lower_ascii,
    extract_matches,
    shingle,
    shingle_starts,
)
from kerbline.operators.joins import lookup_join
from kerbline.workspace import Workspace

HASHES_PER_STEP = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's key and ``fingerprint``, the bitwise majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and ASCII case is ignored. A text with fewer than
    ``shingle_words`` words forms a single shingle. Tied bits are 0, and null or empty texts have
    fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = shingle_starts(words, shingle_words)
        return F.transform(
            starts, lambda start: F.xxhash64(shingle(words, start, shingle_words))
        )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hash_lists = batch["hashes"]
            chunks = slice_by_budget(
                hash_lists.value_lengths().to_numpy() + 256, HASHES_PER_STEP
            )
            fingerprints = np.concatenate(
                [
                    _majority_bits(*flatten_list_array(hash_lists[chunk]))
                    for chunk in chunks
                ]
            )
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    words = F.transform(extract_matches("text", WHITESPACE_WORD_PATTERN), lower_ascii)
    hashes_df = docs.select(
        *document_key(), evaluate_once(words, hash_shingles).alias("hashes")
    )
    output_template = hashes_df.select(
        *DOCUMENT_KEY, F.col("hashes")[0].alias("fingerprint")
    )
    return hashes_df.mapInArrow(fingerprint_partition, output_template.schema)


def find_near_duplicates(
    docs: DataFrame,
    workspace: Workspace,
    *,
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns the key, ``fingerprint``, ``component_id``, ``component_size`` and ``is_first`` for
    each input row. ``component_id`` is the group's minimum ``doc_id``, with nulls sorted last.
    ``is_first`` flags that document, with ties on id broken by text hash. Duplicate rows get
    identical results. Null and empty texts have fingerprint 0 and are clustered normally. Empty
    input returns no rows.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints = workspace.materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), *DOCUMENT_KEY)
    distinct_fingerprints = workspace.materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = cluster_fingerprints(distinct_fingerprints, max_distance, workspace)

    members = workspace.materialize(
        distinct_fingerprints.join(components, "fingerprint")
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("component_size")
    )
    group_lookup = lookup_join(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return lookup_join(fingerprints, group_lookup, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, workspace: Workspace
) -> DataFrame:
    """Deduplicate ``docs`` using the ``groups`` from :func:`find_near_duplicates`.

    Keeps each group's ``is_first`` document. If several rows share that document's id and text,
    an arbitrary one is kept.
    """
    key_counts = groups.groupBy(*DOCUMENT_KEY, "is_first").count()
    duplicate_keys = workspace.materialize(
        key_counts.filter("count > 1 OR NOT is_first")
    )
    canonical_keys = broadcast_if_small(duplicate_keys.filter("is_first"), workspace)
    canonical_copies = docs.join(
        canonical_keys, document_join_condition(docs, canonical_keys), "left_semi"
    )
    unique_docs = exclude_documents(docs, duplicate_keys, workspace)
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each document's hashes.

    Uses byte histograms, which take an eighth of the work of counting individual bits.
    """
    lengths = np.diff(offsets)
    bin_offsets = np.repeat(np.arange(len(lengths)) << 8, lengths)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    set_bit_counts = [
        np.bincount(bin_offsets | byte_values, minlength=len(lengths) << 8).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(set_bit_counts) > lengths[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
