"""Document keys that tolerate null or duplicate ids, and helpers to join and filter on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.broadcasting import broadcast_if_small
from kerbline.workspace import Workspace

DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify a document by id and text hash."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build a null-safe condition that joins ``docs`` to ``keys`` without adding a hash column."""
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return same_id & (F.xxhash64(docs["text"]) == keys["text_hash"])


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, workspace: Workspace
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on the document key, preserving all columns."""
    keys = broadcast_if_small(exclusions.select(*DOCUMENT_KEY).distinct(), workspace)
    return docs.join(keys, document_join_condition(docs, keys), "left_anti")
