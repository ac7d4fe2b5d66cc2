"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage except the last returns a subset of its input rows with all columns preserved. Empty
input produces empty output. Stages read only the ``doc_id`` and ``text`` columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.datasets import read_text_dataset
from kerbline.llm.decontamination import find_contaminated_passages
from kerbline.llm.documents import exclude_documents
from kerbline.llm.quality_classifier import MIN_SCORE
from kerbline.llm.quality_rules import evaluate_quality_rules
from kerbline.llm.queries import fit_corpus_classifier, compute_piece_placements
from kerbline.llm.simhash import drop_near_duplicates, find_near_duplicates
from kerbline.session import build_session
from kerbline.workspace import Workspace, temporary_workspaces


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules, dropping null and empty text. Duplicates get the same result."""
    return evaluate_quality_rules(docs, Workspace(spark)).kept_documents()


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_SCORE``, scoring null text as an empty string.

    The classifier is trained on the unfiltered corpus, since the rules leave few negative examples.
    """
    return docs.filter(fit_corpus_classifier(spark, sf_dir).score("text") >= MIN_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) from each cluster of near-duplicates."""
    workspace = Workspace(spark)
    clusters = find_near_duplicates(docs, workspace, shingle_words=4, max_distance=4)
    return drop_near_duplicates(docs, clusters, workspace)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null or empty text are kept."""
    workspace = Workspace(spark)
    passages = find_contaminated_passages(
        docs, read_text_dataset(spark, sf_dir, "benchmark"), workspace
    )
    return exclude_documents(docs, passages, workspace)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence. Null text yields only the EOS token."""
    return compute_piece_placements(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark)
    docs = read_text_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the places of the packed pieces")
    options = parser.parse_args()
    with temporary_workspaces():
        run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
