"""Queries that take ``(spark, data_dir)`` and report one operator's results on a full dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.llm.chat_format import digest_chats, format_chats, text_to_parts
from kerbline.llm.datasets import read_text_dataset, get_tokenizer_path
from kerbline.llm.decontamination import (
    summarize_contamination,
    find_contaminated_passages,
)
from kerbline.llm.licenses import scan_licenses
from kerbline.llm.packing import tokenize_and_split, pack_pieces
from kerbline.llm.quality_classifier import (
    MIN_SCORE,
    QualityClassifier,
    fit_classifier,
    is_held_out,
)
from kerbline.llm.quality_rules import evaluate_quality_rules
from kerbline.llm.simhash import find_near_duplicates
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokenizing import TextEncoder
from kerbline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from kerbline.llm.warc import read_chunks, resolve_records, write_archives
from kerbline.sources.datasets import from_records
from kerbline.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and compute digests from the formatted output."""
    encoder = TextEncoder(
        conversations.sparkSession, get_tokenizer_path(BYTE_TOKENIZER)
    )
    turns = conversations.withColumn("parts", text_to_parts("text"))
    return digest_chats(format_chats(turns, encoder.count))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    schema = StructType.fromDDL("host STRING, path STRING, verdict STRING")
    rules = from_records(spark, URL_RULES, schema)
    return apply_url_rules(read_text_dataset(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def fit_corpus_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on all documents, excluding held-out labels."""
    docs, labels = (
        read_text_dataset(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_classifier(
        docs, labels.filter(~is_held_out(F.col("doc_id"))), Workspace(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's probability that each document is high quality."""
    scored_df = read_text_dataset(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        fit_corpus_classifier(spark, data_dir).score("text").alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_text_dataset(spark, data_dir, "documents"), Workspace(spark)
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "component_size"
    )


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum replacing its token ids."""
    spark = docs.sparkSession
    encoder = TextEncoder(spark, get_tokenizer_path(BYTE_TOKENIZER))
    pieces = tokenize_and_split(docs, encoder, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS, Workspace(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return compute_piece_placements(read_text_dataset(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read them back and summarize each document."""
    workspace = Workspace(spark)
    encoder = TextEncoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    folder = workspace.path("tokens")
    write_token_files(
        read_text_dataset(spark, data_dir, "documents"),
        folder,
        encoder,
        END_ID,
        workspace,
    )
    return _with_checksum(read_token_files(spark, folder))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each page."""
    workspace = Workspace(spark)
    folder = workspace.path("archives")
    write_archives(read_text_dataset(spark, data_dir, "pages"), folder, workspace)
    records = resolve_records(read_chunks(spark, folder), workspace)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document by exact phrase match or similarity to a license notice."""
    license_matches = scan_licenses(
        read_text_dataset(spark, data_dir, "documents"), Workspace(spark)
    )
    max_containment = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return license_matches.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        _concat_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _concat_sorted_distinct(F.concat("phrases.label", "notices.label")).alias(
            "labels"
        ),
        F.when(F.size("phrases") > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the weighted quality rules."""
    docs = read_text_dataset(spark, data_dir, "documents")
    return evaluate_quality_rules(docs, Workspace(spark), carry=["doc_id"]).rows.select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good_probability",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_text_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return summarize_contamination(
        docs, find_contaminated_passages(docs, items, Workspace(spark))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _concat_sorted_distinct(F.col("item_ids").cast("ARRAY<STRING>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "item_containment",
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _concat_sorted_distinct(strings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
