"""Access to the text datasets and tokenizer files used by the queries."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_text_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may have more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
