"""CSV ingestion that skips re-sent files by deduplicating on their content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbline.operators.joins import measured
from kerbline.sources.csv import read_csv
from kerbline.sources.landing import stream_files, with_content_hash
from kerbline.storage import escape_glob, make_folder
from kerbline.streaming.flows import Flow
from kerbline.streaming.tables import StreamTable


def build_file_dedup_flow(
    landing_path: str, schema: StructType, table: StreamTable
) -> Flow:
    """Build a flow that appends the first copy of each file, with a leading ``file_id`` column.

    Files are compared by the SHA-256 of their raw bytes, which is retained indefinitely. A batch
    checks only hashes from earlier batches, so a replay neither skips nor duplicates its own files.
    """
    table.create(StructType([StructField("file_id", LongType()), *schema]))
    hashes_path = f"{table.checkpoint}/loaded_texts"
    make_folder(table.spark, hashes_path)

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        spark = files_df.sparkSession
        loaded_hashes = spark.read.schema("sha256 BINARY, batch_id BIGINT").parquet(
            hashes_path
        )
        files_by_hash = with_content_hash(files_df).groupBy("sha256")
        earliest_files = files_by_hash.agg(F.min_by("path", "arrival").alias("path"))
        unseen_files = earliest_files.join(
            loaded_hashes.filter(F.col("batch_id") < batch_id), "sha256", "left_anti"
        )
        with measured(unseen_files) as new_files:
            paths = [
                escape_glob(path) for (path,) in new_files.select("path").collect()
            ]
            new_files.drop("path").write.mode("overwrite").parquet(
                f"{hashes_path}/batch_id={batch_id}"
            )
        if paths:
            records = read_csv(spark, paths, schema, file_id_as="file_id")
            table.put_batch(records.select("file_id", *schema.names), batch_id)

    return table.handling(stream_files(table.spark, landing_path), write_batch)
