"""Gold traffic partitioned by year, so late-arriving rows can be backfilled one year at a time."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.cleaning import between_after_fill
from kerbline.operators.refining import build_gold_traffic
from kerbline.schemas import BRONZE_TRAFFIC
from kerbline.sources.datasets import from_records


def write_yearly_gold(bronze: DataFrame, path: str) -> None:
    """Write gold traffic built from ``bronze``, overwriting only the year partitions it covers.

    Rows are not repartitioned by year after deduplication, so a large year is still written by all
    tasks. A partition's existing files are kept until its new files are complete.
    """
    writer = (
        build_gold_traffic(bronze)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("year").parquet(path)


def backfill_year(bronze: DataFrame, path: str, year: int) -> None:
    """Rebuild one year partition from all of ``bronze``. Year 0 holds rows with a missing year."""
    write_yearly_gold(bronze.filter(between_after_fill("year", year, year)), path)


def read_yearly_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read gold traffic from all year partitions."""
    schema = build_gold_traffic(from_records(spark, [], BRONZE_TRAFFIC)).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)
