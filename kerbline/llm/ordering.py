"""Global sorting and prefix sums, parallelised with one task per range partition."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbline.workspace import get_scratch_folder

RANGE_ID = "_range"


def sort_with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` globally and add each row's partition id as the ``RANGE_ID`` column.

    Spark picks range boundaries by random sampling. Checkpointing fixes them, so a second pass
    sees the same partitions as the first even if an executor is lost in between.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_folder(df.sparkSession))
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(RANGE_ID, F.spark_partition_id()).checkpoint()


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` (which must be non-null) over preceding rows.

    Only one total per partition is collected; each task then continues from its starting offset.
    """
    sorted_df = sort_with_range_id(df, order_by)
    range_sums = dict(
        sorted(sorted_df.groupBy(RANGE_ID).agg(F.sum(value_col)).coalesce(1).collect())
    )
    range_offsets = dict(
        zip(range_sums, itertools.accumulate(range_sums.values(), initial=0))
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in filter(len, batches):
            values = batch[value_col].to_numpy().astype(np.int64)
            prefix_sums = (
                range_offsets[batch[RANGE_ID][0].as_py()]
                + running_total
                + np.cumsum(values)
                - values
            )
            running_total += int(values.sum())
            yield batch.drop_columns(RANGE_ID).append_column(
                output_col, pa.array(prefix_sums)
            )

    return sorted_df.mapInArrow(
        add_prefix_sums, StructType([*df.schema, StructField(output_col, LongType())])
    )
