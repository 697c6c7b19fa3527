"""Consecutive row numbers without a global window, which would run in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import literal
from cohortline.session import checkpoint_dataframe

# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits and
# the partition ID in the upper bits.
_ROW_BITS = 33


def add_row_numbers(df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, in the current row order.

    Each partition's row indexes are offset by the total size of the preceding partitions, so the rows
    are not shuffled. The DataFrame is checkpointed first to keep the numbers stable across reads.
    """
    indexed_df = checkpoint_dataframe(
        df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    partition_offsets = literal(
        list(accumulate(preceding_sizes, initial=start)), "array<bigint>"
    )
    row_index = F.col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.withColumn(
        output_col, partition_offsets[partition_id] + row_index
    ).drop("_place")


def add_ordered_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ascending by the unique key ``order_by``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_row_numbers(sorted_df, output_col, start)
