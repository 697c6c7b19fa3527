"""Skew-tolerant window functions over each user's history.

A hot user's history is split into hourly slices so that no single task processes all of it. Each
slice is its own window partition and gets one synthetic boundary row that carries the state it needs
from the other slices. All other users keep a single partition and incur no overhead.
"""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import union_all
from cohortline.functions.dates import time_bucket

SLICE_MINUTES = 60


def _add_time_slices(
    df: DataFrame, time_column: str, hot_users: Collection[Any]
) -> tuple[DataFrame, DataFrame]:
    """Add the time slice columns and return both the full result and its hot-user rows."""
    is_hot = F.col("user_id").isin(list(hot_users))
    time_slice = F.when(is_hot, time_bucket(time_column, SLICE_MINUTES))
    sliced = df.withColumns({"_slice": time_slice, "_own": F.lit(True)})
    return sliced, sliced.filter(is_hot)


def preaggregate_hot_users(
    df: DataFrame,
    hot_users: Collection[Any],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate`` to hot users only, since time slicing cannot split rows that share a timestamp."""
    is_hot = F.col("user_id").isin(list(hot_users))
    return df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    hot_users: Collection[Any],
) -> DataFrame:
    """Add a ``next`` struct with the ``order_columns`` of the following row with the same ``keys``, or nulls.

    ``keys`` must include ``user_id``, and ``order_columns`` must start with the timestamp column.
    """
    sliced, hot_rows = _add_time_slices(df, order_columns[0], hot_users)
    first_rows = hot_rows.groupBy(*keys, "_slice").agg(
        F.min(F.struct(*order_columns)).alias("head")
    )
    previous_slice = F.lag("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_rows = first_rows.select(*keys, previous_slice.alias("_slice"), "head.*")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_columns)
    next_row = F.struct(
        *[F.lead(name).over(slice_window).alias(name) for name in order_columns]
    )
    with_next = union_all([sliced, boundary_rows]).withColumn("next", next_row)
    return with_next.filter("_own").drop("_slice", "_own")


def with_running_max(
    df: DataFrame, time_column: str, value_column: str, hot_users: Collection[Any]
) -> DataFrame:
    """Replace ``value_column`` with its running maximum per user, up to and including each row's timestamp."""
    sliced, hot_rows = _add_time_slices(df, time_column, hot_users)
    slice_maxima = hot_rows.groupBy("user_id", "_slice").agg(
        F.max(value_column).alias(value_column)
    )
    user_window = Window.partitionBy("user_id").orderBy("_slice")
    previous_max = F.max(value_column).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_rows = slice_maxima.withColumn(value_column, previous_max)
    slice_window = Window.partitionBy("user_id", "_slice").orderBy(
        F.asc_nulls_first(time_column)
    )
    with_max = union_all([sliced, boundary_rows]).withColumn(
        value_column, F.max(value_column).over(slice_window)
    )
    return with_max.filter("_own").drop("_slice", "_own")
