"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.measures import floor_div


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: int,
) -> DataFrame:
    """Compute the named quantiles of the integer column ``value_col`` for each group of non-null ``keys``.

    Quantile p of n values lies at position ``p * (n - 1)``, interpolated linearly. Spark's
    ``percentile`` collects a whole group in one task. To avoid that, a histogram locates the buckets
    containing the target ranks, and only those are sorted: at most ``bucket_width`` distinct values each.
    """
    bucketed_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, floor_div(F.col(value_col), bucket_width).alias("bucket")
    )
    value_counts = bucketed_df.groupBy(*keys, "bucket", value_col).count()

    def quantile_position(quantile: float) -> Column:
        return (F.col("total") - 1) * quantile

    def contains_rank(rank: Column) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("count"))

    target_ranks = [
        round_fn(quantile_position(p))
        for p in quantiles.values()
        for round_fn in (F.floor, F.ceil)
    ]
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "before",
            F.sum("count").over(group_window.orderBy("bucket")) - F.col("count"),
        )
        .filter(F.greatest(*map(contains_rank, target_ranks)))
        .drop("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    candidates = value_counts.join(target_buckets, [*keys, "bucket"]).withColumn(
        "before", F.col("before") + running_count - F.col("count")
    )

    def interpolate(quantile: float) -> Column:
        position = quantile_position(quantile)
        lower = F.max(F.when(contains_rank(F.floor(position)), F.col(value_col)))
        upper = F.max(F.when(contains_rank(F.ceil(position)), F.col(value_col)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return candidates.groupBy(*keys).agg(
        *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
    )
