"""Approximate metrics with known error, computed cheaply from sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.dates import month_start
from cohortline.operators import listening, retention
from cohortline.operators.core import CoreTables, filter_active_events
from cohortline.operators.members import deduplicate_members
from cohortline.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, sample_members

# HyperLogLog with 2**14 registers takes about 8 kB and has a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Frequent-item sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 256


def approx_cohort_retention(tables: CoreTables) -> DataFrame:
    """Estimate the retention heatmap using a HyperLogLog sketch per cell instead of a distinct count.

    Events are joined with users and aggregated directly into map-side sketches. Nothing is grouped
    by user, so Spark can broadcast a small users table and split skewed join partitions.
    """
    active_events = filter_active_events(tables.events).withColumn(
        "active_month", month_start("event_ts")
    )
    activity = active_events.join(retention.assign_cohorts(tables.users), "user_id")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_BITS))
    return (
        activity.groupBy("signup_month", retention.months_since_signup())
        .agg(estimate.alias("estimate"))
        .join(retention.cohort_sizes(tables.users), "signup_month")
        .withColumn("active_users", F.least("estimate", "cohort_size"))
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .drop("estimate")
    )


def daily_listener_sketches(log: DataFrame) -> DataFrame:
    """Compute each day's session count and a mergeable HyperLogLog sketch of its members."""
    sketch = F.hll_sketch_agg(F.xxhash64("msno"), HLL_BITS)
    by_day = listening.filter_dated_sessions(log).groupBy("day")
    return by_day.agg(F.count("*").alias("sessions"), sketch.alias("sketch"))


def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two sets of daily sketches and session counts into one row per day."""
    by_day = existing.unionByName(incoming).groupBy("day")
    return by_day.agg(
        F.sum("sessions").alias("sessions"), F.hll_union_agg("sketch").alias("sketch")
    )


def listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Roll daily sketches up to sessions and estimated listeners per day, month, year and overall."""
    period_starts = {
        "day": F.col("day"),
        "month": month_start("day"),
        "year": F.trunc("day", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "sessions", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"),
        )
    )


def listening_percentiles(log: DataFrame) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile of listening seconds per member and day."""
    percentiles = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}
    estimates = F.percentile_approx(
        "listened_secs", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        listening.daily_listening(log)
        .groupBy(month_start("day").alias("active_month"))
        .agg(
            F.count("*").alias("member_days"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every member with at least ``min_share`` of the log's rows, and none with under half of that.

    Uses a single pass with frequent-item sketches and no shuffle by member. The error of a sketch
    of m items is at most 3.5 / m of the rows, which is kept below a quarter of ``min_share``.
    """
    max_items_tracked = F.lit(round(16 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", "msno", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(round(2 / min_share))
    )
    return (
        log.filter(F.col("msno").isNotNull())
        .select("msno", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that an empty log yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("msno", "member_rows"), "total_rows")
        .filter(F.col("member_rows") >= F.col("total_rows") * min_share * 0.75)
    )


def sampled_retention(
    members: DataFrame,
    log: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate cohort retention and its standard error directly from a sample of the raw files.

    Cohorts and the log use the same member sample. Dividing by full cohort sizes would scale
    retention down to ``fraction`` of its true value.
    """
    sampled_members = deduplicate_members(
        sample_members(members, fraction, seed)
    ).dropna(subset=["signup_ts"])
    users = sampled_members.withColumnRenamed("msno", "user_id")
    member_months = listening.monthly_sessions(sample_members(log, fraction, seed))
    user_months = member_months.withColumnsRenamed(
        {"msno": "user_id", "month": "active_month"}
    )
    rate = F.col("active_users") / F.col("cohort_size")
    return (
        retention.count_by_cohort(user_months, users)
        .join(retention.cohort_sizes(users), "signup_month")
        .withColumns(
            {
                "retention": rate,
                "std_error": F.sqrt(rate * (1 - rate) / F.col("cohort_size")),
            }
        )
        .withColumnsRenamed(
            {"active_users": "sampled_active", "cohort_size": "sampled_cohort"}
        )
    )
