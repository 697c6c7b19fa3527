"""Subscription churn reports. These count subscription rows, not users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    month_start,
    month_range,
)
from cohortline.functions.measures import floor_div, percent
from cohortline.operators.core import dimension, drop_null_user_ids
from cohortline.operators.funnel import first_subscriptions

# Dimensions derived from the subscriptions table; all others require a join with users.
SUBSCRIPTION_DIMENSIONS = ("cohort_month", "plan_days")


def _churn_count_aggs() -> list[Column]:
    return [F.count("*").alias("subs"), F.count("cancel_ts").alias("churned")]


def churn_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll ``subs`` and ``churned`` up to a coarser grain."""
    return [F.sum("subs").alias("subs"), F.sum("churned").alias("churned")]


def churn_counts(
    subscriptions: DataFrame, by: Sequence[str], users: DataFrame | None = None
) -> DataFrame:
    """Count total (``subs``) and cancelled (``churned``) subscriptions, grouped by the dimensions ``by``.

    If ``users`` is given, only their subscriptions are counted and ``by`` may include user dimensions.
    """
    subscription_dims = [
        dimension(name) for name in by if name in SUBSCRIPTION_DIMENSIONS
    ]
    user_dims = [name for name in by if name not in SUBSCRIPTION_DIMENSIONS]
    if users is None:
        if user_dims:
            raise ValueError(
                f"grouping by {', '.join(user_dims)} needs the users table"
            )
        return subscriptions.groupBy(*subscription_dims).agg(*_churn_count_aggs())
    per_user = (
        drop_null_user_ids(subscriptions)
        .groupBy("user_id", *subscription_dims)
        .agg(*_churn_count_aggs())
    )
    enriched = per_user.join(
        users.select("user_id", *map(dimension, user_dims)), "user_id"
    )
    return enriched.groupBy(*by).agg(*churn_rollup_aggs())


def churn_by(
    subscriptions: DataFrame, by: Sequence[str], users: DataFrame | None = None
) -> DataFrame:
    """Return :func:`churn_counts` with the churn percentage, largest group first."""
    counts = churn_counts(subscriptions, by, users)
    return counts.withColumn("churn_rate_pct", percent("churned", "subs")).orderBy(
        F.desc("subs"), *by
    )


def _monthly_churn_rates(
    subscriptions: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    rate = (F.col("churned") / F.col("subs")).alias("churn_rate")
    return churn_counts(subscriptions, ["cohort_month"], users).select(
        "cohort_month", "subs", rate
    )


def churn_trend(
    subscriptions: DataFrame, min_subs: int = 1, users: DataFrame | None = None
) -> DataFrame:
    """Return the churn rate per start month with at least ``min_subs`` starts, optionally limited to ``users``."""
    return (
        _monthly_churn_rates(subscriptions, users)
        .filter(F.col("subs") >= min_subs)
        .orderBy("cohort_month")
    )


def churn_by_month(subscriptions: DataFrame) -> DataFrame:
    """Return the fraction of each start month's subscriptions that were ever cancelled."""
    return churn_trend(subscriptions).drop("subs")


def churn_by_month_plan_channel(
    subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute churn per start month, plan and channel; a null plan or channel marks a subtotal."""
    month, plan, channel = keys = ["cohort_month", "plan_days", "channel"]
    return (
        churn_counts(subscriptions, keys, users)
        .groupingSets([keys, [month, plan], [month, channel], [month]], *keys)
        .agg(*churn_rollup_aggs())
        .withColumn("churn_rate_pct", percent("churned", "subs"))
    )


def churn_flags(subscriptions: DataFrame) -> DataFrame:
    """Return each subscription with ``churned`` and ``is_first`` flags and its start month's churn rate."""
    first_subs = first_subscriptions(subscriptions).select(
        "sub_id", F.lit(True).alias("is_first")
    )
    # Safe to broadcast: one row per calendar month, regardless of the number of subscriptions.
    monthly_rates = F.broadcast(_monthly_churn_rates(subscriptions))
    churned = F.col("cancel_ts").isNotNull().cast("int").alias("churned")
    return (
        subscriptions.select("sub_id", "user_id", dimension("cohort_month"), churned)
        .join(first_subs, "sub_id", "left")
        .join(monthly_rates, "cohort_month")
        .select(
            "sub_id",
            "user_id",
            "cohort_month",
            "churned",
            F.col("is_first").isNotNull().alias("is_first"),
            F.col("churn_rate").alias("month_churn_rate"),
        )
    )


def _filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Filter out subscriptions that are cancelled before they start."""
    return subscriptions.filter(
        F.col("cancel_ts").isNull() | (F.col("cancel_ts") >= F.col("start_ts"))
    )


def subscription_lifetimes(subscriptions: DataFrame) -> DataFrame:
    """Return each subscription's plan, observed duration in ``micros`` and ``cancelled`` flag.

    Active subscriptions are right-censored at the latest timestamp in the table.
    """
    observed_until = subscriptions.agg(
        F.max(F.greatest("start_ts", "cancel_ts"))
    ).scalar()
    return _filter_valid_subscriptions(subscriptions).select(
        dimension("plan_days"),
        micros_between("start_ts", F.coalesce("cancel_ts", observed_until)).alias(
            "micros"
        ),
        F.col("cancel_ts").isNotNull().alias("cancelled"),
    )


def survival_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival per plan in whole days; the windows run over one row per plan and day."""
    duration_days = (
        floor_div(F.col("micros"), MICROS_PER_DAY).cast("int").alias("duration_days")
    )
    duration_asc_window = Window.partitionBy("plan_days").orderBy("duration_days")
    duration_desc_window = Window.partitionBy("plan_days").orderBy(
        F.desc("duration_days")
    )
    return (
        subscription_lifetimes(subscriptions)
        .groupBy("plan_days", duration_days)
        .agg(
            F.count_if("cancelled").alias("churned"),
            F.count_if(~F.col("cancelled")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("churned") + F.col("censored")).over(duration_desc_window),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("churned") / F.col("at_risk")).over(
                duration_asc_window
            ),
        )
        .select(
            "plan_days", "duration_days", "at_risk", "churned", "censored", "survival"
        )
    )


def subscriber_movement(subscriptions: DataFrame) -> DataFrame:
    """Count opening, started, cancelled and closing subscriptions per month, with churn of the opening base."""
    month_pair_counts = (
        _filter_valid_subscriptions(subscriptions)
        .groupBy(
            month_start("start_ts").alias("began"),
            month_start("cancel_ts").alias("ended"),
        )
        .count()
    )
    last_month = month_pair_counts.agg(F.max(F.greatest("began", "ended"))).scalar()
    month = F.col("report_month")
    start_month = F.col("began")
    end_month = F.col("ended")

    def count_subs_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # The data is pre-aggregated to one row per (start, end) month pair, so exploding by month is cheap.
    opening_subs = count_subs_if(
        (start_month < month) & (end_month.isNull() | (end_month >= month))
    )
    return (
        month_pair_counts.withColumn("last_month", last_month)
        .withColumn("report_month", F.explode(month_range("began", "last_month")))
        .groupBy("report_month")
        .agg(
            opening_subs.alias("opening_subs"),
            count_subs_if(start_month == month).alias("started"),
            count_subs_if(end_month == month).alias("cancelled"),
            count_subs_if(end_month.isNull() | (end_month > month)).alias(
                "closing_subs"
            ),
            F.try_divide(
                count_subs_if((start_month < month) & (end_month == month)),
                opening_subs,
            ).alias("churn_rate"),
        )
    )
