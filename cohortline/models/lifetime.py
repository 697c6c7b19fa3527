"""Fit Weibull lifetimes per plan by maximum likelihood with right-censoring.

Transform each duration t to x = ln(longest / t). The likelihood is then maximised at the shape k where

    1 / k + sum(x * exp(-k * x)) / sum(exp(-k * x)) = mean of x over the cancelled rows.

The left side decreases in k. Solving this on the raw rows would require a full scan per iteration.
Instead, the durations are binned once into a few thousand weighted points per plan, and each plan's
equation is solved within a single row.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.dates import MICROS_PER_DAY
from cohortline.operators.churn import subscription_lifetimes
from cohortline.operators.skew import join_dimension

MIN_DISTINCT_CANCELLED = 10

# Bin width relative to x, which keeps the sums accurate to about 1e-10 for any shape. Because
# x lies between 1e-18 and 40, each plan has fewer than 3,000 bins.
_BIN_WIDTH = 1 / 64

_LOG_SHAPE_RANGE = (-8.0, 40.0)
_BISECTION_STEPS = 44


def _plan_totals(durations_df: DataFrame) -> DataFrame:
    return durations_df.groupBy("plan_days").agg(
        F.sum("subs").alias("subs"),
        F.sum("churned").alias("churned"),
        F.count_if(F.col("churned") > 0).alias("distinct_cancelled"),
        F.max("micros").alias("longest"),
    )


def _bin_durations(durations_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Summarise each plan as weighted ``points`` that preserve the count, mean and variance of x per bin."""
    x = F.log1p((F.col("longest") - F.col("micros")) / F.col("micros"))
    mean = F.sum(x * F.col("subs")) / F.sum("subs")
    variance = F.sum(x * x * F.col("subs")) / F.sum("subs") - mean * mean
    stddev = F.sqrt(F.greatest(variance, F.lit(0.0)))
    bin_points = [
        F.struct((mean + sign * stddev).alias("x"), (F.sum("subs") / 2).alias("weight"))
        for sign in (-1, 1)
    ]
    return (
        join_dimension(
            durations_df, plans_df.select("plan_days", "longest"), "plan_days"
        )
        .groupBy("plan_days", F.floor(F.log(x) / _BIN_WIDTH))
        .agg(
            F.array(*bin_points).alias("points"),
            F.sum(x * F.col("churned")).alias("cancelled_x"),
        )
        .groupBy("plan_days")
        .agg(
            F.flatten(F.collect_list("points")).alias("points"),
            F.sum("cancelled_x").alias("cancelled_x"),
        )
    )


def _exposure(shape: Column, power: int = 0) -> Column:
    """Return the weighted sum of ``x ** power * exp(-shape * x)`` over a plan's points."""

    def add_point(acc: Column, point: Column) -> Column:
        return acc + point["weight"] * F.pow(point["x"], power) * F.exp(
            -shape * point["x"]
        )

    return F.aggregate("points", F.lit(0.0), add_point)


def _fit_weibull_shape() -> Column:
    """Solve for the Weibull shape parameter by bisection on its logarithm."""
    lower_bound, upper_bound = _LOG_SHAPE_RANGE

    def bisect_step(log_shape: Column, iteration: Column) -> Column:
        shape = F.exp(log_shape)
        gradient = (
            1 / shape
            + _exposure(shape, 1) / _exposure(shape)
            - F.col("cancelled_x") / F.col("churned")
        )
        return log_shape + F.signum(gradient) * (upper_bound - lower_bound) / F.pow(
            2, iteration + 1
        )

    return F.exp(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
            F.lit((lower_bound + upper_bound) / 2),
            bisect_step,
        )
    )


def fit_lifetimes(subscriptions_df: DataFrame) -> DataFrame:
    """Fit the survival curve ``exp(-(t / scale) ** shape)`` for each plan.

    Only positive durations are used. ``shape``, ``scale_days`` and ``median_days`` are null for plans
    with fewer than ``MIN_DISTINCT_CANCELLED`` distinct durations among cancelled subscriptions.
    """
    durations_df = (
        subscription_lifetimes(subscriptions_df)
        .filter(F.col("micros") > 0)
        .groupBy("plan_days", "micros")
        .agg(F.count("*").alias("subs"), F.count_if("cancelled").alias("churned"))
    )
    plans_df = _plan_totals(durations_df)
    eligible_plans_df = plans_df.filter(
        F.col("distinct_cancelled") >= MIN_DISTINCT_CANCELLED
    )
    shape = F.col("shape")
    scale = (
        F.col("longest")
        / MICROS_PER_DAY
        * F.pow(_exposure(shape) / F.col("churned"), 1 / shape)
    )
    return (
        plans_df.join(
            _bin_durations(durations_df, eligible_plans_df), "plan_days", "left"
        )
        .withColumn("shape", _fit_weibull_shape())
        .withColumn("scale_days", scale)
        .withColumn("median_days", F.col("scale_days") * F.pow(math.log(2), 1 / shape))
        .select("plan_days", "subs", "churned", "shape", "scale_days", "median_days")
    )
