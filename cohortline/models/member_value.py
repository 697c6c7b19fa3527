"""Forecast revenue per paying member over the coming months.

A member's scheduled revenue is what they would pay by continually renewing their last paid period.
The model scales this by the realisation rate: the fraction of scheduled revenue historically paid by
members in the same standing. It is fitted with a single aggregation and keeps the predicted total
calibrated to the actual total. Shared accounts have no single period to renew, so their forecast is
their past revenue.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.models.backtest import BacktestResult, report_backtest
from cohortline.operators.payments import (
    RENEWAL_GRACE_DAYS,
    REVENUE_TYPE,
    deduplicate_payments,
    last_payment_day,
)
from cohortline.session import checkpoint_dataframe

HORIZON_DAYS = 180

# Default number of historical cutoffs used for training, and the spacing between them.
TRAINING_CUTOFFS = 6
CUTOFF_SPACING_DAYS = 45

# Prior weight, in members, for shrinking a group's realisation rate towards the rate for its standing.
PRIOR_MEMBERS = 20

# An account with at least this many concurrent paid periods is treated as shared.
SHARED_ACCOUNT_PERIODS = 3

_GROUP_COLUMNS = ["standing", "term", "loyalty"]


def _bucketize(value: Column, *upper_bounds: int) -> Column:
    """Return the bucket index of ``value``: the number of upper bounds it exceeds."""
    return sum(
        F.coalesce(value > bound, F.lit(False)).cast("int") for bound in upper_bounds
    )


def _build_payment_histories(
    payments_df: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate past revenue, future revenue and the latest purchased periods for each member and cutoff."""
    amount = F.col("amount")
    age_days = F.datediff("cutoff", "paid_on")
    is_period = (age_days >= 0) & (F.col("expiry") > F.col("paid_on")) & (amount >= 0)
    is_sale = is_period & (amount > 0)
    period_days = F.coalesce(
        F.when(F.col("plan_days") > 0, F.col("plan_days")),
        F.datediff("expiry", "paid_on"),
    )

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast(REVENUE_TYPE)

    return (
        deduplicate_payments(payments_df)
        .withColumn("amount", F.zeroifnull(amount))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("msno", "cutoff")
        .agg(
            F.max(age_days).alias("tenure"),
            sum_amount_if(age_days.between(0, horizon_days - 1)).alias("past_amount"),
            sum_amount_if(age_days.between(-horizon_days, -1)).alias("future_amount"),
            F.count_if(is_sale).alias("sales"),
            (
                F.count_if(is_sale & (age_days < period_days)) >= SHARED_ACCOUNT_PERIODS
            ).alias("is_shared"),
            F.max(F.when(is_period, period_days.cast("long") - age_days)).alias(
                "days_left"
            ),
            F.max(
                F.when(
                    is_sale, F.struct("paid_on", period_days.alias("length"), "amount")
                )
            ).alias("last_sale"),
        )
        .filter(F.col("tenure") >= 0)
    )


def _with_scheduled_payments(histories_df: DataFrame, horizon_days: int) -> DataFrame:
    """Add the grouping columns and ``scheduled``, the revenue over the horizon assuming on-time renewals.

    ``scheduled`` is 1 for members with no purchases, so their realisation rate reduces to a mean amount.
    """
    period_days = F.col("last_sale.length")
    days_left = F.col("days_left")
    num_renewals = F.greatest(
        F.floor((horizon_days - F.greatest(days_left, F.lit(1))) / period_days) + 1,
        F.lit(0),
    )
    overdue_bucket = _bucketize(-days_left, 7, RENEWAL_GRACE_DAYS, 90, 180)
    no_purchase_bucket = F.when(days_left > -7, -1).otherwise(-2)
    return histories_df.withColumns(
        {
            "scheduled": F.coalesce(
                num_renewals * F.col("last_sale.amount").cast("double"), F.lit(1.0)
            ),
            "standing": F.when(F.col("sales") > 0, overdue_bucket).otherwise(
                no_purchase_bucket
            ),
            "term": _bucketize(period_days, 45, 120),
            "loyalty": _bucketize(F.col("sales"), 1, 3, 8),
        }
    )


def forecast_value(
    payments_df: DataFrame,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> BacktestResult:
    """Forecast each member's payments for ``horizon_days`` after ``cutoff``, using only data up to the cutoff.

    The cutoff defaults to one horizon before the last payment so that the forecast can be backtested.
    The baseline predicts that each member pays the same amount as in the previous horizon.
    """
    if cutoff is None:
        cutoff = (
            last_payment_day(payments_df.dropna(subset=["msno"])).first()[0]
            or date.today()
        ) - timedelta(horizon_days)
    past_cutoffs = [
        cutoff - timedelta(horizon_days + step * CUTOFF_SPACING_DAYS)
        for step in range(training_cutoffs)
    ]
    examples_df = checkpoint_dataframe(
        _with_scheduled_payments(
            _build_payment_histories(
                payments_df, [cutoff, *past_cutoffs], horizon_days
            ),
            horizon_days,
        ).drop("last_sale")
    )

    train_df = examples_df.filter((F.col("cutoff") < cutoff) & ~F.col("is_shared"))
    realisation_rate = F.try_divide(F.sum("future_amount"), F.sum("scheduled"))
    standing_rates_df = train_df.groupBy("standing").agg(
        realisation_rate.alias("standing_share")
    )
    member_count = F.count_if(F.col("scheduled") > 0)
    group_rates_df = train_df.groupBy(*_GROUP_COLUMNS).agg(
        realisation_rate.alias("group_share"), member_count.alias("members")
    )
    # Without training data, assume that only members in good standing renew.
    prior_rate = F.coalesce("standing_share", (F.col("standing") == 0).cast("double"))
    group_weight = F.col("members") / (F.col("members") + PRIOR_MEMBERS)
    smoothed_rate = prior_rate + F.zeroifnull(
        group_weight * (F.col("group_share") - prior_rate)
    )
    expected_amount = F.when(F.col("is_shared"), F.col("past_amount")).otherwise(
        smoothed_rate * F.col("scheduled")
    )
    # Safe to broadcast: bucketing limits the lookup tables to 7 standings and 84 groups.
    predictions_df = checkpoint_dataframe(
        examples_df.filter(F.col("cutoff") == cutoff)
        .join(F.broadcast(standing_rates_df), "standing", "left")
        .join(F.broadcast(group_rates_df), _GROUP_COLUMNS, "left")
        .select(
            "msno",
            "past_amount",
            "future_amount",
            F.greatest(expected_amount, F.lit(0.0)).alias("predicted_amount"),
        )
    )

    actual_amount = F.col("future_amount").cast("double")
    metrics_df = predictions_df.agg(
        F.avg(F.abs(F.col("predicted_amount") - actual_amount)).alias("mean_error"),
        F.avg(F.abs(F.col("past_amount") - actual_amount)).alias("baseline_mean_error"),
        F.try_divide(F.sum("predicted_amount"), F.sum(actual_amount)).alias(
            "predicted_to_actual"
        ),
    )
    return report_backtest(
        "member_value_forecast", predictions_df, **metrics_df.first().asDict()
    )
