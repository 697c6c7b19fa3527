"""Predict churn for members whose membership is about to expire.

Time is divided into 30-day steps, counted back from the cutoff. Step 0 ends at the cutoff and is
used for scoring. Training examples are equivalent snapshots taken at the ends of earlier steps.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import bit_mask
from cohortline.models.backtest import BacktestResult, compute_roc_aucs, report_backtest
from cohortline.models.logistic import fit_logistic
from cohortline.operators.listening import filter_dated_sessions
from cohortline.operators.payments import (
    expiries_with_renewal_flag,
    last_payment_day,
    paid_periods,
)
from cohortline.session import checkpoint_dataframe

STEP_DAYS = 30

# The label is known one step after the expiry, which is itself up to one step after the snapshot.
STEPS_TO_OUTCOME = 2
TRAINING_STEPS = 12
LOOKBACK_STEPS = 3


def _expiring_members(
    periods_df: DataFrame, cutoff: date, steps: list[int]
) -> DataFrame:
    """Return the members about to expire at the end of each step, with their payment history as of that date."""
    recency_key = F.unix_date("expiry").cast("long") * 2**24 + F.unix_date("paid_on")
    step_end = F.date_sub(F.lit(cutoff), F.col("step") * STEP_DAYS)
    return (
        periods_df.withColumn("step", F.explode(F.lit(steps)))
        .filter(F.col("paid_on") <= step_end)
        .groupBy("msno", "step")
        .agg(
            F.max("expiry").alias("expiry"),
            F.count("*").alias("periods"),
            F.datediff(step_end, F.min("paid_on")).alias("tenure"),
            F.max_by(F.datediff("expiry", "paid_on"), recency_key).alias("length"),
            F.max_by("amount", recency_key).alias("amount"),
        )
        .filter(F.datediff("expiry", step_end).between(1, STEP_DAYS))
    )


def _listening_day_bitmasks(
    listening_log_df: DataFrame, cutoff: date, earliest_step: int
) -> DataFrame:
    """Return an array per member with one bitmask of listening days per step; bit 0 is the step's last day."""
    steps = range(earliest_step + LOOKBACK_STEPS)
    age_days = F.datediff(F.lit(cutoff), "day")
    step_bitmasks = [
        F.bit_or(F.when(F.col("step") == step, F.col("day")).otherwise(0))
        for step in steps
    ]
    return (
        filter_dated_sessions(listening_log_df)
        .filter(age_days.between(0, len(steps) * STEP_DAYS - 1))
        .select(
            "msno",
            F.floor(age_days / STEP_DAYS).alias("step"),
            bit_mask(age_days % STEP_DAYS).alias("day"),
        )
        .groupBy("msno")
        .agg(F.array(*step_bitmasks).alias("listening"))
    )


def _listening_days_bitmask(steps_ago: int) -> Column:
    return F.coalesce(F.col("listening")[F.col("step") + steps_ago], F.lit(0))


def _feature_columns() -> dict[str, Column]:
    return {
        "log_days_7": F.log1p(F.bit_count(_listening_days_bitmask(0) % 2**7)),
        "log_days_30": F.log1p(F.bit_count(_listening_days_bitmask(0))),
        "log_days_90": F.log1p(
            sum(
                F.bit_count(_listening_days_bitmask(lag))
                for lag in range(LOOKBACK_STEPS)
            )
        ),
        "log_periods": F.log("periods"),
        "is_first_period": (F.col("periods") == 1).cast("double"),
        "log_tenure": F.log1p(F.col("tenure") / STEP_DAYS),
        "log_length": F.log(F.col("length") / STEP_DAYS),
        "is_unpaid": F.when(F.col("amount") <= 0, 1.0).otherwise(0.0),
    }


def _offer_bucket() -> Column:
    """Bucket the last period's length and price finely enough to distinguish discounts from list prices."""
    return F.concat_ws(
        "/",
        F.round(F.log2("length")),
        F.round(F.log1p(F.greatest("amount", F.lit(0.0))), 1),
    )


def score_renewals(
    payments_df: DataFrame,
    listening_log_df: DataFrame,
    cutoff: date | None = None,
    training_steps: int = TRAINING_STEPS,
) -> BacktestResult:
    """Score churn risk for members who expire within 30 days of ``cutoff``, using only data up to the cutoff.

    The cutoff defaults to the latest date for which all outcomes are known, so that the scores can be
    backtested. The baseline ranks members by fewest listening days in the last 30. The model is trained
    on ``training_steps`` earlier steps, so the listening log only needs to cover those and their lookback.
    """
    if cutoff is None:
        as_of_date = last_payment_day(payments_df).first()[0] or date.today()
        cutoff = as_of_date - timedelta(STEPS_TO_OUTCOME * STEP_DAYS)
    steps = [0, *range(STEPS_TO_OUTCOME, STEPS_TO_OUTCOME + training_steps)]
    by_period = paid_periods(payments_df).groupBy("msno", "paid_on", "expiry")
    periods_df = by_period.agg(F.max("amount").cast("double").alias("amount"))
    examples_df = checkpoint_dataframe(
        _expiring_members(periods_df, cutoff, steps)
        .join(
            _listening_day_bitmasks(listening_log_df, cutoff, steps[-1]), "msno", "left"
        )
        .join(
            expiries_with_renewal_flag(paid_periods(payments_df), grace_days=STEP_DAYS),
            ["msno", "expiry"],
        )
        .withColumns(
            {
                "churned": (~F.col("renewed")).cast("int"),
                "offer": _offer_bucket(),
                **_feature_columns(),
            }
        )
        .select("msno", "step", "expiry", "churned", "offer", *_feature_columns())
    )

    model = fit_logistic(
        examples_df.filter("step > 0"), "churned", list(_feature_columns()), ["offer"]
    )
    score_cols = {"churn_score": model.chance(), "silence": -F.col("log_days_30")}
    scored_df = examples_df.filter("step = 0").withColumns(score_cols)
    auc, baseline_auc = compute_roc_aucs(scored_df, "churned", *score_cols)
    predictions_df = scored_df.select("msno", "expiry", "churned", "churn_score")
    return report_backtest(
        "renewal_churn_scores", predictions_df, auc=auc, baseline_auc=baseline_auc
    )
