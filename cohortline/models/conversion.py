"""Predict whether a user who has not paid in their first week will subscribe within 30 days of signup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import bit_mask
from cohortline.functions.dates import MICROS_PER_DAY, micros_between, add_days
from cohortline.models.backtest import BacktestResult, compute_roc_aucs, report_backtest
from cohortline.models.logistic import fit_logistic
from cohortline.operators.core import CoreTables, filter_events_by_type
from cohortline.operators.funnel import (
    DEFAULT_DEADLINES,
    is_within_deadline,
    subscription_totals,
)
from cohortline.operators.skew import join_dimension
from cohortline.schemas import TEXT, TIME
from cohortline.session import checkpoint_dataframe

OBSERVATION_DAYS = DEFAULT_DEADLINES.activation_days
OUTCOME_DAYS = DEFAULT_DEADLINES.subscription_days
TEST_PERIOD_DAYS = 180

CATEGORICAL_FEATURES = ("channel", "country", "device")


def _first_week_activity(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Aggregate each user's sessions and activation up to the end of the observation window."""
    activity_events_df = filter_events_by_type(
        events_df, "session_start", "activate"
    ).select("user_id", "event_ts", "event_type")
    is_session = F.col("event_type") == "session_start"
    days_since_signup = F.greatest(
        micros_between("signup_ts", "event_ts") / MICROS_PER_DAY, F.lit(0.0)
    )
    return (
        join_dimension(
            activity_events_df, users_df.select("user_id", "signup_ts"), "user_id"
        )
        .filter(is_within_deadline("event_ts", OBSERVATION_DAYS))
        .withColumn("session_day", F.when(is_session, days_since_signup))
        .groupBy("user_id")
        .agg(
            F.count_if(is_session).alias("sessions"),
            F.bit_count(F.bit_or(bit_mask(F.col("session_day")))).alias("session_days"),
            F.max("session_day").alias("last_session_day"),
            F.max((~is_session).cast("int")).alias("activated"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "activated": F.zeroifnull("activated"),
        "log_sessions": F.log1p(F.zeroifnull("sessions")),
        "log_session_days": F.log1p(F.zeroifnull("session_days")),
        "last_session": F.zeroifnull("last_session_day") / OBSERVATION_DAYS,
    }


def score_conversions(
    tables: CoreTables, min_age_days: int = OUTCOME_DAYS
) -> BacktestResult:
    """Score signups in the 180-day window that ends ``min_age_days`` before the latest signup.

    With the default, all outcomes are known and the scores can be backtested; pass 7 to include users
    whose outcome window is still open. The model is trained only on users whose 30-day window closed
    before the first scored signup. The baseline ranks users who activated in their first week highest.
    """
    latest_signup = F.lit(
        tables.users.agg(F.max("signup_ts").cast(TEXT)).first()[0]
    ).cast(TIME)
    test_end = add_days(latest_signup, -min_age_days)
    test_start = add_days(test_end, -TEST_PERIOD_DAYS)
    examples_df = checkpoint_dataframe(
        tables.users.filter(F.col("signup_ts") <= test_end)
        .join(subscription_totals(tables.subscriptions), "user_id", "left")
        .filter(~is_within_deadline("first_sub_ts", OBSERVATION_DAYS))
        .join(_first_week_activity(tables.events, tables.users), "user_id", "left")
        .withColumns(
            {
                "converted": is_within_deadline("first_sub_ts", OUTCOME_DAYS).cast(
                    "int"
                ),
                **_feature_columns(),
            }
        )
        .select(
            "user_id",
            "signup_ts",
            "converted",
            *CATEGORICAL_FEATURES,
            *_feature_columns()
        )
    )

    train_df = examples_df.filter(add_days("signup_ts", OUTCOME_DAYS) <= test_start)
    model = fit_logistic(
        train_df, "converted", list(_feature_columns()), CATEGORICAL_FEATURES
    )
    scored_df = examples_df.filter(F.col("signup_ts") > test_start).withColumn(
        "conversion_score", model.chance()
    )
    auc, baseline_auc = compute_roc_aucs(
        scored_df, "converted", "conversion_score", "activated"
    )
    predictions_df = scored_df.select("user_id", "converted", "conversion_score")
    return report_backtest(
        "conversion_scores", predictions_df, auc=auc, baseline_auc=baseline_auc
    )
