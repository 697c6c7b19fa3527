"""Estimate the causal effect of first-week activation on conversion and retention.

Activated users differ from other users, so the unadjusted difference overstates what a nudge could
achieve. Two steps reduce this bias. To avoid reverse causality, outcomes are measured only after the
first week, among users who had not paid by then. To control for confounding, users are stratified by
propensity score (Rosenbaum and Rubin, 1984), estimated from channel, country, device, signup quarter
and early listening. Unobserved confounders remain, so the result is an upper estimate of the effect
an experiment would measure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.dates import add_days
from cohortline.functions.measures import Z_95
from cohortline.models.conversion import CATEGORICAL_FEATURES
from cohortline.models.logistic import fit_logistic
from cohortline.operators.core import CoreTables, filter_events_by_type
from cohortline.operators.funnel import (
    DEFAULT_DEADLINES,
    FunnelDeadlines,
    is_within_deadline,
    subscription_totals,
)
from cohortline.operators.skew import join_dimension
from cohortline.session import checkpoint_dataframe

# A user is retained if they have a session in this window of days since signup: (start, end].
RETENTION_DAYS = (30, 60)

PROPENSITY_STRATA = 20


def onboarding_outcomes(
    tables: CoreTables,
    deadlines: FunnelDeadlines = DEFAULT_DEADLINES,
    with_early_payers: bool = False,
) -> DataFrame:
    """Return features and outcomes for users who had not paid by the activation deadline.

    ``activated`` and ``conversion`` are evaluated against ``deadlines``; ``retention`` requires a session
    within ``RETENTION_DAYS``. An outcome is null until its window has closed. Set ``with_early_payers``
    to also include users who had paid by the deadline.
    """
    retention_start, retention_end = RETENTION_DAYS
    is_session = F.col("event_type") == "session_start"
    events_df = filter_events_by_type(
        tables.events, "session_start", "activate"
    ).select("user_id", "event_ts", "event_type")
    activity_df = (
        join_dimension(
            events_df, tables.users.select("user_id", "signup_ts"), "user_id"
        )
        .filter(is_within_deadline("event_ts", retention_end))
        .groupBy("user_id")
        .agg(
            F.count_if(
                ~is_session & is_within_deadline("event_ts", deadlines.activation_days)
            ).alias("activations"),
            F.count_if(is_session & is_within_deadline("event_ts", 0)).alias(
                "sessions_before"
            ),
            F.count_if(
                is_session & ~is_within_deadline("event_ts", retention_start)
            ).alias("later_sessions"),
        )
    )
    latest_event_ts = tables.events.agg(F.max("event_ts")).scalar()
    is_converted = is_within_deadline("first_sub_ts", deadlines.subscription_days)
    return (
        tables.users.join(subscription_totals(tables.subscriptions), "user_id", "left")
        .filter(
            F.lit(with_early_payers)
            | ~is_within_deadline("first_sub_ts", deadlines.activation_days)
        )
        .filter(add_days("signup_ts", deadlines.activation_days) <= latest_event_ts)
        .join(activity_df, "user_id", "left")
        .fillna(0, activity_df.columns[1:])
        .select(
            "user_id",
            *CATEGORICAL_FEATURES,
            F.trunc("signup_ts", "quarter").alias("signup_quarter"),
            F.log1p("sessions_before").alias("log_sessions_before"),
            (F.col("activations") > 0).cast("int").alias("activated"),
            F.when(
                add_days("signup_ts", deadlines.subscription_days) <= latest_event_ts,
                is_converted,
            ).alias("conversion"),
            F.when(
                add_days("signup_ts", retention_end) <= latest_event_ts,
                F.col("later_sessions") > 0,
            ).alias("retention"),
        )
    )


def estimate_activation_effects(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Estimate the unadjusted ``raw_gap`` and propensity-adjusted ``effect`` of activation for each outcome.

    Both are rate differences between activated and other users. The effect has a 95% confidence interval
    and is based on ``compared_users``, the users in strata that contain both groups. ``users_to_gain``
    estimates how many more of them would have reached the outcome if all had activated.
    """
    outcomes_df = checkpoint_dataframe(
        onboarding_outcomes(tables, deadlines).drop("user_id")
    )
    propensity_model = fit_logistic(
        outcomes_df,
        "activated",
        ["log_sessions_before"],
        [*CATEGORICAL_FEATURES, "signup_quarter"],
    )
    is_activated = F.col("activated") == 1
    reached_outcome = F.col("reached")
    strata_df = (
        outcomes_df.withColumn("propensity", propensity_model.chance())
        .unpivot(
            ["activated", "propensity"],
            ["conversion", "retention"],
            "outcome",
            "reached",
        )
        .dropna(subset=["reached"])
        .groupBy("outcome", F.floor(F.col("propensity") * PROPENSITY_STRATA))
        .agg(
            F.count_if(is_activated).alias("treated"),
            F.count_if(is_activated & reached_outcome).alias("treated_hits"),
            F.count_if(~is_activated).alias("others"),
            F.count_if(~is_activated & reached_outcome).alias("others_hits"),
        )
    )

    def rate(group: str) -> Column:
        return F.try_divide(f"{group}_hits", group)

    def rate_variance(group: str) -> Column:
        smoothed_rate = (F.col(f"{group}_hits") + 0.5) / (F.col(group) + 1)
        return F.try_divide(smoothed_rate * (1 - smoothed_rate), group)

    rate_diff = rate("treated") - rate("others")
    variance = rate_variance("treated") + rate_variance("others")
    stratum_size = F.when(rate_diff.isNotNull(), F.col("treated") + F.col("others"))
    raw_rates = [
        F.try_divide(F.sum(f"{group}_hits"), F.sum(group))
        for group in ("treated", "others")
    ]
    effect = F.sum(stratum_size * rate_diff) / F.sum(stratum_size)
    std_error = F.sqrt(F.sum(variance * stratum_size * stratum_size)) / F.sum(
        stratum_size
    )
    return (
        strata_df.groupBy("outcome")
        .agg(
            F.sum("treated").alias("activated_users"),
            F.sum("others").alias("other_users"),
            raw_rates[0].alias("activated_rate"),
            raw_rates[1].alias("other_rate"),
            (raw_rates[0] - raw_rates[1]).alias("raw_gap"),
            F.zeroifnull(F.sum(stratum_size)).alias("compared_users"),
            effect.alias("effect"),
            std_error.alias("std_error"),
            (effect - Z_95 * std_error).alias("effect_low"),
            (effect + Z_95 * std_error).alias("effect_high"),
            F.sum(rate_diff * F.col("others")).alias("users_to_gain"),
        )
        .orderBy("outcome")
    )
