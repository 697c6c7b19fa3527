"""Analyse an onboarding experiment in which users were randomly assigned to a nudge or to control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.measures import Z_95
from cohortline.models.activation_effect import onboarding_outcomes
from cohortline.operators.core import CoreTables, dimension

CONTROL = "control"
METRICS = ["activation", "conversion", "retention"]


def estimate_nudge_lifts(
    tables: CoreTables, assignments_df: DataFrame, with_early_payers: bool = False
) -> DataFrame:
    """Compute the ``rate`` and its ``lift`` over control, with a 95% confidence interval, per metric, arm and channel.

    A null channel marks the total across channels. Users and metrics come from :func:`onboarding_outcomes`,
    so the results are comparable with the estimated activation effect. If a nudge can cause users to pay in
    their first week, excluding them introduces selection bias; set ``with_early_payers`` to get the
    intention-to-treat effect.
    """
    enrolled_df = onboarding_outcomes(tables, with_early_payers=with_early_payers).join(
        assignments_df.dropna(), "user_id"
    )
    group_keys = ["metric", "arm", "channel"]
    is_control = F.col("arm") == CONTROL
    rates_df = (
        enrolled_df.select(
            "arm",
            dimension("channel"),
            (F.col("activated") == 1).alias("activation"),
            *METRICS[1:]
        )
        .unpivot(group_keys[1:], METRICS, "metric", "reached")
        .dropna(subset=["reached"])
        .groupingSets([group_keys, group_keys[:2]], *group_keys)
        .agg(F.count("*").alias("users"), F.count_if("reached").alias("hits"))
        .withColumn("rate", F.col("hits") / F.col("users"))
    )

    def get_control_value(measure: Column) -> Column:
        return F.max(F.when(is_control, measure)).over(
            Window.partitionBy("metric", "channel")
        )

    rate = F.col("rate")
    variance = rate * (1 - rate) / F.col("users")
    lift = F.when(~is_control, rate - get_control_value(rate))
    margin = Z_95 * F.sqrt(variance + get_control_value(variance))
    return rates_df.withColumns(
        {"lift": lift, "lift_low": lift - margin, "lift_high": lift + margin}
    )
