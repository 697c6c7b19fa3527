"""The conversion funnel from signup through activation to a paid subscription.

Deadlines are inclusive and have no lower bound, so only a user's earliest record determines whether
a deadline is met. Events and subscriptions are therefore aggregated to one row per user before they
are joined with the users table, which avoids join skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import label
from cohortline.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    add_days,
)
from cohortline.functions.measures import (
    floor_div,
    mean_amount,
    percent,
    wilson_interval,
)
from cohortline.operators.core import (
    CoreTables,
    dimension,
    filter_events_by_type,
    drop_null_user_ids,
)
from cohortline.operators.quantiles import exact_quantiles
from cohortline.operators.skew import join_dimension


@dataclass(frozen=True)
class FunnelDeadlines:
    """Days after signup by which a user has to activate and to subscribe."""

    activation_days: int = 7
    subscription_days: int = 30

    @property
    def activated(self) -> str:
        """The name of the column that counts or flags activations."""
        return f"activated_{self.activation_days}d"

    @property
    def subscribed(self) -> str:
        """The name of the column that counts or flags subscriptions."""
        return f"subscribed_{self.subscription_days}d"


DEFAULT_DEADLINES = FunnelDeadlines()


def is_within_deadline(ts_col: str, days: int) -> Column:
    """Check whether ``ts_col`` is at most ``days`` after signup; false if it is null."""
    return F.coalesce(F.col(ts_col) <= add_days("signup_ts", days), F.lit(False))


def first_activations(events: DataFrame) -> DataFrame:
    """Return the timestamp of each user's earliest ``activate`` event."""
    activations = filter_events_by_type(events, "activate")
    return activations.groupBy("user_id").agg(
        F.min("event_ts").alias("first_activation_ts")
    )


def first_subscriptions(subscriptions: DataFrame, *columns: str) -> DataFrame:
    """Return ``sub_id``, ``start_ts`` and ``columns`` of each user's earliest subscription.

    Ties are broken by the lowest ``sub_id``.
    """
    earliest = F.min(F.struct("start_ts", "sub_id", *columns)).alias("earliest")
    return (
        drop_null_user_ids(subscriptions)
        .groupBy("user_id")
        .agg(earliest)
        .select("user_id", "earliest.*")
    )


def subscription_totals(subscriptions: DataFrame) -> DataFrame:
    """Return each user's first start time, subscription and cancellation counts, and total paid."""
    return (
        drop_null_user_ids(subscriptions)
        .groupBy("user_id")
        .agg(
            F.min("start_ts").alias("first_sub_ts"),
            F.count("*").alias("subs"),
            F.count("cancel_ts").alias("churned"),
            F.sum("price").alias("paid"),
        )
    )


def funnel_step(deadlines: FunnelDeadlines = DEFAULT_DEADLINES) -> Column:
    """Return the last stage that a user reached within its deadline without missing an earlier one."""
    is_activated = is_within_deadline("first_activation_ts", deadlines.activation_days)
    is_subscribed = is_within_deadline("first_sub_ts", deadlines.subscription_days)
    return (
        F.when(~is_activated, "Signup")
        .when(~is_subscribed, "Activated")
        .otherwise("Subscribed")
    )


def user_milestones(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Enrich every user with their first activation, subscription totals, 0/1 flags and funnel step.

    The two flags are independent, but the step is sequential: a subscriber who did not activate by
    the deadline stays at ``Signup``.
    """
    is_activated = is_within_deadline("first_activation_ts", deadlines.activation_days)
    is_subscribed = is_within_deadline("first_sub_ts", deadlines.subscription_days)
    return (
        tables.users.join(first_activations(tables.events), "user_id", "left")
        .join(subscription_totals(tables.subscriptions), "user_id", "left")
        .withColumns(
            {
                "subs": F.zeroifnull("subs"),
                "churned": F.zeroifnull("churned"),
                deadlines.activated: is_activated.cast("int"),
                deadlines.subscribed: is_subscribed.cast("int"),
                "funnel_step": funnel_step(deadlines),
            }
        )
    )


def stage_count_aggs(deadlines: FunnelDeadlines = DEFAULT_DEADLINES) -> list[Column]:
    """Return aggregate expressions over :func:`user_milestones` that count the users at each stage."""
    is_activated = is_within_deadline("first_activation_ts", deadlines.activation_days)
    is_subscribed = is_within_deadline("first_sub_ts", deadlines.subscription_days)
    return [
        F.count("*").alias("signups"),
        F.count_if(is_activated).alias(deadlines.activated),
        F.count_if(is_subscribed).alias(deadlines.subscribed),
    ]


FUNNEL_TOTALS = ("signup_users", "activated_users", "subscribed_users")


def conversion_funnel(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Return one row counting all signups, and the users who met each of the two deadlines."""
    return (
        user_milestones(tables, deadlines)
        .agg(*stage_count_aggs(deadlines))
        .toDF(*FUNNEL_TOTALS)
    )


def funnel_by(
    tables: CoreTables,
    by: Sequence[str] = ("channel",),
    deadlines: FunnelDeadlines = DEFAULT_DEADLINES,
) -> DataFrame:
    """Compute the funnel grouped by the user dimensions ``by``, with both rates as percentages of signups."""
    rates = {
        f"act_rate_{deadlines.activation_days}d_pct": percent(
            deadlines.activated, "signups"
        ),
        f"sub_rate_{deadlines.subscription_days}d_pct": percent(
            deadlines.subscribed, "signups"
        ),
    }
    return (
        user_milestones(tables, deadlines)
        .groupBy(*map(dimension, by))
        .agg(*stage_count_aggs(deadlines))
        .withColumns(rates)
        .orderBy(F.desc("signups"), *by)
    )


def funnel_significance_tests(
    tables: CoreTables,
    by: Sequence[str] = ("channel",),
    deadlines: FunnelDeadlines = DEFAULT_DEADLINES,
    min_z: float = 3.0,
) -> DataFrame:
    """Test whether each group's activation and subscription rates differ significantly from all other users'.

    The ``verdict`` is ``above`` or ``below`` where a two-proportion z-test reaches ``min_z`` standard
    errors. The default is strict to account for multiple comparisons.
    """
    counts = (
        user_milestones(tables, deadlines)
        .groupBy(*map(dimension, by))
        .agg(*stage_count_aggs(deadlines))
    )
    total_hits, total_signups = (
        F.sum(name).over(Window.partitionBy("stage")) for name in ("hits", "signups")
    )
    other_signups = F.nullifzero(total_signups - F.col("signups"))
    pooled_rate = total_hits / total_signups
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / F.col("signups") + 1 / other_signups)
    )
    z_score = F.col("z_score")
    return (
        counts.unpivot(
            [*by, "signups"],
            [deadlines.activated, deadlines.subscribed],
            "stage",
            "hits",
        )
        .withColumns(wilson_interval("hits", "signups", "rate"))
        .withColumn("others_rate", (total_hits - F.col("hits")) / other_signups)
        .withColumn(
            "z_score", F.try_divide(F.col("rate") - F.col("others_rate"), std_error)
        )
        .withColumn(
            "verdict",
            F.when(z_score >= min_z, "above")
            .when(z_score <= -min_z, "below")
            .otherwise("unclear"),
        )
    )


def with_first_plan(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add the plan, start time and price of each user's first subscription.

    The plan is ``unknown`` both where it is null and where the user never subscribed.
    """
    first_subs = first_subscriptions(subscriptions, "plan", "price")
    return users.join(first_subs, "user_id", "left").select(
        *users.columns,
        label("plan").alias("first_plan_days"),
        F.col("start_ts").alias("first_sub_ts"),
        F.col("price").alias("first_price"),
    )


def funnel_by_first_plan(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Count users and on-time conversions per first plan, with the mean first price over all of its users."""
    converters_col = f"converters_{deadlines.subscription_days}d"
    mean_price = mean_amount(F.sum("first_price"), F.count("first_price"))
    return (
        with_first_plan(tables.users, tables.subscriptions)
        .groupBy("first_plan_days")
        .agg(
            F.count("*").alias("signups_seen"),
            F.count_if(
                is_within_deadline("first_sub_ts", deadlines.subscription_days)
            ).alias(converters_col),
            mean_price.cast("double").alias("avg_first_price"),
        )
        .orderBy(F.desc(converters_col), "first_plan_days")
    )


def funnel_steps(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Count users per non-empty funnel step, with the total ``signups`` on each row."""
    step_counts = (
        user_milestones(tables, deadlines)
        .groupBy("funnel_step")
        .agg(F.count("*").alias("users"))
    )
    # There are at most three steps, so it is safe to collect them into one row with their total.
    with_total = step_counts.agg(
        F.collect_list(F.struct("*")).alias("steps"), F.sum("users").alias("signups")
    )
    return with_total.select(F.inline("steps"), "signups")


def funnel_step_share(
    tables: CoreTables, deadlines: FunnelDeadlines = DEFAULT_DEADLINES
) -> DataFrame:
    """Return users per funnel step and their percentage of all signups, largest step first."""
    pct_of_signups = percent("users", "signups").alias("pct_of_signups")
    steps = funnel_steps(tables, deadlines).select(
        "funnel_step", "users", pct_of_signups
    )
    return steps.orderBy(F.desc("users"), "funnel_step")


def ordered_funnel(
    tables: CoreTables,
    by: Sequence[str] = ("signup_month",),
    deadlines: FunnelDeadlines = DEFAULT_DEADLINES,
) -> DataFrame:
    """Compute a funnel in which each stage must occur at or after the previous one.

    With a lower bound, a user's earliest record is no longer sufficient. Each stage therefore joins
    every record to its user's time window and keeps the earliest one within it.
    """

    def first_in_window(
        facts: DataFrame, ts_col: str, users: DataFrame, start_col: str, days: int
    ) -> DataFrame:
        in_window = join_dimension(
            facts.select("user_id", ts_col), users, "user_id"
        ).filter((F.col(ts_col) >= F.col(start_col)) & is_within_deadline(ts_col, days))
        return in_window.groupBy("user_id").agg(
            F.min("signup_ts").alias("signup_ts"), F.min(ts_col).alias(ts_col)
        )

    signups = tables.users.select("user_id", "signup_ts")
    activations = filter_events_by_type(tables.events, "activate")
    activated = first_in_window(
        activations, "event_ts", signups, "signup_ts", deadlines.activation_days
    )
    subscribed = first_in_window(
        drop_null_user_ids(tables.subscriptions),
        "start_ts",
        activated,
        "event_ts",
        deadlines.subscription_days,
    )
    return (
        tables.users.join(activated.drop("signup_ts"), "user_id", "left")
        .join(subscribed.drop("signup_ts"), "user_id", "left")
        .groupBy(*map(dimension, by))
        .agg(
            F.count("*").alias("signups"),
            F.count("event_ts").alias("activated_users"),
            F.count("start_ts").alias("subscribed_users"),
        )
    )


def conversion_curve(
    tables: CoreTables, by: Sequence[str] = ("channel",), last_day: int = 30
) -> DataFrame:
    """Count cumulative activated and subscribed users for each day from signup to ``last_day``."""

    def days_since_signup(ts_col: str) -> Column:
        days = -floor_div(micros_between(ts_col, "signup_ts"), MICROS_PER_DAY)
        return F.when(days <= last_day, F.greatest(days, F.lit(0)))

    def cumulative_users(day_col: str) -> Column:
        return F.sum(
            F.when(F.col(day_col) <= F.col("window_days"), F.col("count")).otherwise(0)
        )

    # Pre-aggregate by activation and subscription day so the explode does not scale with the user count.
    return (
        user_milestones(tables)
        .groupBy(
            *map(dimension, by),
            days_since_signup("first_activation_ts").alias("activation_day"),
            days_since_signup("first_sub_ts").alias("subscription_day"),
        )
        .count()
        .withColumn("window_days", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
        .groupBy(*by, "window_days")
        .agg(
            F.sum("count").alias("signups"),
            cumulative_users("activation_day").alias("activated_users"),
            cumulative_users("subscription_day").alias("subscribed_users"),
        )
    )


def time_to_first_activation(
    tables: CoreTables, by: Sequence[str] = ("channel",)
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of hours from signup to first activation.

    Negative durations (activation before signup) are clamped to zero.
    """
    delay_micros = micros_between("signup_ts", "first_activation_ts")
    delays = tables.users.join(
        first_activations(tables.events), "user_id", "left"
    ).select(
        *map(dimension, by),
        F.when(delay_micros < 0, 0).otherwise(delay_micros).alias("wait"),
    )
    totals = delays.groupBy(*by).agg(
        F.count("*").alias("signups"),
        F.count("wait").alias("activated_users"),
        F.avg("wait").alias("mean"),
    )
    quantiles = exact_quantiles(
        delays, by, "wait", {"median": 0.5, "p90": 0.9}, MICROS_PER_MINUTE
    )
    hour_columns = [
        (F.col(name) / MICROS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "median", "p90")
    ]
    return totals.join(quantiles, list(by), "left").select(
        *by, "signups", "activated_users", *hour_columns
    )
