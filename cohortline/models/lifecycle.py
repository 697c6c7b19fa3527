"""Model monthly user states with one Markov chain per signup channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.dates import day_literal, month_start, month_offset
from cohortline.operators.core import CoreTables, drop_null_user_ids
from cohortline.operators.retention import active_months, assign_cohorts

STATES = ("paying", "active", "idle")


def count_monthly_transitions(tables: CoreTables) -> DataFrame:
    """Count month-to-month transitions from ``state`` to ``next_state`` for each channel.

    Users are tracked from signup to the month of the latest event, where ``next_state`` is null.
    Each user's months are joined as arrays bounded by the number of calendar months, so the exploded
    user-month rows are aggregated map-side and never shuffled.
    """
    last_month = day_literal(
        tables.events.agg(month_start(F.max("event_ts"))).first()[0]
    )

    def explode_month_offsets(start_month: Column, end_month: Column) -> Column:
        offsets = F.sequence(
            month_offset(last_month, start_month), month_offset(last_month, end_month)
        )
        return F.explode(F.when(start_month <= end_month, offsets))

    # Offsets count back from the last month (0). A month is paid if the subscription is uncancelled at month end.
    last_paid_month = F.least(F.add_months(month_start("cancel_ts"), -1), last_month)
    paid_months_df = (
        drop_null_user_ids(tables.subscriptions)
        .select(
            "user_id",
            explode_month_offsets(month_start("start_ts"), last_paid_month).alias(
                "month"
            ),
        )
        .groupBy("user_id")
        .agg(F.collect_set("month").alias("paying"))
    )
    active_months_df = (
        active_months(tables.events)
        .groupBy("user_id")
        .agg(F.collect_list(month_offset(last_month, "active_month")).alias("active"))
    )

    def get_state(month: Column) -> Column:
        is_paying = F.array_contains("paying", month)
        is_active = F.array_contains("active", month)
        return F.when(is_paying, "paying").when(is_active, "active").otherwise("idle")

    month = F.col("month")
    return (
        assign_cohorts(tables.users, ["channel"])
        .join(paid_months_df, "user_id", "left")
        .join(active_months_df, "user_id", "left")
        .withColumn("month", explode_month_offsets(F.col("signup_month"), last_month))
        .groupBy(
            "channel",
            get_state(month).alias("state"),
            F.when(month < 0, get_state(month + 1)).alias("next_state"),
        )
        .count()
    )


def forecast_states(tables: CoreTables, months_ahead: int = 12) -> DataFrame:
    """Forecast the expected number of users per channel, state and month, assuming no new signups.

    A state with no observed transitions, including to itself, is treated as absorbing.
    """

    def count_transitions(state: str, next_state: str | None) -> Column:
        is_match = (F.col("state") == state) & F.col("next_state").eqNullSafe(
            next_state
        )
        return F.sum(F.when(is_match, F.col("count")).otherwise(0)).cast("double")

    def compute_transition_probs(state: str) -> Column:
        counts = [count_transitions(state, next_state) for next_state in STATES]
        probs = [F.try_divide(count, sum(counts)) for count in counts]
        return F.array(
            *[
                F.coalesce(prob, F.lit(float(next_state == state)))
                for next_state, prob in zip(STATES, probs)
            ]
        )

    def append_next_month(forecast: Column, _: Column) -> Column:
        user_counts = F.element_at(forecast, -1)
        state_indices = range(len(STATES))
        next_counts = [
            sum(user_counts[src] * F.col("chances")[src][dst] for src in state_indices)
            for dst in state_indices
        ]
        return F.array_append(forecast, F.array(*next_counts))

    chains_df = (
        count_monthly_transitions(tables)
        .groupBy("channel")
        .agg(
            F.array(*[count_transitions(state, None) for state in STATES]).alias("now"),
            F.array(*map(compute_transition_probs, STATES)).alias("chances"),
        )
    )
    initial_counts = F.array("now").cast("array<array<double>>")
    forecast = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead), initial_counts, append_next_month
    )
    users_by_state = F.map_from_arrays(F.array(*map(F.lit, STATES)), "users")
    return chains_df.select(
        "channel", F.posexplode(forecast).alias("months_ahead", "users")
    ).select(
        "channel",
        "months_ahead",
        F.explode(users_by_state).alias("user_state", "expected_users"),
    )
