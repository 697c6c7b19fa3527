"""Engagement reports: active users, lapsed users and usage by subscription status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import bit_mask, union_all
from cohortline.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    month_start,
    month_offset,
    month_range,
    add_days,
)
from cohortline.functions.measures import floor_div
from cohortline.operators.core import (
    CoreTables,
    filter_active_events,
    filter_events_by_type,
    drop_null_user_ids,
)
from cohortline.operators.retention import active_months, assign_cohorts
from cohortline.operators.skew import find_hot_keys, join_dimension
from cohortline.operators.timeline import preaggregate_hot_users, with_running_max
from cohortline.schemas import TIME
from cohortline.session import checkpoint_dataframe

_FAR_FUTURE_DATE = "200000-01-01"


def growth_accounting(events: DataFrame) -> DataFrame:
    """Split each month's active users into new, retained and returned, and count the users who lapsed."""
    previous_month = F.lag("active_month").over(
        Window.partitionBy("user_id").orderBy("active_month")
    )
    gap = F.col("gap")
    monthly_counts = (
        active_months(events)
        .withColumn("gap", month_offset(previous_month, "active_month"))
        .groupBy("active_month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == 1).alias("retained_users"),
            F.count_if(gap > 1).alias("returned_users"),
        )
    )
    # Collect into a map (one entry per month) to zero-fill empty months and look up the previous month.
    measures = monthly_counts.columns[1:]
    month_spine = monthly_counts.agg(
        F.min("active_month").alias("first"),
        F.max("active_month").alias("last"),
        F.map_from_entries(
            F.collect_list(F.struct("active_month", F.struct(*measures)))
        ).alias("at"),
    ).withColumn("active_month", F.explode(month_range("first", "last")))

    def lookup_count(measure: str, months_ago: int = 0) -> Column:
        return F.zeroifnull(
            F.col("at")[F.add_months("active_month", -months_ago)][measure]
        )

    return month_spine.select(
        "active_month",
        *[lookup_count(measure).alias(measure) for measure in measures],
        (
            lookup_count("active_users", months_ago=1) - lookup_count("retained_users")
        ).alias("lapsed_users"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users for every day with activity.

    Each active day covers the interval up to the user's next one. A user is therefore counted once
    per day, through their latest active day, and plain sums can replace distinct counts.
    """
    window_days = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = F.least(
        F.datediff(next_active_day, "day"), F.lit(max(window_days.values()))
    )
    count_aggs = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
        for name, days in window_days.items()
    ]
    return (
        filter_active_events(events)
        .select("user_id", F.col("event_ts").cast("date").alias("day"))
        .distinct()
        .select("day", days_covered.alias("days_standing"))
        .groupBy("day", "days_standing")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_standing") - 1)))
        .groupBy(F.date_add("day", "age").alias("active_day"))
        .agg(*count_aggs)
        .filter(F.col("users_1d").isNotNull())
        .withColumn("stickiness", F.col("users_1d") / F.col("users_30d"))
    )


def win_back_candidates(tables: CoreTables, inactive_month: int = 2) -> DataFrame:
    """Find users active before month ``inactive_month`` after signup but not in it, and when they returned.

    A user is only eligible once that month is complete, based on the latest event in the table.
    """
    day_bitmap = F.bit_or(bit_mask(F.day("event_ts")))
    user_months = (
        filter_active_events(tables.events)
        .groupBy("user_id", month_start("event_ts").alias("active_month"))
        .agg(
            F.bit_count(day_bitmap).alias("days"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    max_ts = tables.events.agg(F.max("event_ts")).scalar()
    eligible = assign_cohorts(tables.users).filter(
        F.add_months("signup_month", inactive_month) < month_start(max_ts)
    )
    offset = month_offset("signup_month", "active_month")
    is_early_month = offset.between(0, inactive_month - 1)
    return (
        user_months.join(eligible, "user_id")
        .groupBy("user_id", "signup_month")
        .agg(
            F.sum(F.when(is_early_month, F.col("days"))).alias("early_active_days"),
            F.max(F.when(is_early_month, F.col("last_ts"))).alias("last_early_ts"),
            F.min(F.when(offset > inactive_month, F.col("first_ts"))).alias(
                "returned_ts"
            ),
            F.bool_or(offset == inactive_month).alias("stayed"),
        )
        .filter(F.col("early_active_days").isNotNull() & ~F.col("stayed"))
        .drop("stayed")
    )


def paid_vs_free_activity(tables: CoreTables) -> DataFrame:
    """Count monthly sessions and users, split by whether a subscription was active at session time.

    Sessions and subscriptions are unioned and scanned in time order with a running maximum of
    ``paid_until``. This avoids a many-to-many join of each user's sessions and subscriptions.
    """
    sessions = filter_events_by_type(tables.events, "session_start").select(
        "user_id", F.col("event_ts").alias("time"), F.lit(1).alias("sessions")
    )
    paid_until = F.coalesce("cancel_ts", F.lit(_FAR_FUTURE_DATE).cast(TIME)).alias(
        "paid_until"
    )
    starts = drop_null_user_ids(tables.subscriptions).select(
        "user_id", F.col("start_ts").alias("time"), paid_until
    )
    facts = checkpoint_dataframe(union_all([sessions, starts]))
    hot_users = find_hot_keys(facts, "user_id")
    timestamp_aggs = [
        F.sum("sessions").alias("sessions"),
        F.max("paid_until").alias("paid_until"),
    ]
    timeline = preaggregate_hot_users(
        facts, hot_users, lambda df: df.groupBy("user_id", "time").agg(*timestamp_aggs)
    )
    tier = F.when(F.col("paid_until") > F.col("time"), "paid").otherwise("free")
    return (
        with_running_max(timeline, "time", "paid_until", hot_users)
        .filter(F.col("sessions").isNotNull())
        .groupBy(month_start("time").alias("active_month"), tier.alias("tier"))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )


def activity_around_cancellation(
    tables: CoreTables, weeks_before: int = 8, weeks_after: int = 4
) -> DataFrame:
    """Count sessions and active users per week relative to each user's latest cancellation."""
    latest_cancellations = (
        drop_null_user_ids(tables.subscriptions)
        .filter(F.col("cancel_ts").isNotNull())
        .groupBy("user_id")
        .agg(F.max("cancel_ts").alias("anchor"))
    )
    sessions = filter_events_by_type(tables.events, "session_start").select(
        "user_id", "event_ts"
    )
    week_offset = floor_div(
        micros_between("anchor", "event_ts"), 7 * MICROS_PER_DAY
    ).cast("int")
    weekly_usage = (
        join_dimension(sessions, latest_cancellations, "user_id")
        .filter(F.col("event_ts") >= add_days("anchor", -7 * weeks_before))
        .filter(F.col("event_ts") < add_days("anchor", 7 * weeks_after))
        .groupBy(week_offset.alias("week_offset"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count("*").alias("sessions"),
        )
    )
    all_week_offsets = F.explode(
        F.sequence(F.lit(-weeks_before), F.lit(weeks_after - 1))
    )
    week_spine = latest_cancellations.agg(F.count("*").alias("cancelled_users")).select(
        all_week_offsets.alias("week_offset"), "cancelled_users"
    )
    return week_spine.join(weekly_usage, "week_offset", "left").fillna(0)
