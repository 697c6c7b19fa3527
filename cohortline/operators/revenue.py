"""Revenue recognition and conversion attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.dates import (
    micros_between,
    month_start,
    month_range,
    add_days,
)
from cohortline.operators.core import dimension, filter_events_by_type
from cohortline.operators.funnel import first_subscriptions
from cohortline.operators.payments import REVENUE_TYPE, parse_payment_dates
from cohortline.operators.skew import join_dimension
from cohortline.session import checkpoint_dataframe

LOOKBACK_DAYS = 30


def _cents_earned_before(cutoff_date: Column) -> Column:
    """Return the cents a payment earned before ``cutoff_date``, using integer math and rounding half away from zero."""
    cents = (F.col("amount") * 100).cast("long")
    period_days = F.col("days")
    elapsed_days = F.least(
        F.greatest(F.datediff(cutoff_date, "paid_on"), F.lit(0)), period_days
    )
    rounding_offset = F.when(cents < 0, -period_days).otherwise(period_days)
    return F.call_function(
        "div", 2 * cents * elapsed_days + rounding_offset, 2 * period_days
    )


def earned_revenue(payments: DataFrame) -> DataFrame:
    """Compute ``billed``, ``earned`` and month-end ``deferred`` revenue per plan and month.

    Revenue is recognized straight-line from the payment date to the day before expiry, or immediately if
    there is no later expiry. Rounding applies to the running total, so a payment's monthly amounts sum to
    its full amount. Payments are deduplicated across deliveries. Each plan's months are gap-filled up to
    the latest payment month across all plans.

    Payments with identical terms are aggregated before being exploded, and into months rather than days.
    """

    def get_billable_payments(df: DataFrame) -> DataFrame:
        return parse_payment_dates(df).dropna(subset=["paid_on", "amount"])

    last_month = (
        get_billable_payments(payments).agg(month_start(F.max("paid_on"))).scalar()
    )
    month = F.col("month")
    paid_month = month_start("paid_on")
    period_days = F.greatest(F.datediff("expiry", "paid_on"), F.lit(1)).alias("days")
    earned_cents = _cents_earned_before(F.add_months(month, 1)) - _cents_earned_before(
        month
    )
    monthly_revenue = (
        get_billable_payments(payments.drop("delivered_on").distinct())
        .groupBy("plan_days", "paid_on", period_days, "amount")
        .count()
        .withColumn(
            "until",
            F.least(month_start(F.date_add("paid_on", F.col("days") - 1)), last_month),
        )
        .withColumn("month", F.explode(month_range(paid_month, "until")))
        .groupBy("plan_days", "month")
        .agg(
            F.sum(
                F.when(month == paid_month, F.col("amount") * F.col("count")).otherwise(
                    0
                )
            ).alias("billed"),
            (F.sum(earned_cents.cast("decimal(12,0)") * F.col("count")) / 100)
            .cast(REVENUE_TYPE)
            .alias("earned"),
        )
    )
    plan_window = Window.partitionBy("plan_days").orderBy("month")
    deferred = (
        F.sum(F.col("billed") - F.col("earned")).over(plan_window).cast(REVENUE_TYPE)
    )
    gap_fill_end = F.coalesce(F.add_months("next_month", -1), last_month)
    amount_cols = [
        F.when(F.col("report_month") == month, F.col(name)).otherwise(0)
        for name in ("billed", "earned")
    ]
    return (
        monthly_revenue.withColumns(
            {"deferred": deferred, "next_month": F.lead("month").over(plan_window)}
        )
        .withColumn("until", gap_fill_end)
        .withColumn("report_month", F.explode(month_range("month", "until")))
        .select(
            "plan_days",
            "report_month",
            *[amount.cast(REVENUE_TYPE) for amount in amount_cols],
            "deferred"
        )
        .toDF("plan_days", "report_month", "billed", "earned", "deferred")
    )


def _touches_by_source(
    events: DataFrame, conversions: DataFrame, lookback_days: int
) -> DataFrame:
    """Count distinct ``touches`` per user and source, with the time to conversion from the first and last touch."""
    sessions = filter_events_by_type(events, "session_start").select(
        "user_id", "event_ts", dimension("source")
    )
    return (
        join_dimension(sessions, conversions.select("user_id", "start_ts"), "user_id")
        .filter(
            F.col("event_ts").between(
                add_days("start_ts", -lookback_days), F.col("start_ts")
            )
        )
        .select(
            "user_id", "source", micros_between("event_ts", "start_ts").alias("lead")
        )
        .distinct()
        .groupBy("user_id", "source")
        .agg(
            F.count("*").alias("touches"),
            F.max("lead").alias("first_lead"),
            F.min("lead").alias("last_lead"),
        )
    )


def conversion_attribution(
    events: DataFrame, subscriptions: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute each user's first subscription and its price to the sources of the preceding sessions.

    The ``first`` and ``last`` models split credit among the touches at the earliest or latest timestamp, and
    ``linear`` splits it among all touches. A conversion without touches is attributed to a null source.

    Each model gives every source a rank and a weight, and the top-ranked sources share credit by weight. This
    needs only aggregations, so no task has to hold all sessions of a heavy user.
    """

    def build_model_score(model: str, rank: Column, weight: Column) -> Column:
        rank_col = F.zeroifnull(rank).cast("long").alias("rank")
        return F.struct(
            F.lit(model).alias("model"),
            rank_col,
            F.coalesce(weight, F.lit(1)).cast("long").alias("weight"),
        )

    conversions = first_subscriptions(subscriptions, "price")
    touches = _touches_by_source(events, conversions, lookback_days)
    sources = checkpoint_dataframe(
        conversions.select("user_id", "price").join(touches, "user_id", "left")
    )
    model_scores = F.array(
        build_model_score("first", -F.col("first_lead"), F.lit(1)),
        build_model_score("last", F.col("last_lead"), F.lit(1)),
        build_model_score("linear", F.lit(0), F.col("touches")),
    )
    scored_sources = sources.select(
        "user_id", "source", "price", F.inline(model_scores)
    )
    top_rank_totals = (
        scored_sources.groupBy("user_id", "model", "rank")
        .agg(F.sum("weight").alias("total"))
        .groupBy("user_id", "model")
        .agg(F.min("rank").alias("rank"), F.min_by("total", "rank").alias("total"))
    )
    credit_share = F.col("weight") / F.col("total")
    return (
        scored_sources.join(top_rank_totals, ["user_id", "model", "rank"])
        .groupBy("model", "source")
        .agg(
            F.count("*").alias("users"),
            F.sum(credit_share).alias("conversions"),
            F.sum(credit_share * F.zeroifnull("price").cast("double")).alias("revenue"),
        )
    )
