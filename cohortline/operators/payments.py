"""Derive subscriptions, renewals and revenue from payments.

Window functions here run over at most one row per member and day, so a member's partition size is
bounded by the date range rather than by their number of payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import with_columns_evaluated_once
from cohortline.functions.dates import month_start, month_offset
from cohortline.functions.measures import mean_amount
from cohortline.functions.parsing import parse_day
from cohortline.operators.retention import cohort_sizes, assign_cohorts
from cohortline.schemas import TEXT, TIME

RENEWAL_GRACE_DAYS = 30
REVENUE_TYPE = "decimal(20,2)"


def parse_payment_dates(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse payment dates (null if unparseable) and select the standard payment columns plus ``extra_cols``."""
    parsed_df = with_columns_evaluated_once(
        payments,
        paid_on=parse_day("transaction_date"),
        expiry=parse_day("membership_expire_date"),
    )
    renamed_df = parsed_df.withColumnsRenamed(
        {"payment_plan_days": "plan_days", "actual_amount_paid": "amount"}
    )
    return renamed_df.select(
        "msno", "paid_on", "expiry", "plan_days", "amount", *extra_cols
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments across deliveries and drop those without a member ID or a valid payment date."""
    return parse_payment_dates(payments.drop("delivered_on").distinct()).dropna(
        subset=["msno", "paid_on"]
    )


def paid_periods(payments: DataFrame) -> DataFrame:
    """Return payments that have a member ID and cover at least one day."""
    has_positive_duration = F.col("expiry") > F.col("paid_on")
    return parse_payment_dates(payments).filter(
        F.col("msno").isNotNull() & has_positive_duration
    )


def last_payment_day(payments: DataFrame) -> DataFrame:
    """Return the latest payment date, which is the data cutoff, as a single-value DataFrame."""
    return payments.agg(F.max(parse_day("transaction_date")).alias("paid_on"))


def summarize_member_payments(payments: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate each member's payments into one subscription: earliest start, longest plan and mean price.

    Every aggregate can be merged from partial results, so this also runs on a streaming DataFrame.
    """
    return (
        parse_payment_dates(payments, *extra_group_cols)
        .groupBy("msno", *extra_group_cols)
        .agg(
            F.count("*").alias("payments"),
            F.min("paid_on").cast(TIME).alias("start_ts"),
            F.max("plan_days").cast(TEXT).alias("plan"),
            mean_amount(F.sum("amount"), F.count("amount")).alias("price"),
            F.max("expiry").alias("last_expiry"),
            F.max("paid_on").alias("last_paid_on"),
        )
    )


def cancellation_timestamp(as_of: Column, grace_days: int = 0) -> Column:
    """Return ``last_expiry`` as a midnight timestamp if its grace period ended before ``as_of``, otherwise null."""
    is_lapsed = F.datediff(as_of, "last_expiry") > grace_days
    return F.when(is_lapsed, F.col("last_expiry").cast(TIME)).alias("cancel_ts")


def derive_subscriptions(
    summaries: DataFrame,
    id_map: DataFrame,
    grace_days: int = 0,
    as_of: date | Column | None = None,
) -> DataFrame:
    """Build one subscription per mapped member from the output of :func:`summarize_member_payments`.

    A subscription is cancelled if it was not renewed by ``as_of``, which defaults to the latest payment
    date across all members.
    """
    as_of_date = (
        summaries.agg(F.max("last_paid_on")).scalar() if as_of is None else F.lit(as_of)
    )
    mapped_df = summaries.join(id_map, "msno")
    return mapped_df.select(
        *id_map.columns,
        "start_ts",
        "plan",
        "price",
        cancellation_timestamp(as_of_date, grace_days)
    )


def last_paid_periods(
    payments: DataFrame,
    id_map: DataFrame,
    grace_days: int = 0,
    as_of: date | None = None,
) -> DataFrame:
    """Return each user's last paid period, with a ``cancel_ts`` if it ended without renewal.

    Payments from members who share a user ID are combined.
    """
    as_of_date = F.lit(as_of) if as_of else last_payment_day(payments).scalar()
    return (
        parse_payment_dates(payments)
        .groupBy("msno")
        .agg(F.max(F.struct("expiry", "paid_on", "plan_days", "amount")).alias("last"))
        .join(id_map, "msno")
        .groupBy("user_id")
        .agg(F.max("last").alias("last"))
        .select(
            "user_id",
            F.col("last.expiry").alias("last_expiry"),
            F.col("last.plan_days").alias("last_plan_days"),
            F.col("last.amount").alias("last_amount"),
        )
        .select("*", cancellation_timestamp(as_of_date, grace_days))
    )


def membership_spells(
    payments: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Merge each member's paid periods into spells, starting a new spell after a gap longer than the grace period."""
    member_window = Window.partitionBy("msno").orderBy("paid_on")
    covered_until = F.max("expiry").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        paid_periods(payments)
        .groupBy("msno", "paid_on")
        .agg(
            F.max("expiry").alias("expiry"), F.count_distinct("expiry").alias("periods")
        )
        .withColumn("returns", F.datediff("paid_on", covered_until) > grace_days)
        .withColumn(
            "spell_no", (F.count_if("returns").over(member_window) + 1).cast("int")
        )
        .groupBy("msno", "spell_no")
        .agg(
            F.min("paid_on").alias("spell_start"),
            F.max("expiry").alias("spell_end"),
            F.sum("periods").alias("periods"),
        )
    )


def expiries_with_renewal_flag(
    periods: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Flag each member's expiry dates as ``renewed`` if a later expiry was paid for by the end of the grace period."""
    expiry_desc_window = Window.partitionBy("msno").orderBy(F.desc("expiry"))
    renewal_date = F.min("paid_on").over(
        expiry_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_renewed = F.coalesce(
        F.datediff(renewal_date, "expiry") <= grace_days, F.lit(False)
    )
    earliest_payments = periods.groupBy("msno", "expiry").agg(
        F.min("paid_on").alias("paid_on")
    )
    return earliest_payments.select("msno", "expiry", is_renewed.alias("renewed"))


def renewal_rates(
    payments: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Compute the monthly renewal rate among expiries whose grace period has ended."""
    grace_period_ended = (
        F.datediff(last_payment_day(payments).scalar(), "expiry") >= grace_days
    )
    return (
        expiries_with_renewal_flag(paid_periods(payments), grace_days)
        .filter(grace_period_ended)
        .groupBy(month_start("expiry").alias("expiry_month"))
        .agg(F.count("*").alias("expiries"), F.count_if("renewed").alias("renewed"))
        .withColumn("renewal_rate", F.col("renewed") / F.col("expiries"))
    )


def trial_conversion(
    payments: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Compute monthly trial-to-paid conversion for members who started with a free period.

    A trial converts if the member pays by the end of its grace period, and is only counted once that
    grace period has ended.
    """
    is_free_period = (F.col("amount") == 0) & (F.col("expiry") > F.col("paid_on"))
    trial_start = F.col("trial.paid_on")
    trial_end = F.col("trial.expiry")
    first_paid_on = F.col("first_paid_on")
    is_converted = F.datediff(first_paid_on, trial_end) <= grace_days
    return (
        parse_payment_dates(payments)
        .dropna(subset=["msno"])
        .groupBy("msno")
        .agg(
            F.min(F.when(is_free_period, F.struct("paid_on", "expiry"))).alias("trial"),
            F.min(F.when(F.col("amount") > 0, F.col("paid_on"))).alias("first_paid_on"),
        )
        .filter(first_paid_on.isNull() | (first_paid_on > trial_start))
        .filter(
            F.datediff(last_payment_day(payments).scalar(), trial_end) >= grace_days
        )
        .groupBy(month_start(trial_start).alias("trial_month"))
        .agg(
            F.count("*").alias("trials"),
            F.count_if(is_converted).alias("converted"),
            (F.count_if(is_converted) / F.count("*")).alias("conversion_rate"),
            F.avg(F.when(is_converted, F.datediff(first_paid_on, trial_start))).alias(
                "mean_days_to_pay"
            ),
        )
    )


def plan_transitions(payments: DataFrame) -> DataFrame:
    """Count transitions between plan lengths across each member's consecutive payment dates."""
    next_plan = F.lead("from_plan_days").over(
        Window.partitionBy("msno").orderBy("paid_on")
    )
    from_plan_total = F.sum("transitions").over(Window.partitionBy("from_plan_days"))
    return (
        parse_payment_dates(payments)
        .dropna(subset=["msno", "paid_on"])
        .filter(F.col("plan_days") > 0)
        .groupBy("msno", "paid_on")
        .agg(F.max("plan_days").alias("from_plan_days"))
        .withColumn("to_plan_days", next_plan)
        .dropna(subset=["to_plan_days"])
        .groupBy("from_plan_days", "to_plan_days")
        .agg(
            F.count("*").alias("transitions"), F.count_distinct("msno").alias("members")
        )
        .withColumn("transition_share", F.col("transitions") / from_plan_total)
    )


def cohort_revenue(
    payments: DataFrame, id_map: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute monthly and cumulative revenue, net of refunds, per signup cohort and month since signup."""
    member_months = (
        deduplicate_payments(payments)
        .dropna(subset=["amount"])
        .groupBy("msno", month_start("paid_on").alias("paid_month"))
        .agg(
            F.sum("amount").alias("amount"),
            F.bool_or(F.col("amount") > 0).alias("has_paid"),
        )
    )
    cumulative_window = Window.partitionBy("signup_month").orderBy(
        "months_since_signup"
    )
    return (
        member_months.join(id_map.join(assign_cohorts(users), "user_id"), "msno")
        .groupBy(
            "signup_month",
            month_offset("signup_month", "paid_month").alias("months_since_signup"),
        )
        .agg(
            F.count_distinct(F.when(F.col("has_paid"), F.col("user_id"))).alias(
                "payers"
            ),
            F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
        )
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue").over(cumulative_window).cast(REVENUE_TYPE),
        )
        .join(cohort_sizes(users), "signup_month")
        .withColumn(
            "revenue_per_signup",
            F.col("cumulative_revenue").cast("double") / F.col("cohort_size"),
        )
        .drop("cohort_size")
    )
