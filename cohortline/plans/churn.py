"""Churn queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import churn
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_table

_CHURN = f"count(*) AS subs, count(cancel_ts) AS churned, {sql.percent('churned', 'subs')} AS churn_rate_pct"
_COHORT_MONTH = f"{sql.month('start_ts')} AS cohort_month"
_LATEST = "(SELECT greatest(max(start_ts), max(cancel_ts)) FROM subscriptions)"
_CONSISTENT = "(FROM subscriptions WHERE cancel_ts IS NULL OR cancel_ts >= start_ts)"


def churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of subscriptions that were ever cancelled, by start month."""
    return churn.churn_by_month(read_table(spark, folder, "subscriptions"))


CHURN_BY_MONTH_SQL = f"""
SELECT {_COHORT_MONTH}, avg((cancel_ts IS NOT NULL)::INT) AS churn_rate FROM subscriptions GROUP BY 1 ORDER BY 1"""


def churn_trend(spark: SparkSession, folder: str, min_subs: int = 3) -> DataFrame:
    """Return churn by start month, excluding months with fewer than ``min_subs`` subscriptions."""
    return churn.churn_trend(read_table(spark, folder, "subscriptions"), min_subs)


CHURN_TREND_SQL = f"""
SELECT {_COHORT_MONTH}, count(*) AS subs, avg((cancel_ts IS NOT NULL)::INT) AS churn_rate
FROM subscriptions GROUP BY 1 HAVING subs >= 3 ORDER BY 1"""


def churn_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription count, cancellation count and churn percentage by plan."""
    return churn.churn_by(read_table(spark, folder, "subscriptions"), ["plan_days"])


CHURN_BY_PLAN_SQL = f"""
SELECT coalesce(plan, 'unknown') AS plan_days, {_CHURN} FROM subscriptions GROUP BY 1 ORDER BY subs DESC, 1"""


def churn_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription count, cancellation count and churn percentage by signup channel."""
    users = read_table(spark, folder, "app_users")
    return churn.churn_by(
        read_table(spark, folder, "subscriptions"), ["channel"], users
    )


CHURN_BY_CHANNEL_SQL = f"""
SELECT channel, {_CHURN} FROM subscriptions JOIN {sql.USERS} USING (user_id) GROUP BY 1 ORDER BY subs DESC, 1"""


def churn_by_month_plan_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn by start month, plan and channel, with subtotals within each month."""
    users = read_table(spark, folder, "app_users")
    return churn.churn_by_month_plan_channel(
        read_table(spark, folder, "subscriptions"), users
    )


CHURN_BY_MONTH_PLAN_CHANNEL_SQL = f"""
SELECT cohort_month, plan_days, channel, {_CHURN}
FROM (SELECT {_COHORT_MONTH}, coalesce(plan, 'unknown') AS plan_days, channel, cancel_ts
      FROM subscriptions JOIN {sql.USERS} USING (user_id))
GROUP BY cohort_month, CUBE (plan_days, channel)"""


def subscription_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscription with ``churned`` and ``is_first`` flags and its start month's churn rate."""
    return churn.churn_flags(read_table(spark, folder, "subscriptions"))


SUBSCRIPTION_CHURN_FLAGS_SQL = f"""
SELECT sub_id, user_id, {_COHORT_MONTH}, (cancel_ts IS NOT NULL)::INT AS churned,
       user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id ORDER BY start_ts, sub_id) = 1 AS is_first,
       avg(churned) OVER (PARTITION BY cohort_month) AS month_churn_rate
FROM subscriptions"""


def churn_survival_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Kaplan-Meier survival curve of each plan, treating active subscriptions as right-censored."""
    return churn.survival_by_plan(read_table(spark, folder, "subscriptions"))


CHURN_SURVIVAL_BY_PLAN_SQL = f"""
WITH spans AS (
    SELECT coalesce(plan, 'unknown') AS plan_days, cancel_ts,
           (date_diff('microsecond', start_ts, coalesce(cancel_ts, {_LATEST})) // 86400000000)::INT
               AS duration_days
    FROM {_CONSISTENT}),
steps AS (
    SELECT plan_days, duration_days,
           (SELECT count(*) FROM spans o WHERE o.plan_days = s.plan_days AND o.duration_days >= s.duration_days)
               AS at_risk,
           count(cancel_ts) AS churned, count(*) - churned AS censored
    FROM spans s GROUP BY plan_days, duration_days)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_days ORDER BY duration_days) AS survival
FROM steps"""


def monthly_subscriber_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return open, started and cancelled subscription counts and churn by calendar month rather than cohort."""
    return churn.subscriber_movement(read_table(spark, folder, "subscriptions"))


MONTHLY_SUBSCRIBER_MOVEMENT_SQL = f"""
WITH spans AS (SELECT {sql.month("start_ts")} AS began, {sql.month("cancel_ts")} AS ended FROM {_CONSISTENT}),
months AS (
    SELECT unnest(generate_series(min(began), greatest(max(began), max(ended)), INTERVAL 1 MONTH))::DATE
               AS report_month
    FROM spans)
SELECT report_month,
       {sql.count_where("began < report_month AND (ended IS NULL OR ended >= report_month)")} AS opening_subs,
       {sql.count_where("began = report_month")} AS started, {sql.count_where("ended = report_month")} AS cancelled,
       opening_subs + started - cancelled AS closing_subs,
       {sql.count_where("began < report_month AND ended = report_month")} / nullif(opening_subs, 0) AS churn_rate
FROM months JOIN spans ON began <= report_month GROUP BY report_month"""
