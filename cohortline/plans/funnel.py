"""Funnel queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import funnel
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_core_tables


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count signups, users activated within 7 days and users subscribed within 30 days."""
    return funnel.conversion_funnel(read_core_tables(spark, folder))


CONVERSION_FUNNEL_SQL = f"""
SELECT count(*) AS signup_users, {sql.count_where("activated")} AS activated_users,
       {sql.count_where("subscribed")} AS subscribed_users
FROM {sql.FUNNEL_USERS}"""


def funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return funnel counts with activation and subscription rates per signup channel."""
    return funnel.funnel_by(read_core_tables(spark, folder), ["channel"])


FUNNEL_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS signups, {sql.count_where("activated")} AS activated_7d,
       {sql.count_where("subscribed")} AS subscribed_30d,
       {sql.percent("activated_7d", "signups")} AS act_rate_7d_pct,
       {sql.percent("subscribed_30d", "signups")} AS sub_rate_30d_pct
FROM {sql.FUNNEL_USERS} GROUP BY channel ORDER BY signups DESC, channel"""


def channel_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each channel's activation and conversion rates differ significantly from the rest."""
    return funnel.funnel_significance_tests(
        read_core_tables(spark, folder), ["channel"]
    )


CHANNEL_DIFFERENCES_SQL = f"""
WITH stages AS (
    SELECT channel, signups, unnest(['activated_7d', 'subscribed_30d']) AS stage,
           unnest([activated_7d, subscribed_30d]) AS hits
    FROM ({FUNNEL_BY_CHANNEL_SQL})),
totals AS (
    SELECT stage, sum(signups) AS everyone, sum(hits) AS all_hits, all_hits / everyone AS p FROM stages GROUP BY 1)
SELECT channel, signups, stage, hits, hits / signups AS rate, {sql.confidence_interval("rate", "signups")},
       (all_hits - hits) / nullif(everyone - signups, 0) AS others_rate,
       (hits - signups * p) / nullif(sqrt(signups * p * (1 - p) * (1 - signups / everyone)), 0) AS z_score,
       CASE WHEN z_score >= 3 THEN 'above' WHEN z_score <= -3 THEN 'below' ELSE 'unclear' END AS verdict
FROM stages JOIN totals USING (stage)"""


def funnel_by_first_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user count, 30-day conversions and mean first price per first plan."""
    return funnel.funnel_by_first_plan(read_core_tables(spark, folder))


FUNNEL_BY_FIRST_PLAN_SQL = f"""
SELECT first_plan_days, count(*) AS signups_seen,
       {sql.count_where("start_ts <= signup_ts + INTERVAL 30 DAY")} AS converters_30d,
       {sql.mean_amount("price")}::DOUBLE AS avg_first_price
FROM {sql.FIRST_PLAN_USERS} GROUP BY first_plan_days ORDER BY converters_30d DESC, first_plan_days"""


def funnel_step_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by the last funnel step reached, with each step's share of all signups."""
    return funnel.funnel_step_share(read_core_tables(spark, folder))


FUNNEL_STEP_SHARE_SQL = f"""
SELECT funnel_step, count(*) AS users,
       {sql.percent("count(*)", "(SELECT count(*) FROM app_users)")} AS pct_of_signups
FROM {sql.FUNNEL_USERS} GROUP BY funnel_step ORDER BY users DESC, funnel_step"""


def user_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first activation, first subscription, funnel flags and funnel step."""
    timestamp_cols = ["signup_ts", "first_activation_ts", "first_sub_ts"]
    milestones_df = funnel.user_milestones(read_core_tables(spark, folder))
    return milestones_df.select(
        "user_id", *timestamp_cols, "activated_7d", "subscribed_30d", "funnel_step"
    )


USER_MILESTONES_SQL = f"""
SELECT user_id, signup_ts,
       (SELECT min(event_ts) FROM app_events e WHERE e.user_id = u.user_id AND event_type = 'activate')
           AS first_activation_ts,
       (SELECT min(start_ts) FROM subscriptions s WHERE s.user_id = u.user_id) AS first_sub_ts,
       activated::INT AS activated_7d, subscribed::INT AS subscribed_30d, funnel_step
FROM {sql.FUNNEL_USERS} u"""


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users who signed up, activated and subscribed in that order, per signup month."""
    return funnel.ordered_funnel(read_core_tables(spark, folder))


ORDERED_FUNNEL_SQL = f"""
WITH activation AS (
    SELECT u.*, (SELECT min(event_ts) FROM app_events e WHERE e.user_id = u.user_id AND event_type = 'activate'
                 AND event_ts BETWEEN signup_ts AND signup_ts + INTERVAL 7 DAY) AS activated_ts
    FROM {sql.USERS} u),
purchase AS (
    SELECT a.*, EXISTS (FROM subscriptions s WHERE s.user_id = a.user_id
                        AND start_ts BETWEEN activated_ts AND signup_ts + INTERVAL 30 DAY) AS subscribed
    FROM activation a)
SELECT signup_month, count(*) AS signups, count(activated_ts) AS activated_users,
       {sql.count_where("subscribed")} AS subscribed_users
FROM purchase GROUP BY signup_month"""


def conversion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative activations and subscriptions per channel over the first 30 days after signup."""
    return funnel.conversion_curve(read_core_tables(spark, folder))


CONVERSION_CURVE_SQL = f"""
SELECT channel, window_days, count(*) AS signups,
       {sql.count_where("first_activation_ts <= signup_ts + to_days(window_days)")} AS activated_users,
       {sql.count_where("first_sub_ts <= signup_ts + to_days(window_days)")} AS subscribed_users
FROM (SELECT m.*, channel, unnest(range(31))::INT AS window_days
      FROM ({USER_MILESTONES_SQL}) m JOIN {sql.USERS} USING (user_id))
GROUP BY ALL"""


def time_to_first_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median and 90th percentile of hours to first activation per channel."""
    return funnel.time_to_first_activation(read_core_tables(spark, folder))


TIME_TO_FIRST_ACTIVATION_SQL = f"""
SELECT channel, count(*) AS signups, count(wait) AS activated_users, avg(wait) AS mean_hours,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM (SELECT channel, date_diff('microsecond', m.signup_ts, first_activation_ts) / 3.6e9 AS signed_wait,
             CASE WHEN signed_wait < 0 THEN 0 ELSE signed_wait END AS wait
      FROM ({USER_MILESTONES_SQL}) m JOIN {sql.USERS} USING (user_id))
GROUP BY channel"""
