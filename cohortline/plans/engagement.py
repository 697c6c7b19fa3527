"""Engagement queries over the events table."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import engagement, sessions
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_core_tables, read_table

_ACTIVE = f"(FROM app_events WHERE user_id IS NOT NULL AND {sql.IS_ACTIVE})"
_SESSIONS = (
    "(FROM app_events WHERE user_id IS NOT NULL AND event_type = 'session_start')"
)


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly active users split into new, retained and returned, plus the lapsed user count."""
    return engagement.growth_accounting(read_table(spark, folder, "app_events"))


GROWTH_ACCOUNTING_SQL = f"""
WITH seen AS (SELECT DISTINCT user_id, {sql.month("event_ts")} AS active_month FROM {_ACTIVE}),
months AS (
    SELECT unnest(generate_series(min(active_month), max(active_month), INTERVAL 1 MONTH))::DATE AS active_month
    FROM seen),
moves AS (
    FROM (SELECT *, active_month = min(active_month) OVER (PARTITION BY user_id) AS is_new FROM seen)
    FULL JOIN (SELECT user_id, (active_month + INTERVAL 1 MONTH)::DATE AS active_month, true AS was_active
               FROM seen) USING (user_id, active_month))
SELECT active_month, count(is_new) AS active_users, {sql.count_where("is_new")} AS new_users,
       {sql.count_where("NOT is_new AND was_active")} AS retained_users,
       {sql.count_where("NOT is_new AND was_active IS NULL")} AS returned_users,
       {sql.count_where("is_new IS NULL AND was_active")} AS lapsed_users
FROM months LEFT JOIN moves USING (active_month) GROUP BY active_month"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts for each day with activity."""
    return engagement.rolling_active_users(read_table(spark, folder, "app_events"))


ROLLING_ACTIVE_USERS_SQL = f"""
SELECT seen_on + age AS active_day, count(DISTINCT user_id) FILTER (WHERE age = 0) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE age < 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT *, unnest(range(30))::INT AS age
      FROM (SELECT DISTINCT user_id, event_ts::DATE AS seen_on FROM {_ACTIVE}))
GROUP BY active_day HAVING users_1d > 0"""


def win_back_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return users active in month 0 or 1 after signup but inactive in month 2, with any reactivation time."""
    return engagement.win_back_candidates(read_core_tables(spark, folder))


WIN_BACK_CANDIDATES_SQL = f"""
SELECT user_id, signup_month, count(DISTINCT event_ts::DATE) FILTER (WHERE k IN (0, 1)) AS early_active_days,
       max(event_ts) FILTER (WHERE k IN (0, 1)) AS last_early_ts, min(event_ts) FILTER (WHERE k > 2) AS returned_ts
FROM (SELECT user_id, signup_month, event_ts, {sql.offset("signup_ts", "event_ts")} AS k
      FROM {_ACTIVE} JOIN {sql.USERS} USING (user_id))
WHERE {sql.offset("signup_month", "(SELECT max(event_ts) FROM app_events)")} > 2
GROUP BY user_id, signup_month HAVING early_active_days > 0 AND NOT bool_or(k = 2)"""


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each session start with its end and compute the duration in seconds."""
    return sessions.session_lengths(read_table(spark, folder, "app_events"))


SESSION_LENGTHS_SQL = """
SELECT user_id, device, event_ts AS start_ts,
       CASE WHEN lead(event_type) OVER sequence = 'session_end' THEN lead(event_ts) OVER sequence END AS end_ts,
       date_diff('microsecond', start_ts, end_ts) / 1e6 AS length_secs
FROM (SELECT DISTINCT user_id, device, event_ts, event_type FROM app_events
      WHERE user_id IS NOT NULL AND event_type IN ('session_start', 'session_end'))
WINDOW sequence AS (PARTITION BY user_id, device ORDER BY event_ts, event_type DESC)
QUALIFY event_type = 'session_start'"""


def activity_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's events into visits, separated by more than 30 minutes of inactivity."""
    return sessions.sessionize_visits(read_table(spark, folder, "app_events"))


ACTIVITY_VISITS_SQL = """
WITH marked AS (
    SELECT user_id, event_ts,
           event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM app_events WHERE user_id IS NOT NULL)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS event_rows
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM marked)
GROUP BY user_id, visit"""


def paid_vs_free_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly session and user counts, split by whether a subscription was active at session start."""
    return engagement.paid_vs_free_activity(read_core_tables(spark, folder))


PAID_VS_FREE_ACTIVITY_SQL = f"""
SELECT active_month, tier, count(*) AS sessions, count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, {sql.month("event_ts")} AS active_month,
             CASE WHEN EXISTS (FROM subscriptions s WHERE s.user_id = e.user_id AND start_ts <= event_ts
                               AND coalesce(cancel_ts, 'infinity') > event_ts) THEN 'paid' ELSE 'free' END AS tier
      FROM {_SESSIONS} e)
GROUP BY ALL"""


def activity_around_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly usage for the eight weeks before and four weeks after each user's latest cancellation."""
    return engagement.activity_around_cancellation(read_core_tables(spark, folder))


ACTIVITY_AROUND_CANCELLATION_SQL = f"""
WITH anchors AS (
    SELECT user_id, max(cancel_ts) AS anchor FROM subscriptions
    WHERE user_id IS NOT NULL AND cancel_ts IS NOT NULL GROUP BY user_id),
usage AS (
    SELECT user_id, date_diff('microsecond', anchor, event_ts) AS gap FROM {_SESSIONS} JOIN anchors USING (user_id))
SELECT week::INT AS week_offset, (SELECT count(*) FROM anchors) AS cancelled_users,
       count(DISTINCT user_id) AS active_users, count(user_id) AS sessions
FROM range(-8, 4) weeks (week) LEFT JOIN usage ON gap >= week * 604800000000 AND gap < (week + 1) * 604800000000
GROUP BY week"""
