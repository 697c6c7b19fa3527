"""Cohort retention queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import retention
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_core_tables

_RETENTION_PCT = f"{sql.percent('active_users', 'cohort_size')} AS retention_pct"


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute active users and retention percentage by signup month and months since signup."""
    return retention.cohort_retention(read_core_tables(spark, folder))


COHORT_RETENTION_SQL = f"""
SELECT signup_month, months_since_signup, active_users, {_RETENTION_PCT}
FROM {sql.retention_cells()} ORDER BY 1, 2"""


def retention_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention over months 0 to 12 for each signup channel."""
    return retention.retention_by(read_core_tables(spark, folder), ["channel"])


RETENTION_BY_CHANNEL_SQL = f"""
SELECT signup_month, channel, months_since_signup, active_users, {_RETENTION_PCT}
FROM {sql.retention_cells(by="signup_month, channel")}
WHERE months_since_signup BETWEEN 0 AND 12 ORDER BY 1, 2, 3"""


def retention_by_first_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention over months 0 to 12 for each first plan."""
    return retention.retention_by_first_plan(read_core_tables(spark, folder))


RETENTION_BY_FIRST_PLAN_SQL = f"""
SELECT *, {_RETENTION_PCT}
FROM {sql.retention_cells(sql.FIRST_PLAN_USERS, "signup_month, first_plan_days")}
WHERE months_since_signup BETWEEN 0 AND 12"""


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's retention curve with confidence intervals, pooling fully observed cohort months."""
    return retention.retention_curve(read_core_tables(spark, folder))


RETENTION_CURVE_SQL = f"""
WITH observed AS (
    SELECT *, EXISTS (FROM app_events e WHERE e.user_id = u.user_id AND {sql.IS_ACTIVE}
                      AND {sql.offset("signup_ts", "event_ts")} = months_since_signup) AS active
    FROM (SELECT *, unnest(range(13))::INT AS months_since_signup FROM {sql.USERS}) u
    WHERE months_since_signup < {sql.offset("signup_ts", "(SELECT max(event_ts) FROM app_events)")})
SELECT channel, months_since_signup, count(*) AS observed_users, {sql.count_where("active")} AS active_users,
       active_users / observed_users AS retention, {sql.confidence_interval("retention", "observed_users")}
FROM observed GROUP BY channel, months_since_signup"""


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per signup month."""
    return retention.cohort_sizes(read_core_tables(spark, folder).users)


COHORT_SIZES_SQL = f"SELECT signup_month, count(DISTINCT user_id) AS cohort_size FROM {sql.USERS} GROUP BY 1"


def retention_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active users, cohort size and retention rate for each heatmap cell."""
    return retention.heatmap_cells(read_core_tables(spark, folder))


def event_cohort_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each event with its cohort, month offset and cohort size for heatmap drill-down."""
    return retention.event_cohort_offsets(read_core_tables(spark, folder))


EVENT_COHORT_OFFSETS_SQL = f"""
SELECT event_id, user_id, event_ts, event_type, signup_month, {sql.month("event_ts")} AS active_month,
       {sql.offset("signup_ts", "event_ts")} AS months_since_signup, cohort_size
FROM app_events JOIN {sql.USERS} USING (user_id) JOIN ({COHORT_SIZES_SQL}) USING (signup_month)"""

RETENTION_HEATMAP_CELLS_SQL = f"""
SELECT signup_month, active_month, months_since_signup,
       count(DISTINCT user_id) FILTER (WHERE {sql.IS_ACTIVE}) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM ({EVENT_COHORT_OFFSETS_SQL}) GROUP BY signup_month, active_month, months_since_signup, cohort_size"""
