"""Approximate queries that trade a known error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.jobs.listening import listener_sketches_table, refresh_listener_sketches
from cohortline.operators import estimates
from cohortline.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, sample_members
from cohortline.plans import sql_terms as sql
from cohortline.session import new_scratch_path
from cohortline.sources.folder import read_core_tables, read_table, table_path
from cohortline.sources.warehouse import Warehouse


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the retention heatmap from sketches, with a 0.8% standard error on each cell's user count."""
    return estimates.approx_cohort_retention(read_core_tables(spark, folder))


def approx_active_listeners(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge new log files into the daily sketches, then estimate listeners per period from the sketches alone."""
    target = target or new_scratch_path(spark, "warehouse")
    refresh_listener_sketches(spark, table_path(folder, "raw_user_logs"), target)
    return estimates.listeners_by_period(
        listener_sketches_table(Warehouse(spark, target)).read()
    )


def approx_listening_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of daily listening time, for choosing an activation threshold."""
    return estimates.listening_percentiles(read_table(spark, folder, "raw_user_logs"))


def approx_heavy_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find members with at least 0.2% of the listening log, which suggests a shared or automated account."""
    return estimates.find_heavy_hitters(read_table(spark, folder, "raw_user_logs"))


def sample_users(
    spark: SparkSession,
    folder: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return all event feed rows for a deterministic sample of members."""
    return sample_members(read_table(spark, folder, "event_feed"), fraction, seed)


SAMPLE_USERS_SQL = f"SELECT * FROM event_feed WHERE {sql.IS_SAMPLED}"


def sampled_retention_estimate(
    spark: SparkSession,
    folder: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate cohort retention and its standard error from a sample of members."""
    members = read_table(spark, folder, "raw_members")
    listening_log = read_table(spark, folder, "raw_user_logs")
    return estimates.sampled_retention(members, listening_log, fraction, seed)


SAMPLED_RETENTION_ESTIMATE_SQL = f"""
WITH drawn AS (
    SELECT msno, {sql.month("signup_ts")} AS signup_month, count(*) OVER (PARTITION BY signup_month) AS sampled_cohort
    FROM {sql.MEMBERS} WHERE signup_ts IS NOT NULL AND {sql.IS_SAMPLED})
SELECT signup_month, {sql.offset("signup_month", "listen_day")} AS months_since_signup,
       count(DISTINCT msno) AS sampled_active, sampled_cohort, sampled_active / sampled_cohort AS retention,
       sqrt(retention * (1 - retention) / sampled_cohort) AS std_error
FROM drawn JOIN {sql.LOG} USING (msno) GROUP BY signup_month, months_since_signup, sampled_cohort"""
