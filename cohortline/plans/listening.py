"""Queries over the listening log."""

from pyspark.sql import DataFrame, SparkSession

from cohortline import schemas
from cohortline.jobs import listening as jobs
from cohortline.jobs.events import store_numbered
from cohortline.operators import listening
from cohortline.plans import sql_terms as sql
from cohortline.schemas import DAY, TEXT, TIME
from cohortline.session import new_scratch_path
from cohortline.sources.exports import read_export
from cohortline.sources.folder import read_table, table_path
from cohortline.sources.warehouse import Warehouse

EVENT_FILE = schemas.columns(
    msno=TEXT, event_ts=TIME, event_type=TEXT, device=TEXT, source=TEXT
)


def monthly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Count listening sessions per member and month."""
    return listening.monthly_sessions(read_table(spark, folder, "raw_user_logs"))


MONTHLY_SESSIONS_SQL = f"""
SELECT msno, {sql.month("listen_day")} AS month, count(*) AS sessions FROM {sql.LOG} GROUP BY ALL"""


def aggregate_logs_sampled(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly activity events for an exact 10% sample of members to an event file."""
    output = output or new_scratch_path(spark, "sampled-events")
    jobs.aggregate_logs(spark, table_path(folder, "raw_user_logs"), output)
    return read_export(spark, output, EVENT_FILE)


AGGREGATE_LOGS_SAMPLED_SQL = f"""
WITH drawn AS (
    SELECT msno FROM (SELECT DISTINCT msno FROM {sql.LOG})
    QUALIFY row_number() OVER (ORDER BY md5('42:' || msno), msno) <= round_even(count(*) OVER () / 10, 0))
SELECT DISTINCT msno, {sql.month("listen_day")}::TIMESTAMP AS event_ts, 'session_start' AS event_type,
       NULL::VARCHAR AS device, 'logs_agg' AS source
FROM {sql.LOG} JOIN drawn USING (msno)"""


def export_first_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each member's first listening date to an event file in the legacy layout."""
    output = output or new_scratch_path(spark, "first-activity")
    jobs.export_first_activity(spark, table_path(folder, "raw_user_logs"), output)
    return read_export(
        spark, output, schemas.columns(msno=TEXT, first_activity_date=DAY)
    )


EXPORT_FIRST_ACTIVITY_SQL = (
    f"SELECT msno, min(listen_day) AS first_activity_date FROM {sql.LOG} GROUP BY msno"
)


def activation_from_listening(
    spark: SparkSession,
    folder: str,
    threshold_secs: int = listening.ACTIVATION_THRESHOLD_SECS,
) -> DataFrame:
    """Derive an activation event for the first day each member's listening time exceeds ``threshold_secs``."""
    return listening.derive_activation_events(
        read_table(spark, folder, "raw_user_logs"), threshold_secs
    )


ACTIVATION_FROM_LISTENING_SQL = f"""
SELECT DISTINCT ON (msno) msno, listen_day::TIMESTAMP AS event_ts, 'activate' AS event_type,
       sum(total_secs)::BIGINT AS listened_secs
FROM {sql.LOG} WHERE total_secs BETWEEN 0 AND 86400
GROUP BY msno, listen_day HAVING listened_secs > 1800 ORDER BY msno, listen_day"""


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each member's streaks of consecutive listening days."""
    return listening.compute_streaks(read_table(spark, folder, "raw_user_logs"))


LISTENING_STREAKS_SQL = f"""
WITH days AS (SELECT DISTINCT msno, listen_day FROM {sql.LOG}),
starts AS (SELECT msno, listen_day AS began FROM days EXCEPT SELECT msno, listen_day + 1 FROM days),
runs AS (
    SELECT d.msno, began, count(*) AS length, max(listen_day) AS ended
    FROM days d ASOF JOIN starts s ON d.msno = s.msno AND listen_day >= began GROUP BY ALL)
SELECT msno, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_days,
       first(began ORDER BY length DESC, began) AS longest_start, max(ended) AS last_day
FROM runs GROUP BY msno"""


def assign_row_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write log rows with a valid date as events, with gapless sequential IDs following the existing ones."""
    events_df = listening.session_events(
        read_table(spark, folder, "raw_user_logs"), read_table(spark, folder, "id_map")
    )
    output = output or new_scratch_path(spark, "numbered-events")
    return store_numbered(
        events_df.dropna(subset=["event_ts"]),
        read_table(spark, folder, "app_events"),
        output,
    )


def refresh_monthly_activity(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge new log deliveries into the member-month table and report restatements from late-arriving rows."""
    target = target or new_scratch_path(spark, "warehouse")
    jobs.refresh_monthly_activity(spark, table_path(folder, "raw_user_logs"), target)
    return listening.active_member_restatements(
        jobs.member_months(Warehouse(spark, target))
    )


REFRESH_MONTHLY_ACTIVITY_SQL = f"""
SELECT active_month, delivery_month, count(*) AS added_members,
       sum(count(*)) OVER (PARTITION BY active_month ORDER BY delivery_month)::BIGINT AS known_members
FROM (SELECT msno, {sql.month("listen_day")} AS active_month, min({sql.month("delivered_on")}) AS delivery_month
      FROM {sql.LOG} GROUP BY ALL)
GROUP BY active_month, delivery_month"""
