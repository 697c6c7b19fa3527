"""Queries for dashboards, report exports and ad hoc analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortline.jobs import reports
from cohortline.operators import dashboard
from cohortline.operators.dashboard import Segment
from cohortline.operators.retention import first_year_view
from cohortline.plans import churn, funnel, retention
from cohortline.plans import sql_terms as sql
from cohortline.session import new_scratch_path
from cohortline.sources.folder import (
    WAREHOUSE_TO_FOLDER_TABLE,
    read_core_tables,
    read_table,
)

EXAMPLE_SEGMENT = Segment(
    countries=("BR", "JP", "FR"),
    devices=("Android", "iOS"),
    channels=("2", "5", "unknown"),
    first_signup_month=date(2022, 7, 1),
    last_signup_month=date(2024, 6, 1),
)

# Spark SQL. Events are aggregated per user before the join, so a hot user cannot skew it.
EVENTS_BY_CHANNEL = """
SELECT coalesce(channel, 'unknown') AS channel, event_type, sum(event_rows) AS event_rows,
       count(*) AS event_users, min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM (SELECT user_id, event_type, count(*) AS event_rows, min(event_ts) AS first_ts, max(event_ts) AS last_ts
      FROM events GROUP BY user_id, event_type)
JOIN users USING (user_id)
GROUP BY 1, 2"""


def _read_or_refresh_snapshot(
    name: str, spark: SparkSession, folder: str, output: str | None, refresh: bool
) -> DataFrame:
    output = output or new_scratch_path(spark, "dashboards")
    snapshot = reports.dashboard_snapshots(read_core_tables(spark, folder), output)[
        name
    ]
    return snapshot.refresh() if refresh else snapshot.read()


def funnel_kpis(
    spark: SparkSession, folder: str, output: str | None = None, refresh: bool = False
) -> DataFrame:
    """Return the signup, activation and subscription KPIs from their snapshot."""
    return _read_or_refresh_snapshot("funnel_kpis", spark, folder, output, refresh)


FUNNEL_KPIS_SQL = f"""
SELECT unnest(['Signups', 'Activated (<=7d)', 'Subscribed (<=30d)']) AS metric,
       unnest([signup_users, activated_users, subscribed_users]) AS value
FROM ({funnel.CONVERSION_FUNNEL_SQL})"""


def retention_matrix(
    spark: SparkSession, folder: str, output: str | None = None, refresh: bool = False
) -> DataFrame:
    """Return the retention heatmap, one row per signup month, from the snapshot of the full matrix."""
    return first_year_view(
        _read_or_refresh_snapshot("retention_matrix", spark, folder, output, refresh)
    )


_FIRST_YEAR_CELLS = ", ".join(
    f"max(cell) FILTER (WHERE k = {k}) AS m{k}" for k in range(13)
)

RETENTION_MATRIX_SQL = f"""
SELECT signup_month, {_FIRST_YEAR_CELLS},
       coalesce(list(k ORDER BY k) FILTER (WHERE k NOT BETWEEN 0 AND 12), []) AS other_offsets,
       coalesce(list(cell ORDER BY k) FILTER (WHERE k NOT BETWEEN 0 AND 12), []) AS other_cells
FROM (SELECT signup_month, months_since_signup AS k, {sql.basis_points("active_users", "cohort_size")} AS h,
             (h // 10 + (h % 10 > 5 OR h % 20 = 15)::INT)::DOUBLE / 10 AS cell
      FROM {sql.retention_cells()})
GROUP BY signup_month ORDER BY signup_month"""


def dashboard_extract(
    spark: SparkSession, folder: str, output: str | None = None, refresh: bool = False
) -> DataFrame:
    """Return the snapshot of funnel and churn counts for every combination of the four dashboard filters."""
    return _read_or_refresh_snapshot(
        "dashboard_extract", spark, folder, output, refresh
    )


DASHBOARD_EXTRACT_SQL = f"""
SELECT signup_month, channel, country, device, count(DISTINCT u.user_id) AS signups,
       count(DISTINCT u.user_id) FILTER (WHERE activated) AS activated_7d,
       count(DISTINCT u.user_id) FILTER (WHERE subscribed) AS subscribed_30d,
       count(sub_id) AS subs, count(cancel_ts) AS churned
FROM {sql.FUNNEL_USERS} u LEFT JOIN subscriptions s ON s.user_id = u.user_id
GROUP BY CUBE (signup_month, channel, country, device) HAVING signups > 0"""


def segment_dashboard(
    spark: SparkSession, folder: str, segment: Segment = EXAMPLE_SEGMENT
) -> DataFrame:
    """Return the funnel, cohort and churn panels for one user segment."""
    return dashboard.segment_panels(read_core_tables(spark, folder), segment)


SEGMENT_DASHBOARD_SQL = f"""
WITH chosen AS (
    FROM {sql.FUNNEL_USERS}
    WHERE country IN ('BR', 'JP', 'FR') AND device IN ('Android', 'iOS') AND channel IN ('2', '5', 'unknown')
      AND signup_month BETWEEN DATE '2022-07-01' AND DATE '2024-06-01')
SELECT 'funnel' AS panel, funnel_step, NULL::DATE AS cohort_month, NULL::INT AS months_since_signup,
       count(*) AS hits, (SELECT count(*) FROM chosen) AS base
FROM chosen GROUP BY funnel_step
UNION ALL SELECT 'cohort', NULL, * FROM {sql.retention_cells("chosen")}
UNION ALL SELECT 'churn', NULL, {sql.month("start_ts")}, NULL, count(cancel_ts), count(*)
          FROM subscriptions JOIN chosen USING (user_id) GROUP BY 3"""


def channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank signup channels by conversion rate, with activation, retention, churn and price paid per signup."""
    return dashboard.channel_scorecard(read_core_tables(spark, folder))


CHANNEL_SCORECARD_SQL = f"""
SELECT channel, count(*) AS signups, {sql.count_where("activated")} / signups AS activation_rate,
       {sql.count_where("subscribed")} / signups AS conversion_rate,
       {sql.count_where("retained")} / signups AS month1_retention, sum(churned) / sum(subs) AS churn_rate,
       coalesce(sum(paid), 0)::DOUBLE / signups AS price_per_signup,
       rank() OVER (ORDER BY conversion_rate DESC)::INT AS conversion_rank
FROM (SELECT u.*, EXISTS (FROM app_events e WHERE e.user_id = u.user_id AND {sql.IS_ACTIVE}
                          AND {sql.offset("signup_ts", "event_ts")} = 1) AS retained
      FROM {sql.FUNNEL_USERS} u)
LEFT JOIN (SELECT user_id, count(*) AS subs, count(cancel_ts) AS churned, sum(price) AS paid
           FROM subscriptions GROUP BY user_id) USING (user_id)
GROUP BY channel"""


def export_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the eight standard reports as CSV and return the written data in long format."""
    exported = reports.export_reports(
        read_core_tables(spark, folder), output or new_scratch_path(spark, "reports")
    )
    return reports.to_long_format(exported)


def _unpivot_sql(report: str, statement: str, keys: str, measures: str) -> str:
    measure_names = measures.split()
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in measure_names)
    return f"SELECT '{report}', {keys}, unnest({measure_names}), unnest([{value_exprs}]) FROM ({statement})"


_LONG_REPORTS = " UNION ALL ".join(
    [
        _unpivot_sql(
            "conversion_funnel",
            funnel.CONVERSION_FUNNEL_SQL,
            "NULL, NULL, NULL",
            "signup_users activated_users subscribed_users",
        ),
        _unpivot_sql(
            "churn_by_month",
            churn.CHURN_BY_MONTH_SQL,
            "cohort_month, NULL, NULL",
            "churn_rate",
        ),
        _unpivot_sql(
            "cohort_retention",
            retention.COHORT_RETENTION_SQL,
            "signup_month, NULL, months_since_signup",
            "active_users retention_pct",
        ),
        _unpivot_sql(
            "funnel_by_channel",
            funnel.FUNNEL_BY_CHANNEL_SQL,
            "NULL, channel, NULL",
            "signups activated_7d subscribed_30d act_rate_7d_pct sub_rate_30d_pct",
        ),
        _unpivot_sql(
            "funnel_by_first_plan",
            funnel.FUNNEL_BY_FIRST_PLAN_SQL,
            "NULL, first_plan_days, NULL",
            "signups_seen converters_30d avg_first_price",
        ),
        _unpivot_sql(
            "churn_by_plan",
            churn.CHURN_BY_PLAN_SQL,
            "NULL, plan_days, NULL",
            "subs churned churn_rate_pct",
        ),
        _unpivot_sql(
            "churn_by_channel",
            churn.CHURN_BY_CHANNEL_SQL,
            "NULL, channel, NULL",
            "subs churned churn_rate_pct",
        ),
        _unpivot_sql(
            "retention_by_channel",
            retention.RETENTION_BY_CHANNEL_SQL,
            "signup_month, channel, months_since_signup",
            "active_users retention_pct",
        ),
    ]
)

EXPORT_REPORTS_SQL = f"""
SELECT * FROM ({_LONG_REPORTS}) published (report, report_month, segment, months_since_signup, measure, amount)"""


def run_sql_report(
    spark: SparkSession, folder: str, statement: str = EVENTS_BY_CHANNEL
) -> DataFrame:
    """Run a SQL statement over the folder's tables. The default returns event totals by channel and type.

    Tables can be referenced as ``users``, ``events``, ``subscriptions`` and ``id_map``, or by file name.
    """
    tables = {
        name: read_table(spark, folder, file_name)
        for name, file_name in WAREHOUSE_TO_FOLDER_TABLE.items()
    }
    return reports.run_sql(
        spark,
        tables | {WAREHOUSE_TO_FOLDER_TABLE[name]: df for name, df in tables.items()},
        statement,
    )


RUN_SQL_REPORT_SQL = f"""
SELECT channel, event_type, count(*) AS event_rows, count(DISTINCT user_id) AS event_users,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM app_events JOIN {sql.USERS} USING (user_id) GROUP BY ALL"""
