"""Data quality checks for source and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.functions.parsing import parse_day, parse_time
from cohortline.operators import quality
from cohortline.operators.conform import conform_with_cast_failures
from cohortline.operators.event_files import file_layouts
from cohortline.plans import sql_terms as sql
from cohortline.session import new_scratch_path
from cohortline.sources.folder import SCHEMAS, read_table
from cohortline.sources.snapshot import Snapshot

REQUIRED_CELLS = {
    "raw_members": {"msno": F.col, "registration_init_time": parse_day},
    "raw_transactions": {"transaction_date": parse_day},
    "raw_user_logs": {"date": parse_day},
    "event_feed": {"event_ts": parse_time, "event_type": F.col},
    "staged_subscriptions": {"start_ts": parse_time},
}
RAW_EXPORTS = ("raw_members", "raw_transactions", "raw_user_logs")
TABLES_WITH_USER_IDS = ("app_events", "subscriptions", "staged_subscriptions", "id_map")


def _union_with_table_name(results_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in results_by_table.items()
    )


def check_not_null(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count null and unparseable values in required columns, and write the invalid rows for inspection."""
    checks = {
        name: (read_table(spark, folder, name), parsers)
        for name, parsers in REQUIRED_CELLS.items()
    }
    violations = {
        name: quality.required_cell_violations(*check) for name, check in checks.items()
    }
    Snapshot(
        spark,
        output or new_scratch_path(spark, "offending-rows"),
        lambda: _union_with_table_name(violations),
    ).refresh()
    return _union_with_table_name(
        {name: quality.required_cell_counts(*check) for name, check in checks.items()}
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               {sql.count_where(f"{column} IS NULL")} AS null_rows,
               {sql.count_where(f"{column} IS NOT NULL AND {parse(column)} IS NULL")} AS unreadable_rows
        FROM {table}"""
    for table, column, parse in [
        ("raw_members", "msno", str),
        ("raw_members", "registration_init_time", sql.day),
        ("raw_transactions", "transaction_date", sql.day),
        ("raw_user_logs", "date", sql.day),
        ("event_feed", "event_ts", sql.time),
        ("event_feed", "event_type", str),
        ("staged_subscriptions", "start_ts", sql.time),
    ]
)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, duplicate and already loaded primary keys in incoming members and subscriptions."""
    staged_df = read_table(spark, folder, "staged_subscriptions")
    existing_df = read_table(spark, folder, "subscriptions")
    violations = {
        "raw_members": quality.find_key_violations(
            read_table(spark, folder, "raw_members"), "msno"
        ),
        "staged_subscriptions": quality.find_key_violations(
            staged_df, "sub_id", existing_df
        ),
    }
    return _union_with_table_name(violations).select(
        "table_name", "msno", "sub_id", "copies", "already_stored"
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT 'raw_members' AS table_name, msno, NULL::BIGINT AS sub_id, count(*) AS copies, false AS already_stored
FROM raw_members GROUP BY msno HAVING msno IS NULL OR copies > 1
UNION ALL
SELECT 'staged_subscriptions', NULL, g.sub_id, count(*), count(s.sub_id) > 0
FROM staged_subscriptions g LEFT JOIN subscriptions s ON s.sub_id = g.sub_id
GROUP BY g.sub_id HAVING g.sub_id IS NULL OR count(*) > 1 OR count(s.sub_id) > 0"""


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned user IDs that have no matching row in ``app_users``."""
    tables = {name: read_table(spark, folder, name) for name in TABLES_WITH_USER_IDS}
    return quality.find_orphan_user_ids(tables, read_table(spark, folder, "app_users"))


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, user_id, count(*) AS orphan_rows FROM {table}
        WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users) GROUP BY user_id"""
    for table in TABLES_WITH_USER_IDS
)


def check_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming events whose type is not one of the six allowed values."""
    return quality.find_invalid_event_types(read_table(spark, folder, "event_feed"))


CHECK_EVENT_TYPE_SQL = f"SELECT * FROM event_feed WHERE NOT {sql.IS_VALID_EVENT_TYPE}"


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Cast staged subscriptions to the target schema and count cast failures per row."""
    conformed_df = conform_with_cast_failures(
        read_table(spark, folder, "staged_subscriptions"),
        schemas.extend_schema(schemas.SUBSCRIPTIONS, row_no=schemas.LONG),
        schemas.OPTIONAL_SUBSCRIPTION_COLUMNS,
    )
    return conformed_df.select("row_no", *schemas.SUBSCRIPTIONS.names, "lost_cells")


CONFORM_SCHEMA_SQL = f"""
SELECT row_no, sub_id, user_id, began AS start_ts, plan::VARCHAR AS plan, amount AS price, ended AS cancel_ts,
       (list_count([g.start_ts, g.price, g.cancel_ts]) - list_count([began, ended]) - list_count([amount]))::INT
           AS lost_cells
FROM (SELECT *, {sql.time("start_ts")} AS began, {sql.parse_price("price")} AS amount, {sql.time("cancel_ts")} AS ended
      FROM staged_subscriptions) g"""


def detect_event_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the layout of each incoming event file and count its malformed lines."""
    return file_layouts(read_table(spark, folder, "event_file_lines"))


DETECT_EVENT_LAYOUTS_SQL = f"""
WITH headers AS (SELECT file_name, coalesce(cells, []) AS header FROM {sql.FILE_LINES} WHERE is_header)
SELECT file_name,
       CASE WHEN list_contains(header, 'event_ts') THEN 'current'
            WHEN list_contains(header, 'first_activity_date') THEN 'legacy' ELSE 'unknown' END AS layout,
       layout <> 'unknown' AND list_contains(header, 'msno') AS loadable, len(header)::INT AS header_cells,
       {sql.count_where("NOT is_header")} AS data_lines,
       {sql.count_where("NOT is_header AND len(cells) IS DISTINCT FROM len(header)")} AS malformed_lines
FROM {sql.FILE_LINES} JOIN headers USING (file_name) GROUP BY file_name, header"""


def profile_raw_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null count, cardinality, skew and maximum string length for each column of the three raw exports."""
    return _union_with_table_name(
        {
            name: quality.profile_columns(read_table(spark, folder, name))
            for name in RAW_EXPORTS
        }
    )


PROFILE_RAW_INPUTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
               (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}))
                   AS top_value_rows,
               max(CASE WHEN typeof({column}) = 'VARCHAR' THEN length({column}::VARCHAR) END)::INT AS max_length
        FROM {table}"""
    for table in RAW_EXPORTS
    for column in SCHEMAS[table].names
)


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feed's arrival delay distribution, to help size the late-data window."""
    event_dates = {
        "raw_user_logs": parse_day("date"),
        "raw_transactions": parse_day("transaction_date"),
        "event_feed": parse_time("event_ts").cast("date"),
    }
    return quality.delivery_delays(
        {
            name: (read_table(spark, folder, name), date_col)
            for name, date_col in event_dates.items()
        }
    )


DELIVERY_DELAYS_SQL = f"""
WITH delays (table_name, days_late) AS (
    SELECT 'raw_user_logs', delivered_on - {sql.day("date")} FROM raw_user_logs
    UNION ALL SELECT 'raw_transactions', delivered_on - {sql.day("transaction_date")} FROM raw_transactions
    UNION ALL SELECT 'event_feed', delivered_on - {sql.time("event_ts")}::DATE FROM event_feed)
SELECT table_name, days_late::INT AS days_late, count(*) AS delivered_rows, share_arrived
FROM (SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share_arrived
      FROM delays WHERE days_late IS NOT NULL)
GROUP BY ALL"""


def reconcile_billing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find users whose subscribe and cancel event counts do not match the subscriptions table."""
    events_df = read_table(spark, folder, "app_events")
    return quality.find_billing_mismatches(
        events_df, read_table(spark, folder, "subscriptions")
    )


RECONCILE_BILLING_EVENTS_SQL = """
SELECT user_id, count(DISTINCT start_ts) AS starts,
       count(DISTINCT event_ts) FILTER (WHERE event_type = 'subscribe') AS subscribe_events,
       count(DISTINCT cancel_ts) AS cancellations,
       count(DISTINCT event_ts) FILTER (WHERE event_type = 'cancel') AS cancel_events
FROM (FROM app_events UNION ALL BY NAME FROM subscriptions) WHERE user_id IS NOT NULL
GROUP BY user_id HAVING starts <> subscribe_events OR cancellations <> cancel_events"""
