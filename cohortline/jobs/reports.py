"""Reporting jobs: CSV exports, dashboard snapshots and ad hoc SQL."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.jobs.outcome import Counts, log_counts
from cohortline.operators import churn, dashboard, funnel, retention
from cohortline.operators.conform import conform_to_schema
from cohortline.operators.core import CoreTables
from cohortline.operators.dashboard import Segment
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import DAY, INT, TEXT
from cohortline.session import run_concurrently, checkpoint_dataframe
from cohortline.sources.exports import read_export, write_export
from cohortline.sources.snapshot import Snapshot
from cohortline.sources.warehouse import Warehouse

# The dataset names that downstream consumers expect for the eight standard reports.
DATASETS = {
    "conversion_funnel": "conversion_funnel",
    "churn_by_month": "churn_rate",
    "cohort_retention": "Retention_pct_result",
    "funnel_by_channel": "funnel_by_signup_channel",
    "funnel_by_first_plan": "funnel_by_plan_of_first_subscription",
    "churn_by_plan": "churn_by_plan",
    "churn_by_channel": "churn_by_channel",
    "retention_by_channel": "retention_by_channel",
}

# The key columns of the long format, and the mapping from each report's key columns to them.
LONG_KEY_SCHEMA = schemas.columns(
    report=TEXT, report_month=DAY, segment=TEXT, months_since_signup=INT
)
_LONG_KEY_MAPPING = {
    "cohort_month": "report_month",
    "signup_month": "report_month",
    "channel": "segment",
    "plan_days": "segment",
    "first_plan_days": "segment",
}

Reports = Mapping[str, DataFrame]


def build_standard_reports(tables: CoreTables) -> Reports:
    """Build the eight standard reports.

    The overall funnel and retention are rolled up from the per-channel results, which halves the
    number of scans of the events table.
    """
    channel_funnel_df, channel_retention_df = run_concurrently(
        tables.users.sparkSession,
        lambda: checkpoint_dataframe(funnel.funnel_by(tables, ["channel"])),
        lambda: checkpoint_dataframe(retention.retention_counts(tables, ["channel"])),
    )
    stages = ("signups", "activated_7d", "subscribed_30d")
    totals_df = channel_funnel_df.agg(*[F.zeroifnull(F.sum(stage)) for stage in stages])
    retention_df = (
        channel_retention_df.groupBy("signup_month", "months_since_signup")
        .agg(F.sum("active_users").alias("active_users"))
        .join(retention.cohort_sizes(tables.users), "signup_month")
    )
    first_year_df = channel_retention_df.filter(retention.in_first_year())
    return {
        "conversion_funnel": totals_df.toDF(*funnel.FUNNEL_TOTALS),
        "churn_by_month": churn.churn_by_month(tables.subscriptions),
        "cohort_retention": retention.to_retention_report(retention_df),
        "funnel_by_channel": channel_funnel_df.orderBy(F.desc("signups"), "channel"),
        "funnel_by_first_plan": funnel.funnel_by_first_plan(tables),
        "churn_by_plan": churn.churn_by(tables.subscriptions, ["plan_days"]),
        "churn_by_channel": churn.churn_by(
            tables.subscriptions, ["channel"], tables.users
        ),
        "retention_by_channel": retention.to_retention_report(
            first_year_df, ["channel"]
        ),
    }


def publish_reports(spark: SparkSession, reports: Reports, output: str) -> Reports:
    """Write each report to its CSV dataset under ``output`` and return the reports read back from those files."""
    paths = {name: f"{output}/{DATASETS[name]}" for name in reports}
    counts = run_concurrently(
        spark, *[partial(write_export, df, paths[name]) for name, df in reports.items()]
    )
    log_counts("publish", **dict(zip(reports, counts)))
    return {
        name: read_export(spark, paths[name], df.schema) for name, df in reports.items()
    }


def export_reports(tables: CoreTables, output: str) -> Reports:
    """Compute and publish the eight standard reports, overwriting the previous export."""
    return publish_reports(
        tables.users.sparkSession, build_standard_reports(tables), output
    )


def to_long_format(reports: Reports) -> DataFrame:
    """Unpivot several reports into one DataFrame with a row per report row and measure."""

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumnsRenamed(_LONG_KEY_MAPPING).withColumn(
            "report", F.lit(name)
        )
        measures = [
            column for column in keyed_df.columns if column not in LONG_KEY_SCHEMA.names
        ]
        amounts_df = keyed_df.withColumns(
            {measure: F.col(measure).cast("double") for measure in measures}
        )
        wide_df = conform_to_schema(
            amounts_df, LONG_KEY_SCHEMA, optional=LONG_KEY_SCHEMA.names, keep=measures
        )
        return wide_df.unpivot(LONG_KEY_SCHEMA.names, measures, "measure", "amount")

    return union_all(unpivot_report(name, df) for name, df in reports.items())


def build_report_metrics(reports: Reports, warehouse: Warehouse) -> DataFrame:
    """Return ``reports`` in long format, plus the row counts of the three core tables as the ``stored_rows`` report."""
    row_counts = [
        F.lit(getattr(warehouse, name).manifest.rows).alias(name)
        for name in CoreTables._fields
    ]
    return to_long_format(
        {
            **reports,
            "stored_rows": warehouse.spark.range(1, numPartitions=1).select(
                *row_counts
            ),
        }
    )


def build_dashboard_reports(
    tables: CoreTables, segment: Segment = Segment(), min_subs: int = 1
) -> Reports:
    """Build a segment's funnel, cohort and churn reports. With no filter, orphaned subscriptions are included."""
    segment_tables = tables._replace(users=segment.select(tables.users))
    users_df = None if segment == Segment() else segment_tables.users
    if users_df is not None:
        segment_tables = CoreTables(
            users_df,
            *[
                prefilter_by_keys(fact_df, users_df.select("user_id"))
                for fact_df in segment_tables[1:]
            ],
        )
    return {
        "conversion_funnel": funnel.conversion_funnel(segment_tables),
        "cohort_retention": retention.cohort_retention(segment_tables),
        "churn_trend": churn.churn_trend(
            segment_tables.subscriptions, min_subs, users_df
        ),
    }


def dashboard_snapshots(tables: CoreTables, output: str) -> dict[str, Snapshot]:
    """Return the snapshots that dashboards read, each stored in a directory of the same name under ``output``."""
    builders = {
        "funnel_kpis": lambda: dashboard.funnel_kpis(tables),
        "retention_matrix": lambda: retention.retention_matrix(
            checkpoint_dataframe(retention.retention_counts(tables))
        ),
        "dashboard_extract": lambda: dashboard.filter_cube(tables),
    }
    spark = tables.users.sparkSession
    return {
        name: Snapshot(spark, f"{output}/{name}", compute)
        for name, compute in builders.items()
    }


def refresh_dashboards(
    tables: CoreTables, output: str, catalog_schema: str | None = None
) -> Counts:
    """Refresh all dashboard snapshots and, if ``catalog_schema`` is given, register them as views in it."""
    counts = {}
    for name, snapshot in dashboard_snapshots(tables, output).items():
        counts[name] = snapshot.refresh().count()
        if catalog_schema:
            snapshot.publish_as(f"{catalog_schema}.{name}")
    return log_counts("refresh_dashboards", **counts)


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as temporary views by name and run a Spark SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
