"""Warehouse setup and maintenance jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cohortline.jobs.events import held_events
from cohortline.jobs.listening import member_month_news
from cohortline.jobs.outcome import Counts, log_counts
from cohortline.jobs.sessions import listening_days
from cohortline.sources.files import Files
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming import events, listening, onboarding, payments

# Tables outside Warehouse.TABLES that add a folder on every run or micro-batch.
_APPEND_TABLES = (
    held_events,
    listening_days,
    member_month_news,
    events.counted_user_months,
    events.visits,
    listening.counted_listeners,
    listening.late_log_rows,
    listening.monthly_listening,
    onboarding.activation_deadlines,
    onboarding.activation_progress,
    onboarding.early_sessions,
    onboarding.live_milestones,
    onboarding.missed_activations,
    payments.live_subscriptions,
)


def create_tables(
    spark: SparkSession, target: str, catalog_schema: str | None = None
) -> None:
    """Create the users, events and subscriptions tables if missing, optionally registering them in a catalog schema."""
    Warehouse(spark, target).create_tables(catalog_schema)


def compact_table(spark: SparkSession, target: str, table: str) -> Counts:
    """Compact a table's many small writes into a single batch. The table's writer must not be running."""
    warehouse = Warehouse(spark, target)
    tables = {name: getattr(warehouse, name) for name in Warehouse.TABLES}
    tables |= {
        table_factory.__name__: table_factory(warehouse)
        for table_factory in _APPEND_TABLES
    }
    if table not in tables:
        raise ValueError(f"{table} is none of {', '.join(tables)}")
    return log_counts("compact_table", rows=tables[table].compact().rows)


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """List the folders, across all tables, that readers no longer need. Nothing is deleted."""
    warehouse = Warehouse(spark, target)
    table_names = sorted(Files(spark, target).names_in(target))
    return [
        folder
        for name in table_names
        for folder in warehouse.table(name, StructType()).unused_folders()
    ]
