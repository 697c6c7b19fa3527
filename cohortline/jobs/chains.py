"""End-to-end pipelines from raw files to published reports.

Each stage tracks its input files in a ledger. After an interruption or when new files arrive, rerunning
the same call skips completed work and processes the rest.
"""

from pyspark.sql import SparkSession

from cohortline.jobs.events import load_event_file, store_events
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.listening import read_listening_log
from cohortline.jobs.members import core_load_outcomes, load_core_tables
from cohortline.jobs.outcome import Counts
from cohortline.jobs.reports import Reports, export_reports, publish_reports
from cohortline.jobs.sessions import load_sessions
from cohortline.operators import churn, funnel, retention
from cohortline.operators.event_files import normalize_events
from cohortline.operators.listening import monthly_activity_events
from cohortline.session import cached
from cohortline.sources.warehouse import Warehouse


def load_monthly_activity(
    spark: SparkSession, log: str, target: str, again: bool = False
) -> Counts:
    """Load one activity event per user and month from new log files, skipping events that already exist.

    Set ``again`` to reprocess all log files.
    """
    warehouse = Warehouse(spark, target)

    def process_load(load: Load) -> Counts:
        with cached(
            monthly_activity_events(read_listening_log(load.files["log"]))
        ) as events:
            return store_events(
                normalize_events(events),
                warehouse.id_map.read(),
                warehouse,
                load.claim,
                only_new=True,
            )

    return LoadLedger(warehouse, "load_monthly_activity", {"log": log}).run(
        process_load, again
    )


def raw_to_cohort_retention(
    spark: SparkSession, members: str, log: str, target: str, output: str
) -> Reports:
    """Load members and their listening activity into ``target``, then publish the cohort retention report."""
    load_core_tables(spark, members, None, target)
    load_monthly_activity(spark, log, target)
    tables = Warehouse(spark, target).core_tables()
    return publish_reports(
        spark, {"cohort_retention": retention.cohort_retention(tables)}, output
    )


def raw_to_channel_reports(
    spark: SparkSession,
    members: str,
    payments: str,
    activations: str,
    target: str,
    output: str,
) -> Reports:
    """Load members, payments and activations into ``target``, then publish funnel and churn by channel."""
    load_core_tables(spark, members, payments, target)
    load_event_file(spark, activations, target)
    tables = Warehouse(spark, target).core_tables()
    reports = {
        "funnel_by_channel": funnel.funnel_by(tables, ["channel"]),
        "churn_by_channel": churn.churn_by(
            tables.subscriptions, ["channel"], tables.users
        ),
    }
    return publish_reports(spark, reports, output)


def raw_to_all_reports(
    spark: SparkSession,
    members: str,
    payments: str,
    log: str,
    target: str,
    output: str,
    iso_payment_dates: bool = False,
) -> dict[str, Counts | Reports]:
    """Load members, payments, sessions and activations into ``target``, then publish all eight reports.

    Returns the ``reports``, along with row counts by outcome for the latest ``members`` and
    ``payments`` load and for the new ``log`` files.
    """
    load_core_tables(
        spark,
        members,
        payments,
        target,
        iso_payment_dates=iso_payment_dates,
        itemize_refused=True,
    )
    session_counts = load_sessions(spark, log, target, activations=True)
    warehouse = Warehouse(spark, target)
    reports = export_reports(warehouse.core_tables(), output)
    return {**core_load_outcomes(warehouse), "log": session_counts, "reports": reports}
