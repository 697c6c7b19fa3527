"""The nightly job: load one incremental batch into the existing tables and republish the reports."""

from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.jobs import reports
from cohortline.jobs.events import read_event_files, store_events
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.members import merge_members, read_members
from cohortline.jobs.outcome import Counts, log_counts
from cohortline.jobs.subscriptions import merge_staged, read_staged
from cohortline.session import run_concurrently
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse

_METRIC_KEY_SCHEMA = schemas.extend_schema(
    reports.LONG_KEY_SCHEMA, measure=schemas.TEXT
)

# Inputs are applied in this order, so new users exist before the fact rows that reference them.
_READERS = {
    "members": read_members,
    "staged": read_staged,
    "events": read_event_files,
    "legacy": read_event_files,
}


def restatements_table(warehouse: Warehouse) -> Table:
    """Return the table of report metrics and table row counts before and after the latest batch (null if absent)."""
    schema = schemas.extend_schema(
        _METRIC_KEY_SCHEMA, amount_before=DoubleType(), amount_after=DoubleType()
    )
    return warehouse.table("restatements", schema)


def _compare_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    metrics_by_column = {"amount_before": before_df, "amount_after": after_df}
    combined_df = union_all(
        df.withColumnRenamed("amount", name) for name, df in metrics_by_column.items()
    )
    return combined_df.groupBy(*_METRIC_KEY_SCHEMA.names).agg(
        *[F.max(name).alias(name) for name in metrics_by_column]
    )


def _run_load_step(warehouse: Warehouse, input_name: str, step: Load) -> Counts:
    if input_name == "members":
        return merge_members(warehouse, False, step)
    if input_name == "staged":
        return merge_staged(warehouse, False, step)
    incoming_df = read_event_files(step.files[input_name])
    return store_events(
        incoming_df, warehouse.id_map.read(), warehouse, step.claim, only_new=True
    )


def nightly_refresh(
    spark: SparkSession,
    target: str,
    output: str,
    members: str | None = None,
    staged: str | None = None,
    events: str | None = None,
    legacy: str | None = None,
) -> dict[str, Counts]:
    """Load the new member, subscription and event files, then republish the eight reports.

    The current metrics are snapshotted before any table changes, so the restatements stay correct
    after a restart. Returns row counts by outcome for each input with new files. If there are no new
    files, nothing is written.
    """
    patterns = dict(zip(_READERS, (members, staged, events, legacy)))
    if not any(patterns.values()):
        raise ValueError(f"a delivery needs at least one of {', '.join(patterns)}")
    warehouse = Warehouse(spark, target)
    counts = defaultdict(Counter)
    before_table = warehouse.table(
        "figures_before", schemas.extend_schema(_METRIC_KEY_SCHEMA, amount=DoubleType())
    )

    def process_load(load: Load) -> Counts:
        input_names = [name for name in _READERS if name in load.files]
        # Fail fast: a file missing a required column aborts the batch before anything is loaded.
        run_concurrently(
            spark, *[partial(_READERS[name], load.files[name]) for name in input_names]
        )
        write_id = load.claim()
        if not before_table.has(write_id):
            before_table.replace(
                reports.build_report_metrics(
                    reports.build_standard_reports(warehouse.core_tables()), warehouse
                ),
                write_id,
            )
        for name in input_names:
            counts[name].update(
                log_counts(
                    f"nightly_refresh {name}",
                    **_run_load_step(warehouse, name, load.step(name)),
                )
            )
        after_df = reports.build_report_metrics(
            reports.export_reports(warehouse.core_tables(), output), warehouse
        )
        return {
            "figures": restatements_table(warehouse)
            .replace(_compare_metrics(before_table.read(), after_df), write_id)
            .rows
        }

    LoadLedger(warehouse, "nightly_refresh", patterns).run(process_load)
    return {name: dict(outcomes) for name, outcomes in counts.items()}
