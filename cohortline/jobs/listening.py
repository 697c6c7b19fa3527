"""Jobs that aggregate the listening log into events and summary tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cohortline import schemas
from cohortline.functions.dates import day_literal
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.outcome import Counts, log_counts
from cohortline.operators import estimates, listening, sampling
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import DAY, LONG, TEXT
from cohortline.session import cached
from cohortline.sources.exports import write_export
from cohortline.sources.inputs import InputFiles
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse

_MEMBER_MONTH_KEYS = ["msno", "active_month"]


def read_listening_log(files: InputFiles) -> DataFrame:
    """Read the listening log using each file's own header. Only ``msno`` and ``date`` are required."""
    return files.read(schemas.LISTENING_LOG, schemas.OPTIONAL_LOG_COLUMNS)


def daily_logs_to_events(spark: SparkSession, log: str, id_map: str) -> DataFrame:
    """Convert each log row to a session event with its user ID."""
    return listening.session_events(
        read_listening_log(InputFiles(spark, log)),
        InputFiles(spark, id_map).read(schemas.ID_MAP),
    )


def aggregate_logs(
    spark: SparkSession,
    log: str,
    output: str,
    fraction: float = sampling.SAMPLE_FRACTION,
    seed: int = sampling.SAMPLE_SEED,
) -> Counts:
    """Export one activity event per member and month to an event file, for a sample of members.

    Set ``fraction`` to 1 to include all members. Retention computed from a sampled file is understated
    unless the users are sampled too.
    """
    events = listening.monthly_activity_events(
        read_listening_log(InputFiles(spark, log))
    )
    if sampling.is_sampling_disabled(fraction):
        return log_counts("aggregate_logs", rows_written=write_export(events, output))
    with cached(events):
        sampled_members = sampling.sample_members_exact(events, fraction, seed)
        rows_written = write_export(
            events.join(sampled_members, "msno", "left_semi"), output
        )
    return log_counts(
        "aggregate_logs",
        members_sampled=sampled_members.count(),
        rows_written=rows_written,
    )


def export_first_activity(spark: SparkSession, log: str, output: str) -> Counts:
    """Export each member's first listening date to an event file in the legacy format."""
    rows_written = write_export(
        listening.first_activity(read_listening_log(InputFiles(spark, log))), output
    )
    return log_counts("export_first_activity", rows_written=rows_written)


def member_month_news(warehouse: Warehouse) -> Table:
    """Return the member-month changelog table.

    A row is appended when a member's active month is first seen, or is later found in an earlier delivery.
    """
    schema = schemas.columns(msno=TEXT, active_month=DAY, first_delivered_on=DAY)
    return warehouse.table("member_month_news", schema, monthly_by="active_month")


def _earliest_delivery_dates(changelog: DataFrame, alias: str) -> DataFrame:
    return changelog.groupBy(*_MEMBER_MONTH_KEYS).agg(
        F.min("first_delivered_on").alias(alias)
    )


def member_months(warehouse: Warehouse) -> DataFrame:
    """Return each member's active months with the earliest delivery date for each."""
    return _earliest_delivery_dates(
        member_month_news(warehouse).read(), "first_delivered_on"
    )


def refresh_monthly_activity(
    spark: SparkSession, log: str, target: str, deliveries_per_run: int = 366
) -> Counts:
    """Merge new log files into the member-month table in bounded batches, oldest deliveries first.

    The new files are read once. A day's delivery may be split across any number of files and calls,
    because each batch writes only new member-months or earlier delivery dates.
    """
    warehouse = Warehouse(spark, target)

    def process_load(load: Load) -> Counts:
        log_df = load.files["log"].read(
            schemas.columns(msno=TEXT, date=TEXT, delivered_on=DAY)
        )
        with cached(listening.first_delivery_dates(log_df)) as incoming:
            days = sorted(incoming.agg(F.collect_set("first_delivered_on")).first()[0])
            batches = [
                days[start : start + deliveries_per_run]
                for start in range(0, len(days), deliveries_per_run)
            ]
            table = member_month_news(warehouse)
            load_id = load.claim().number
            write_ids = (
                WriteId(f"run {index}", load_id) for index in range(len(batches))
            )
            rows_changed = sum(
                _merge_deliveries(incoming, batch, table, wid)
                for batch, wid in zip(batches, write_ids)
            )
        return {
            "deliveries": len(days),
            "runs": len(batches),
            "rows_changed": rows_changed,
        }

    return LoadLedger(warehouse, "refresh_monthly_activity", {"log": log}).run(
        process_load
    )


def _merge_deliveries(
    incoming: DataFrame, days: list[date], table: Table, write_id: WriteId
) -> int:
    batch = incoming.filter(
        F.col("first_delivered_on").between(day_literal(days[0]), day_literal(days[-1]))
    )
    months = batch.agg(F.collect_set("active_month")).first()[0]
    existing = _earliest_delivery_dates(
        prefilter_by_keys(table.read(months), batch.select(*_MEMBER_MONTH_KEYS)),
        "known_since",
    )
    is_new_or_earlier = F.col("known_since").isNull() | (
        F.col("first_delivered_on") < F.col("known_since")
    )
    return table.append(
        batch.join(existing, _MEMBER_MONTH_KEYS, "left").filter(is_new_or_earlier),
        write_id,
    ).rows


def listener_sketches_table(warehouse: Warehouse) -> Table:
    """Return the table of daily sketches used to estimate distinct listeners over any period."""
    return warehouse.table(
        "listener_sketches",
        schemas.columns(day=DAY, sessions=LONG, sketch=BinaryType()),
    )


def refresh_listener_sketches(spark: SparkSession, log: str, target: str) -> Counts:
    """Build daily listener sketches from new log files and merge them into the stored sketches.

    Sessions cannot be removed from a sketch, so a changed file triggers a full rebuild from the log.
    """
    warehouse = Warehouse(spark, target)
    table = listener_sketches_table(warehouse)

    def process_load(load: Load) -> Counts:
        files = InputFiles(spark, log) if load.repeats else load.files["log"]
        sketches = estimates.daily_listener_sketches(read_listening_log(files))
        if not load.repeats:
            sketches = estimates.merge_sketches(table.read(), sketches)
        return {"days": table.replace(sketches, load.claim()).rows}

    return LoadLedger(warehouse, "refresh_listener_sketches", {"log": log}).run(
        process_load
    )
