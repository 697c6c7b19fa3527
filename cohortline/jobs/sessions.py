"""Load the listening log at session grain: one event per session, plus derived activation events."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.functions.dates import month_start
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.outcome import Counts, raise_if_rejected
from cohortline.operators.funnel import first_activations
from cohortline.operators.listening import ACTIVATION_THRESHOLD_SECS, valid_total_secs
from cohortline.operators.screening import (
    filter_accepted,
    validation_outcome,
    to_quarantine_rows,
    validate_sessions,
)
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import LONG, MALFORMED_LINE, TEXT, TIME
from cohortline.session import cached, run_concurrently
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse

# The ``source`` value of activations derived from daily listening time.
LISTENING_SOURCE = "listening"

_RAW_LOG_SCHEMA = schemas.columns(**dict.fromkeys(schemas.LISTENING_LOG.names, TEXT))


def listening_days(warehouse: Warehouse) -> Table:
    """Return the table of listening seconds per user, day and load, which lets a day span any number of files."""
    schema = schemas.columns(user_id=LONG, event_ts=TIME, listened_secs=LONG)
    return warehouse.table("listening_days", schema, monthly_by="event_ts")


def load_sessions(
    spark: SparkSession,
    log: str,
    target: str,
    strict: bool = False,
    activations: bool = False,
    threshold_secs: int = ACTIVATION_THRESHOLD_SECS,
) -> Counts:
    """Write one session event per row of the new log files, using the row's tab as its source.

    Identical rows are separate sessions, so a file that changed after loading is rejected: its old rows
    cannot be distinguished from new ones. With ``activations``, users also get an activate event on their
    first day with more than ``threshold_secs`` of listening, unless they have already activated by then.
    The ``read`` count is the sum of ``sessions``, ``dropped`` and ``quarantined`` rows.
    """
    warehouse = Warehouse(spark, target)

    def process_load(load: Load) -> Counts:
        if load.repeats:
            raise ValueError(
                f"a file of {log} has changed since it was loaded; deliver new rows in new files"
            )
        log_df = load.files["log"].read(
            _RAW_LOG_SCHEMA, schemas.OPTIONAL_LOG_COLUMNS, [MALFORMED_LINE]
        )
        with cached(
            validate_sessions(log_df, warehouse.id_map.read(), warehouse.users.read())
        ) as validated_df:
            counts = Counter(sessions=0, dropped=0, quarantined=0)
            counts.update(
                dict(
                    validated_df.groupBy(validation_outcome("sessions"))
                    .count()
                    .collect()
                )
            )
            if strict and counts["quarantined"]:
                raise_if_rejected(to_quarantine_rows(validated_df, "events"))
            events_df, write_id = filter_accepted(validated_df), load.claim()
            if activations:
                events_df = union_all(
                    [
                        events_df,
                        _update_totals_and_find_activations(
                            warehouse, events_df, threshold_secs, write_id
                        ),
                    ]
                )
            loaded_count, _ = run_concurrently(
                spark,
                lambda: warehouse.events.append(events_df, write_id).rows,
                lambda: warehouse.quarantine.append(
                    to_quarantine_rows(validated_df, "events"), write_id
                ),
            )
        return {
            "read": counts.total(),
            **counts,
            "activations": loaded_count - counts["sessions"],
        }

    options = {
        "strict": strict,
        "activations": activations,
        "threshold_secs": threshold_secs,
    }
    return LoadLedger(warehouse, "load_sessions", {"log": log}, **options).run(
        process_load
    )


def _update_totals_and_find_activations(
    warehouse: Warehouse, sessions_df: DataFrame, threshold_secs: int, write_id: WriteId
) -> DataFrame:
    """Add ``sessions_df`` to the daily totals and return the resulting activations that precede any stored one."""
    totals_table = listening_days(warehouse)
    user_day_key = ["user_id", "event_ts"]
    _, (months,) = run_concurrently(
        warehouse.spark,
        lambda: totals_table.append(
            sessions_df.groupBy(*user_day_key).agg(
                F.sum(valid_total_secs()).alias("listened_secs")
            ),
            write_id,
        ),
        sessions_df.agg(F.collect_set(month_start("event_ts"))).first,
    )
    user_ids_df = sessions_df.select("user_id")
    daily_totals_df = (
        prefilter_by_keys(totals_table.read(months), user_ids_df)
        .groupBy(*user_day_key)
        .agg(F.sum("listened_secs").alias("secs"))
    )
    candidates_df = (
        daily_totals_df.filter(F.col("secs") > threshold_secs)
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("event_ts"))
    )
    stored_activations_df = first_activations(
        prefilter_by_keys(warehouse.events.read(), user_ids_df)
    )
    new_activations_df = candidates_df.join(
        stored_activations_df, "user_id", "left"
    ).filter("(first_activation_ts <= event_ts) IS NOT TRUE")
    return new_activations_df.select(
        *user_day_key,
        F.lit("activate").alias("event_type"),
        F.lit(LISTENING_SOURCE).alias("source"),
    )
