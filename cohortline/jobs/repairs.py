"""Warehouse repair jobs: deduplicate rows that were loaded twice and replay rejected events."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.jobs.events import HELD_EVENTS, held_events, stored_within, time_span
from cohortline.jobs.ledger import FINISHED
from cohortline.jobs.outcome import Counts, log_counts
from cohortline.operators.repairs import (
    RECOVERED,
    revalidate_pending_rows,
    find_duplicate_rows,
)
from cohortline.operators.screening import EVENT_DEDUP_KEY, filter_new_events
from cohortline.schemas import LONG, TEXT, TIME
from cohortline.session import run_concurrently, checkpoint_dataframe
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse

# The columns that identify duplicates in each table.
_DEDUP_COLUMNS = {
    "events": EVENT_DEDUP_KEY,
    "subscriptions": schemas.SUBSCRIPTIONS.names[1:],
}


def removed_rows_table(warehouse: Warehouse, name: str) -> Table:
    """Return the archive of duplicates removed from table ``name``, each with the retained row's id as ``kept_id``."""
    return warehouse.table(
        f"removed_{name}",
        schemas.extend_schema(getattr(warehouse, name).schema, kept_id=LONG),
    )


def remove_double_loads(spark: SparkSession, target: str) -> Counts:
    """Remove and archive events and subscriptions that duplicate an earlier row under a new id.

    Sessions written by load-sessions that share a user, day and tab look like duplicates and are also removed.
    """
    warehouse = Warehouse(spark, target)
    removed_counts = run_concurrently(
        spark,
        *[partial(_deduplicate_table, warehouse, name) for name in _DEDUP_COLUMNS],
    )
    return log_counts(
        "remove_double_loads", **dict(zip(_DEDUP_COLUMNS, removed_counts))
    )


def _deduplicate_table(warehouse: Warehouse, name: str) -> int:
    table = getattr(warehouse, name)
    archive_table = removed_rows_table(warehouse, name)
    write_id = WriteId("remove_double_loads", table.manifest.version)
    df = table.read()
    duplicates_df = checkpoint_dataframe(
        find_duplicate_rows(df, table.serial, _DEDUP_COLUMNS[name])
    )
    if duplicate_count := duplicates_df.count():
        # Archive the duplicates first, so an interrupted run cannot leave a row missing from both tables.
        archive_table.append(duplicates_df.subtract(archive_table.read()), write_id)
        table.replace(
            df.join(duplicates_df.select(table.serial), table.serial, "left_anti"),
            write_id,
        )
    return duplicate_count


def last_replay_table(warehouse: Warehouse) -> Table:
    """Return the table that records the latest replay's outcome for each pending row."""
    return warehouse.table(
        "replayed_events",
        schemas.extend_schema(HELD_EVENTS, user_id=LONG, parsed_ts=TIME),
    )


def replay_refused_events(
    spark: SparkSession, target: str, iso_times: bool = False
) -> Counts:
    """Revalidate the pending event rows, load those that are now valid and leave the rest pending.

    With ``iso_times``, timestamps may use a T separator and up to six fractional digits, but no time zone.
    The outcome counts sum to ``read``; ``loaded`` counts the recovered events that were not already stored.
    """
    warehouse = Warehouse(spark, target)
    pending_table = held_events(warehouse)
    replay_table = last_replay_table(warehouse)
    # The pending table is written last, so a restart sees the same version and skips completed writes.
    write_id = WriteId("replay_refused_events", pending_table.manifest.version)
    revalidated_df = revalidate_pending_rows(
        pending_table.read(), warehouse.id_map.read(), warehouse.users.read(), iso_times
    )
    if (
        replay_table.replace(revalidated_df, write_id, iso_times=iso_times).notes[
            "iso_times"
        ]
        != iso_times
    ):
        raise ValueError(
            f"first finish the stopped replay, which had iso_times={not iso_times}"
        )

    results_df = replay_table.read()
    is_recovered = F.col("outcome") == RECOVERED
    event_columns = {
        "event_ts": F.col("parsed_ts"),
        "source_file": F.lit(None).cast(TEXT),
    }
    events_df = results_df.filter(is_recovered).withColumns(event_columns)
    time_range, outcome_counts = run_concurrently(
        spark,
        events_df.agg(*time_span()).first,
        lambda: dict(results_df.groupBy("outcome").sum("held_rows").collect()),
    )
    loaded_count = warehouse.events.append(
        filter_new_events(events_df, stored_within(warehouse, *time_range)), write_id
    ).rows
    pending_table.replace(
        results_df.filter(~is_recovered), WriteId(FINISHED, write_id.number)
    )
    return log_counts(
        "replay_refused_events",
        read=sum(outcome_counts.values()),
        **outcome_counts,
        loaded=loaded_count,
    )
