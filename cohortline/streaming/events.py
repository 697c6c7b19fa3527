"""Streaming jobs for event ingestion and incremental retention and visit tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from cohortline import schemas
from cohortline.functions.dates import month_start, month_range, add_minutes
from cohortline.functions.measures import percent
from cohortline.jobs.events import store_events
from cohortline.jobs.outcome import log_counts
from cohortline.operators import retention, sessions
from cohortline.operators.event_files import normalize_events
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import DAY, INT, LONG, TIME
from cohortline.session import caching
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.changes import TOMBSTONE_COLUMN, ChangeLog, apply_increments
from cohortline.streaming.runtime import Feed, collect_distinct_months, start

_RETENTION_KEY = ("signup_month", "months_since_signup")


def ingest_events(
    feed: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    name: str = "event_ingest",
) -> StreamingQuery:
    """Ingest event files, deduplicating events no matter how late they are redelivered.

    Each micro-batch reads the warehouse's current ID map and users. Each feed needs a unique ``name``.
    """

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        counts = store_events(
            normalize_events(batch),
            warehouse.id_map.read(),
            warehouse,
            lambda: write_id,
            only_new=True,
        )
        log_counts(name, batch=write_id.number, **counts)

    return start(
        feed.read_as_declared(warehouse.spark, schemas.EVENT_FEED),
        process_batch,
        warehouse,
        name,
        interval,
    )


def live_retention_table(warehouse: Warehouse) -> Table:
    """Return the cohort retention table maintained by :func:`track_retention`."""
    schema = schemas.columns(
        signup_month=DAY,
        months_since_signup=INT,
        active_users=LONG,
        retention_pct=DoubleType(),
    )
    return warehouse.table("live_retention", schema)


def counted_user_months(warehouse: Warehouse) -> Table:
    """Return the state table of user-months with an active event, including users not yet loaded."""
    schema = schemas.columns(user_id=LONG, active_month=DAY)
    return warehouse.table("counted_user_months", schema, monthly_by="active_month")


def track_retention(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update cohort retention as events arrive.

    Each user-month is counted only the first time it is seen, so counts stay exact. Only the first batch
    after the users table changes recomputes cohort sizes and counts, which picks up late-arriving users.
    """
    retention_table = live_retention_table(warehouse)
    state_table = counted_user_months(warehouse)
    cohort_sizes_table = warehouse.table(
        "live_cohort_sizes", schemas.columns(signup_month=DAY, cohort_size=LONG)
    )

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        version = warehouse.users.manifest.version
        users = warehouse.users.read()
        last_receipt = retention_table.receipt(write_id.writer)
        cohort_sizes_table.replace(
            retention.cohort_sizes(users), WriteId("users", version)
        )
        with caching() as cache:
            user_months = cache(retention.active_months(batch))
            existing = prefilter_by_keys(
                state_table.read(collect_distinct_months(user_months, "active_month")),
                user_months,
            )
            new_user_months = cache(
                user_months.join(existing, user_months.columns, "left_anti")
            )
            if last_receipt and last_receipt.notes["users_version"] == version:
                increments = retention.count_by_cohort(
                    new_user_months,
                    prefilter_by_keys(users, new_user_months.select("user_id")),
                )
                counts = apply_increments(
                    retention_table.read(), increments, *_RETENTION_KEY
                )
            else:
                counts = retention.count_by_cohort(
                    state_table.read().unionByName(new_user_months), users
                )
            retention_pct = percent("active_users", "cohort_size")
            report = counts.join(cohort_sizes_table.read(), "signup_month").withColumn(
                "retention_pct", retention_pct
            )
            retention_table.replace(report, write_id, users_version=version)
            state_table.append(new_user_months, write_id)

    return start(
        feed.read(warehouse.spark, schemas.EVENTS),
        process_batch,
        warehouse,
        "retention",
        interval,
    )


def visits(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of :func:`track_visits`. A visit is stored in every month partition it spans."""
    schema = schemas.columns(user_id=LONG, first_ts=TIME, last_ts=TIME, event_rows=LONG)
    return ChangeLog(
        warehouse, "visits", schema, ["user_id", "first_ts", "last_ts"], "spanned_month"
    )


def _explode_by_month(visits_df: DataFrame, margin_minutes: int = 0) -> DataFrame:
    bounds = month_start(add_minutes("first_ts", -margin_minutes)), month_start(
        add_minutes("last_ts", margin_minutes)
    )
    return visits_df.withColumn("spanned_month", F.explode(month_range(*bounds)))


def track_visits(
    feed: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_minutes: int = sessions.VISIT_GAP_MINUTES,
) -> StreamingQuery:
    """Incrementally sessionize events into visits. A late event can extend a visit or merge two.

    Reads only the month partitions within ``gap_minutes`` of the new events, filtered to the batch's users.
    """
    change_log = visits(warehouse)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        with caching() as cache:
            partial_visits = cache(sessions.build_partial_visits(batch, gap_minutes))
            affected_keys = (
                _explode_by_month(partial_visits, gap_minutes)
                .select("user_id", "spanned_month")
                .distinct()
            )
            existing = cache(
                change_log.read(
                    affected_keys,
                    collect_distinct_months(affected_keys, "spanned_month"),
                )
            )
            merged = sessions.merge_visits(
                existing.unionByName(partial_visits), gap_minutes
            )
            joined = merged.join(
                existing.withColumnRenamed("event_rows", "old_rows"),
                change_log.key,
                "full",
            )
            changes = joined.filter(~F.col("event_rows").eqNullSafe(F.col("old_rows")))
            change_log.record(
                _explode_by_month(
                    changes.withColumn(TOMBSTONE_COLUMN, F.col("event_rows").isNull())
                ),
                write_id,
            )

    return start(
        feed.read(warehouse.spark, schemas.EVENTS),
        process_batch,
        warehouse,
        "visits",
        interval,
    )
