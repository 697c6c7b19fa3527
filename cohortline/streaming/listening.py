"""Streaming aggregations over listening log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortline import schemas
from cohortline.functions.columns import bit_mask, union_all
from cohortline.functions.dates import day_literal, month_start
from cohortline.operators.listening import filter_dated_sessions, valid_total_secs
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import DAY, LONG, TEXT
from cohortline.session import cached, caching, run_concurrently
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.changes import ChangeLog, apply_increments
from cohortline.streaming.runtime import Feed, collect_distinct_months, start

ALLOWED_LATENESS_DAYS = 7


def monthly_listening(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of session counts per member and month, written by :func:`track_monthly_listening`."""
    schema = schemas.columns(
        msno=TEXT, active_month=DAY, sessions=LONG, first_day=DAY, last_day=DAY
    )
    return ChangeLog(
        warehouse, "monthly_listening", schema, ["msno", "active_month"], "active_month"
    )


def track_monthly_listening(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each member's monthly counts. Late rows update their own month, with no cutoff."""
    change_log = monthly_listening(warehouse)
    merge_aggs = {"sessions": F.sum, "first_day": F.min, "last_day": F.max}

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        increments = batch.groupBy(
            "msno", month_start("day").alias("active_month")
        ).agg(
            F.count("*").alias("sessions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        with cached(increments):
            existing = change_log.read(
                increments.select(*change_log.key),
                collect_distinct_months(increments, "active_month"),
            )
            grouped = existing.unionByName(increments).groupBy(*change_log.key)
            change_log.record(
                grouped.agg(
                    *[agg_fn(name).alias(name) for name, agg_fn in merge_aggs.items()]
                ),
                write_id,
            )

    sessions = filter_dated_sessions(
        feed.read(warehouse.spark, schemas.LISTENING_LOG, schemas.OPTIONAL_LOG_COLUMNS)
    )
    return start(
        sessions.select("msno", "day"),
        process_batch,
        warehouse,
        "monthly_listening",
        interval,
    )


def daily_totals_table(warehouse: Warehouse) -> Table:
    """Return the table of daily listening totals maintained by :func:`track_daily_listeners`."""
    schema = schemas.columns(
        listen_day=DAY,
        sessions=LONG,
        listeners=LONG,
        listened_secs=LONG,
        late_rows=LONG,
    )
    return warehouse.table("daily_totals", schema)


def late_log_rows(warehouse: Warehouse) -> Table:
    """Return the table of log rows delivered after the allowed lateness."""
    return warehouse.table("late_log_rows", schemas.LISTENING_LOG)


def counted_listeners(warehouse: Warehouse) -> Table:
    """Return the state table of member-days already counted in the daily totals.

    ``days`` is a bitmask in which bit n represents day n of the month, and ``listen_day`` is the latest
    of those days. A row with null ``days`` represents only its ``listen_day``.
    """
    schema = schemas.columns(listen_day=DAY, msno=TEXT, days=LONG)
    return warehouse.table("counted_listeners", schema, monthly_by="listen_day")


def _with_new_days(member_months: DataFrame, state: DataFrame) -> DataFrame:
    """Add a ``new_days`` bitmask of the ``days`` not yet in ``state``, and drop rows that have none."""
    join_keys = ["msno", "month"]
    existing = prefilter_by_keys(
        state.withColumn("month", month_start("listen_day")),
        member_months.select(*join_keys),
    )
    known_days = existing.groupBy(*join_keys).agg(
        F.bit_or(F.coalesce("days", bit_mask(F.day("listen_day")))).alias("known_days")
    )
    new_days = F.col("days").bitwiseAND(F.bitwise_not(F.zeroifnull("known_days")))
    return (
        member_months.join(known_days, join_keys, "left")
        .withColumn("new_days", new_days)
        .filter("new_days != 0")
    )


def _count_new_listeners(member_months: DataFrame) -> DataFrame:
    """Count ``listeners`` per day as the members with that day's bit set in ``new_days``."""
    exploded = member_months.select(
        "month", "new_days", F.explode(F.sequence(F.lit(1), F.lit(31))).alias("number")
    )
    listen_day = F.date_add("month", F.col("number") - 1).alias("listen_day")
    return (
        exploded.filter(F.getbit("new_days", "number") == 1)
        .groupBy(listen_day)
        .agg(F.count("*").alias("listeners"))
    )


def track_daily_listeners(
    feed: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    days_until_closed: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Publish exact daily totals and quarantine rows delivered more than ``days_until_closed`` days late.

    Lateness depends on each row's own delivery date, so results are independent of batch boundaries.
    Listener state is read only for days that are still open. Member keys dominate shuffle and storage
    size, so each member's days are packed into one bitmask per month.
    """
    totals_table = daily_totals_table(warehouse)
    late_table = late_log_rows(warehouse)
    state_table = counted_listeners(warehouse)
    is_late = F.coalesce(
        F.datediff("delivered_on", "day") > days_until_closed, F.lit(False)
    )

    def update_totals(batch: DataFrame, write_id: WriteId) -> None:
        batch_totals = batch.groupBy(F.col("day").alias("listen_day")).agg(
            F.count_if(~is_late).alias("sessions"),
            F.zeroifnull(F.sum(F.when(~is_late, valid_total_secs()))).alias(
                "listened_secs"
            ),
            F.count_if(is_late).alias("late_rows"),
        )
        member_months = (
            batch.filter(~is_late)
            .groupBy("msno", month_start("day").alias("month"))
            .agg(
                F.bit_or(bit_mask(F.day("day"))).alias("days"),
                F.max("day").alias("listen_day"),
            )
        )
        with caching() as cache:
            open_days = (
                cache(batch_totals)
                .filter("sessions > 0")
                .agg(F.collect_set("listen_day"))
                .first()[0]
            )
            recent_state = state_table.read({day.replace(day=1) for day in open_days})
            recent_state = recent_state.filter(
                F.col("listen_day") >= day_literal(min(open_days, default=None))
            )
            new_activity = cache(_with_new_days(cache(member_months), recent_state))
            increments = union_all(
                [batch_totals, _count_new_listeners(new_activity)]
            ).fillna(0)
            totals_table.replace(
                apply_increments(totals_table.read(), increments, "listen_day"),
                write_id,
            )
            state_table.append(new_activity, write_id)

    def process_batch(batch: DataFrame, write_id: WriteId) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: update_totals(batch, write_id),
            lambda: late_table.append(batch.filter(is_late), write_id),
        )

    sessions = filter_dated_sessions(
        feed.read(warehouse.spark, schemas.LISTENING_LOG, ["source_system_tab"])
    )
    return start(sessions, process_batch, warehouse, "daily_listeners", interval)
