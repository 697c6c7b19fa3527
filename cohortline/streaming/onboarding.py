"""Streaming onboarding views. Events and subscriptions may arrive long before or after the user's signup."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.functions.dates import add_days
from cohortline.operators.core import (
    dimension,
    filter_events_by_type,
    drop_null_user_ids,
)
from cohortline.operators.funnel import DEFAULT_DEADLINES, stage_count_aggs
from cohortline.operators.skew import join_dimension, prefilter_by_keys
from cohortline.schemas import LONG, TEXT, TIME
from cohortline.session import caching, run_concurrently
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.changes import TOMBSTONE_COLUMN, ChangeLog, apply_increments
from cohortline.streaming.runtime import Feed, start, start_aggregation

_FLAG_SCHEMA = schemas.columns(user_id=LONG, deadline_ts=TIME, sessions=LONG)


def live_funnel_table(warehouse: Warehouse) -> Table:
    """Return the per-channel funnel table maintained by :func:`track_funnel`."""
    schema = schemas.columns(
        channel=TEXT, signups=LONG, activated_7d=LONG, subscribed_30d=LONG
    )
    return warehouse.table("live_funnel", schema)


def live_milestones(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of earliest milestone timestamps for each user counted in the live funnel."""
    schema = schemas.columns(
        user_id=LONG,
        signup_ts=TIME,
        channel=TEXT,
        first_activation_ts=TIME,
        first_sub_ts=TIME,
    )
    return ChangeLog(warehouse, "live_milestones", schema, ["user_id"])


def track_funnel(
    users: Feed,
    events: Feed,
    subscriptions: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the per-channel funnel after each micro-batch of the three feeds.

    A stream-stream join would retain every row in state, so the feeds are unioned and aggregated to
    one row of earliest timestamps per user, which is independent of arrival order. Each batch
    retracts the changed users' previous counts from the totals and adds their current counts.
    """
    spark = warehouse.spark
    funnel = live_funnel_table(warehouse)
    milestones = live_milestones(warehouse)

    def signed_counts(df: DataFrame, sign: int) -> DataFrame:
        by_channel = df.groupBy(dimension("channel")).agg(*stage_count_aggs())
        return by_channel.withColumns(
            {stage: sign * F.col(stage) for stage in funnel.schema.names[1:]}
        )

    def process_batch(changes: DataFrame, label: WriteId) -> None:
        current = changes.dropna(subset=["signup_ts"])
        increments = signed_counts(current, 1).union(
            signed_counts(milestones.read(current.select("user_id")), -1)
        )
        funnel.replace(
            apply_increments(funnel.read(), increments, "channel").filter(
                "signups > 0"
            ),
            label,
        )
        milestones.record(current, label)

    activations = filter_events_by_type(events.read(spark, schemas.EVENTS), "activate")
    subscription_starts = drop_null_user_ids(
        subscriptions.read(spark, schemas.SUBSCRIPTIONS)
    )
    streams = [
        users.read(spark, schemas.USERS).select("user_id", "signup_ts", "channel"),
        activations.select("user_id", F.col("event_ts").alias("first_activation_ts")),
        subscription_starts.select("user_id", F.col("start_ts").alias("first_sub_ts")),
    ]
    value_columns = milestones.schema.names[1:]
    earliest = (
        union_all(streams)
        .groupBy("user_id")
        .agg(*[F.min(name).alias(name) for name in value_columns])
    )
    return start_aggregation(earliest, process_batch, warehouse, "funnel", interval)


def missed_activations(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of users flagged for a reminder by :func:`track_missed_activations`."""
    return ChangeLog(warehouse, "missed_activations", _FLAG_SCHEMA, ["user_id"])


def activation_progress(warehouse: Warehouse) -> ChangeLog:
    """Return the state of every user seen. Its receipt stores the event-time clock and pending session count."""
    return ChangeLog(
        warehouse,
        "activation_progress",
        schemas.extend_schema(_FLAG_SCHEMA, activation_ts=TIME),
        ["user_id"],
    )


def activation_deadlines(warehouse: Warehouse) -> Table:
    """Return the table of users partitioned and sorted by deadline, so finding due users avoids a full scan."""
    schema = schemas.columns(user_id=LONG, deadline_ts=TIME)
    return warehouse.table(
        "activation_deadlines",
        schema,
        monthly_by="deadline_ts",
        sorted_by=["deadline_ts"],
    )


def early_sessions(warehouse: Warehouse) -> Table:
    """Return the table that buffers sessions until their user's signup arrives."""
    return warehouse.table(
        "early_sessions", schemas.columns(user_id=LONG, session_ts=TIME)
    )


class _ActivationMonitor:
    """Batch handler that updates missed-activation flags, only for users in the batch or newly past their deadline."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.flags = missed_activations(warehouse)
        self.progress = activation_progress(warehouse)
        self.deadlines = activation_deadlines(warehouse)
        self.early = early_sessions(warehouse)

    def __call__(self, batch: DataFrame, label: WriteId) -> None:
        last_receipt = self.progress.table.receipt(label.writer)
        prev_clock, pending_count = (
            (last_receipt.notes["clock"], last_receipt.notes["waiting"])
            if last_receipt
            else (None, 0)
        )
        per_user = batch.groupBy("user_id").agg(
            F.min("deadline_ts").alias("new_deadline_ts"),
            F.min("activation_ts").alias("new_activation_ts"),
            F.max("seen_ts").alias("seen_ts"),
        )
        with caching() as cache:
            clock = (
                cache(per_user)
                .agg(
                    F.greatest(F.max("seen_ts"), _timestamp_literal(prev_clock)).cast(
                        TEXT
                    )
                )
                .first()[0]
            )
            updates = cache(
                drop_null_user_ids(per_user).join(
                    self._falling_due(prev_clock, clock), "user_id", "full"
                )
            )
            users = cache(self._updated(updates))
            new_signups = users.filter("just_arrived")
            signup_ids = new_signups.select("user_id")
            released_sessions = cache(
                prefilter_by_keys(self.early.read(), signup_ids).join(
                    signup_ids, "user_id", "left_semi"
                )
            )
            pending_count -= released_sessions.count()

            sessions = (
                batch.select("user_id", "session_ts")
                .dropna()
                .unionByName(released_sessions)
            )
            with_deadlines = join_dimension(
                sessions, users.select("user_id", "deadline_ts"), "user_id"
            )
            on_time_counts = (
                with_deadlines.filter(F.col("session_ts") <= F.col("deadline_ts"))
                .groupBy("user_id")
                .count()
            )
            total_sessions = F.col("sessions") + F.zeroifnull("count")
            updated_users = cache(
                users.join(on_time_counts, "user_id", "left").withColumn(
                    "sessions", total_sessions
                )
            )
            *_, buffer_receipt = run_concurrently(
                self.spark,
                lambda: self.flags.record(
                    _compute_flag_changes(
                        updated_users,
                        _timestamp_literal(prev_clock),
                        _timestamp_literal(clock),
                    ),
                    label,
                ),
                lambda: self.deadlines.append(new_signups, label),
                lambda: self.early.append(
                    with_deadlines.filter(F.col("deadline_ts").isNull()), label
                ),
            )
            receipt = self.progress.record(
                updated_users,
                label,
                clock=clock,
                waiting=pending_count + buffer_receipt.rows,
            )
        if self.early.manifest.rows > 2 * receipt.notes["waiting"]:
            self._retire_released_sessions()

    def _falling_due(self, prev_clock: str | None, clock: str | None) -> DataFrame:
        stored_months = self.deadlines.months() if prev_clock else ()
        months = [
            month
            for month in stored_months
            if _month(prev_clock) <= month <= _month(clock)
        ]
        is_newly_due = (F.col("deadline_ts") >= _timestamp_literal(prev_clock)) & (
            F.col("deadline_ts") < _timestamp_literal(clock)
        )
        return self.deadlines.read(months).filter(is_newly_due).select("user_id")

    def _updated(self, updates: DataFrame) -> DataFrame:
        return updates.join(
            self.progress.read(updates.select("user_id")), "user_id", "left"
        ).select(
            "user_id",
            F.coalesce("deadline_ts", "new_deadline_ts").alias("deadline_ts"),
            F.least("activation_ts", "new_activation_ts").alias("activation_ts"),
            F.zeroifnull("sessions").alias("sessions"),
            (
                F.col("deadline_ts").isNull() & F.col("new_deadline_ts").isNotNull()
            ).alias("just_arrived"),
        )

    def _retire_released_sessions(self) -> None:
        """Compact the session buffer. Runs once most rows are released, so it costs no more than writing them did."""
        sessions = self.early.read()
        known_users = prefilter_by_keys(
            self.deadlines.read(), sessions.select("user_id")
        )
        self.early.replace(sessions.join(known_users, "user_id", "left_anti"))


def _timestamp_literal(timestamp: str | None) -> Column:
    return F.lit(timestamp).cast(TIME)


def _month(timestamp: str) -> date:
    return date.fromisoformat(f"{timestamp[:7]}-01")


def _compute_flag_changes(
    users: DataFrame, prev_clock: Column, clock: Column
) -> DataFrame:
    """Return flags for users who missed their deadline, and tombstones for activated users who may be flagged."""
    deadline = F.col("deadline_ts")
    is_activated = F.coalesce(F.col("activation_ts") <= deadline, F.lit(False))
    return users.filter(
        (deadline < clock) & (~is_activated | (deadline < prev_clock))
    ).withColumn(TOMBSTONE_COLUMN, is_activated)


def track_missed_activations(
    users: Feed,
    events: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    activation_days: int = DEFAULT_DEADLINES.activation_days,
) -> StreamingQuery:
    """Flag users who miss their activation deadline. A late-arriving, on-time activation retracts the flag.

    The clock is the maximum event time seen so far, so a replay flags the same users as a live run.
    """
    signups = users.read(warehouse.spark, schemas.USERS).select(
        "user_id",
        F.col("signup_ts").alias("seen_ts"),
        add_days("signup_ts", activation_days).alias("deadline_ts"),
    )
    event_ts = F.col("event_ts")
    event_type = F.col("event_type")
    activity = events.read(warehouse.spark, schemas.EVENTS).select(
        "user_id",
        event_ts.alias("seen_ts"),
        F.when(event_type == "activate", event_ts).alias("activation_ts"),
        F.when(event_type == "session_start", event_ts).alias("session_ts"),
    )
    stream = union_all([signups, activity])
    return start(
        stream, _ActivationMonitor(warehouse), warehouse, "missed_activations", interval
    )
