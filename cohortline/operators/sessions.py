"""Sessionization: building sessions and visits from individual events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    add_minutes,
    time_bucket,
)
from cohortline.operators.core import filter_events_by_type, drop_null_user_ids
from cohortline.operators.skew import find_hot_keys
from cohortline.operators.timeline import preaggregate_hot_users, with_next_row
from cohortline.session import checkpoint_dataframe

VISIT_GAP_MINUTES = 30


def session_lengths(events: DataFrame) -> DataFrame:
    """Return one row per session start, paired with an end if that is the next session event on the device.

    Starts sort before ends at equal timestamps, and duplicate events count once. The events are
    scanned once; hot users are detected and split out from the checkpointed projection.
    """
    is_end = (F.col("event_type") == "session_end").alias("is_end")
    session_events = checkpoint_dataframe(
        filter_events_by_type(events, "session_start", "session_end").select(
            "user_id", "device", "event_ts", is_end
        )
    )
    hot_users = find_hot_keys(session_events, "user_id")
    order_columns = ["event_ts", "is_end"]
    with_next = with_next_row(
        preaggregate_hot_users(session_events, hot_users, DataFrame.distinct),
        ["user_id", "device"],
        order_columns,
        hot_users,
    )
    is_last_duplicate = F.col("next") != F.struct(*order_columns)
    end_ts = F.when(F.col("next.is_end"), F.col("next.event_ts"))
    return with_next.filter(~F.col("is_end") & is_last_duplicate).select(
        "user_id",
        "device",
        F.col("event_ts").alias("start_ts"),
        end_ts.alias("end_ts"),
        (micros_between("event_ts", end_ts) / MICROS_PER_SECOND).alias("length_secs"),
    )


def build_partial_visits(
    events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each user's events into time buckets of ``gap_minutes``.

    Events in the same bucket always belong to the same visit. The result has at most one row per
    user and bucket, regardless of event volume.
    """
    return (
        drop_null_user_ids(events)
        .groupBy("user_id", time_bucket("event_ts", gap_minutes).alias("slot"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("event_rows"),
        )
        .drop("slot")
    )


def merge_visits(visits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Merge each user's partial or complete visits that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits.withColumn(
            "opens", F.col("first_ts") > add_minutes(previous_max_ts, gap_minutes)
        )
        .withColumn("visit", F.count_if("opens").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("event_rows").alias("event_rows"),
        )
        .drop("visit")
    )


def sessionize_visits(
    events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Group each user's events into visits, separated by more than ``gap_minutes`` of inactivity."""
    return merge_visits(build_partial_visits(events, gap_minutes), gap_minutes)
