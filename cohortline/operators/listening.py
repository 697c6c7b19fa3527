"""Transformations of the listening log, where each row is one member session on a given day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import bit_mask, with_columns_evaluated_once
from cohortline.functions.dates import month_start
from cohortline.functions.parsing import parse_day
from cohortline.operators.skew import join_dimension
from cohortline.schemas import TEXT, TIME

SECONDS_PER_DAY = 86_400
ACTIVATION_THRESHOLD_SECS = 1_800

# The ``source`` value of events that aggregate a member's whole month of listening.
AGGREGATED_SOURCE = "logs_agg"

_BLOCK_DAYS = 64


def filter_dated_sessions(log: DataFrame) -> DataFrame:
    """Return rows with a non-null member key and a valid date, adding the parsed date as ``day``."""
    parsed = with_columns_evaluated_once(log, day=parse_day("date"))
    return parsed.filter(F.col("msno").isNotNull() & F.col("day").isNotNull())


def valid_total_secs() -> Column:
    """Return ``total_secs`` if it is between 0 and ``SECONDS_PER_DAY``, otherwise null."""
    return F.when(F.col("total_secs").between(0, SECONDS_PER_DAY), F.col("total_secs"))


def daily_listening(log: DataFrame) -> DataFrame:
    """Compute ``listened_secs`` per member and day, ignoring rows with an invalid duration."""
    valid_sessions = filter_dated_sessions(log).filter(valid_total_secs().isNotNull())
    return valid_sessions.groupBy("msno", "day").agg(
        F.sum("total_secs").alias("listened_secs")
    )


def monthly_sessions(log: DataFrame) -> DataFrame:
    """Count ``sessions`` per member and month."""
    by_member_month = filter_dated_sessions(log).groupBy(
        "msno", month_start("day").alias("month")
    )
    return by_member_month.agg(F.count("*").alias("sessions"))


def monthly_activity_events(log: DataFrame) -> DataFrame:
    """Build one ``session_start`` event per member and month, in the current event file schema.

    The events are dated the first of the month, possibly before signup, so they are suitable for
    monthly retention but not for any finer grain.
    """
    return monthly_sessions(log).select(
        "msno",
        F.col("month").cast(TIME).alias("event_ts"),
        F.lit("session_start").alias("event_type"),
        F.lit(None).cast(TEXT).alias("device"),
        F.lit(AGGREGATED_SOURCE).alias("source"),
    )


def session_events(log: DataFrame, id_map: DataFrame) -> DataFrame:
    """Build one ``session_start`` event per log row. Unmapped members and invalid dates become nulls."""
    sessions = with_columns_evaluated_once(log, day=parse_day("date")).select(
        "msno", "day", "source_system_tab"
    )
    return join_dimension(sessions, id_map, "msno", "left").select(
        "user_id",
        F.col("day").cast(TIME).alias("event_ts"),
        F.lit("session_start").alias("event_type"),
        F.col("source_system_tab").alias("source"),
    )


def first_activity(log: DataFrame) -> DataFrame:
    """Return each member's first listening day, in the legacy event file schema."""
    return (
        filter_dated_sessions(log)
        .groupBy("msno")
        .agg(F.min("day").alias("first_activity_date"))
    )


def derive_activation_events(
    log: DataFrame, threshold_secs: int = ACTIVATION_THRESHOLD_SECS
) -> DataFrame:
    """Build an ``activate`` event for each member's first day with more than ``threshold_secs`` of listening."""
    return (
        daily_listening(log)
        .filter(F.col("listened_secs") > threshold_secs)
        .groupBy("msno")
        .agg(
            F.min("day").cast(TIME).alias("event_ts"),
            F.lit("activate").alias("event_type"),
            F.min_by("listened_secs", "day").alias("listened_secs"),
        )
    )


def _listening_calendars(log: DataFrame) -> DataFrame:
    """Build a ``calendar`` bit string per member, with a 1 or 0 for each day starting at ``first_day``.

    Days are packed into one bitmap per member and block, which greatly reduces the shuffle size.
    """
    epoch_day = F.unix_date("day")
    day_offset = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    by_member_block = filter_dated_sessions(log).groupBy(
        "msno", (epoch_day - day_offset).alias("block")
    )
    bitmaps = (
        by_member_block.agg(
            F.bit_or(bit_mask(_BLOCK_DAYS - 1 - day_offset)).alias("days")
        )
        .groupBy("msno")
        .agg(
            F.min("block").alias("first"),
            F.max("block").alias("last"),
            F.map_from_entries(F.collect_list(F.struct("block", "days"))).alias(
                "days_in"
            ),
        )
    )

    def to_bit_string(block: Column) -> Column:
        return F.lpad(
            F.bin(F.coalesce(F.col("days_in")[block], F.lit(0))), _BLOCK_DAYS, "0"
        )

    calendar = F.array_join(
        F.transform(F.sequence("first", "last", F.lit(_BLOCK_DAYS)), to_bit_string), ""
    )
    return bitmaps.select(
        "msno",
        F.date_from_unix_date("first").alias("first_day"),
        calendar.alias("calendar"),
    )


def compute_streaks(log: DataFrame) -> DataFrame:
    """Summarise each member's streaks of consecutive listening days; ties for longest go to the earliest."""
    longest_streak = F.array_max("runs")
    return (
        _listening_calendars(log)
        .withColumn("runs", F.regexp_extract_all("calendar", F.lit("1+"), 0))
        .select(
            "msno",
            F.length(F.array_join("runs", "")).cast("long").alias("active_days"),
            F.size("runs").cast("long").alias("streaks"),
            F.length(longest_streak).cast("long").alias("longest_days"),
            F.date_add("first_day", F.position(longest_streak, "calendar") - 1).alias(
                "longest_start"
            ),
            F.date_add(
                "first_day", F.length(F.rtrim("calendar", F.lit("0"))) - 1
            ).alias("last_day"),
        )
    )


def first_delivery_dates(log: DataFrame) -> DataFrame:
    """Return the earliest delivery date for each member and active month."""
    by_member_month = filter_dated_sessions(log).groupBy(
        "msno", month_start("day").alias("active_month")
    )
    return by_member_month.agg(F.min("delivered_on").alias("first_delivered_on"))


def active_member_restatements(member_months: DataFrame) -> DataFrame:
    """Track how late-arriving data increased each month's active member count, by delivery month."""
    cumulative_window = Window.partitionBy("active_month").orderBy("delivery_month")
    return (
        member_months.groupBy(
            "active_month", month_start("first_delivered_on").alias("delivery_month")
        )
        .agg(F.count("*").alias("added_members"))
        .withColumn("known_members", F.sum("added_members").over(cumulative_window))
    )
