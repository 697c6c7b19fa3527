"""Validation of incoming rows before they are written.

The ``validate_`` functions flag invalid rows instead of filtering them out. They add two columns:
``reason``, which is null for an accepted row, and ``record``, the original input of a rejected row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.columns import (
    first_failed_check,
    union_all,
    with_columns_evaluated_once,
)
from cohortline.functions.parsing import parse_day
from cohortline.operators.conform import (
    conform_to_schema,
    cast_failure_flags,
    build_cast_columns,
)
from cohortline.operators.members import extract_signup_columns
from cohortline.operators.payments import cancellation_timestamp
from cohortline.operators.skew import join_dimension, prefilter_by_keys
from cohortline.schemas import EVENT_TYPES, MALFORMED_LINE

# Rows of unmapped members are out of scope rather than invalid, so they are counted and dropped.
UNKNOWN_MEMBER = "unknown_member"

# Events with equal values in these columns are duplicates.
EVENT_DEDUP_KEY = ("user_id", "event_ts", "event_type", "device", "source")

# The columns of an incoming event, before its user id is resolved and its timestamp parsed.
RAW_EVENT_COLUMNS = ("msno", *EVENT_DEDUP_KEY[1:])


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def to_quarantine_rows(validated: DataFrame, target_table: str) -> DataFrame:
    """Return the rows rejected for ``target_table``, conformed to the quarantine schema."""
    rejected = validated.filter(F.col("reason") != UNKNOWN_MEMBER).withColumn(
        "target", F.lit(target_table)
    )
    return conform_to_schema(
        rejected, schemas.QUARANTINE, optional=["source_file", "copies"]
    ).fillna({"copies": 1})


def validation_outcome(accepted_label: Column | str) -> Column:
    """Label a validated row as ``dropped``, ``quarantined`` or, if it is valid, ``accepted_label``."""
    reason = F.col("reason")
    return (
        F.when(reason.isNull(), accepted_label)
        .when(reason == UNKNOWN_MEMBER, "dropped")
        .otherwise("quarantined")
    )


def _apply_validation_rules(
    df: DataFrame, rules: Mapping[str, Column], record_columns: Sequence[str]
) -> DataFrame:
    record = F.when(
        F.col("reason") != UNKNOWN_MEMBER, F.to_json(F.struct(*record_columns))
    )
    return df.withColumn("reason", first_failed_check(rules)).withColumn(
        "record", record
    )


def _malformed_line_rule() -> dict[str, Column]:
    return {MALFORMED_LINE: F.isnotnull(MALFORMED_LINE)}


def _user_existence_flags(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.lit(True).alias("is_user"))


def build_member_lookup(id_map: DataFrame, users: DataFrame | None) -> DataFrame:
    """Add ``is_user`` to the id map: null for ids missing from ``users``, always true if ``users`` is None."""
    if users is None:
        return id_map.withColumn("is_user", F.lit(True))
    return id_map.join(_user_existence_flags(users), "user_id", "left")


def has_invalid_event_type() -> Column:
    return F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES)


def validate_members(raw_members: DataFrame) -> DataFrame:
    """Deduplicate members, keeping the row with the lowest ``position``, and require a signup date.

    Lines that do not identify a member yield one row per distinct line. ``copies`` sums to the
    input row count.
    """
    data_columns = [name for name in raw_members.columns if name != "position"]
    rules = {
        **_malformed_line_rule(),
        "missing_msno": F.isnull("msno"),
        "invalid_row_no": F.isnull("position"),
    }
    member_key = F.when(F.isnull("reason"), F.col("msno")).alias("msno")
    aggregations = [
        F.min_by(F.struct(*data_columns), "position").alias("first"),
        F.count("*").alias("copies"),
    ]
    grouped = _apply_validation_rules(raw_members, rules, data_columns).groupBy(
        member_key, "reason", "record"
    )
    members = grouped.agg(*aggregations, F.min("position").alias("position"))
    return _reject_members(
        members.select("*", *extract_signup_columns("first")),
        F.isnull("signup_ts"),
        "invalid_signup_ts",
    )


def _reject_members(members: DataFrame, condition: Column, reason: str) -> DataFrame:
    flagged = members.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    )
    return flagged.withColumn(
        "record",
        F.when(F.isnotnull("reason"), F.coalesce("record", F.to_json("first"))),
    )


def validate_new_users(members: DataFrame, users: DataFrame) -> DataFrame:
    """Reject validated members whose id already exists in ``users``."""
    return _reject_members(
        members.join(_user_existence_flags(users), "user_id", "left"),
        F.col("is_user"),
        "user_exists",
    )


def validate_payers(
    summaries: DataFrame, payers: DataFrame, grace_days: int
) -> DataFrame:
    """Validate payment summaries as subscriptions.

    Each needs a start timestamp and a matching row in ``payers`` with a null ``user_reason``.
    """
    rules = {
        **_malformed_line_rule(),
        UNKNOWN_MEMBER: F.isnull("user_id"),
        "user_refused": F.isnotnull("user_reason"),
        "invalid_start_ts": F.isnull("start_ts"),
    }
    cancel_ts = cancellation_timestamp(
        summaries.agg(F.max("last_paid_on")).scalar(), grace_days
    )
    subscriptions = summaries.join(payers, "msno", "left").withColumns(
        {"cancel_ts": cancel_ts, "copies": F.col("payments")}
    )
    return _apply_validation_rules(
        subscriptions, rules, ["msno", *schemas.SUBSCRIPTIONS.names[1:], MALFORMED_LINE]
    )


def expand_rejected_payers(validated: DataFrame, payments: DataFrame) -> DataFrame:
    """Replace the summary row of each rejected payer with that payer's raw ``payments``."""
    is_rejected = F.coalesce(
        ~F.col("reason").isin(UNKNOWN_MEMBER, MALFORMED_LINE), F.lit(False)
    )
    rejected_payments = join_dimension(
        payments, validated.filter(is_rejected).select("msno", "reason"), "msno"
    )
    grouped = rejected_payments.groupBy(
        "reason", F.to_json(F.struct(*payments.columns)).alias("record")
    )
    return union_all(
        [validated.filter(~is_rejected), grouped.agg(F.count("*").alias("copies"))]
    )


def validate_staged_subscriptions(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Validate staged subscriptions and cast them to the target schema.

    A row needs a ``row_no``, a ``sub_id``, a ``start_ts`` and castable values, and must not
    reference an unknown user.
    """
    rules = {
        **_malformed_line_rule(),
        "invalid_row_no": build_cast_columns(
            staged, schemas.columns(row_no=schemas.LONG)
        )["row_no"].isNull(),
        "missing_sub_id": F.col("sub_id").isNull(),
        "missing_start_ts": F.col("start_ts").isNull(),
        **{
            f"invalid_{name}": cast_failed
            for name, cast_failed in cast_failure_flags(
                staged, schemas.SUBSCRIPTIONS
            ).items()
        },
        "unknown_user": F.col("owner").isNotNull() & F.col("is_user").isNull(),
    }
    optional_columns = schemas.OPTIONAL_SUBSCRIPTION_COLUMNS
    owner_id = build_cast_columns(staged, schemas.SUBSCRIPTIONS, optional_columns)[
        "user_id"
    ]
    owner_lookup = _user_existence_flags(users).withColumnRenamed("user_id", "owner")
    validated = _apply_validation_rules(
        join_dimension(
            staged.withColumn("owner", owner_id), owner_lookup, "owner", "left"
        ),
        rules,
        staged.columns,
    )
    target_schema = schemas.extend_schema(schemas.SUBSCRIPTIONS, row_no=schemas.LONG)
    return conform_to_schema(
        validated, target_schema, optional_columns, keep=["reason", "record"]
    )


def get_latest_staged_rows(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest staged row per ``sub_id``, with the ``outcome`` of upserting it into ``existing``."""
    value_columns = schemas.SUBSCRIPTIONS.names[1:]
    latest = staged.groupBy("sub_id").agg(
        *[F.max_by(name, "row_no").alias(name) for name in value_columns]
    )
    existing_keys = existing.select("sub_id", F.lit("replaced").alias("outcome"))
    return latest.join(existing_keys, "sub_id", "left").fillna({"outcome": "inserted"})


def validate_sessions(
    raw_log: DataFrame, id_map: DataFrame, users: DataFrame
) -> DataFrame:
    """Convert string-typed listening log rows to session events, requiring a valid date and an existing user."""
    rules = {
        **_malformed_line_rule(),
        UNKNOWN_MEMBER: F.isnull("user_id"),
        "invalid_event_ts": F.isnull("event_ts"),
        "unknown_user": F.isnull("is_user"),
    }
    resolved = join_dimension(
        raw_log, build_member_lookup(id_map, users), "msno", "left"
    )
    return _apply_validation_rules(
        with_columns_evaluated_once(
            resolved, event_ts=parse_day("date").cast(schemas.TIME)
        ),
        rules,
        raw_log.columns,
    ).select(
        "reason",
        "record",
        "user_id",
        "event_ts",
        F.lit("session_start").alias("event_type"),
        F.col("source_system_tab").alias("source"),
        F.col("total_secs").try_cast(schemas.INT),
    )


def validate_events(
    incoming: DataFrame,
    id_map: DataFrame,
    users: DataFrame | None,
    include_raw_values: bool = False,
) -> DataFrame:
    """Resolve user ids, validate normalized events and deduplicate them within each source file.

    ``copies`` counts the duplicates and sums to the input row count. If ``users`` is None, every
    mapped member counts as an existing user. ``include_raw_values`` adds a ``cells`` struct with
    the raw values of each row that is not accepted.
    """
    parsed_ts = build_cast_columns(incoming, schemas.columns(event_ts=schemas.TIME))[
        "event_ts"
    ]
    rules = {
        **_malformed_line_rule(),
        UNKNOWN_MEMBER: F.col("user_id").isNull(),
        "invalid_event_ts": F.col("time").isNull(),
        "invalid_event_type": has_invalid_event_type(),
        "unknown_user": F.col("is_user").isNull(),
    }
    resolved = join_dimension(
        incoming.withColumn("time", parsed_ts),
        build_member_lookup(id_map, users),
        "msno",
        "left",
    )
    validated = _apply_validation_rules(
        resolved, rules, [name for name in incoming.columns if name != "source_file"]
    )
    key_columns = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in EVENT_DEDUP_KEY
    ]
    raw_values = F.struct(
        *[F.col(name).cast(schemas.TEXT).alias(name) for name in RAW_EVENT_COLUMNS]
    )
    extra_columns = (
        {"cells": F.when(F.isnotnull("reason"), raw_values)}
        if include_raw_values
        else {}
    )
    return (
        validated.withColumns({**extra_columns, "event_ts": F.col("time")})
        .groupBy("source_file", "reason", "record", *key_columns, *extra_columns)
        .agg(F.count("*").alias("copies"))
    )


def resolve_events(
    incoming: DataFrame, id_map: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return the valid events of mapped members with their user ids, deduplicated within each source file."""
    return filter_accepted(validate_events(incoming, id_map, users)).select(
        *EVENT_DEDUP_KEY
    )


def filter_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct validated ``events`` not in ``existing``, each with its first source file.

    Existing events are prefiltered on the incoming user ids and timestamps to limit the shuffle.
    Grouping instead of joining is null-safe and collapses existing duplicates before the shuffle.
    """
    candidates = prefilter_by_keys(
        existing, events.select("user_id", "event_ts")
    ).select(*EVENT_DEDUP_KEY, F.lit(True).alias("is_old"))
    grouped = union_all(
        [events.select(*EVENT_DEDUP_KEY, "source_file"), candidates]
    ).groupBy(*EVENT_DEDUP_KEY)
    match_counts = grouped.agg(
        F.count("is_old").alias("old"), F.min("source_file").alias("source_file")
    )
    return match_counts.filter("old = 0").drop("old")
