"""Find rows to repair from earlier loads: duplicates, and rejected rows that have since become valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import first_failed_check
from cohortline.functions.parsing import parse_time
from cohortline.operators.core import drop_null_user_ids
from cohortline.operators.screening import (
    RAW_EVENT_COLUMNS,
    UNKNOWN_MEMBER,
    has_invalid_event_type,
    build_member_lookup,
)
from cohortline.operators.skew import join_dimension, prefilter_by_keys
from cohortline.schemas import MALFORMED_LINE
from cohortline.session import checkpoint_dataframe

RECOVERED = "recovered"


def find_duplicate_rows(
    df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return full rows that match a row with a lower ``key`` on ``content_cols``, with the lowest key as ``kept_id``.

    Nulls compare as equal, but rows without a user ID are never duplicates, as they may belong to different
    users. Only each row's hash is shuffled; the few rows that share a hash are then compared in full.
    """
    hashed_df = drop_null_user_ids(df).withColumn("_hash", F.xxhash64(*content_cols))
    duplicate_hashes = (
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = checkpoint_dataframe(
        prefilter_by_keys(hashed_df, duplicate_hashes)
    ).withColumn("_content", F.struct(*content_cols))
    # After checkpointing there is no partitioning to preserve, so Spark can split a skewed duplicate group in the join.
    kept_ids = checkpoint_dataframe(
        candidates.groupBy("_content").agg(F.min(key).alias("kept_id"))
    )
    return (
        candidates.join(kept_ids, "_content")
        .filter(F.col(key) > F.col("kept_id"))
        .select(*df.columns, "kept_id")
    )


def select_retryable_rows(validated_df: DataFrame) -> DataFrame:
    """Return the raw fields of events that failed validation, except malformed lines, which have no fields to retry."""
    retryable_df = validated_df.filter(F.col("reason") != MALFORMED_LINE)
    raw_df = retryable_df.select(
        "cells.*", F.col("copies").alias("held_rows"), F.col("reason").alias("outcome")
    )
    return raw_df.replace(
        {"invalid_event_ts": "bad_time", "invalid_event_type": "bad_type"},
        subset="outcome",
    )


def revalidate_pending_rows(
    pending_df: DataFrame, id_map: DataFrame, users: DataFrame, iso_times: bool = False
) -> DataFrame:
    """Return each distinct pending row with its current ``outcome``, plus ``user_id`` and ``parsed_ts`` if recovered."""
    distinct_df = pending_df.groupBy(*RAW_EVENT_COLUMNS).agg(
        F.sum("held_rows").alias("held_rows")
    )
    failure_conditions = {
        UNKNOWN_MEMBER: F.isnull("user_id"),
        "unknown_user": F.isnull("is_user"),
        "bad_time": F.isnull("parsed_ts"),
        "bad_type": has_invalid_event_type(),
    }
    recovered_cols = [
        F.when(F.col("outcome") == RECOVERED, F.col(name)).alias(name)
        for name in ("user_id", "parsed_ts")
    ]
    return (
        join_dimension(distinct_df, build_member_lookup(id_map, users), "msno", "left")
        .withColumn("parsed_ts", parse_time("event_ts", iso_times))
        .withColumn(
            "outcome",
            F.coalesce(first_failed_check(failure_conditions), F.lit(RECOVERED)),
        )
        .select(*distinct_df.columns, "outcome", *recovered_cols)
    )
