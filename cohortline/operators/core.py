"""The three core tables, and the dimensions and filters shared by all reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import label
from cohortline.functions.dates import month_start
from cohortline.schemas import ACTIVE_EVENT_TYPES


class CoreTables(NamedTuple):
    users: DataFrame
    events: DataFrame
    subscriptions: DataFrame


def dimension(name: str) -> Column:
    """Return the grouping expression for the dimension ``name``.

    ``signup_month`` and ``cohort_month`` are the signup month and the subscription start month,
    ``plan_days`` is the plan, and any other name refers to that column. Null labels are replaced
    with ``unknown`` before any grouping, so that joins on a dimension do not drop those rows.
    """
    if name == "signup_month":
        return month_start("signup_ts").alias(name)
    if name == "cohort_month":
        return month_start("start_ts").alias(name)
    return label("plan" if name == "plan_days" else name).alias(name)


def drop_null_user_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return df.filter(F.col("user_id").isNotNull())


def filter_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null ``user_id``."""
    return drop_null_user_ids(events).filter(F.col("event_type").isin(*event_types))


def filter_active_events(events: DataFrame) -> DataFrame:
    """Return the events that count as user activity."""
    return filter_events_by_type(events, *ACTIVE_EVENT_TYPES)
