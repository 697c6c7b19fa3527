"""Monthly cohort retention.

A cohort contains all users who signed up in a month, including those with no activity. Events are
aggregated to one row per user and month before joining the users table, so the number of rows per
user in a join is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.dates import month_start, month_offset
from cohortline.functions.measures import one_decimal, percent, wilson_interval
from cohortline.operators.core import (
    CoreTables,
    filter_active_events,
    dimension,
    drop_null_user_ids,
)
from cohortline.operators.funnel import with_first_plan
from cohortline.operators.skew import join_dimension
from cohortline.schemas import ACTIVE_EVENT_TYPES

# Months since signup included in reports that are limited to the first year.
FIRST_YEAR_OFFSETS = range(13)


def months_since_signup() -> Column:
    return month_offset("signup_month", "active_month").alias("months_since_signup")


def in_first_year() -> Column:
    return F.col("months_since_signup").between(
        FIRST_YEAR_OFFSETS[0], FIRST_YEAR_OFFSETS[-1]
    )


def assign_cohorts(users: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Return each user's ``signup_month`` and dimensions."""
    return users.select("user_id", *map(dimension, ["signup_month", *dimensions]))


def cohort_sizes(users: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Count users by signup month and dimensions."""
    return (
        assign_cohorts(users, dimensions)
        .groupBy("signup_month", *dimensions)
        .agg(F.count("*").alias("cohort_size"))
    )


def active_months(events: DataFrame) -> DataFrame:
    """Return one row per user and month in which they were active."""
    user_months = filter_active_events(events).select(
        "user_id", month_start("event_ts").alias("active_month")
    )
    return user_months.distinct()


def count_by_cohort(
    user_months: DataFrame, users: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Count ``active_users`` per cohort and month since signup, given distinct user-months."""
    return (
        user_months.join(assign_cohorts(users, dimensions), "user_id")
        .groupBy("signup_month", *dimensions, months_since_signup())
        .agg(F.count("*").alias("active_users"))
    )


def retention_counts(tables: CoreTables, dimensions: Sequence[str] = ()) -> DataFrame:
    """Return ``active_users`` and ``cohort_size`` for each cohort and month with at least one active user."""
    active_counts = count_by_cohort(
        active_months(tables.events), tables.users, dimensions
    )
    return active_counts.join(
        cohort_sizes(tables.users, dimensions), ["signup_month", *dimensions]
    )


def to_retention_report(counts: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Format retention counts as a sorted report, with ``retention_pct`` in place of the cohort size."""
    keys = ["signup_month", *dimensions, "months_since_signup"]
    retention_pct = percent("active_users", "cohort_size").alias("retention_pct")
    return counts.select(*keys, "active_users", retention_pct).orderBy(*keys)


def cohort_retention(tables: CoreTables) -> DataFrame:
    """Compute retention per cohort and month since signup, for all month offsets including negative ones."""
    return to_retention_report(retention_counts(tables))


def retention_by(
    tables: CoreTables, dimensions: Sequence[str] = ("channel",)
) -> DataFrame:
    """Compute retention for months 0 to 12, with each cohort segmented by the given user ``dimensions``."""
    return to_retention_report(
        retention_counts(tables, dimensions).filter(in_first_year()), dimensions
    )


def retention_by_first_plan(tables: CoreTables) -> DataFrame:
    """Compute retention for months 0 to 12, with each cohort segmented by its users' first plan."""
    users = with_first_plan(tables.users, tables.subscriptions)
    counts = retention_counts(tables._replace(users=users), ["first_plan_days"])
    retention_pct = percent("active_users", "cohort_size")
    return counts.filter(in_first_year()).withColumn("retention_pct", retention_pct)


def retention_curve(
    tables: CoreTables, dimensions: Sequence[str] = ("channel",)
) -> DataFrame:
    """Compute retention for months 0 to 12 pooled across cohorts, with a 95% confidence interval.

    A cohort contributes to a month only once that month is complete as of the latest event. Recent
    cohorts would otherwise bias the tail of the curve downward.
    """
    latest_month = month_start(tables.events.agg(F.max("event_ts")).scalar())
    active_counts = count_by_cohort(
        active_months(tables.events), tables.users, dimensions
    )
    return (
        cohort_sizes(tables.users, dimensions)
        .withColumn("months_since_signup", F.explode(F.lit(list(FIRST_YEAR_OFFSETS))))
        .filter(F.add_months("signup_month", "months_since_signup") < latest_month)
        .join(
            active_counts, ["signup_month", *dimensions, "months_since_signup"], "left"
        )
        .groupBy(*dimensions, "months_since_signup")
        .agg(
            F.sum("cohort_size").alias("observed_users"),
            F.zeroifnull(F.sum("active_users")).alias("active_users"),
        )
        .withColumns(wilson_interval("active_users", "observed_users", "retention"))
    )


def heatmap_cells(tables: CoreTables) -> DataFrame:
    """Compute retention for every heatmap cell with an event of any type, so cells without active users show zero."""
    user_months = (
        drop_null_user_ids(tables.events)
        .groupBy("user_id", month_start("event_ts").alias("active_month"))
        .agg(
            F.bool_or(F.col("event_type").isin(*ACTIVE_EVENT_TYPES)).alias("is_active")
        )
    )
    return (
        user_months.join(assign_cohorts(tables.users), "user_id")
        .groupBy("signup_month", "active_month", months_since_signup())
        .agg(F.count_if("is_active").alias("active_users"))
        .join(cohort_sizes(tables.users), "signup_month")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def event_cohort_offsets(tables: CoreTables) -> DataFrame:
    """Return the events of known users, enriched with their cohort, month offset and cohort size."""
    event_columns = ["event_id", "user_id", "event_ts", "event_type"]
    events = drop_null_user_ids(tables.events).select(*event_columns)
    # Safe to broadcast: there is one row per calendar month, regardless of the number of users.
    sizes_df = F.broadcast(cohort_sizes(tables.users))
    return (
        join_dimension(events, assign_cohorts(tables.users), "user_id")
        .join(sizes_df, "signup_month")
        .withColumn("active_month", month_start("event_ts"))
        .select(
            *event_columns,
            "signup_month",
            "active_month",
            months_since_signup(),
            "cohort_size",
        )
    )


def offset_column_name(offset: int) -> str:
    """Return the matrix column name for a month offset, e.g. ``m0``, ``m1`` or ``m_neg1``."""
    return f"m{offset}" if offset >= 0 else f"m_neg{-offset}"


def retention_matrix(counts: DataFrame) -> DataFrame:
    """Pivot :func:`retention_counts` into percentages, with a row per cohort and a column per observed month offset."""
    offsets = sorted(counts.agg(F.collect_set("months_since_signup")).first()[0])
    map_entry = F.struct(
        "months_since_signup", one_decimal(percent("active_users", "cohort_size"))
    )
    cohorts_df = counts.groupBy("signup_month").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("cells")
    )
    offset_cols = [
        F.col("cells")[offset].alias(offset_column_name(offset)) for offset in offsets
    ]
    return cohorts_df.select("signup_month", *offset_cols)


def first_year_view(matrix: DataFrame) -> DataFrame:
    """Return the matrix with fixed columns ``m0`` to ``m12``, and all other offsets and values as two parallel arrays."""
    offsets = sorted(int(name[1:].replace("_neg", "-")) for name in matrix.columns[1:])

    def retention_at(offset: int) -> Column:
        return (
            F.col(offset_column_name(offset))
            if offset in offsets
            else F.lit(None).cast("double")
        )

    other_entries = [
        F.struct(F.lit(offset), retention_at(offset))
        for offset in offsets
        if offset not in FIRST_YEAR_OFFSETS
    ]
    entry_type = "struct<offset:int,cell:double>"
    entries_array = F.array(*[entry.cast(entry_type) for entry in other_entries]).cast(
        f"array<{entry_type}>"
    )
    non_null_entries = F.filter(entries_array, lambda entry: entry["cell"].isNotNull())
    return matrix.select(
        "signup_month",
        *[
            retention_at(offset).alias(offset_column_name(offset))
            for offset in FIRST_YEAR_OFFSETS
        ],
        non_null_entries["offset"].alias("other_offsets"),
        non_null_entries["cell"].alias("other_cells"),
    ).orderBy("signup_month")
