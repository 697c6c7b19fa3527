"""Data quality checks. Parquet enforces no constraints, so these detect the violations a database would reject."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import union_all, with_columns_evaluated_once
from cohortline.operators.core import filter_events_by_type, drop_null_user_ids
from cohortline.schemas import EVENT_TYPES, TEXT

# Maps each required column to the parser that must accept its values. Use ``F.col`` for plain text.
RequiredColumnParsers = Mapping[str, Callable[[str], Column]]


def required_cell_counts(df: DataFrame, parsers: RequiredColumnParsers) -> DataFrame:
    """Count total rows, null values and unparseable values for each required column."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            (F.count(name) - F.count(parse(name))).alias("unreadable_rows"),
        )
        for name, parse in parsers.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def required_cell_violations(
    df: DataFrame, parsers: RequiredColumnParsers
) -> DataFrame:
    """Return one row per null or unparseable required value, with the full record as JSON."""
    invalid_conditions = {name: parse(name).isNull() for name, parse in parsers.items()}
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isNull(), "null")
            .when(is_invalid, "unreadable")
            .alias("fault"),
        )
        for name, is_invalid in invalid_conditions.items()
    ]
    return (
        df.filter(F.array_contains(F.array(*invalid_conditions.values()), True))
        .select(
            F.inline(F.array(*violations)), F.to_json(F.struct("*")).alias("record")
        )
        .filter(F.col("fault").isNotNull())
    )


def find_key_violations(
    df: DataFrame, key: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the values of ``key`` that are null, duplicated or already present in ``existing_df``."""
    keys_df = df.select(key, F.lit(False).alias("is_stored"))
    if existing_df is not None:
        keys_df = keys_df.unionByName(
            existing_df.select(key, F.lit(True).alias("is_stored")).dropna()
        )
    key_count = F.col("copies")
    already_stored = F.col("already_stored")
    return (
        keys_df.groupBy(key)
        .agg(
            F.count_if(~F.col("is_stored")).alias("copies"),
            F.bool_or("is_stored").alias("already_stored"),
        )
        .filter(
            (key_count > 0) & (F.col(key).isNull() | (key_count > 1) | already_stored)
        )
    )


def find_orphan_user_ids(
    tables: Mapping[str, DataFrame], users: DataFrame
) -> DataFrame:
    """Return each table's user IDs that are missing from ``users``, with row counts. Null IDs are ignored."""
    user_references = union_all(
        drop_null_user_ids(df).select(F.lit(name).alias("table_name"), "user_id")
        for name, df in tables.items()
    )
    counts = user_references.groupBy("table_name", "user_id").agg(
        F.count("*").alias("orphan_rows")
    )
    return counts.join(users, "user_id", "left_anti").select(*counts.columns)


def find_invalid_event_types(events: DataFrame) -> DataFrame:
    """Return events whose type is non-null and not in ``EVENT_TYPES``."""
    return events.filter(~F.col("event_type").isin(*EVENT_TYPES))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: row count, null count, distinct count, top value frequency and maximum string length.

    All columns are counted in one scan and one shuffle. An empty table still yields one row per column.
    """
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    column_names = F.array(*map(F.lit, df.columns))
    values = F.array(*[F.col(name).cast(TEXT) for name in df.columns])
    value_counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    return (
        union_all([value_counts, zero_counts])
        .withColumn("column_name", column_names[F.col("place")])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(F.when(value.isNull(), count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.max(
                F.when(F.col("column_name").isin(text_columns), F.length(value))
            ).alias("max_length"),
        )
    )


def delivery_delays(tables: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Compute each table's distribution of delivery delays in days, given its DataFrame and event date column.

    ``share_arrived`` is the cumulative fraction of dated rows delivered within ``days_late`` days.
    """
    delays = union_all(
        with_columns_evaluated_once(
            df, days_late=F.datediff("delivered_on", event_date)
        ).withColumn("table_name", F.lit(name))
        for name, (df, event_date) in tables.items()
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("delivered_rows").over(
        table_window.orderBy("days_late")
    ) / F.sum("delivered_rows").over(table_window)
    counts = delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("delivered_rows")
    )
    return counts.dropna().withColumn("share_arrived", cumulative_share)


def find_billing_mismatches(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return users whose billing event counts do not match their subscription start and cancellation counts.

    Distinct timestamps are counted, so rows loaded twice do not cause false positives.
    """
    billing_events = filter_events_by_type(events, "subscribe", "cancel").select(
        "user_id", F.col("event_type").alias("kind"), F.col("event_ts").alias("time")
    )
    subscription_changes = drop_null_user_ids(subscriptions).unpivot(
        "user_id", ["start_ts", "cancel_ts"], "kind", "time"
    )
    kind_by_output_col = {
        "starts": "start_ts",
        "subscribe_events": "subscribe",
        "cancellations": "cancel_ts",
        "cancel_events": "cancel",
    }
    return (
        billing_events.unionByName(subscription_changes.dropna())
        .distinct()
        .groupBy("user_id")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for name, kind in kind_by_output_col.items()
            ]
        )
        .filter("starts <> subscribe_events OR cancellations <> cancel_events")
    )
