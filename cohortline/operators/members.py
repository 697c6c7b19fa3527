"""Deduplicate members, map their hashed keys to surrogate user ids and compute user upserts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import union_all
from cohortline.functions.parsing import parse_day
from cohortline.operators.numbering import add_ordered_row_numbers
from cohortline.schemas import TEXT, TIME


def extract_signup_columns(struct_col: str) -> list[Column]:
    """Extract ``signup_ts`` and ``channel`` from ``struct_col``, a struct holding a member export row."""
    signup_ts = parse_day(f"{struct_col}.registration_init_time").cast(TIME)
    return [
        signup_ts.alias("signup_ts"),
        F.col(f"{struct_col}.registered_via").cast(TEXT).alias("channel"),
    ]


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return each member's ``signup_ts`` and ``channel`` from their row with the lowest ``row_no``.

    ``signup_ts`` is null if that row's date cannot be parsed, even if a later row has a valid one.
    """
    first_row = F.min_by(F.struct("registration_init_time", "registered_via"), "row_no")
    deduplicated = (
        members.dropna(subset=["msno"]).groupBy("msno").agg(first_row.alias("first"))
    )
    return deduplicated.select("msno", *extract_signup_columns("first"))


def build_id_map(keys: DataFrame) -> DataFrame:
    """Assign ids from 0 to distinct keys in code point order, regardless of row order. Null keys are dropped."""
    return add_ordered_row_numbers(keys.select("msno").dropna(), ["msno"], "user_id")


def next_user_id(*dfs: DataFrame) -> int:
    """Return the maximum ``user_id`` across the DataFrames plus one, or 0 if they are all empty."""
    user_ids = union_all(df.select("user_id") for df in dfs)
    return user_ids.agg(F.zeroifnull(F.max("user_id") + 1)).first()[0]


def new_id_entries(
    members: DataFrame, id_map: DataFrame, users: DataFrame
) -> DataFrame:
    """Assign consecutive ids, in key order and above all existing ids, to members missing from ``id_map``.

    ``members`` must have one row per key. Its other columns are preserved.
    """
    unmapped = members.join(id_map, "msno", "left_anti")
    return add_ordered_row_numbers(
        unmapped, ["msno"], "user_id", next_user_id(id_map, users)
    )


def assign_user_ids(
    records: DataFrame, id_map: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``user_id`` and ``is_new`` (key not in ``id_map``) to member records. Both are null for null keys."""
    mapped_records = records.join(id_map, "msno").withColumn("is_new", F.lit(False))
    new_records = new_id_entries(
        records.dropna(subset=["msno"]), id_map, users
    ).withColumn("is_new", F.lit(True))
    return union_all([mapped_records, new_records, records.filter(F.isnull("msno"))])


def compute_user_upserts(records: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the rows to upsert into ``users`` from member records with ids, labelled with an ``outcome``.

    For an existing user only the channel is updated, and only to a different non-null value. If
    several keys share an id, the record with the lowest ``position`` is used.
    """
    sort_key = F.struct("position", "msno")
    incoming = records.groupBy("user_id").agg(
        F.min_by("signup_ts", sort_key).alias("new_signup_ts"),
        F.min_by("channel", sort_key).alias("new_channel"),
    )
    is_existing = F.col("signup_ts").isNotNull()
    channel_changed = F.col("new_channel").isNotNull() & ~F.col(
        "new_channel"
    ).eqNullSafe(F.col("channel"))
    return (
        incoming.join(users, "user_id", "left")
        .filter(~is_existing | channel_changed)
        .select(
            "user_id",
            F.coalesce("signup_ts", "new_signup_ts").alias("signup_ts"),
            F.col("new_channel").alias("channel"),
            "country",
            "device",
            F.when(is_existing, "updated").otherwise("inserted").alias("outcome"),
        )
    )
