"""Jobs that load members and payments and maintain the id map and the users table."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.functions.parsing import strip_date_dashes
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.outcome import (
    Counts,
    RejectedRowsError,
    raise_if_rejected,
    log,
    log_counts,
)
from cohortline.operators import members as member_rules
from cohortline.operators import screening
from cohortline.operators.payments import summarize_member_payments
from cohortline.operators.screening import filter_accepted, to_quarantine_rows
from cohortline.schemas import LONG, MALFORMED_LINE, TEXT
from cohortline.session import cached, caching, run_concurrently, checkpoint_dataframe
from cohortline.sources.exports import write_export
from cohortline.sources.inputs import POSITION_COLUMN, InputFiles
from cohortline.sources.manifest import WriteId
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse

_MEMBER_SCHEMA = schemas.columns(
    msno=TEXT, registration_init_time=TEXT, registered_via=TEXT
)
_PAYMENT_DATE_COLUMNS = ("transaction_date", "membership_expire_date")


def read_members(files: InputFiles) -> DataFrame:
    """Read a member export as strings. Rows are ranked by ``row_no``, or by file position if that column is absent."""
    optional_columns = ["registered_via"]
    if not files.has_column("row_no"):
        return files.read(
            _MEMBER_SCHEMA, optional_columns, [MALFORMED_LINE, POSITION_COLUMN]
        )
    members_df = files.read(
        schemas.extend_schema(_MEMBER_SCHEMA, row_no=TEXT),
        optional_columns,
        [MALFORMED_LINE],
    )
    return members_df.withColumn(POSITION_COLUMN, F.col("row_no").try_cast(LONG))


def _read_member_keys(spark: SparkSession, members: str) -> DataFrame:
    """Return the distinct keys and malformed lines of a member export, each with its ``count``."""
    members_df = InputFiles(spark, members).read(
        schemas.columns(msno=TEXT), extras=[MALFORMED_LINE]
    )
    return members_df.groupBy("msno", MALFORMED_LINE).count()


def _count_malformed_lines(keys_df: DataFrame, strict: bool) -> int:
    line_count, example = (
        keys_df.dropna(subset=[MALFORMED_LINE])
        .agg(F.sum("count"), F.min(MALFORMED_LINE))
        .first()
    )
    if line_count:
        message = f"{line_count} malformed lines give no member, such as: {example}"
        if strict:
            raise RejectedRowsError(message)
        log.warning(message)
    return line_count or 0


def export_id_map(
    spark: SparkSession, members: str, output: str, strict: bool = False
) -> Counts:
    """Assign sequential ids, starting at 0, to the keys of a member export and write the mapping as CSV.

    Malformed lines are counted and skipped or, if ``strict``, abort the export.
    """
    with cached(_read_member_keys(spark, members)) as keys_df:
        malformed_count = _count_malformed_lines(keys_df, strict)
        id_map_df = member_rules.build_id_map(keys_df)
    return log_counts(
        "export_id_map",
        rows_written=write_export(id_map_df, output),
        malformed_lines=malformed_count,
    )


def extend_id_map(
    spark: SparkSession, members: str, target: str, strict: bool = False
) -> Counts:
    """Append the new keys of a member export to the warehouse's id map. Existing ids never change."""
    warehouse = Warehouse(spark, target)
    with cached(_read_member_keys(spark, members)) as keys_df:
        malformed_count = _count_malformed_lines(keys_df, strict)
        non_null_keys_df = keys_df.select("msno").dropna()
        entries_df = member_rules.new_id_entries(
            non_null_keys_df, warehouse.id_map.read(), warehouse.users.read()
        )
    return log_counts(
        "extend_id_map",
        members_added=warehouse.id_map.append(entries_df).rows,
        malformed_lines=malformed_count,
    )


def load_core_tables(
    spark: SparkSession,
    members: str,
    payments: str | None,
    target: str,
    strict: bool = False,
    grace_days: int = 0,
    iso_payment_dates: bool = False,
    itemize_refused: bool = False,
) -> Counts:
    """Load new member files as new users, and aggregate all payments into one subscription per payer.

    All input is validated before anything is written. Rejected rows are quarantined or, if ``strict``,
    abort the load. Whenever there is a new file, the subscriptions derived by this job are recomputed.
    Users with a corrected subscription or one from another source keep it, and their payments are
    dropped like those of unknown members. The ``read`` count is the sum of ``users``, ``repeated``
    member rows, ``payments`` used, ``dropped`` and ``quarantined`` rows.

    With ``iso_payment_dates``, both payment dates may also be yyyy-MM-dd. A rejected payer is quarantined
    as one summary row or, with ``itemize_refused``, as their raw payment rows, which requires a second pass.
    """
    warehouse = Warehouse(spark, target)
    inputs = {"members": members, "payments": payments}
    options = dict(
        strict=strict,
        grace_days=grace_days,
        iso_dates=iso_payment_dates,
        itemize=itemize_refused,
    )
    ledger = LoadLedger(warehouse, "load_core_tables", inputs, **options)

    def process_load(load: Load) -> Counts:
        if not _core_staging_table(warehouse).has(load.label):
            _stage_core_rows(warehouse, load, payments, **options)
        return _apply_core_rows(warehouse, load.label)

    return ledger.run(process_load)


def _core_staging_table(warehouse: Warehouse) -> Table:
    """Return the latest core load's staging table. Restarts resume from it, not from the partially written tables."""
    fields = (
        schemas.QUARANTINE.fields + schemas.USERS.fields + schemas.SUBSCRIPTIONS.fields
    )
    return warehouse.table(
        "core_rows", StructType(list({field.name: field for field in fields}.values()))
    )


def _derived_subscriptions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("derived_subscriptions", schemas.SUBSCRIPTIONS)


def _get_existing_payers(warehouse: Warehouse) -> DataFrame:
    """Return stored members with no subscription, or with only the one last derived for them (and its ``sub_id``)."""
    content = F.struct(*schemas.SUBSCRIPTIONS.names[1:]).alias("content")
    derived_df = (
        _derived_subscriptions_table(warehouse)
        .read()
        .select(content, F.lit(True).alias("is_derived"))
    )
    stored_df = (
        warehouse.subscriptions.read()
        .select("user_id", "sub_id", content)
        .join(derived_df, "content", "left")
    )
    has_only_derived = (F.count("*") == 1) & (F.count("is_derived") == 1)
    subscribers_df = stored_df.groupBy("user_id").agg(
        F.min("sub_id").alias("sub_id"), has_only_derived.alias("is_ours")
    )
    users_df = warehouse.id_map.read().join(
        warehouse.users.read(), "user_id", "left_semi"
    )
    return (
        users_df.join(subscribers_df, "user_id", "left")
        .filter("is_ours IS NOT FALSE")
        .drop("is_ours")
    )


def _get_candidate_payers(
    warehouse: Warehouse, new_users_df: DataFrame | None
) -> DataFrame:
    """Return the members whose payments this load validates, with ``user_reason`` set for rejected members."""
    if new_users_df is None:
        return _get_existing_payers(warehouse).withColumn("user_reason", F.lit(None))
    new_payers_df = new_users_df.select(
        "msno", "user_id", F.col("reason").alias("user_reason")
    )
    if not warehouse.users.manifest.rows:
        return new_payers_df
    return union_all(
        [
            new_payers_df,
            _get_existing_payers(warehouse).join(new_payers_df, "msno", "left_anti"),
        ]
    )


def _stage_core_rows(
    warehouse: Warehouse,
    load: Load,
    payments: str | None,
    strict: bool,
    grace_days: int,
    iso_dates: bool,
    itemize: bool,
) -> None:
    spark = warehouse.spark
    stored_users_df = warehouse.users.read()
    id_map_df = warehouse.id_map.read()
    payment_files = payments and InputFiles(spark, payments)

    def build_new_users() -> DataFrame | None:
        if "members" not in load.files:
            return None
        members_df = cache(
            screening.validate_members(read_members(load.files["members"]))
        )
        return screening.validate_new_users(
            member_rules.assign_user_ids(members_df, id_map_df, stored_users_df),
            stored_users_df,
        )

    def build_payment_summaries() -> DataFrame | None:
        if not payments:
            return None
        payments_df = payment_files.read(
            schemas.PAYMENTS, schemas.OPTIONAL_PAYMENT_COLUMNS, [MALFORMED_LINE]
        )
        if iso_dates:
            payments_df = payments_df.withColumns(
                {name: strip_date_dashes(name) for name in _PAYMENT_DATE_COLUMNS}
            )
        return checkpoint_dataframe(
            summarize_member_payments(payments_df, MALFORMED_LINE)
        )

    with caching() as cache:
        users_df, summaries_df = run_concurrently(
            spark, build_new_users, build_payment_summaries
        )
        validated_dfs = {} if users_df is None else {"users": users_df}
        if payments:
            payers_df = screening.validate_payers(
                summaries_df, _get_candidate_payers(warehouse, users_df), grace_days
            )
            if itemize:
                raw_payments_df = union_all(
                    payment_files.parts([*schemas.PAYMENTS.names, MALFORMED_LINE])
                )
                payers_df = screening.expand_rejected_payers(
                    checkpoint_dataframe(payers_df), raw_payments_df
                )
            validated_dfs["subscriptions"] = payers_df
        if strict:
            raise_if_rejected(
                union_all(
                    to_quarantine_rows(df, target)
                    for target, df in validated_dfs.items()
                )
            )

        write_id = load.claim()
        if users_df is not None:
            warehouse.id_map.append(users_df.filter("is_new"), write_id)
        staged_df = union_all(
            df.withColumn("target", F.lit(target))
            for target, df in validated_dfs.items()
        )
        _core_staging_table(warehouse).replace(
            staged_df, write_id, has_payments=bool(payments)
        )


def core_load_outcomes(warehouse: Warehouse) -> dict[str, Counts]:
    """Count the member and payment rows that the latest core load read, used, dropped and quarantined."""
    input_by_target = {"users": "members", "subscriptions": "payments"}
    counts = {
        name: Counter(read=0, used=0, dropped=0, quarantined=0)
        for name in input_by_target.values()
    }
    totals_df = (
        _core_staging_table(warehouse)
        .read()
        .groupBy("target", screening.validation_outcome("used"))
        .sum("copies")
    )
    for target, outcome, row_count in totals_df.collect():
        counts[input_by_target[target]].update({"read": row_count, outcome: row_count})
    return {name: dict(outcomes) for name, outcomes in counts.items()}


def _apply_core_rows(warehouse: Warehouse, write_id: WriteId) -> Counts:
    staged_df = _core_staging_table(warehouse).read()
    outcome = screening.validation_outcome(F.col("target"))
    subscriptions_df = staged_df.filter(outcome == "subscriptions")
    has_payments = (
        _core_staging_table(warehouse).receipt(write_id.writer).notes["has_payments"]
    )

    def write_users_and_subscriptions() -> int:
        # Write the parent table first, so an interrupted run cannot leave orphaned subscriptions.
        users_receipt = warehouse.users.append(
            staged_df.filter(outcome == "users"), write_id
        )
        if has_payments:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.subscriptions.merge(
                    subscriptions_df, "sub_id", write_id
                ),
                lambda: _derived_subscriptions_table(warehouse).replace(
                    subscriptions_df, write_id
                ),
            )
        return users_receipt.rows

    warehouse.create_tables()
    user_count, _, totals = run_concurrently(
        warehouse.spark,
        write_users_and_subscriptions,
        lambda: warehouse.quarantine.append(
            staged_df.filter(outcome == "quarantined"), write_id
        ),
        staged_df.groupBy(outcome).agg(F.sum("copies"), F.count("*")).collect,
    )
    read_counts = Counter({name: copies for name, copies, _ in totals})
    return {
        "read": read_counts.total(),
        "users": user_count,
        "repeated": read_counts["users"] - user_count,
        "subscriptions": sum(
            row_count for name, _, row_count in totals if name == "subscriptions"
        ),
        "payments": read_counts["subscriptions"],
        "dropped": read_counts["dropped"],
        "quarantined": read_counts["quarantined"],
    }


def upsert_users(
    spark: SparkSession,
    members: str,
    target: str,
    strict: bool = False,
    again: bool = False,
) -> Counts:
    """Upsert new member files (all files if ``again``): insert new users and update the channels of existing ones.

    Rejected members are also assigned an id, which they keep when a later export corrects their record.
    """
    warehouse = Warehouse(spark, target)
    ledger = LoadLedger(warehouse, "upsert_users", {"members": members}, strict=strict)
    return ledger.run(partial(merge_members, warehouse, strict), again)


def merge_members(warehouse: Warehouse, strict: bool, load: Load) -> Counts:
    """Upsert the ``members`` files of one load."""
    users_df = warehouse.users.read()
    with caching() as cache:
        members_df = cache(
            screening.validate_members(read_members(load.files["members"]))
        )
        if strict:
            raise_if_rejected(to_quarantine_rows(members_df, "users"))
        with_ids_df = member_rules.assign_user_ids(
            members_df, warehouse.id_map.read(), users_df
        )
        changes_df = cache(
            member_rules.compute_user_upserts(filter_accepted(with_ids_df), users_df)
        )
        counts = {
            "inserted": 0,
            "updated": 0,
            **dict(changes_df.groupBy("outcome").count().collect()),
        }
        counts_by_validity = Counter(
            dict(members_df.groupBy(F.col("reason").isNull()).sum("copies").collect())
        )
        counts |= {
            "unchanged": counts_by_validity[True] - sum(counts.values()),
            "quarantined": counts_by_validity[False],
            "read": counts_by_validity.total(),
        }

        write_id = load.claim()
        warehouse.id_map.append(with_ids_df.filter("is_new"), write_id)
        warehouse.quarantine.append(to_quarantine_rows(members_df, "users"), write_id)
        # Persist the counts with this write, because a restart after it would find no changes to count.
        return dict(
            warehouse.users.merge(changes_df, "user_id", write_id, **counts).notes
        )
