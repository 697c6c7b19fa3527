"""Upsert new and corrected subscriptions into the subscriptions table."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.columns import union_all
from cohortline.jobs.ledger import LoadLedger, Load
from cohortline.jobs.outcome import Counts, raise_if_rejected
from cohortline.operators.conform import build_cast_columns
from cohortline.operators.screening import (
    filter_accepted,
    get_latest_staged_rows,
    to_quarantine_rows,
    validate_staged_subscriptions,
)
from cohortline.session import cached
from cohortline.sources.inputs import InputFiles
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse


def last_changes_table(warehouse: Warehouse) -> Table:
    """Return the table of rows written by the latest merge, each with its ``outcome``: inserted or replaced."""
    return warehouse.table(
        "subscription_changes",
        schemas.extend_schema(schemas.SUBSCRIPTIONS, outcome=schemas.TEXT),
    )


def read_staged(files: InputFiles) -> DataFrame:
    """Read raw staged subscriptions. Raises ``ValueError`` if a required column is missing."""
    staged_df = union_all(
        files.parts([*schemas.STAGED_SUBSCRIPTIONS.names, schemas.MALFORMED_LINE])
    )
    build_cast_columns(
        staged_df, schemas.STAGED_SUBSCRIPTIONS, schemas.OPTIONAL_SUBSCRIPTION_COLUMNS
    )
    return staged_df


def merge_subscriptions(
    spark: SparkSession,
    staged: str,
    target: str,
    strict: bool = False,
    again: bool = False,
) -> Counts:
    """Validate new staged subscription files (all files if ``again``) and upsert them by ``sub_id``.

    The latest row for each key fully replaces the stored one, which is how late-arriving cancellations
    are applied. Lines that are truncated or have no parseable ``row_no`` are rejected.
    """
    warehouse = Warehouse(spark, target)
    ledger = LoadLedger(
        warehouse, "merge_subscriptions", {"staged": staged}, strict=strict
    )
    return ledger.run(partial(merge_staged, warehouse, strict), again)


def merge_staged(warehouse: Warehouse, strict: bool, load: Load) -> Counts:
    """Upsert the ``staged`` files of one load."""
    staged_df = read_staged(load.files["staged"])
    changes_table = last_changes_table(warehouse)
    with cached(
        validate_staged_subscriptions(staged_df, warehouse.users.read())
    ) as validated_df:
        counts_by_validity = Counter(
            dict(validated_df.groupBy(F.col("reason").isNull()).count().collect())
        )
        if strict:
            raise_if_rejected(to_quarantine_rows(validated_df, "subscriptions"))
        write_id = load.claim()
        warehouse.quarantine.append(
            to_quarantine_rows(validated_df, "subscriptions"), write_id
        )
        changed_count = changes_table.replace(
            get_latest_staged_rows(
                filter_accepted(validated_df), warehouse.subscriptions.read()
            ),
            write_id,
        ).rows
    warehouse.subscriptions.merge(changes_table.read(), "sub_id", write_id)
    inserted_count = changes_table.read().filter(F.col("outcome") == "inserted").count()
    outcome_counts = {
        "inserted": inserted_count,
        "replaced": changed_count - inserted_count,
        "superseded": counts_by_validity[True] - changed_count,
    }
    return {
        "read": counts_by_validity.total(),
        **outcome_counts,
        "refused": counts_by_validity[False],
    }
