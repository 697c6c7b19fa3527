"""Incremental updates to streaming results, without rewriting or shuffling previously stored data."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import DAY, LONG, extend_schema
from cohortline.sources.manifest import WriteId, CommitRecord
from cohortline.sources.warehouse import Warehouse

TOMBSTONE_COLUMN = "removed"


class ChangeLog:
    """An append-only log of the rows changed by each micro-batch. The latest row per ``key`` is the current one.

    In SQL terms this is ``max_by(value, micro_batch)`` per key, excluding keys whose latest row is a tombstone
    (``removed``). ``monthly_by`` may name an additional date column that is used only for partitioning.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
        monthly_by: str | None = None,
    ):
        partition_fields = (
            {monthly_by: DAY} if monthly_by and monthly_by not in schema.names else {}
        )
        log_schema = extend_schema(
            schema,
            **partition_fields,
            micro_batch=LONG,
            **{TOMBSTONE_COLUMN: BooleanType()}
        )
        self.table = warehouse.table(name, log_schema, monthly_by=monthly_by)
        self.schema = schema
        self.key = list(key)
        self._filed_key = [*key, *partition_fields]

    def record(
        self, changes_df: DataFrame, write_id: WriteId, **metadata: Any
    ) -> CommitRecord:
        return self.table.append(
            changes_df.withColumn("micro_batch", F.lit(write_id.number)),
            write_id,
            **metadata
        )

    def read(
        self, among: DataFrame | None = None, months: Collection[date] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, which holds a subset of the key columns."""
        changes_df = self.table.read(months)
        if among is not None:
            changes_df = prefilter_by_keys(changes_df, among).join(
                among, among.columns, "left_semi"
            )
        return _get_current_rows(changes_df, self.key).select(*self.schema.names)

    def compact(self) -> CommitRecord:
        return self.table.replace(_get_current_rows(self.table.read(), self._filed_key))


def _get_current_rows(changes_df: DataFrame, key: list[str]) -> DataFrame:
    latest_values = [
        F.max_by(name, "micro_batch").alias(name)
        for name in changes_df.columns
        if name not in key
    ]
    return (
        changes_df.groupBy(*key)
        .agg(*latest_values)
        .filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
    )


def apply_increments(
    totals_df: DataFrame, increments_df: DataFrame, *key: str
) -> DataFrame:
    """Add the non-key columns of ``increments_df`` to ``totals_df`` by ``key``. Intended for small tables."""
    sums = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in key
    ]
    return (
        totals_df.select(*increments_df.columns)
        .union(increments_df)
        .groupBy(*key)
        .agg(*sums)
    )
