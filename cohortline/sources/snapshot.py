"""Materialized report results, so that dashboards do not recompute a report on every view."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.sources.table import Table


@dataclass(frozen=True)
class Snapshot:
    """The result of ``compute``, materialized at ``path``. Its schema may change on refresh."""

    spark: SparkSession
    path: str
    compute: Callable[[], DataFrame]

    def read(self, max_age_secs: float = float("inf")) -> DataFrame:
        """Read the snapshot, refreshing it first if it is missing or older than ``max_age_secs``."""
        table = Table(self.spark, self.path, StructType())
        if (
            not table.receipt()
            or time.time() - table.manifest.written_at > max_age_secs
        ):
            return self.refresh()
        return Table(
            self.spark, self.path, StructType.fromJson(table.receipt().notes["schema"])
        ).read()

    def refresh(self) -> DataFrame:
        """Recompute and replace the snapshot. Readers see the previous version until the new one is committed."""
        df = self.compute()
        table = Table(self.spark, self.path, df.schema)
        table.replace(df, schema=df.schema.jsonValue())
        return table.read()

    def publish_as(self, view_name: str) -> None:
        """Register a catalog view that tracks the snapshot, so that SQL-only clients can query it."""
        Table(self.spark, self.path, self.read().schema).create(view_name)
