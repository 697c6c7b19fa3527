"""Parquet tables with atomic commits, so interrupted or retried jobs cannot leave partial writes.

Each write goes to a new directory and becomes visible only once a manifest references it::

    events/_manifests/00000002.json
    events/batch=00000002-3fa9c2d1/month=2024-05-01/part-....parquet

A table consists of the plain Parquet files in the directories listed by its latest manifest. A write is
skipped if that manifest already records its ``label`` (a ``WriteId``), which makes restarts idempotent.
Files are never overwritten or deleted, so concurrent reads are safe. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.functions.columns import union_all
from cohortline.functions.dates import day_literal, month_start
from cohortline.operators.conform import conform_to_schema
from cohortline.sources.files import Files, escape_glob
from cohortline.sources.manifest import WriteId, Manifest, ManifestStore, CommitRecord


class Table:
    """A manifest-backed Parquet table stored at ``path``.

    ``serial`` is a surrogate key column, generated for rows that lack a value. IDs are unique and increase
    across writes, but may have gaps. ``monthly_by`` is the non-null date or timestamp column used to partition
    by month. Rows within each file are ordered by the ``sorted_by`` columns to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        serial: str | None = None,
        monthly_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._files = Files(spark, path)
        self._manifests = ManifestStore(self._files, f"{path}/_manifests")
        self.path = path
        self.schema = schema
        self.serial = serial
        self.monthly_by = monthly_by
        self.sorted_by = sorted_by

    @property
    def manifest(self) -> Manifest:
        return self._manifests.latest()

    def receipt(self, writer: str = "") -> CommitRecord | None:
        """Return the latest commit record for ``writer``, or by default for writes without a ``label``."""
        record = self.manifest.receipts.get(writer)
        return record and CommitRecord(*record)

    def has(self, label: WriteId) -> bool:
        """Return whether the write identified by ``label`` has been committed."""
        last_commit = self.receipt(label.writer)
        return bool(last_commit) and last_commit.number >= label.number

    def months(self) -> set[date]:
        """Return the start date of each monthly partition."""
        return {
            date.fromisoformat(folder.rpartition("=")[2])
            for folder in self.manifest.folders
        }

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table as of this call. If ``months`` is given, other partitions are pruned before file listing."""
        manifest = self.manifest
        suffixes = (
            "" if months is None else tuple(f"/month={month}" for month in months)
        )
        paths = [
            escape_glob(f"{self.path}/{folder}")
            for folder in manifest.folders
            if folder.endswith(suffixes)
        ]
        dfs = (
            [
                self._spark.read.schema(self.schema).parquet(
                    *paths, recursiveFileLookup=True
                )
            ]
            if paths
            else []
        )
        if manifest.adopted and (months is None or months):
            dfs.append(
                self._spark.read.schema(self.schema).parquet(
                    escape_glob(manifest.adopted)
                )
            )
        if not dfs:
            return self._spark.sql(self._as_sql(Manifest()))
        if not manifest.adopted:
            return dfs[0]
        df = union_all(dfs).select(*self.schema.names)
        if months is None:
            return df
        time_col = F.col(self.monthly_by)
        time_type = self.schema[self.monthly_by].dataType
        start = day_literal(min(months)).cast(time_type)
        end = F.add_months(day_literal(max(months)), 1).cast(time_type)
        return df.filter(
            (time_col >= start)
            & (time_col < end)
            & month_start(time_col).isin(*map(day_literal, months))
        )

    def create(self, view_name: str | None = None) -> None:
        """Create the table if it does not exist, optionally with a catalog view that is updated on every commit."""
        base = self.manifest
        if not base.version or view_name:
            self._commit(base, view=view_name)

    def adopt(self, path: str) -> int:
        """Register existing Parquet files as the table's initial data and return their row count.

        The files are referenced in place and are never copied or modified.
        """
        location = self._files.absolute(path)
        base = self.manifest
        if not self.receipt(location):
            if base.rows:
                raise ValueError(f"{self.path} cannot adopt data: it has rows")
            df = self._spark.read.schema(self.schema).parquet(escape_glob(location))
            row_count, last_id = df.agg(
                F.count("*"), F.max(self.serial) if self.serial else F.lit(0)
            ).first()
            commit_records = {**base.receipts, location: CommitRecord(0, row_count, {})}
            self._commit(
                base,
                adopted=location,
                rows=row_count,
                last_id=last_id or 0,
                receipts=commit_records,
            )
        return self.receipt(location).rows

    def append(
        self, rows: DataFrame, label: WriteId | None = None, **metadata: Any
    ) -> CommitRecord:
        """Append ``rows``, matching columns by name. Missing columns are generated or filled with nulls."""
        return self._write(rows, label, metadata, replacing=False)

    def replace(
        self, rows: DataFrame, label: WriteId | None = None, **metadata: Any
    ) -> CommitRecord:
        """Atomically replace the table's contents with ``rows``."""
        return self._write(rows, label, metadata, replacing=True)

    def merge(
        self, rows: DataFrame, key: str, label: WriteId | None = None, **metadata: Any
    ) -> CommitRecord:
        """Upsert ``rows`` on ``key`` by rewriting the whole table."""
        unchanged_df = self.read().join(rows.select(key), key, "left_anti")
        return self.replace(
            unchanged_df.unionByName(self._conformed(rows)), label, **metadata
        )

    def compact(self) -> CommitRecord:
        """Rewrite all rows as a single batch."""
        return self.replace(self.read())

    def mark(self, label: WriteId) -> None:
        """Record ``label`` as committed without writing any rows."""
        base = self.manifest
        self._commit(
            base,
            receipts={**base.receipts, label.writer: CommitRecord(label.number, 0, {})},
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes, which are safe to delete once all jobs finish."""
        manifest = self.manifest
        active_batches = {folder.partition("/")[0] for folder in manifest.folders}
        names = sorted(self._files.names_in(self.path)) if manifest.version else []
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("batch=") and name not in active_batches
        ]

    def _conformed(self, rows: DataFrame) -> DataFrame:
        input_dtypes = set(rows.dtypes)
        if all(
            (column.name, column.dataType.simpleString()) in input_dtypes
            for column in self.schema
        ):
            return rows.selectExpr(*[f"`{name}`" for name in self.schema.names])
        return conform_to_schema(rows, self.schema, optional=self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        label: WriteId | None,
        metadata: dict[str, Any],
        replacing: bool,
    ) -> CommitRecord:
        base = self.manifest
        writer, number = label or WriteId("", base.version)
        if (
            writer in base.receipts
            and (last_commit := CommitRecord(*base.receipts[writer])).number >= number
        ):
            if last_commit.number > number:
                raise ValueError(
                    f"{writer} is at write {number}, but {self.path} already has its write {last_commit.number}"
                )
            return last_commit
        batch_dir = f"batch={base.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        metrics = self._write_folder(
            rows, f"{self.path}/{batch_dir}", base.last_id, replacing
        )
        new_folders = [
            f"{batch_dir}/month={month}" for month in sorted(metrics["months"].split())
        ] or [batch_dir]
        record = CommitRecord(number, metrics["rows"], metadata)
        retained = Manifest() if replacing else base
        self._commit(
            base,
            folders=(
                [*retained.folders, *new_folders] if record.rows else retained.folders
            ),
            adopted=retained.adopted,
            rows=retained.rows + record.rows,
            last_id=max(metrics["last_id"] or 0, base.last_id),
            receipts={**base.receipts, writer: record},
        )
        return record

    def _write_folder(
        self, rows: DataFrame, path: str, last_id: int, replacing: bool
    ) -> dict[str, Any]:
        df = self._conformed(rows)
        partition_cols = []
        months = F.lit("")
        max_id = F.lit(0)
        if self.monthly_by:
            month = F.coalesce(
                month_start(self.monthly_by),
                F.raise_error(f"{self.monthly_by} must not be null"),
            )
            df = df.withColumn("month", month)
            partition_cols = ["month"]
            months = F.array_join(F.collect_set("month").cast("array<string>"), " ")
        if partition_cols or not replacing:
            # Appends are often a small subset of a large job, so rebalance to avoid one small file per task.
            df = df.hint("rebalance", *partition_cols)
        if self.serial:
            # Generate IDs in the write task itself so that task retries cannot produce duplicates.
            generated_id = F.monotonically_increasing_id() + (last_id + 1)
            df = df.withColumn(self.serial, F.coalesce(self.serial, generated_id))
            max_id = F.max(self.serial)

        observation = Observation()
        df = df.observe(
            observation,
            F.count("*").alias("rows"),
            months.alias("months"),
            max_id.alias("last_id"),
        )
        if self.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sorted_by)
        df.write.partitionBy(*partition_cols).parquet(path)
        return observation.get

    def _commit(self, base: Manifest, **changes: Any) -> None:
        manifest = self._manifests.commit(base, **changes)
        if manifest.view:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {manifest.view.rpartition('.')[0] or 'default'}"
            )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {manifest.view} AS {self._as_sql(manifest)}"
            )

    def _as_sql(self, manifest: Manifest) -> str:
        def build_select(source_cols: Collection[str]) -> str:
            exprs = (
                (f"`{column.name}`" if column.name in source_cols else "NULL", column)
                for column in self.schema
            )
            return "SELECT " + ", ".join(
                f"CAST({expr} AS {c.dataType.simpleString()}) `{c.name}`"
                for expr, c in exprs
            )

        queries = []
        if manifest.folders:
            pattern = f"{escape_glob(self._files.absolute(self.path))}/{{{','.join(manifest.folders)}}}"
            queries.append(
                f"{build_select(self.schema.names)} FROM parquet.`{pattern}`"
            )
        if manifest.adopted:
            path = escape_glob(manifest.adopted)
            queries.append(
                f"{build_select(self._spark.read.parquet(path).columns)} FROM parquet.`{path}`"
            )
        return " UNION ALL ".join(queries) or f"{build_select(())} WHERE false"
