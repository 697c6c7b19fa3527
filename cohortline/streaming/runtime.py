"""Shared streaming utilities: file sources and idempotent micro-batch processing.

Rows can arrive months late and must still be counted, so watermarks cannot be used to evict state.
State with one row per user lives in Spark's state store. State that grows over time lives in tables
partitioned by month; each batch reads only the affected partitions and shuffles only the rows that
match its keys.

A handler must write its state table last. A batch replayed after a restart then either sees the same
state as its first attempt or has nothing left to write.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortline.functions.columns import ColumnOrName
from cohortline.functions.dates import month_start
from cohortline.operators.conform import conform_to_schema
from cohortline.schemas import TEXT, columns
from cohortline.session import cached
from cohortline.sources.inputs import CSV_DIALECT
from cohortline.sources.manifest import WriteId
from cohortline.sources.warehouse import Warehouse

# Receives a micro-batch and the write ID that all of its writes must use.
BatchHandler = Callable[[DataFrame, WriteId], None]


@dataclass(frozen=True)
class Feed:
    """A streaming file source for a directory or glob pattern.

    All CSV files must have the job's standard columns in the standard order, or exactly match the
    comma-separated ``header`` if one is given. A header mismatch fails the stream.
    """

    path: str
    file_format: str = "csv"
    files_per_batch: int = 1_000
    multiline: bool = False
    header: str | None = None

    def read(
        self, spark: SparkSession, schema: StructType, optional: Collection[str] = ()
    ) -> DataFrame:
        """Read the stream and conform it to ``schema``. Only ``optional`` columns may be missing."""
        return conform_to_schema(self.read_as_declared(spark, schema), schema, optional)

    def read_as_declared(
        self, spark: SparkSession, default_schema: StructType
    ) -> DataFrame:
        """Read the stream with the ``header`` columns as strings, or with ``default_schema`` if ``header`` is unset."""
        schema = (
            columns(**dict.fromkeys(self.header.split(","), TEXT))
            if self.header
            else default_schema
        )
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        if self.file_format == "csv":
            reader = reader.options(
                **CSV_DIALECT, enforceSchema=False, multiLine=self.multiline
            )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").load(self.path, self.file_format)


def start(
    stream: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, triggering every ``interval`` or, if unset, until the feed is drained.

    The checkpoint is stored in the warehouse under ``name``. A batch replayed after a restart gets
    the same write ID, so writes it already committed are skipped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch, batch_id: handler(batch, WriteId(name, batch_id)))
        .start()
    )


def start_aggregation(
    aggregation: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start`, but for the updated rows of an aggregation backed by Spark's state store."""

    def materialize_and_handle(changes: DataFrame, write_id: WriteId) -> None:
        # State is committed only when the batch is evaluated, so force evaluation even if all writes are skipped.
        with cached(changes):
            changes.count()
            handler(changes, write_id)

    return start(aggregation, materialize_and_handle, warehouse, name, interval)


def collect_distinct_months(df: DataFrame, time_col: ColumnOrName) -> list[date]:
    """Collect the distinct months of ``time_col`` to the driver."""
    return df.agg(F.collect_set(month_start(time_col))).first()[0]
