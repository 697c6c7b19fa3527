"""The warehouse: a directory of tables written by batch loads and streaming jobs."""

from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cohortline import schemas
from cohortline.operators.core import CoreTables
from cohortline.sources.table import Table


class Warehouse:
    """The tables stored under ``root``. Reading a table that has never been written returns an empty DataFrame."""

    TABLES = ("users", "events", "subscriptions", "id_map", "quarantine")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str, schema: StructType, **table_options: Any) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, **table_options)

    @cached_property
    def users(self) -> Table:
        return self.table("users", schemas.USERS)

    @cached_property
    def events(self) -> Table:
        """Events, partitioned by month and sorted by type so that funnel queries skip most non-activation events.

        Events ingested from a drop folder record their origin in ``source_file``.
        """
        schema = schemas.extend_schema(schemas.EVENTS, source_file=schemas.TEXT)
        sort_cols = ["event_type", "user_id"]
        return self.table(
            "events",
            schema,
            serial="event_id",
            monthly_by="event_ts",
            sorted_by=sort_cols,
        )

    @cached_property
    def subscriptions(self) -> Table:
        return self.table("subscriptions", schemas.SUBSCRIPTIONS, serial="sub_id")

    @cached_property
    def id_map(self) -> Table:
        return self.table("id_map", schemas.ID_MAP)

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine", schemas.QUARANTINE)

    def create_tables(self, catalog_schema: str | None = None) -> None:
        """Create the users, events and subscriptions tables if they do not exist.

        If ``catalog_schema`` is given, also register each as a view of the same name, updated on every write.
        """
        for name in CoreTables._fields:
            getattr(self, name).create(catalog_schema and f"{catalog_schema}.{name}")

    def core_tables(self) -> CoreTables:
        return CoreTables(
            self.users.read(), self.events.read(), self.subscriptions.read()
        )
