"""Read-only access to a table folder, a directory with one Parquet dataset per table.

The four warehouse tables can also be read from a warehouse directory, and users, events and
subscriptions from a JDBC URL, so every report can run against all three sources.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline import schemas
from cohortline.operators.core import CoreTables
from cohortline.sources.database import Database
from cohortline.sources.files import Files
from cohortline.sources.warehouse import Warehouse

SCHEMAS = {
    "app_users": schemas.USERS,
    "app_events": schemas.EVENTS,
    "subscriptions": schemas.SUBSCRIPTIONS,
    "id_map": schemas.ID_MAP,
    "raw_members": schemas.extend_schema(schemas.MEMBERS, referrer=schemas.TEXT),
    "raw_transactions": schemas.PAYMENTS,
    "raw_user_logs": schemas.LISTENING_LOG,
    "event_feed": schemas.EVENT_FEED,
    "legacy_feed": schemas.LEGACY_FEED,
    "event_file_lines": schemas.EVENT_FILE_LINES,
    "staged_subscriptions": schemas.STAGED_SUBSCRIPTIONS,
    "nudge_arms": schemas.NUDGE_ARMS,
}

# Maps warehouse table names to their names in a table folder.
WAREHOUSE_TO_FOLDER_TABLE = {
    "users": "app_users",
    "events": "app_events",
    "subscriptions": "subscriptions",
    "id_map": "id_map",
}
_FOLDER_TO_WAREHOUSE_TABLE = {
    folder_table: name for name, folder_table in WAREHOUSE_TO_FOLDER_TABLE.items()
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from ``location``, using an explicit schema to avoid a schema inference job."""
    if location.startswith("jdbc:"):
        return Database.configured(spark, location).read_as(
            _FOLDER_TO_WAREHOUSE_TABLE.get(name, name), SCHEMAS[name]
        )
    path = table_path(location, name)
    if name in _FOLDER_TO_WAREHOUSE_TABLE and not Files(spark, path).exists(path):
        warehouse = Warehouse(spark, location)
        if warehouse.users.manifest.version:
            return getattr(warehouse, _FOLDER_TO_WAREHOUSE_TABLE[name]).read()
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_core_tables(spark: SparkSession, location: str) -> CoreTables:
    """Read the users, events and subscriptions tables from ``location``."""
    return CoreTables(
        *[
            read_table(spark, location, WAREHOUSE_TO_FOLDER_TABLE[name])
            for name in CoreTables._fields
        ]
    )
