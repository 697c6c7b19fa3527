"""Bootstrap a warehouse from existing tables."""

from functools import partial

from pyspark.sql import SparkSession

from cohortline.jobs.outcome import Counts, log_counts
from cohortline.session import run_concurrently
from cohortline.sources.folder import WAREHOUSE_TO_FOLDER_TABLE, table_path
from cohortline.sources.warehouse import Warehouse


def adopt_tables(spark: SparkSession, folder: str, target: str, *names: str) -> Counts:
    """Register a table folder's tables (all, or only those named) as the initial contents of a warehouse.

    No data is copied and the source folder is never modified. Later changes are written to the warehouse.
    """
    names = names or tuple(WAREHOUSE_TO_FOLDER_TABLE)
    warehouse = Warehouse(spark, target)
    tasks = [
        partial(
            getattr(warehouse, name).adopt,
            table_path(folder, WAREHOUSE_TO_FOLDER_TABLE[name]),
        )
        for name in names
    ]
    return log_counts(
        "adopt_tables", **dict(zip(names, run_concurrently(spark, *tasks)))
    )
