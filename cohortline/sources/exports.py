"""Lossless CSV exports for downstream tools."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.sources.files import Files, escape_glob
from cohortline.sources.inputs import CSV_DIALECT

# Spark's CSV writer trims whitespace from every value by default.
UNTRIMMED_CSV_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches the directory entries left by a completed or interrupted CSV write, including checksum files.
_EXPORT_ENTRY_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary|__magic)")


def _check_replaceable(fs: Files, path: str) -> None:
    if fs.is_file(path):
        raise FileExistsError(f"{path} is a file and not an earlier export")
    for name in fs.names_in(path):
        if not _EXPORT_ENTRY_PATTERN.match(name):
            raise FileExistsError(f"{path} is not an earlier export: it holds {name}")


def write_export(rows: DataFrame, path: str) -> int:
    """Write ``rows`` as CSV files with headers, overwriting any previous export, and return the row count.

    Reading the files in name order preserves the order of ``rows``. Raises ``FileExistsError`` if
    ``path`` contains anything other than an export, so a mistyped path cannot cause data loss.
    """
    _check_replaceable(Files(rows.sparkSession, path), path)
    observation = Observation()
    string_df = rows.select(*[F.col(name).cast("string") for name in rows.columns])
    observed_df = string_df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(**UNTRIMMED_CSV_OPTIONS).csv(path)
    return observation.get["rows"]


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_export`, distinguishing empty strings from nulls."""
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue="\0", enforceSchema=False
    )
    return reader.schema(schema).csv(escape_glob(path))
