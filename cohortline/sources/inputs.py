"""Read input files by column name, regardless of the column order in each file.

Spark lists the files and detects their headers in a single distributed pass.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.functions.columns import union_all, with_columns_evaluated_once
from cohortline.functions.csv_cells import cell_value, has_multiline_cells, split_cells
from cohortline.operators.conform import conform_to_schema
from cohortline.schemas import MALFORMED_LINE, TEXT, columns
from cohortline.sources.files import Files, escape_glob

# Spark's default escape character is a backslash, whereas standard CSV doubles the quote.
CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"'}

# Sort key that reproduces the row order of the source files.
POSITION_COLUMN = "position"

# Using Unicode noncharacters as the delimiter makes the CSV reader return each data line as a single field.
_WHOLE_LINE_CSV_OPTIONS = {"header": "true", "quote": "", "sep": "\uffff\ufffe"}


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_ms: int


class _FileFormat(NamedTuple):
    header: tuple[str, ...]
    multiline: bool


class InputFiles:
    """Reader for the CSV or Parquet files matching a path, directory or glob. ``only`` restricts it to a subset.

    Spark applies CSV schemas by position, so files are grouped by header and each group is scanned
    separately. Files with line breaks in quoted fields are detected and are not split across tasks.
    """

    def __init__(
        self, spark: SparkSession, pattern: str, only: Sequence[FileInfo] | None = None
    ):
        self._spark = spark
        self._only = only
        self.pattern = str(pattern)

    @cached_property
    def files(self) -> Sequence[FileInfo]:
        """The non-empty matching files. Raises ``FileNotFoundError`` if there are none."""
        if matched_files := self._only or self._list():
            return matched_files
        raise FileNotFoundError(f"no file matches {self.pattern}")

    def has_column(self, name: str) -> bool:
        """Return whether every file has a column with exactly this name."""
        headers = (
            [self._parquet.columns]
            if self._is_parquet
            else [header for header, _ in self._paths_by_format]
        )
        return all(name in header for header in headers)

    def read(
        self,
        schema: StructType,
        optional: Collection[str] = (),
        extras: Sequence[str] = (),
    ) -> DataFrame:
        """Read all rows, conformed to ``schema``. Only ``optional`` columns may be missing.

        ``extras`` lists the metadata columns to include; see :meth:`parts`.
        """
        return union_all(
            conform_to_schema(df, schema, optional, extras)
            for df in self.parts([*schema.names, *extras])
        )

    def parts(self, column_names: Sequence[str]) -> list[DataFrame]:
        """Return one DataFrame per distinct header, selecting the ``column_names`` present in that header.

        Two metadata columns can also be requested: ``position`` and ``malformed_line``. The latter holds the raw
        text of a CSV line with invalid quoting or the wrong field count, in which case all its fields are null.
        """
        if self._is_parquet:
            dfs = [
                _with_position(self._parquet, column_names).withColumn(
                    MALFORMED_LINE, F.lit(None).cast(TEXT)
                )
            ]
        else:
            dfs = [
                self._scan_csv(paths, fmt, column_names)
                for fmt, paths in self._paths_by_format.items()
            ]
        return [
            df.select(*[name for name in column_names if name in df.columns])
            for df in dfs
        ]

    def lines(self) -> DataFrame:
        """Read the raw lines as ``file_name, line_no, line_text``.

        ``line_no`` orders the lines of a file, even across splits, but is not a consecutive line number.
        """
        return self._load("text").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("line_no"),
            F.col("value").alias("line_text"),
        )

    def _load(self, file_format: str) -> DataFrame:
        paths = (
            [escape_glob(file.path) for file in self._only]
            if self._only
            else [self.pattern]
        )
        try:
            return self._spark.read.load(paths, file_format, recursiveFileLookup=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(
                f"no file matches {error.getMessageParameters()['path']}"
            ) from error

    def _list(self) -> list[FileInfo]:
        files_df = self._load("binaryFile").select(
            "path", "length", F.unix_millis("modificationTime")
        )
        return sorted(map(FileInfo._make, files_df.collect()))

    @property
    def _is_parquet(self) -> bool:
        if self.pattern.endswith((".parquet", ".csv")):
            return self.pattern.endswith(".parquet")
        return all(file.path.endswith(".parquet") for file in self.files)

    @cached_property
    def _parquet(self) -> DataFrame:
        if self._only is None:
            return self._spark.read.parquet(self.pattern)
        options = (
            {"basePath": self.pattern}
            if Files(self._spark, self.pattern).is_folder(self.pattern)
            else {}
        )
        return self._spark.read.options(**options).parquet(
            *[escape_glob(file.path) for file in self._only]
        )

    @cached_property
    def _paths_by_format(self) -> dict[_FileFormat, list[str]]:
        non_blank_df = self.lines().filter(
            F.col("line_text").rlike(r"[^\x00-\x20\ufeff]")
        )
        headers_df = non_blank_df.groupBy("file_name").agg(
            F.min_by("line_text", "line_no"), has_multiline_cells("line_text")
        )
        groups = defaultdict(list)
        for url, header_line, multiline in headers_df.collect():
            header = next(csv.reader([header_line.removeprefix("\N{BYTE ORDER MARK}")]))
            groups[_FileFormat(tuple(header), multiline)].append(
                escape_glob(unquote(url))
            )
        if not groups:
            raise ValueError(f"no file in {self.pattern} has a header")
        return groups

    def _scan_csv(
        self, paths: list[str], fmt: _FileFormat, column_names: Sequence[str]
    ) -> DataFrame:
        indices = {
            name: fmt.header.index(name)
            for name in column_names
            if name in fmt.header and name != POSITION_COLUMN
        }
        detect_malformed = MALFORMED_LINE in column_names
        if detect_malformed and not fmt.multiline:
            # Spark's CSV parser would silently close an unterminated quote on a truncated line.
            lines_df = _with_position(
                self._spark.read.options(**_WHOLE_LINE_CSV_OPTIONS)
                .schema("line string")
                .csv(paths),
                column_names,
            )
            df = with_columns_evaluated_once(lines_df, cells=split_cells("line"))
            malformed_line = F.when(
                ~F.array_size("cells").eqNullSafe(len(fmt.header)), F.col("line")
            )
            cells = {
                name: cell_value(F.get("cells", index))
                for name, index in indices.items()
            }
        else:
            field_names = [f"cell_{index}" for index in range(len(fmt.header))] + [
                MALFORMED_LINE
            ] * detect_malformed
            reader = self._spark.read.options(**CSV_DIALECT, multiLine=fmt.multiline)
            if detect_malformed:
                reader = reader.options(
                    columnNameOfCorruptRecord=MALFORMED_LINE, columnPruning=False
                )
            df = _with_position(
                reader.schema(columns(**dict.fromkeys(field_names, TEXT))).csv(paths),
                column_names,
            )
            malformed_line = F.col(MALFORMED_LINE) if detect_malformed else F.lit(None)
            cells = {name: F.col(f"cell_{index}") for name, index in indices.items()}
        valid_cells = {
            name: F.when(malformed_line.isNull(), cell) for name, cell in cells.items()
        }
        return df.withColumns({**valid_cells, MALFORMED_LINE: malformed_line})


def _with_position(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return (
        df.withColumn(POSITION_COLUMN, position)
        if POSITION_COLUMN in column_names
        else df
    )
