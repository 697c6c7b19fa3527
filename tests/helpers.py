"""Helpers for building test inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from cohortline.schemas import DAY, TIME
from cohortline.sources.folder import SCHEMAS

SPARK_TYPE_NAMES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}

parse_ts = datetime.fromisoformat
parse_date = date.fromisoformat


def _coerce_value(value, data_type):
    if not isinstance(value, str):
        return value
    if isinstance(data_type, DecimalType):
        return Decimal(value)
    return {TIME: parse_ts, DAY: parse_date}.get(data_type, str)(value)


def make_arrow_table(schema, rows):
    """Build an Arrow table. Dates, timestamps and decimals may be strings; omitted trailing values are null."""
    records = [
        {f.name: _coerce_value(value, f.dataType) for f, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table_folder(folder, **tables):
    """Write one Parquet file per table to ``folder``. Tables not passed in are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_text(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def in_order(rows):
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df, *columns):
    return in_order((df.select(*columns) if columns else df).collect())


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_reference_sql(folder, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql)


def assert_matches_sql(df, folder, sql, ordered=False):
    expected = run_reference_sql(folder, sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    normalize = list if ordered else in_order
    assert_rows_equal(normalize(df.collect()), normalize(expected.fetchall()))


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _to_java_list(spark, get_scala_seq):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        get_scala_seq()
    )


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plans of all queries run in the block."""
    list_executions = spark._jsparkSession.sharedState().statusStore().executionsList
    plans = []
    spark.range(1).collect()
    baseline_id = _to_java_list(spark, list_executions)[-1].executionId()
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        reversed(_to_java_list(spark, list_executions)),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def total_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by all tasks in the session so far."""
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        executor.totalShuffleWrite()
        for executor in _to_java_list(spark, lambda: store.executorList(True))
    )
