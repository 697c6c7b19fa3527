"""General-purpose column and DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "unknown"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def literal(value: Any, data_type: str) -> Column:
    """Build a constant column from a list or dict, using one JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def label(dimension: ColumnOrName) -> Column:
    """Cast a dimension of any type to string, replacing null with ``unknown``."""
    return F.coalesce(as_column(dimension).cast("string"), F.lit(UNKNOWN))


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set. Aggregate with ``bit_or`` to build a 64-bit bitset."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def first_failed_check(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    return F.coalesce(
        *[
            F.when(condition, F.lit(name))
            for name, condition in failure_conditions.items()
        ]
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown would otherwise inline the whole expression into every downstream filter on the
    column. Such a filter cannot be pushed through a generator, even one that yields exactly one row.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
