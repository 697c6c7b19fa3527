"""Conform DataFrames to a declared schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.functions.parsing import coerce


def build_cast_columns(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> dict[str, Column]:
    """Build a cast expression on ``df`` for each field of ``schema``, matching columns by exact name."""
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [
        name
        for name in schema.names
        if name not in source_types and name not in optional
    ]:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    cast_columns = {}
    for field in schema:
        if field.name not in source_types:
            cast_columns[field.name] = F.expr(
                f"CAST(NULL AS {field.dataType.simpleString()})"
            )
        elif source_types[field.name] == field.dataType:
            cast_columns[field.name] = F.col(field.name)
        else:
            cast_columns[field.name] = coerce(
                field.name, source_types[field.name], field.dataType
            )
    return cast_columns


def cast_failure_flags(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Return a flag per ``schema`` column present in ``df`` that is true where a non-null value fails to cast."""
    cast_columns = build_cast_columns(df, schema, optional=schema.names)
    present_names = [name for name in schema.names if name in df.columns]
    return {
        name: F.col(name).isNotNull() & cast_columns[name].isNull()
        for name in present_names
    }


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    optional: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the columns of ``schema`` from ``df``, followed by the columns in ``keep``.

    Values that cannot be cast become null, as do missing ``optional`` columns. Any other missing
    column raises ``ValueError``.
    """
    cast_columns = build_cast_columns(df, schema, optional)
    return df.select(
        *[column.alias(name) for name, column in cast_columns.items()], *keep
    )


def conform_with_cast_failures(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Apply :func:`conform_to_schema` and add ``lost_cells``, the number of cast failures in each row."""
    failure_count = sum(
        (flag.cast("int") for flag in cast_failure_flags(df, schema).values()), F.lit(0)
    )
    return conform_to_schema(
        df.withColumn("lost_cells", failure_count),
        schema,
        optional,
        keep=["lost_cells"],
    )
