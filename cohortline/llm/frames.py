"""DataFrame and column helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.session import checkpoint_dataframe, new_scratch_path

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Applied only while materializing an intermediate result. Limits disk and memory use without affecting the output.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_BYTES_CONF_KEY: "4m",
}


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Broadcasts use plain pickle, which would serialize the value's class by reference only.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers cache it, and any state it builds, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns such that downstream filters cannot make Spark re-evaluate it."""
    return F.inline(F.array(struct_col))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a null-safe struct join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless already configured, for results that the caller will write.

    Several copies of each batch are held off-heap, where Spark can neither track nor spill them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(
            _BATCH_BYTES_CONF_KEY, _LOW_FOOTPRINT_CONF[_BATCH_BYTES_CONF_KEY]
        )


@contextmanager
def _low_footprint_conf(spark: SparkSession) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    A checkpoint also has no partitioning to preserve, so Spark can split skewed keys when joining with it.
    """
    with _low_footprint_conf(df.sparkSession):
        return checkpoint_dataframe(df.select("*"))


def materialize_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back, which allows column pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    with _low_footprint_conf(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_column_name(df: DataFrame) -> str:
    """Return a name longer than every column name in ``df``, so it cannot collide with any of them."""
    return "_" * (1 + max(map(len, df.columns)))


def left_join_overwrite(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``key``. Its non-key columns overwrite any of the same name."""
    temp_col = unused_column_name(df)
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)),
        key == F.col(temp_col)["key"],
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(temp_col)[name] for name in lookup_df.columns if name != "key"}
    ).drop(temp_col)
