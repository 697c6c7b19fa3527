"""Skew-tolerant joins for tables where one key, such as a shared account, has a large share of the rows.

Most reports aggregate their facts to a few rows per user before joining and do not need these
helpers. They are for steps that must keep every fact row.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import bit_mask

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2_000

# A key outside the 512 most frequent has under 0.2% of the rows and needs no skew handling.
MAX_HOT_KEYS = 512

# Maximum number of 64-bit words in the ``prefilter_by_keys`` bitmap. Ten million keys set 7% of the bits.
FILTER_WORDS = 1 << 21


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the most frequent non-null values of ``key``, estimated from a sample.

    Hot keys only affect how work is distributed across tasks, never the query result.
    """
    sampled = (
        df.select(key).filter(F.col(key).isNotNull()).sample(SAMPLE_FRACTION, seed=0)
    )
    counts = (
        sampled.groupBy(key)
        .count()
        .filter(F.col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
    )
    return [row[key] for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, invert: bool = False
) -> DataFrame:
    """Return all rows of ``df`` that match ``keys``, plus a few false positives, without shuffling ``df``.

    The keys are hashed into a bitmap (a single-hash Bloom filter) whose size is bounded regardless
    of the key count, so it can always be broadcast. With ``invert``, return the remaining rows
    instead, which are guaranteed not to match.
    """
    keys = keys.select(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * FILTER_WORDS))
    word_index = F.shiftright(bit_index, 6)
    mask = bit_mask(bit_index % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_flags"))
    is_set = (word_index == bitmap["_word"]) & (mask.bitwiseAND(bitmap["_flags"]) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_anti" if invert else "left_semi")


def fits_broadcast(dimension: DataFrame) -> bool:
    """Whether a table with one row per key is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark sizes a join as the product of its sides. With one row per key a result cannot outgrow
    the sum of its inputs, so the lower of the two estimates is used.
    """
    sql_conf = dimension.sparkSession._jsparkSession.sessionState().conf()
    plan = dimension._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return (
        min(input_bytes, plan.stats().sizeInBytes())
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dimension``, which must have one row per ``key``.

    The dimension is broadcast if its estimated size allows. Otherwise facts with hot keys are salted
    across all shuffle partitions, and only their dimension rows are replicated for each salt. Null
    keys never match and are salted too.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how}")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)

    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(find_hot_keys(facts, key))
    # Salting by input partition id spreads even identical rows and, unlike a random salt, stays
    # deterministic when a failed task is retried.
    fact_salt = F.when(
        is_hot | F.col(key).isNull(), F.spark_partition_id() % num_salts
    ).otherwise(0)
    dimension_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted_facts = facts.withColumn("_salt", fact_salt)
    salted_dimension = dimension.withColumn("_salt", F.explode(dimension_salts))
    return salted_facts.join(salted_dimension, [key, "_salt"], how).drop("_salt")
