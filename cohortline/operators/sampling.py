"""Deterministic member-level sampling. Each member's rows are either all included or all excluded."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.numbering import add_ordered_row_numbers

# By default, sample 10% of members with a fixed seed.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def is_sampling_disabled(fraction: float) -> bool:
    """Return True unless ``fraction`` is strictly between 0 and 1."""
    return not 0 < fraction < 1


def _member_hash(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), "msno"))


def sample_members(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the rows for approximately ``fraction`` of the members.

    Selection is based on a hash of the member key, so it needs no shuffle, is consistent across
    tables, and a larger fraction yields a superset of a smaller one.
    """
    if is_sampling_disabled(fraction):
        return df
    hash_threshold = math.ceil(fraction * 2**32) - 1
    return df.filter(_member_hash(seed).substr(1, 8) <= f"{hash_threshold:08x}")


def sample_members_exact(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return the ``msno`` of exactly ``fraction`` of the members, rounding the sample size half to even."""
    members = df.select("msno").dropna().distinct()
    if is_sampling_disabled(fraction):
        return members
    ranked_df = add_ordered_row_numbers(
        members.withColumn("draw", _member_hash(seed)), ["draw", "msno"], "rank"
    )
    sample_size = round(Fraction(str(fraction)) * ranked_df.count())
    return ranked_df.filter(F.col("rank") < sample_size).select("msno")
