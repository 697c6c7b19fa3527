"""Tests that compare the skew-handling operators with their naive equivalents."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortline.operators.numbering import add_ordered_row_numbers, add_row_numbers
from cohortline.operators.quantiles import exact_quantiles
from cohortline.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    join_dimension,
    prefilter_by_keys,
)
from cohortline.operators.timeline import with_next_row, with_running_max
from tests.helpers import assert_rows_equal, make_df, collect_sorted


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def no_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, 1, 16).select(key.alias("key"))


def test_hot_keys_are_detected_by_sampling(facts):
    assert find_hot_keys(facts, "key") == [7]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, facts, no_broadcast, how
):
    dimension = spark.range(25_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    salted = join_dimension(facts, dimension, "key", how)
    unsalted = facts.join(dimension, "key", how)
    assert collect_sorted(salted) == collect_sorted(unsalted)
    assert (
        max_partition_fraction(salted) < 0.3 < 1 / 3 < max_partition_fraction(unsalted)
    )


def test_join_dimension_rejects_join_types_unsafe_for_salting(facts):
    with pytest.raises(ValueError, match="inner or a left join"):
        join_dimension(facts, facts, "key", "full")


@pytest.mark.parametrize(("words", "most_rows"), [(1, 10_000), (1 << 21, 1_010)])
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr("cohortline.operators.skew.FILTER_WORDS", words)
    df = spark.range(10_000)
    keys = spark.range(0, 10_000, 10).selectExpr("CAST(id AS INT)")
    candidates, excluded = (
        set(collect_sorted(prefilter_by_keys(df, keys, invert)))
        for invert in (False, True)
    )
    assert set(collect_sorted(keys)) <= candidates and len(candidates) <= most_rows
    assert candidates.isdisjoint(excluded) and len(candidates | excluded) == 10_000


def test_broadcast_depends_on_size(spark):
    small = spark.range(100_000)
    large = spark.range(10**9)
    assert fits_broadcast(small.join(small.withColumn("more", F.lit(1)), "id"))
    assert not fits_broadcast(large)
    assert not fits_broadcast(large.join(small, "id", "left"))


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_code_point_order_with_common_prefix(
    spark, no_broadcast, partitions
):
    keys = [
        f"same-prefix-{char}{number}" for char in "+Ab é￮𝄞" for number in range(300)
    ]
    df = make_df(spark, "key string", [(key,) for key in keys]).repartition(partitions)
    numbered = add_ordered_row_numbers(df, ["key"], "id", start=2**40)
    assert collect_sorted(numbered, "id", "key") == list(enumerate(sorted(keys), 2**40))
    assert max_partition_fraction(numbered) < 0.3


def test_row_numbers_are_contiguous_and_stable_with_empty_partitions(spark):
    df = (
        spark.range(0, 1_000, 1, 10)
        .filter("id BETWEEN 150 AND 250 OR id > 900")
        .select(F.expr("uuid()"))
    )
    numbered = add_row_numbers(df, "number", start=5)
    assert collect_sorted(numbered, "number") == [(number,) for number in range(5, 205)]
    assert collect_sorted(numbered) == collect_sorted(numbered.repartition(3))


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(3)
    minutes = rng.sample(range(200_000), 600) + rng.sample(range(200_000, 201_000), 300)
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            rng.choice([None, "tv"]),
            datetime(2024, 3, 1) + timedelta(minutes=minute),
            value,
        )
        for minute, value in zip(
            minutes, rng.choices([None] * 2_000 + list(range(1_000)), k=len(minutes))
        )
    ]
    return make_df(
        spark, "user_id long, device string, time timestamp_ntz, value int", rows
    )


@pytest.mark.parametrize("hot_users", [[], [1, 3]])
def test_with_next_row_matches_lead(history, hot_users):
    keys = ["user_id", "device"]
    expected = history.withColumn(
        "next", F.lead("time").over(Window.partitionBy(*keys).orderBy("time"))
    )
    actual = with_next_row(history, keys, ["time"], hot_users).withColumn(
        "next", F.col("next.time")
    )
    assert collect_sorted(actual) == collect_sorted(expected)


@pytest.mark.parametrize("hot_users", [[], [1, 3]])
def test_with_running_max_matches_window_max(history, hot_users):
    expected = history.withColumn(
        "value", F.max("value").over(Window.partitionBy("user_id").orderBy("time"))
    )
    assert collect_sorted(
        with_running_max(history, "time", "value", hot_users)
    ) == collect_sorted(expected)


def test_hot_user_rows_are_spread_across_partitions(history, no_broadcast):
    result = with_next_row(history.filter("user_id = 1"), ["user_id"], ["time"], [1])
    assert max_partition_fraction(result.filter("next.time IS NOT NULL")) < 0.3


@pytest.mark.parametrize("bucket_width", [1, 50, 10**9])
def test_exact_quantiles(spark, bucket_width):
    rng = random.Random(5)
    groups = {
        "one": [4],
        "two": [-10, 1_000],
        "tied": [0] * 300 + [rng.randrange(500) for _ in range(301)],
        "spread": [rng.randrange(-(10**6), 10**6) for _ in range(1_000)],
    }
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result = exact_quantiles(
        make_df(spark, "name string, value long", rows),
        ["name"],
        "value",
        quantiles,
        bucket_width,
    )
    expected = [
        (name, *np.quantile(groups[name], list(quantiles.values())).tolist())
        for name in sorted(groups)
    ]
    assert_rows_equal(collect_sorted(result), expected)
