"""Compare estimates with exact results, on data large enough that the sketches have to approximate."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortline.operators import estimates, listening, retention
from cohortline.sources.folder import read_core_tables, read_table


def assert_close_counts(estimated, exact):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


@pytest.fixture(scope="module")
def log(spark, odd_folder):
    """Return the edge-case log unioned with a large log whose row counts per member are heavily skewed."""
    skewed_df = spark.range(0, 300_000, 1, 7).selectExpr(
        "string(floor(exp(rand(1) * 14))) AS msno",
        "date_format(date'2023-12-20' + int(id % 20), 'yyyyMMdd') AS date",
        "int(rand(2) * 9000) AS total_secs",
    )
    return skewed_df.unionByName(
        read_table(spark, odd_folder, "raw_user_logs"), allowMissingColumns=True
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_approx_cohort_retention_is_close_to_exact_counts(
    spark, odd_folder, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    base_tables = read_core_tables(spark, odd_folder)
    users = spark.range(60_000).selectExpr(
        "id AS user_id", "timestamp_ntz'2022-01-15' AS signup_ts"
    )
    events = spark.range(200_000).selectExpr(
        "bigint(rand(3) * 60000) AS user_id",
        "timestamp_ntz'2022-01-15' + make_ym_interval(0, int(log(id + 1))) AS event_ts",
        "'activate' AS event_type",
    )
    tables = base_tables._replace(
        users=base_tables.users.unionByName(users, True),
        events=base_tables.events.unionByName(events, True),
    )
    estimated = estimates.approx_cohort_retention(tables).collect()
    exact = {row[:2]: row for row in retention.retention_counts(tables).collect()}
    assert_close_counts(
        {row[:2]: row.active_users for row in estimated},
        {key: row.active_users for key, row in exact.items()},
    )
    assert all(
        1 <= row.active_users <= row.cohort_size == exact[row[:2]].cohort_size
        for row in estimated
    )


def test_daily_sketches_roll_up_to_listener_counts_at_every_grain(log):
    sketches = estimates.daily_listener_sketches(log)
    members_by_period = defaultdict(list)
    for member, day in (
        listening.filter_dated_sessions(log).select("msno", "day").collect()
    ):
        month = day.replace(day=1)
        for period in [
            ("day", day),
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ]:
            members_by_period[period].append(member)
    period_rows = estimates.listeners_by_period(sketches).collect()
    assert {row[:2]: row.sessions for row in period_rows} == {
        key: len(rows) for key, rows in members_by_period.items()
    }
    assert_close_counts(
        {row[:2]: row.listeners for row in period_rows},
        {k: len(set(v)) for k, v in members_by_period.items()},
    )
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_percentile_rank_error_is_within_half_a_percent(log):
    totals_by_month = defaultdict(list)
    for _, day, seconds in listening.daily_listening(log).collect():
        totals_by_month[day.replace(day=1)].append(seconds)
    monthly_rows = estimates.listening_percentiles(log).collect()
    assert {row.active_month: row.member_days for row in monthly_rows} == {
        key: len(rows) for key, rows in totals_by_month.items()
    }
    for month, count, *percentiles in monthly_rows:
        sorted_totals = sorted(totals_by_month[month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_totals[min_rank - 1] <= estimate <= sorted_totals[max_rank - 1]
            )


def test_heavy_hitters_are_within_error_bounds(log):
    exact = dict(log.dropna(subset=["msno"]).groupBy("msno").count().collect())
    total = sum(exact.values())
    heavy_hitters = estimates.find_heavy_hitters(log).collect()
    assert {row.msno for row in heavy_hitters} >= {
        member for member, count in exact.items() if count >= 0.002 * total
    }
    for member, estimated_count, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact[member] >= 0.001 * total
        assert abs(estimated_count - exact[member]) <= 0.001 * total
