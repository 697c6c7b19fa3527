"""Tests that compare catalog queries with their DuckDB reference SQL and check their physical plans."""

import re

import pytest

from cohortline.plans.catalog import QUERIES, get_reference_sql
from tests.helpers import assert_matches_sql, physical_plan, plans_run

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

SORTED_QUERIES = {
    "churn_by_channel",
    "churn_by_month",
    "churn_by_plan",
    "churn_trend",
    "cohort_retention",
    "funnel_by_channel",
    "funnel_by_first_plan",
    "funnel_step_share",
    "retention_by_channel",
    "retention_matrix",
}

# These queries broadcast a table with one row per calendar month, or a bitmap of bounded size.
EXPECTED_BROADCAST_QUERIES = {
    "event_cohort_offsets",
    "segment_dashboard",
    "subscription_churn_flags",
}


def check_query_plan(spark, name, folder):
    result = QUERIES[name](spark, str(folder))
    assert_matches_sql(result, folder, get_reference_sql(name), name in SORTED_QUERIES)
    return result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, data_dir, name):
    check_query_plan(spark, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_handles_edge_cases_with_large_data_plans(
    spark, odd_folder, large_data_plans, name
):
    plan = physical_plan(check_query_plan(spark, name, odd_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert ("BroadcastExchange" in plan) == (name in EXPECTED_BROADCAST_QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_folder, name):
    if name in QUERIES_WITH_SQL:
        check_query_plan(spark, name, empty_folder)
    else:
        assert QUERIES[name](spark, empty_folder).collect() == []


def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, odd_folder, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    funnel_plan = physical_plan(QUERIES["funnel_by_channel"](spark, odd_folder))
    retention_plan = physical_plan(QUERIES["cohort_retention"](spark, odd_folder))
    assert "EqualTo(event_type,activate)" in funnel_plan
    assert "ReadSchema: struct<user_id:bigint,start_ts:timestamp_ntz>" in funnel_plan
    assert "In(event_type, [activate,session_start,subscribe])" in retention_plan
    assert (
        "ReadSchema: struct<user_id:bigint,event_ts:timestamp_ntz,event_type:string>"
        in retention_plan
    )


def test_listening_log_is_parsed_and_shuffled_once(spark, odd_folder):
    plan = physical_plan(QUERIES["monthly_sessions"](spark, odd_folder))
    assert plan.count("octet_length") == 1
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<msno:string,date:string>" in plan


@pytest.mark.parametrize(
    "name", ["session_lengths", "paid_vs_free_activity", "segment_dashboard"]
)
def test_events_are_scanned_once(spark, odd_folder, large_data_plans, configure, name):
    configure("spark.sql.adaptive.enabled", "false")
    with plans_run(spark) as plans:
        QUERIES[name](spark, odd_folder).collect()
    assert len(re.findall(r"Location:.*app_events", "".join(plans))) == 1


def test_approx_cohort_retention_does_not_group_by_user(
    spark, odd_folder, large_data_plans
):
    plan = physical_plan(QUERIES["approx_cohort_retention"](spark, odd_folder))
    assert "partial_hll_sketch_agg" in plan and not re.search(
        r"keys=\[[^]]*user_id", plan
    )
