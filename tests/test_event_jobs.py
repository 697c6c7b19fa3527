"""Tests for loading event files. All input files, including the malformed lines, are synthetic."""

import json
import re

import pytest

from cohortline import schemas
from cohortline.operators.screening import EVENT_DEDUP_KEY
from cohortline.plans import sql_terms as sql
from cohortline.plans.listening import assign_row_ids
from cohortline.plans.quality import check_not_null
from cohortline.sources.snapshot import Snapshot
from cohortline.sources.warehouse import Warehouse
from tests.helpers import (
    parse_ts,
    make_df,
    in_order,
    collect_sorted,
    run_reference_sql,
    write_text,
)

MAY_1 = parse_ts("2024-05-01")


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.id_map.append(
        make_df(spark, schemas.ID_MAP, [("a", 1), ("b", 2), ("ghost", 3)])
    )
    warehouse.users.append(
        make_df(spark, schemas.USERS, [(1, "2024-01-01"), (2, "2024-01-01")])
    )
    return warehouse


def read_stored_events(warehouse):
    events = warehouse.events.read()
    event_ids = collect_sorted(events, "event_id")
    assert len(set(event_ids)) == len(event_ids) and (None,) not in event_ids
    return collect_sorted(events, *EVENT_DEDUP_KEY)


def test_row_ids_continue_from_max_id_without_gaps(spark, odd_folder, large_data_plans):
    numbered_df = assign_row_ids(spark, odd_folder)
    batch_sql = f"""SELECT user_id, {sql.day("date")}::TIMESTAMP AS ts, 'session_start', source_system_tab
                FROM raw_user_logs LEFT JOIN id_map USING (msno) WHERE ts IS NOT NULL"""
    expected = run_reference_sql(odd_folder, batch_sql).fetchall()
    [(last_id,)] = run_reference_sql(
        odd_folder, "SELECT max(event_id) FROM app_events"
    ).fetchall()
    assert collect_sorted(numbered_df.drop("event_id")) == in_order(expected)
    assert collect_sorted(numbered_df, "event_id") == [
        (last_id + 1 + offset,) for offset in range(len(expected))
    ]


def test_not_null_violations_are_stored_with_table_and_column(
    spark, odd_folder, tmp_path
):
    summary_df = check_not_null(spark, odd_folder, str(tmp_path))
    violations_df = Snapshot(spark, str(tmp_path), pytest.fail).read()
    expected_df = summary_df.selectExpr(
        "table_name", "column_name", "null_rows + unreadable_rows"
    )
    assert collect_sorted(
        violations_df.groupBy("table_name", "column_name").count()
    ) == collect_sorted(expected_df)
    assert "msno" in json.loads(
        violations_df.filter("column_name = 'registration_init_time'").first().record
    )
