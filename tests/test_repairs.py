"""Tests for deduplicating double loads and replaying rejected events. Rows are synthetic; bad ones are intentional."""

import pytest

from cohortline.jobs.adoption import adopt_tables
from cohortline.jobs.members import upsert_users
from cohortline.jobs.repairs import (
    remove_double_loads,
    removed_rows_table,
    replay_refused_events,
)
from cohortline.sources.warehouse import Warehouse
from tests.helpers import parse_ts, collect_sorted, write_table_folder, write_text


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def make_warehouse(**tables):
        adopt_tables(
            spark,
            write_table_folder(tmp_path / "stored", **tables),
            str(tmp_path / "warehouse"),
        )
        return Warehouse(spark, tmp_path / "warehouse")

    return make_warehouse


def test_deduplication_archives_full_rows_and_recovers_from_crashes(
    spark, warehouse_of, with_stops
):
    warehouse = warehouse_of(
        app_events=[
            (9, 1, "2024-01-01", "activate", None, "app"),
            (2, 1, "2024-01-01", "activate", None, "app"),
            # Hash collision: a distinct event with the same hash, because hashing skips nulls.
            (3, 1, "2024-01-01", "activate", "app", None),
            (4, 1, "2024-01-01 00:00:00.000001", "activate", None, "app"),
            (5, None, "2024-01-01", "activate"),
            (6, None, "2024-01-01", "activate"),
        ],
        subscriptions=[
            (1, 1, "2024-01-01", "30"),
            (2, 1, "2024-01-01", "30 "),
            (3, 1, "2024-01-01", "30"),
        ],
    )
    with_stops(lambda: remove_double_loads(spark, warehouse.root))
    assert collect_sorted(warehouse.events.read(), "event_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    removed_df = removed_rows_table(warehouse, "events").read()
    assert collect_sorted(removed_df) == [
        (9, 1, parse_ts("2024-01-01"), "activate", None, "app", None, 2)
    ]
    assert collect_sorted(warehouse.subscriptions.read(), "sub_id") == [(1,), (2,)]
    assert collect_sorted(
        removed_rows_table(warehouse, "subscriptions").read(), "sub_id", "kept_id"
    ) == [(3, 1)]
    assert remove_double_loads(spark, warehouse.root) == {
        "events": 0,
        "subscriptions": 0,
    }
