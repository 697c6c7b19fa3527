"""Tests for the listening log jobs, using synthetic log files."""

import re
from hashlib import md5

import pytest

from cohortline import schemas
from cohortline.jobs import listening
from cohortline.jobs.chains import load_monthly_activity
from cohortline.operators.estimates import listeners_by_period
from cohortline.operators.listening import active_member_restatements
from cohortline.operators.sampling import sample_members_exact, sample_members
from cohortline.sources.warehouse import Warehouse
from tests.helpers import (
    parse_ts,
    make_df,
    parse_date,
    plans_run,
    collect_sorted,
    write_text,
)


@pytest.fixture
def log(tmp_path):
    write_text(
        tmp_path / "log_1.csv",
        "msno,date,source_system_tab",
        "b,20170116,search",
        "A,20170201,radio",
    )
    write_text(
        tmp_path / "log_2.csv",
        "date,msno",
        "20170118,b",
        "20170118,b",
        "20171301,A",
        "20170105,x",
    )
    return f"{tmp_path}/log_*.csv"


def test_every_log_row_becomes_a_session(spark, log, tmp_path):
    id_map = write_text(tmp_path / "map.csv", "msno,user_id", "A,1", "b,2")
    assert collect_sorted(
        listening.daily_logs_to_events(spark, log, id_map).drop("event_type")
    ) == [
        (None, parse_ts("2017-01-05"), None),
        (1, None, None),
        (1, parse_ts("2017-02-01"), "radio"),
        (2, parse_ts("2017-01-16"), "search"),
        (2, parse_ts("2017-01-18"), None),
        (2, parse_ts("2017-01-18"), None),
    ]


def test_aggregate_logs_writes_monthly_events_for_sampled_members(spark, log, tmp_path):
    assert listening.aggregate_logs(spark, log, f"{tmp_path}/out", 0.5) == {
        "members_sampled": 2,
        "rows_written": 2,
    }


@pytest.mark.parametrize(("members", "drawn"), [(5, 0), (15, 2), (25, 2), (35, 4)])
def test_exact_sample_size_rounds_half_to_even(spark, members, drawn):
    keys = [f"member {number}" for number in range(members)]
    expected = sorted(keys, key=lambda key: md5(f"42:{key}".encode()).digest())[:drawn]
    sample_df = sample_members_exact(
        make_df(spark, "msno string", [(key,) for key in [*keys, *keys, None]])
    )
    assert [key for (key,) in collect_sorted(sample_df)] == sorted(expected)


def test_larger_sample_fraction_returns_superset(spark):
    members_df = make_df(
        spark, "msno string", [(None,), *[(str(number),) for number in range(2_000)]]
    )
    small_sample, large_sample, full_sample = (
        set(collect_sorted(sample_members(members_df, fraction)))
        for fraction in (0.1, 0.5, 1)
    )
    assert small_sample < large_sample < full_sample
    assert 150 < len(small_sample) < 250 and len(full_sample) == 2_001
    assert set(collect_sorted(sample_members(members_df, 0.1, seed=1))) != small_sample


def test_out_of_order_deliveries_are_merged_exactly_once(spark, tmp_path, with_stops):
    header = "msno,date,delivered_on"
    target = f"{tmp_path}/warehouse"

    def refresh():
        return listening.refresh_monthly_activity(
            spark, f"{tmp_path}/log", target, deliveries_per_run=1
        )

    late_rows = [
        "a,20240110,2024-03-01",
        "b,20240110,2024-03-01",
        "b,20240111,2024-04-01",
    ]
    write_text(tmp_path / "log/1.csv", header, *late_rows)
    with_stops(refresh)
    write_text(
        tmp_path / "log/2.csv", header, "a,20240105,2024-01-06", "c,bad,2024-01-06"
    )
    assert refresh() == {"files": 1, "deliveries": 1, "runs": 1, "rows_changed": 1}
    write_text(
        tmp_path / "log/3.csv", header, "d,20240105,2024-01-06", "a,20240105,2024-01-06"
    )
    assert refresh() == {"files": 1, "deliveries": 1, "runs": 1, "rows_changed": 1}
    assert refresh() == {"files": 0}
    january = parse_date("2024-01-01")
    march = parse_date("2024-03-01")
    member_months_df = listening.member_months(Warehouse(spark, target))
    assert collect_sorted(active_member_restatements(member_months_df)) == [
        (january, january, 2, 2),
        (january, march, 1, 3),
    ]


def test_monthly_activity_load_avoids_duplicates_when_files_are_touched_or_added(
    spark, log, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.id_map.append(make_df(spark, schemas.ID_MAP, [("A", 1), ("b", 2)]))
    warehouse.users.append(
        make_df(spark, schemas.USERS, [(1, "2017-01-01"), (2, "2017-01-01")])
    )
    assert load_monthly_activity(spark, log, warehouse.root)["loaded"] == 2
    (tmp_path / "log_1.csv").touch()
    assert load_monthly_activity(spark, log, warehouse.root) == {"files": 0}
    write_text(tmp_path / "log_3.csv", "msno,date", "b,20170131", "b,20170201")
    assert load_monthly_activity(spark, log, warehouse.root)["read"] == 2
    assert warehouse.events.read().count() == 3


def test_incremental_sketch_refresh_reads_only_new_files(spark, log, tmp_path):
    def refresh_and_get_totals():
        listening.refresh_listener_sketches(spark, log, f"{tmp_path}/warehouse")
        periods_df = listeners_by_period(
            listening.listener_sketches_table(
                Warehouse(spark, tmp_path / "warehouse")
            ).read()
        )
        return collect_sorted(
            periods_df.filter("grain = 'all'"), "sessions", "listeners"
        )

    assert refresh_and_get_totals() == [(5, 3)]
    write_text(tmp_path / "log_3.csv", "msno,date", "b,20170118", "new,20170118")
    with plans_run(spark) as plans:
        assert refresh_and_get_totals() == [(7, 4)]
    scanned_locations = re.findall(
        r"Scan (?:csv|text).*\n.*\n.*\nLocation: (.*)", "".join(plans)
    )
    assert scanned_locations and all(
        location.endswith(f"[file:{tmp_path}/log_3.csv]")
        for location in scanned_locations
    )
    write_text(tmp_path / "log_3.csv", "msno,date", "b,20170118")
    assert refresh_and_get_totals() == [(6, 3)]
