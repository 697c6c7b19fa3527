"""Tests for loading members, payments and staged subscriptions. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cohortline import schemas
from cohortline.jobs.members import (
    export_id_map,
    extend_id_map,
    load_core_tables,
    upsert_users,
)
from cohortline.jobs.outcome import RejectedRowsError
from cohortline.jobs.subscriptions import merge_subscriptions
from cohortline.operators.payments import last_paid_periods
from cohortline.sources.exports import read_export
from cohortline.sources.inputs import InputFiles
from cohortline.sources.table import Table
from cohortline.sources.warehouse import Warehouse
from tests.helpers import parse_ts, make_df, collect_sorted, write_text

MEMBER_HEADER = "msno,registration_init_time,registered_via"


@pytest.fixture
def members(tmp_path):
    rows = [
        "b,20170301,7",
        "A,20170131,9",
        "b,20170115,3",
        "c,20170230,",
        "+z,20161201,4",
        ",20170101,1",
    ]
    return write_text(tmp_path / "members.csv", MEMBER_HEADER, *rows)


@pytest.fixture
def payments(tmp_path):
    return write_text(
        tmp_path / "payments.csv",
        "payment_plan_days,msno,actual_amount_paid,transaction_date,membership_expire_date",
        "30,b,149,20170120,20170219",
        "7,A,0,20170201,20170208",
        "120,b,400,20170301,20170629",
        "30,x,99,20170305,20170404",
        "30,c,99,20170301,20170331",
        "30,+z,99,soon,20170404",
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def read_quarantined_records(warehouse, reason):
    rows = collect_sorted(warehouse.quarantine.read(), "reason", "record")
    return [json.loads(record) for row_reason, record in rows if row_reason == reason]


def test_export_id_map(spark, members, tmp_path):
    assert export_id_map(spark, members, f"{tmp_path}/map") == {
        "rows_written": 4,
        "malformed_lines": 0,
    }
    assert collect_sorted(read_export(spark, f"{tmp_path}/map", schemas.ID_MAP)) == [
        ("+z", 0),
        ("A", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_core_load_recovers_from_crash_and_mtime_change_after_each_write(
    spark, members, payments, warehouse, with_stops
):
    warehouse.create_tables()
    counts = with_stops(
        lambda: load_core_tables(spark, members, payments, warehouse.root),
        Path(members).touch,
    )
    outcomes = {
        "users": 3,
        "repeated": 1,
        "payments": 3,
        "dropped": 1,
        "quarantined": 4,
    }
    assert counts == {
        "files": 2,
        "read": sum(outcomes.values()),
        "subscriptions": 2,
        **outcomes,
    }
    assert collect_sorted(warehouse.id_map.read()) == [
        ("+z", 0),
        ("A", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert collect_sorted(
        warehouse.users.read(), "user_id", "signup_ts", "channel"
    ) == [
        (0, parse_ts("2016-12-01"), "4"),
        (1, parse_ts("2017-01-31"), "9"),
        (2, parse_ts("2017-03-01"), "7"),
    ]
    subscriptions = warehouse.subscriptions.read()
    assert collect_sorted(subscriptions.drop("sub_id")) == [
        (1, parse_ts("2017-02-01"), "7", Decimal("0.00"), parse_ts("2017-02-08")),
        (2, parse_ts("2017-01-20"), "120", Decimal("274.50"), None),
    ]
    assert subscriptions.select("sub_id").dropna().distinct().count() == 2
    assert collect_sorted(warehouse.quarantine.read(), "target", "reason") == [
        ("subscriptions", "invalid_start_ts"),
        ("subscriptions", "user_refused"),
        ("users", "invalid_signup_ts"),
        ("users", "missing_msno"),
    ]
    assert read_quarantined_records(warehouse, "invalid_signup_ts") == [
        {"msno": "c", "registration_init_time": "20170230"}
    ]


def test_strict_load_writes_nothing_when_rows_are_rejected(
    spark, members, payments, tmp_path
):
    with pytest.raises(RejectedRowsError, match=r"1 for users \(invalid_signup_ts\)"):
        load_core_tables(spark, members, payments, f"{tmp_path}/warehouse", strict=True)
    assert not (tmp_path / "warehouse").exists()


def test_strict_load_retry_accepts_users_written_before_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    members = write_text(tmp_path / "clean.csv", MEMBER_HEADER, "a,20240101,7")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "mark", lambda *_: 1 / 0)
        load_core_tables(spark, members, None, warehouse.root, strict=True)
    assert (
        load_core_tables(spark, members, None, warehouse.root, strict=True)["users"]
        == 1
    )


def test_subsequent_load_rejects_existing_users(spark, members, warehouse, tmp_path):
    load_core_tables(spark, members, None, warehouse.root)
    assert (
        warehouse.events.manifest.version and warehouse.subscriptions.manifest.version
    )
    later_path = write_text(
        tmp_path / "later.csv",
        "registration_init_time,msno",
        "20180101,A",
        "20180101,B",
    )
    counts = load_core_tables(spark, later_path, None, warehouse.root)
    assert (counts["read"], counts["users"], counts["quarantined"]) == (2, 1, 1)
    assert collect_sorted(warehouse.users.read(), "user_id") == [(0,), (1,), (2,), (4,)]


@pytest.mark.parametrize(
    ("options", "cancelled"),
    [({}, [1]), ({"grace_days": 25}, []), ({"as_of": date.max}, [1, 2])],
)
def test_cancellation_depends_on_grace_days_and_as_of_date(
    spark, payments, options, cancelled
):
    payments_df = InputFiles(spark, payments).read(schemas.PAYMENTS, ["delivered_on"])
    periods = last_paid_periods(
        payments_df, make_df(spark, schemas.ID_MAP, [("A", 1), ("b", 2)]), **options
    )
    assert collect_sorted(periods.dropna(), "user_id") == [
        (user_id,) for user_id in cancelled
    ]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.id_map.append(
        make_df(spark, schemas.ID_MAP, [("b", 10), ("A", 30), ("gone", 20)])
    )
    users = [
        (10, "2015-01-01", "old", "JP"),
        (30, "2015-01-01", "9"),
        (40, "2015-01-01"),
    ]
    warehouse.users.append(make_df(spark, schemas.USERS, users))
    return warehouse


def test_extend_id_map_is_idempotent(spark, members, filled):
    assert extend_id_map(spark, members, filled.root) == {
        "members_added": 2,
        "malformed_lines": 0,
    }
    assert extend_id_map(spark, members, filled.root) == {
        "members_added": 0,
        "malformed_lines": 0,
    }
    assert collect_sorted(filled.id_map.read()) == [
        ("+z", 41),
        ("A", 30),
        ("b", 10),
        ("c", 42),
        ("gone", 20),
    ]


def test_upsert_users_recovers_from_crashes(spark, members, filled, with_stops):
    counts = with_stops(lambda: upsert_users(spark, members, filled.root))
    assert counts == {
        "files": 1,
        "read": 6,
        "inserted": 1,
        "updated": 1,
        "unchanged": 2,
        "quarantined": 2,
    }
    assert collect_sorted(filled.users.read().drop("device")) == [
        (10, parse_ts("2015-01-01"), "7", "JP"),
        (30, parse_ts("2015-01-01"), "9", None),
        (40, parse_ts("2015-01-01"), None, None),
        (41, parse_ts("2016-12-01"), "4", None),
    ]
    assert filled.id_map.read().count() == 5


def test_ids_are_stable_when_another_load_runs_between_crash_and_retry(
    spark, members, filled, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "merge", lambda *_, **__: 1 / 0)
        upsert_users(spark, members, filled.root)
    upsert_users(
        spark,
        write_text(tmp_path / "other.csv", MEMBER_HEADER, "new,20180101,1"),
        filled.root,
    )
    upsert_users(spark, members, filled.root)
    new_users = (
        filled.users.read()
        .filter("user_id > 40")
        .join(filled.id_map.read(), "user_id", "left")
    )
    assert collect_sorted(new_users, "user_id", "msno", "channel") == [
        (41, "+z", "4"),
        (43, "new", "1"),
    ]


def test_merge_subscriptions_recovers_from_crashes(spark, filled, tmp_path, with_stops):
    existing_rows = [
        (1, 10, "2024-01-01", "30", "8.49"),
        (2, 30, "2024-01-01", "7", "0.00"),
    ]
    filled.subscriptions.append(make_df(spark, schemas.SUBSCRIPTIONS, existing_rows))
    staged_path = write_text(
        tmp_path / "staged.csv",
        "row_no,sub_id,user_id,start_ts,price,cancel_ts",
        "9,1,10,20240101,1,",
        "10,1,10,20240101,8.495,2024-02-01",
        "11,1,10,20240101,free,",
        "12,3,,2024-03-01,,",
        "13,4,99,2024-03-01,,",
        "14,,10,2024-03-01,,",
    )
    with pytest.raises(RejectedRowsError):
        merge_subscriptions(spark, staged_path, filled.root, strict=True)
    counts = with_stops(lambda: merge_subscriptions(spark, staged_path, filled.root))
    assert counts == {
        "files": 1,
        "read": 6,
        "inserted": 1,
        "replaced": 1,
        "superseded": 1,
        "refused": 3,
    }
    assert collect_sorted(filled.subscriptions.read()) == [
        (1, 10, parse_ts("2024-01-01"), None, Decimal("8.50"), parse_ts("2024-02-01")),
        (2, 30, parse_ts("2024-01-01"), "7", Decimal("0.00"), None),
        (3, None, parse_ts("2024-03-01"), None, None, None),
    ]
    assert collect_sorted(filled.quarantine.read(), "reason") == [
        ("invalid_price",),
        ("missing_sub_id",),
        ("unknown_user",),
    ]


def test_incremental_loads_match_full_load(
    spark, members, payments, warehouse, tmp_path
):
    inputs = (f"{tmp_path}/members*.csv", f"{tmp_path}/payments*.csv")
    full_load = Warehouse(spark, tmp_path / "clean")
    load_core_tables(spark, *inputs, warehouse.root)
    initial_ids = collect_sorted(warehouse.subscriptions.read(), "user_id", "sub_id")
    header = Path(payments).read_text().splitlines()[0]
    write_text(
        tmp_path / "payments2.csv",
        header,
        "30,A,50,20170801,20170831",
        "30,+z,9,20170101,20170131",
    )
    assert load_core_tables(spark, *inputs, warehouse.root)["files"] == 1
    write_text(tmp_path / "members2.csv", MEMBER_HEADER, "x,20170301,7")
    assert load_core_tables(spark, *inputs, warehouse.root)["users"] == 1
    assert load_core_tables(spark, *inputs, warehouse.root) == {"files": 0}
    load_core_tables(spark, *inputs, full_load.root)
    for actual, expected in zip(warehouse.core_tables(), full_load.core_tables()):
        assert collect_sorted(actual.drop("sub_id")) == collect_sorted(
            expected.drop("sub_id")
        )
    assert set(initial_ids) < set(
        collect_sorted(warehouse.subscriptions.read(), "user_id", "sub_id")
    )


def test_corrected_subscription_is_not_recomputed(
    spark, members, payments, warehouse, tmp_path
):
    load_core_tables(spark, members, payments, warehouse.root)
    warehouse.subscriptions.merge(
        warehouse.subscriptions.read().filter("user_id = 1").drop("price"), "sub_id"
    )
    corrected_rows = collect_sorted(warehouse.subscriptions.read())
    load_core_tables(
        spark,
        write_text(tmp_path / "more.csv", MEMBER_HEADER, "y,20170301,7"),
        payments,
        warehouse.root,
    )
    assert collect_sorted(warehouse.subscriptions.read()) == corrected_rows


def test_reloading_files_with_different_options_raises(spark, members, warehouse):
    upsert_users(spark, members, warehouse.root)
    with pytest.raises(ValueError, match="was taken with the options"):
        upsert_users(spark, members, warehouse.root, strict=True)


def test_multiline_quoted_fields_are_parsed_by_default(spark, warehouse, tmp_path):
    lines = ['a,20240101,7,"Three', "phantom,20240101,7,no", 'lines"', "b,20240101,7,"]
    members = write_text(tmp_path / "members.csv", f"{MEMBER_HEADER},referrer", *lines)
    export_id_map(spark, members, f"{tmp_path}/map", strict=True)
    load_core_tables(spark, members, None, warehouse.root, strict=True)
    exported = read_export(spark, f"{tmp_path}/map", schemas.ID_MAP)
    assert (
        collect_sorted(exported)
        == collect_sorted(warehouse.id_map.read())
        == [("a", 0), ("b", 1)]
    )


def test_malformed_member_and_payment_lines_are_quarantined_with_raw_text(
    spark, payments, warehouse, tmp_path
):
    # These lines are intentionally malformed.
    malformed = ['2,cut,20240101,"7', "3,short", '4,also cut,"2024']
    members = write_text(
        tmp_path / "m.csv",
        f"row_no,{MEMBER_HEADER}",
        *malformed,
        "1,b,20240101,7",
        "x,b,20200101,1",
    )
    Path(payments).write_text(Path(payments).read_text() + "365,b,1")
    with pytest.raises(RejectedRowsError, match="3 malformed lines"):
        export_id_map(spark, members, f"{tmp_path}/map", strict=True)
    counts = load_core_tables(spark, members, payments, warehouse.root)
    assert (counts["read"], counts["quarantined"]) == (12, 5)
    lines = [
        record["malformed_line"]
        for record in read_quarantined_records(warehouse, "malformed_line")
    ]
    assert lines == sorted([*malformed, "365,b,1"])
    assert read_quarantined_records(warehouse, "invalid_row_no")[0]["row_no"] == "x"
    assert collect_sorted(warehouse.id_map.read()) == [("b", 0)]
    assert collect_sorted(warehouse.subscriptions.read(), "user_id", "plan") == [
        (0, "120")
    ]


def test_malformed_staged_lines_do_not_modify_existing_subscriptions(
    spark, filled, tmp_path
):
    filled.subscriptions.append(
        make_df(spark, schemas.SUBSCRIPTIONS, [(1, 10, "2024-01-01", "30", "8.49")])
    )
    existing_rows = collect_sorted(filled.subscriptions.read())
    # These lines are intentionally malformed.
    lines = ["x,1,10,20240101,7", ",1,10,20240101,7", "3,1,10,20240101"]
    staged_path = write_text(
        tmp_path / "staged.csv", "row_no,sub_id,user_id,start_ts,plan", *lines
    )
    with pytest.raises(RejectedRowsError, match="invalid_row_no.*malformed_line"):
        merge_subscriptions(spark, staged_path, filled.root, strict=True)
    assert merge_subscriptions(spark, staged_path, filled.root)["refused"] == 3
    assert collect_sorted(filled.subscriptions.read()) == existing_rows
    assert read_quarantined_records(filled, "malformed_line") == [
        {"malformed_line": lines[2]}
    ]
