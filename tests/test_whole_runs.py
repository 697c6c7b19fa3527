"""End-to-end tests of the session load, raw pipeline, nightly refresh and database dashboard, on synthetic data."""

import csv
import json

import pytest

from cohortline.cli import main
from cohortline.jobs.adoption import adopt_tables
from cohortline.jobs.members import upsert_users
from cohortline.jobs.nightly import nightly_refresh, restatements_table
from cohortline.jobs.reports import DATASETS
from cohortline.jobs.sessions import load_sessions
from cohortline.sources.warehouse import Warehouse
from tests.helpers import parse_ts, collect_sorted, write_table_folder, write_text

LOG_HEADER = "msno,date,source_system_tab,total_secs"


def run_cli(*args, **options):
    main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    seed_tables = {
        "app_users": [(1, "2024-01-01", "5")],
        "id_map": [("a", 1), ("z", 1), ("gone", 0)],
    }
    adopt_tables(
        spark,
        write_table_folder(tmp_path / "stored", **seed_tables),
        str(tmp_path / "warehouse"),
    )
    return Warehouse(spark, tmp_path / "warehouse")


def test_listening_day_can_span_incremental_loads(
    spark, warehouse, with_stops, tmp_path
):
    def load():
        return load_sessions(
            spark, f"{tmp_path}/log/*.csv", warehouse.root, activations=True
        )

    write_text(
        tmp_path / "log/1.csv",
        LOG_HEADER,
        "a,20240102,radio,900",
        "a,20240102,radio,900",
        "x,20240102,,1",
    )
    assert load() == {
        "files": 1,
        "read": 3,
        "sessions": 2,
        "dropped": 1,
        "quarantined": 0,
        "activations": 0,
    }
    write_text(
        tmp_path / "log/2.csv",
        LOG_HEADER,
        "a,20240102,,1",
        "a,20240103,,5000",
        "gone,20240102,,1",
        "a,2024",
    )
    assert with_stops(load) == {
        "files": 1,
        "read": 4,
        "sessions": 2,
        "dropped": 0,
        "quarantined": 2,
        "activations": 1,
    }
    assert collect_sorted(
        warehouse.events.read(), "event_ts", "event_type", "source"
    ) == [
        (parse_ts("2024-01-02"), "activate", "listening"),
        (parse_ts("2024-01-02"), "session_start", None),
        (parse_ts("2024-01-02"), "session_start", "radio"),
        (parse_ts("2024-01-02"), "session_start", "radio"),
        (parse_ts("2024-01-03"), "session_start", None),
    ]
    assert collect_sorted(warehouse.quarantine.read(), "reason") == [
        ("malformed_line",),
        ("unknown_user",),
    ]

    write_text(tmp_path / "log/3.csv", LOG_HEADER, "a,20240201,,5000")
    assert load()["activations"] == 0
    write_text(tmp_path / "log/3.csv", LOG_HEADER, "a,20240201,,5000", "a,20240202,,1")
    with pytest.raises(ValueError, match="has changed"):
        load()


def test_raw_to_all_reports_recovers_from_interruptions(
    spark, with_stops, tmp_path, capsys
):
    members_path = write_text(
        tmp_path / "members.csv",
        "msno,registration_init_time",
        "a,20240101",
        "b,2024-01-01",
    )
    payments_path = write_text(
        tmp_path / "payments.csv",
        "msno,payment_plan_days,actual_amount_paid,transaction_date,membership_expire_date",
        "a,30,9,2024-01-05,2024-02-04",
        "b,30,free,20240105,20240204",
        "x,30,9,20240301,20240401",
    )
    log_path = write_text(
        tmp_path / "log.csv",
        LOG_HEADER,
        "a,20240102,radio,1801",
        "a,2024-01-03,radio,1",
    )
    output_paths = {"target": tmp_path / "warehouse", "output": tmp_path / "reports"}
    input_paths = {"members": members_path, "payments": payments_path, "log": log_path}
    with_stops(
        lambda: run_cli(
            "raw-to-all-reports", "--iso-payment-dates", **input_paths, **output_paths
        )
    )

    counts = json.loads(capsys.readouterr().out)
    warehouse = Warehouse(spark, output_paths["target"])
    assert counts["members"] == {"read": 2, "used": 1, "dropped": 0, "quarantined": 1}
    assert counts["payments"] == {"read": 3, "used": 1, "dropped": 1, "quarantined": 1}
    assert counts["log"] == {
        "files": 1,
        "read": 2,
        "sessions": 1,
        "dropped": 0,
        "quarantined": 1,
        "activations": 1,
    }
    assert {report_dir.name for report_dir in output_paths["output"].iterdir()} == set(
        DATASETS.values()
    )
    assert collect_sorted(warehouse.subscriptions.read(), "start_ts", "cancel_ts") == [
        (parse_ts("2024-01-05"), parse_ts("2024-02-04"))
    ]
    quarantined = {
        reason: json.loads(record)
        for reason, record in collect_sorted(
            warehouse.quarantine.read(), "reason", "record"
        )
    }
    assert quarantined["user_refused"]["actual_amount_paid"] == "free"
    assert quarantined["invalid_signup_ts"]["registration_init_time"] == "2024-01-01"
    assert quarantined["invalid_event_ts"]["date"] == "2024-01-03"


def test_interrupted_refresh_publishes_after_load_and_restates_from_baseline(
    spark, warehouse, with_stops, tmp_path
):
    header = "msno,registration_init_time,registered_via"
    output_dir = tmp_path / "reports"
    input_paths = {
        "members": write_text(
            tmp_path / "members.csv", header, "a,20240101,7", "new,20240102,7", "bad,,7"
        ),
        "staged": write_text(
            tmp_path / "staged.csv",
            "row_no,sub_id,user_id,start_ts",
            "1,1,3,20240103",
            "2,2,3,",
        ),
        "events": write_text(
            tmp_path / "events.csv",
            "msno,event_ts,event_type",
            "new,20240103,activate",
            "a,,",
        ),
    }

    def refresh(**kwargs):
        return nightly_refresh(
            spark, warehouse.root, str(output_dir), **input_paths, **kwargs
        )

    def assert_not_published_before_load():
        assert not output_dir.exists() or warehouse.events.manifest.rows

    missing_column_path = write_text(tmp_path / "headless.csv", "msno", "a")
    with pytest.raises(ValueError, match="needs the column"):
        refresh(legacy=missing_column_path)
    assert warehouse.users.manifest.rows == 1

    counts = with_stops(refresh, assert_not_published_before_load)
    assert counts == {
        "members": {
            "read": 3,
            "inserted": 1,
            "updated": 1,
            "unchanged": 0,
            "quarantined": 1,
        },
        "staged": {
            "read": 2,
            "inserted": 1,
            "replaced": 0,
            "superseded": 0,
            "refused": 1,
        },
        "events": {
            "read": 2,
            "loaded": 1,
            "duplicates": 0,
            "dropped": 0,
            "quarantined": 1,
        },
    }
    assert collect_sorted(warehouse.quarantine.read(), "target") == [
        ("events",),
        ("subscriptions",),
        ("users",),
    ]
    restatements_df = (
        restatements_table(warehouse)
        .read()
        .filter("report = 'stored_rows' OR measure = 'activated_7d'")
    )
    assert collect_sorted(
        restatements_df, "measure", "segment", "amount_before", "amount_after"
    ) == [
        ("activated_7d", "5", 0.0, None),
        ("activated_7d", "7", None, 1.0),
        ("events", None, 0.0, 1.0),
        ("subscriptions", None, 0.0, 1.0),
        ("users", None, 1.0, 2.0),
    ]
    assert refresh() == {}


def test_upsert_uses_first_record_when_members_share_user_id(
    spark, warehouse, tmp_path
):
    header = "row_no,msno,registration_init_time,registered_via"
    members_path = write_text(
        tmp_path / "members.csv", header, "10,a,20240101,1", "9,z,20240101,2"
    )
    upsert_users(spark, members_path, warehouse.root)
    assert collect_sorted(warehouse.users.read(), "user_id", "channel") == [(1, "2")]


def test_database_dashboard_applies_filters_and_reflects_new_rows(spark, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    output_dir = tmp_path / "out"
    # Dummy credentials. Derby checks no password here, but only resolves tables for the user who created them.
    credentials = {
        "user": "analyst",
        "password_file": write_text(tmp_path / "password", "made-up"),
    }

    def get_dashboard_metrics(**options):
        run_cli(
            "database-dashboard", url=url, output=output_dir, **credentials, **options
        )
        rows = [
            row
            for file in output_dir.glob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        amounts = {row["measure"]: float(row["amount"]) for row in rows}
        return [
            amounts.get(measure)
            for measure in ("signup_users", "activated_users", "subs")
        ]

    initial_dir = write_table_folder(
        tmp_path / "first",
        app_users=[
            (1, "2024-01-31 23:30:00", None, "JP"),
            (2, "2024-02-01", None, "JP"),
            (3, "2024-01-05", "5", "BR"),
        ],
        app_events=[
            (1, 1, "2024-02-01", "activate "),
            (2, 2, "2024-02-01", "activate"),
        ],
        subscriptions=[
            (1, 1, "2024-02-02"),
            (2, 2, "2024-02-02"),
            (3, None, "2024-02-02"),
        ],
    )
    segment = {"country": "JP", "channel": "unknown", "signup_month": "2024-01"}
    run_cli("copy-to-database", tables=initial_dir, url=f"{url};user=analyst")
    assert get_dashboard_metrics() == [3, 1, 3]
    assert get_dashboard_metrics(**segment) == [1, 0, 1]
    incremental_dir = write_table_folder(
        tmp_path / "later", app_events=[(3, 1, "2024-02-01", "activate")]
    )
    run_cli("copy-to-database", tables=incremental_dir, url=f"{url};user=analyst")
    assert get_dashboard_metrics(**segment, min_subs=2) == [1, 1, None]
