"""End-to-end CLI tests, from synthetic raw files to reports."""

import json

import pytest

from cohortline.cli import main
from cohortline.functions.parsing import ISO_DATES_CONF_KEY
from cohortline.jobs.chains import raw_to_channel_reports, raw_to_cohort_retention
from cohortline.jobs.reports import DATASETS
from cohortline.plans.catalog import QUERIES
from cohortline.sources.folder import read_core_tables
from tests.helpers import parse_ts, parse_date, collect_sorted, write_text


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        main(
            [
                *args,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def members(tmp_path):
    header = "msno,registration_init_time,registered_via"
    return write_text(
        tmp_path / "members.csv",
        header,
        "a,20240131,7",
        "b,20240110,7",
        "c,20240110,",
        "d,never,7",
    )


def read_exported_lines(folder):
    return [
        line
        for file in sorted(folder.glob("*.csv"))
        for line in file.read_text().splitlines()[1:]
    ]


def test_list_queries(run):
    assert [line.split()[0] for line in run("list-queries").splitlines()] == list(
        QUERIES
    )


def test_raw_files_to_reports_end_to_end(run, members, tmp_path):
    warehouse = tmp_path / "warehouse"
    reports = tmp_path / "reports"
    payments = write_text(
        tmp_path / "payments.csv",
        "msno,payment_plan_days,actual_amount_paid,transaction_date,membership_expire_date",
        "a,30,9,20240201,20240302",
        "b,30,9,20240601,20240701",
    )
    activations = write_text(
        tmp_path / "first.csv",
        "msno,first_activity_date",
        "c,2024-01-17",
        "d,2024-01-17",
    )
    inputs = {"members": members, "payments": payments, "activations": activations}
    stdout = run("raw-to-channel-reports", **inputs, target=warehouse, output=reports)
    assert json.loads(stdout) == {"funnel_by_channel": 2, "churn_by_channel": 1}
    assert read_exported_lines(reports / "funnel_by_signup_channel") == [
        "7,2,0,1,0.0,50.0",
        "unknown,1,1,0,100.0,0.0",
    ]
    assert read_exported_lines(reports / "churn_by_channel") == ["7,2,1,50.0"]

    write_text(
        tmp_path / "feed/1.csv",
        "msno,event_ts,event_type,device,source,delivered_on",
        "a,20240201,activate,,,",
    )
    run("ingest-events", feed=tmp_path / "feed", warehouse=warehouse, files_per_batch=1)
    assert json.loads(run("compact-table", target=warehouse, table="events")) == {
        "rows": 2
    }
    assert (
        sum(
            "/events/" in folder
            for folder in json.loads(run("unused-folders", target=warehouse))
        )
        == 2
    )

    run("export-reports", tables=warehouse, output=reports)
    assert {folder.name for folder in reports.iterdir()} == set(DATASETS.values())
    assert read_exported_lines(reports / "conversion_funnel") == ["3,2,1"]
    assert (
        json.loads(
            run("refresh-dashboards", tables=warehouse, output=tmp_path / "boards")
        )["funnel_kpis"]
        == 3
    )
    assert "2024-01-01" in run("query", name="cohort_sizes", tables=warehouse)
    statement = "SELECT count(*) AS n FROM users JOIN events USING (user_id)"
    run("sql", statement=statement, tables=warehouse, output=tmp_path / "n")
    assert read_exported_lines(tmp_path / "n") == ["2"]


def test_invalid_input_exits_with_error_message(run, members, tmp_path):
    with pytest.raises(SystemExit, match="no file matches"):
        run("export-id-map", members=tmp_path / "absent.csv", output=tmp_path / "map")
    with pytest.raises(SystemExit, match="invalid_signup_ts"):
        run("upsert-users", "--strict", members=members, target=tmp_path / "warehouse")


def test_retention_pipeline_recovers_from_crash_after_each_write(
    spark, members, tmp_path, with_stops
):
    log = write_text(
        tmp_path / "log.csv",
        "msno,date",
        "a,20240201",
        "a,20240229",
        "b,20231231",
        "d,20240201",
    )
    output_paths = f"{tmp_path}/warehouse", f"{tmp_path}/reports"
    published = with_stops(
        lambda: raw_to_cohort_retention(spark, members, log, *output_paths)
    )
    assert collect_sorted(published["cohort_retention"]) == [
        (parse_date("2024-01-01"), -1, 1, 33.33),
        (parse_date("2024-01-01"), 1, 1, 33.33),
    ]


def test_channel_pipeline_recovers_from_crashes_when_input_mtimes_change(
    spark, members, tmp_path, with_stops
):
    header = "msno,payment_plan_days,actual_amount_paid,transaction_date,membership_expire_date"
    payments = write_text(
        tmp_path / "payments.csv",
        header,
        "a,30,9,20240201,20240302",
        "b,30,9,20240601,20240701",
    )
    activations = write_text(
        tmp_path / "first.csv", "msno,first_activity_date", "c,2024-01-17"
    )
    published = with_stops(
        lambda: raw_to_channel_reports(
            spark,
            members,
            payments,
            activations,
            f"{tmp_path}/w",
            f"{tmp_path}/reports",
        ),
        between=lambda: [file.touch() for file in tmp_path.glob("*.csv")],
    )
    assert collect_sorted(published["funnel_by_channel"]) == [
        ("7", 2, 0, 1, 0, 50),
        ("unknown", 1, 1, 0, 100, 0),
    ]
    assert collect_sorted(published["churn_by_channel"]) == [("7", 2, 1, 50)]
    assert [table.count() for table in read_core_tables(spark, f"{tmp_path}/w")] == [
        3,
        1,
        2,
    ]


def test_query_command_applies_options(run, odd_folder, tmp_path):
    def run_query(name, **options):
        return json.loads(
            run(
                "query",
                name=name,
                tables=odd_folder,
                output=tmp_path,
                options=json.dumps(options),
            )
        )

    assert (
        run_query("churn_trend", min_subs=1)
        != run_query("churn_trend", min_subs=10**6)
        == {"rows_written": 0}
    )
    empty_segment = {"countries": "nowhere", "first_signup_month": "2023-01"}
    assert (
        run_query("segment_dashboard", segment={})
        != run_query("segment_dashboard", segment=empty_segment)
        == {"rows_written": 0}
    )
    with pytest.raises(SystemExit, match="colour"):
        run_query("segment_dashboard", segment={"colour": "red"})


def test_iso_dates_flag_enables_iso_parsing(spark, run, tmp_path, configure):
    configure(ISO_DATES_CONF_KEY, "false")
    members = write_text(
        tmp_path / "members.csv",
        "msno,registration_init_time",
        "a,2023-04-05",
        "b,2023-02-30",
    )
    events = write_text(
        tmp_path / "events.csv",
        "msno,event_ts",
        "a,2023-04-05T10:20:30.5Z",
        "a,2023-04-05T10:20+02",
    )
    assert (
        json.loads(run("upsert-users", members=members, target=tmp_path / "strict"))[
            "inserted"
        ]
        == 0
    )
    assert (
        json.loads(
            run("upsert-users", "--iso-dates", members=members, target=tmp_path / "iso")
        )["inserted"]
        == 1
    )
    run("load-event-file", "--iso-dates", events=events, target=tmp_path / "iso")
    assert collect_sorted(
        read_core_tables(spark, f"{tmp_path}/iso").events, "event_ts"
    ) == [(parse_ts("2023-04-05 10:20:30.5"),)]


def test_log_rows_are_exported_as_sessions(run, tmp_path):
    log = write_text(
        tmp_path / "log.csv", "msno,date,source_system_tab", "a,20240201,radio"
    )
    id_map = write_text(tmp_path / "map.csv", "msno,user_id", "a,7")
    run("daily-logs-to-events", log=log, id_map=id_map, output=tmp_path / "out")
    assert read_exported_lines(tmp_path / "out") == [
        "7,2024-02-01 00:00:00,session_start,radio"
    ]


def test_jdbc_round_trip_preserves_tables(spark, run, odd_folder, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    copy_summary = json.loads(run("copy-to-database", tables=odd_folder, url=url))
    assert (
        json.loads(run("copy-from-database", url=url, target=tmp_path)) == copy_summary
    )
    for original_df, copied_df in zip(
        read_core_tables(spark, odd_folder), read_core_tables(spark, str(tmp_path))
    ):
        assert collect_sorted(copied_df, *original_df.columns) == collect_sorted(
            original_df
        )
    assert run("query", name="churn_by_channel", tables=url) == run(
        "query", name="churn_by_channel", tables=odd_folder
    )
