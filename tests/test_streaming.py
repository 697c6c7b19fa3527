"""Tests that compare streaming results with their batch equivalents.

The edge-case tables are shuffled and delivered in three batches. The stream is restarted for every
batch, and during the second one also after each of its writes.
"""

import csv
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortline.functions.dates import month_start, add_days
from cohortline.jobs.adoption import adopt_tables
from cohortline.jobs.maintenance import compact_table
from cohortline.operators import funnel, retention, screening, sessions
from cohortline.operators.listening import filter_dated_sessions, valid_total_secs
from cohortline.operators.payments import summarize_member_payments
from cohortline.sources.folder import SCHEMAS, read_core_tables, read_table
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming import events, listening, onboarding, payments
from cohortline.streaming.runtime import Feed
from tests.helpers import (
    make_arrow_table,
    parse_ts,
    make_df,
    parse_date,
    collect_sorted,
    total_shuffle_write_bytes,
    write_text,
)
from tests.odd_tables import generate_edge_case_tables

STORED_TABLES = ("app_users", "app_events", "subscriptions")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new file in a table's stream source directory."""

    def write_source_file(table_name, rows):
        source_dir = tmp_path / table_name
        source_dir.mkdir(exist_ok=True)
        file_path = source_dir / f"file-{len(list(source_dir.iterdir()))}"
        if table_name in STORED_TABLES:
            pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
            return Feed(str(source_dir), "parquet")
        with file_path.open("w", newline="", encoding="utf-8") as csv_file:
            csv.writer(csv_file, lineterminator="\n").writerows(
                [SCHEMAS[table_name].names, *rows]
            )
        return Feed(str(source_dir), multiline=True)

    return write_source_file


@pytest.fixture
def replay(warehouse, deliver, with_stops):
    def run(stream, *table_names):
        tables = {
            name: random.Random(name).sample(rows, len(rows))
            for name, rows in generate_edge_case_tables().items()
        }
        for batch_index in range(3):
            sources = [
                deliver(name, tables[name][batch_index::3]) for name in table_names
            ]
            if batch_index == 1:
                with_stops(lambda: stream(*sources, warehouse).awaitTermination())
            else:
                stream(*sources, warehouse).awaitTermination()

    return run


def test_retention_matches_batch(spark, odd_folder, warehouse, replay):
    adopt_tables(spark, odd_folder, warehouse.root, "users")
    replay(events.track_retention, "app_events")
    expected_df = retention.cohort_retention(read_core_tables(spark, odd_folder))
    assert collect_sorted(
        events.live_retention_table(warehouse).read()
    ) == collect_sorted(expected_df)


def test_retention_counts_late_arriving_users(spark, warehouse, deliver):
    for user_id, active_user_ids in ((1, [1, 2]), (2, [1])):
        warehouse.users.append(
            make_df(spark, SCHEMAS["app_users"], [(user_id, "2024-01-01")])
        )
        source = deliver(
            "app_events",
            [(0, user, "2024-01-02", "activate") for user in active_user_ids],
        )
        events.track_retention(source, warehouse).awaitTermination()
    assert collect_sorted(events.live_retention_table(warehouse).read()) == [
        (parse_date("2024-01-01"), 0, 2, 100.0)
    ]


@pytest.mark.parametrize(
    ("stream", "names"),
    [
        (events.track_retention, ["app_events"]),
        (events.track_visits, ["app_events"]),
        (onboarding.track_funnel, STORED_TABLES),
        (onboarding.track_missed_activations, STORED_TABLES[:2]),
    ],
)
def test_micro_batch_shuffle_does_not_grow_with_history(
    spark, tmp_path, deliver, configure, stream, names
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def write_batch(user_ids, day):
        event_types = ("session_start", "activate")
        rows_by_table = {
            "app_users": [(user, "2024-01-01") for user in user_ids if user % 2],
            "app_events": [
                (0, user, f"2024-01-0{day}", event_type)
                for user in user_ids
                for event_type in event_types[:day]
            ],
            "subscriptions": [(0, user, f"2024-01-0{day}") for user in user_ids],
        }
        return [deliver(name, rows_by_table[name]) for name in names]

    shuffle_bytes = []
    for run, historical_user_ids in enumerate([range(20), range(20_000)]):
        warehouse = Warehouse(spark, tmp_path / f"warehouse-{run}")
        warehouse.users.append(
            make_df(
                spark,
                SCHEMAS["app_users"],
                [(user, "2024-01-01") for user in historical_user_ids],
            )
        )
        run_glob = f"file-[{2 * run}{2 * run + 1}]"
        for user_ids, day in ((historical_user_ids, 1), (range(10), 2)):
            sources = [
                Feed(f"{source.path}/{run_glob}", "parquet")
                for source in write_batch(user_ids, day)
            ]
            bytes_before = total_shuffle_write_bytes(spark)
            stream(*sources, warehouse).awaitTermination()
        shuffle_bytes.append(total_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] <= 1.05 * shuffle_bytes[0]


def test_buffered_sessions_are_evicted_when_user_arrives(warehouse, deliver):
    session_source = deliver(
        "app_events",
        [(0, user, "2024-01-02", "session_start") for user in (1, 1, 1, 2)],
    )
    for user_rows, buffered_count in (([], 4), ([(1, "2024-01-01")], 1)):
        onboarding.track_missed_activations(
            deliver("app_users", user_rows), session_source, warehouse
        ).awaitTermination()
        assert onboarding.early_sessions(warehouse).read().count() == buffered_count


def test_visits_match_batch(spark, odd_folder, warehouse, replay):
    replay(events.track_visits, "app_events")
    expected_df = sessions.sessionize_visits(
        read_table(spark, odd_folder, "app_events")
    )
    assert collect_sorted(events.visits(warehouse).read()) == collect_sorted(
        expected_df
    )


def test_late_event_merges_visits_across_months(warehouse, deliver):
    for timestamps in (
        ["2024-01-31 23:40:00", "2024-02-01 00:40:00"],
        ["2024-02-01 00:10:00"],
    ):
        source = deliver(
            "app_events", [(hash(ts), 1, ts, "signup") for ts in timestamps]
        )
        events.track_visits(source, warehouse).awaitTermination()
        compact_table(warehouse.spark, warehouse.root, "visits")
    assert collect_sorted(events.visits(warehouse).read()) == [
        (1, parse_ts("2024-01-31 23:40:00"), parse_ts("2024-02-01 00:40:00"), 3)
    ]


def test_monthly_listening_matches_batch(spark, odd_folder, warehouse, replay):
    replay(listening.track_monthly_listening, "raw_user_logs")
    log_df = filter_dated_sessions(read_table(spark, odd_folder, "raw_user_logs"))
    expected_df = log_df.groupBy("msno", month_start("day")).agg(
        F.count("*"), F.min("day"), F.max("day")
    )
    assert collect_sorted(
        listening.monthly_listening(warehouse).read()
    ) == collect_sorted(expected_df)


def test_daily_listeners_match_batch(spark, odd_folder, warehouse, replay):
    replay(listening.track_daily_listeners, "raw_user_logs")
    log_df = filter_dated_sessions(read_table(spark, odd_folder, "raw_user_logs"))
    is_on_time = F.col("delivered_on") <= F.date_add("day", 7)
    expected_df = log_df.groupBy("day").agg(
        F.count_if(is_on_time),
        F.count_distinct(F.when(is_on_time, F.col("msno"))),
        F.zeroifnull(F.sum(F.when(is_on_time, valid_total_secs()))),
        F.count_if(~is_on_time),
    )
    assert collect_sorted(
        listening.daily_totals_table(warehouse).read()
    ) == collect_sorted(expected_df)
    assert collect_sorted(listening.late_log_rows(warehouse).read()) == collect_sorted(
        log_df.filter(~is_on_time).drop("day")
    )


def test_listener_shuffle_and_state_size_are_similar_for_month_and_day(
    spark, tmp_path, deliver
):
    # The member keys are synthetic.
    members = [random.Random(seed).randbytes(22).hex() for seed in range(4_000)]
    shuffle_bytes = []
    for run, days in enumerate([[31], range(1, 32)]):
        warehouse = Warehouse(spark, tmp_path / f"warehouse-{run}")
        log_rows = [
            (member, f"202401{day:02}", "radio", 2, f"2024-01-{day:02}")
            for day in days
            for member in members
        ]
        source = Feed(
            f"{deliver('raw_user_logs', log_rows).path}/*-{run}", multiline=True
        )
        bytes_before = total_shuffle_write_bytes(spark)
        listening.track_daily_listeners(source, warehouse).awaitTermination()
        shuffle_bytes.append(total_shuffle_write_bytes(spark) - bytes_before)
        expected = [
            (parse_date(f"2024-01-{day:02}"), 4_000, 4_000, 8_000, 0) for day in days
        ]
        assert (
            collect_sorted(listening.daily_totals_table(warehouse).read()) == expected
        )
    assert 0 < shuffle_bytes[1] <= 1.1 * shuffle_bytes[0]
    assert listening.counted_listeners(warehouse).read().count() == 4_000


def test_listeners_are_deduplicated_per_day_across_state_formats(
    spark, warehouse, deliver
):
    per_day_state_df = make_df(
        spark, "listen_day date, msno string", [("2024-01-30", "a")]
    )
    warehouse.table(
        "counted_listeners", per_day_state_df.schema, monthly_by="listen_day"
    ).append(per_day_state_df)
    totals_table = listening.daily_totals_table(warehouse)
    totals_table.append(
        make_df(spark, totals_table.schema, [("2024-01-30", 1, 1, 5, 0)])
    )
    for days in (
        ["20240128", "20240130", "20240131"],
        ["20240101", "20240128", "20240129", "20240201"],
        ["20240131"],
    ):
        source = deliver(
            "raw_user_logs", [("a", day, "radio", 5, "2024-02-02") for day in days]
        )
        listening.track_daily_listeners(source, warehouse).awaitTermination()
    assert collect_sorted(totals_table.read()) == [
        (parse_date("2024-01-01"), 0, 0, 0, 1),
        (parse_date("2024-01-28"), 2, 1, 10, 0),
        (parse_date("2024-01-29"), 1, 1, 5, 0),
        (parse_date("2024-01-30"), 2, 1, 10, 0),
        (parse_date("2024-01-31"), 2, 1, 10, 0),
        (parse_date("2024-02-01"), 1, 1, 5, 0),
    ]


def test_subscriptions_match_batch(spark, odd_folder, warehouse, replay):
    adopt_tables(spark, odd_folder, warehouse.root, "id_map")
    replay(payments.track_subscriptions, "raw_transactions")
    summary_df = summarize_member_payments(
        read_table(spark, odd_folder, "raw_transactions")
    ).drop("last_paid_on")
    expected_df = warehouse.id_map.read().join(summary_df, "msno")
    expected_df = expected_df.withColumn(
        "last_expiry", F.col("last_expiry").cast("timestamp_ntz")
    )
    assert collect_sorted(
        payments.live_subscriptions(warehouse).read()
    ) == collect_sorted(expected_df)


def test_funnel_matches_batch(spark, odd_folder, warehouse, replay):
    replay(onboarding.track_funnel, *STORED_TABLES)
    funnel_table = onboarding.live_funnel_table(warehouse)
    expected_df = funnel.funnel_by(read_core_tables(spark, odd_folder))
    assert collect_sorted(funnel_table.read()) == collect_sorted(
        expected_df, *funnel_table.schema.names
    )
    assert funnel_table.manifest.version == 3


def test_missed_activations_match_batch(spark, odd_folder, warehouse, replay):
    replay(onboarding.track_missed_activations, "app_users", "app_events")
    users_df, events_df, _ = read_core_tables(spark, odd_folder)
    is_within_deadline = F.col("event_ts") <= F.col("deadline")
    event_types = ("session_start", "activate")
    expected_df = (
        users_df.select("user_id", add_days("signup_ts", 7).alias("deadline"))
        .filter(F.col("deadline") < events_df.agg(F.max("event_ts")).scalar())
        .join(events_df, "user_id", "left")
        .groupBy("user_id", "deadline")
        .agg(
            *[
                F.count_if(
                    is_within_deadline & (F.col("event_type") == event_type)
                ).alias(event_type)
                for event_type in event_types
            ]
        )
        .filter("activate = 0")
        .drop("activate")
    )
    assert collect_sorted(
        onboarding.missed_activations(warehouse).read()
    ) == collect_sorted(expected_df)


def test_flags_are_set_by_event_time_and_retracted_by_late_activations(
    warehouse, deliver
):
    user_source = deliver("app_users", [(1, "2024-01-01")])

    def ingest_and_collect_flags(*event):
        onboarding.track_missed_activations(
            user_source, deliver("app_events", [event]), warehouse
        ).awaitTermination()
        return collect_sorted(onboarding.missed_activations(warehouse).read())

    assert ingest_and_collect_flags(1, 1, "2024-01-08", "session_start") == []
    assert ingest_and_collect_flags(
        2, None, "2024-01-08 00:00:00.000001", "signup"
    ) == [(1, parse_ts("2024-01-08"), 1)]
    assert ingest_and_collect_flags(3, 1, "2024-01-08", "activate") == []


def test_header_mismatch_fails_stream(warehouse, tmp_path):
    write_text(
        tmp_path / "log/turned.csv",
        "date,msno,source_system_tab,total_secs,delivered_on",
        "20240101,a,,,",
    )
    with pytest.raises(StreamingQueryException, match="turned.csv"):
        listening.track_monthly_listening(
            Feed(f"{tmp_path}/log"), warehouse
        ).awaitTermination()


def test_source_accepts_custom_header(spark, odd_folder, warehouse, tmp_path):
    adopt_tables(spark, odd_folder, warehouse.root, "users", "id_map")
    member, user_id = generate_edge_case_tables()["id_map"][0]
    header = "first_activity_date,build,msno"
    write_text(tmp_path / "legacy/first.csv", header, f"20240101,7,{member}")
    events.ingest_events(
        Feed(f"{tmp_path}/legacy", header=header), warehouse
    ).awaitTermination()
    stored_events = collect_sorted(warehouse.events.read(), *screening.EVENT_DEDUP_KEY)
    assert stored_events == [
        (user_id, parse_ts("2024-01-01"), "activate", None, "logs_agg")
    ]
