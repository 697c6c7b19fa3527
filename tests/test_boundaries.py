"""Test queries with synthetic rows on and just past each boundary. Expected results were calculated by hand."""

import math
from decimal import Decimal

import pytest

from cohortline.plans.catalog import QUERIES
from tests.helpers import (
    assert_rows_equal,
    parse_ts,
    parse_date,
    collect_sorted,
    write_table_folder,
)

DECEMBER_1 = parse_date("2023-12-01")
JANUARY, FEBRUARY, MARCH, APRIL = (
    parse_date(f"2024-0{month}-01") for month in (1, 2, 3, 4)
)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, *columns, **tables: collect_sorted(
        QUERIES[name](spark, write_table_folder(tmp_path, **tables)), *columns
    )


def make_transaction(
    member, transaction_date, expiry_date=None, amount="9.00", delivered_on="2025-01-01"
):
    return member, 30, amount, transaction_date, expiry_date, delivered_on


def make_subscription(start_ts, cancel_ts=None, plan="30", user=None):
    return 0, user, start_ts, plan, None, cancel_ts


def test_membership_spells_merge_gaps_of_up_to_30_days(query):
    payments = [
        make_transaction("a", "20240101", "20240301"),
        make_transaction("a", "20240105", "20240106"),
        make_transaction("a", "20240331", "20240430"),
        make_transaction("a", "20240331", "20240430", amount="1.00"),
        make_transaction("a", "20240531", "20240630"),
        make_transaction("A", "20240101", "20240101"),
        make_transaction(None, "20240101", "20240201"),
    ]
    assert query("membership_spells", raw_transactions=payments) == [
        ("a", 1, JANUARY, parse_date("2024-04-30"), 3),
        ("a", 2, parse_date("2024-05-31"), parse_date("2024-06-30"), 1),
    ]


def test_renewal_is_evaluated_30_days_after_expiry(query):
    payments = [
        *(
            make_transaction(member, "20240101", "20240131")
            for member in ("on time", "on time", "late", "early")
        ),
        make_transaction("on time", "20240301", "20240401"),
        make_transaction("late", "20240302", "20240402"),
        make_transaction("early", "20231201", "20250101"),
        make_transaction(None, "20240501"),
    ]
    assert_rows_equal(
        query("renewal_rate_by_month", raw_transactions=payments),
        [(JANUARY, 3, 2, 2 / 3), (APRIL, 1, 0, 0.0)],
    )


def test_revenue_deduplicates_redelivered_payments_and_subtracts_refunds(query):
    payments = [
        make_transaction("a", "20231231", amount="10.00"),
        make_transaction("a", "20231231", amount="10.00", delivered_on="2025-02-02"),
        make_transaction("a", "20240201", amount="-4.00"),
        make_transaction("b", "20240229", amount="0.00"),
        make_transaction("b", "20240301", amount=None),
        make_transaction("B", "20240301"),
    ]
    users = [
        (1, "2024-01-31 23:59:59"),
        (2, "2024-01-01"),
        (3, "2024-01-05"),
        (4, "2024-01-05"),
    ]
    assert query(
        "cohort_revenue",
        raw_transactions=payments,
        app_users=users,
        id_map=[("a", 1), ("b", 2)],
    ) == [
        (JANUARY, -1, 1, 10, 10, 2.5),
        (JANUARY, 1, 0, -4, 6, 1.5),
    ]


def test_survival_counts_whole_days_and_keeps_active_subscriptions_at_risk(query):
    subscriptions = [
        make_subscription("2024-01-01 12:00:00", "2024-01-02 11:59:59"),
        make_subscription("2024-01-01 12:00:00", "2024-01-02 12:00:00"),
        make_subscription("2024-01-09"),
        make_subscription("2024-01-07", "2024-01-10"),
        make_subscription("2024-01-05", "2024-01-04"),
        make_subscription("2024-01-10", plan=None),
    ]
    expected = [
        ("30", 0, 4, 1, 0, 0.75),
        ("30", 1, 3, 1, 1, 0.5),
        ("30", 3, 1, 1, 0, 0),
        ("unknown", 0, 1, 0, 1, 1),
    ]
    assert_rows_equal(
        query("churn_survival_by_plan", subscriptions=subscriptions), expected
    )


def test_subscriber_movement_assigns_midnight_cancellation_to_new_month(query):
    subscriptions = [
        make_subscription("2024-01-31 23:59:59", "2024-03-01"),
        make_subscription("2024-01-10"),
        make_subscription("2024-03-01", "2024-03-01"),
        make_subscription("2024-06-01", "2024-05-01"),
    ]
    assert query("monthly_subscriber_movement", subscriptions=subscriptions) == [
        (JANUARY, 0, 2, 0, 2, None),
        (FEBRUARY, 2, 0, 0, 2, 0.0),
        (MARCH, 2, 1, 2, 1, 0.5),
    ]


def test_session_is_closed_only_by_next_event_on_same_device(query):
    session_events = [
        ("00", "end", None),
        ("00", "start", None),
        ("00", "start", None),
        ("01", "start", "tv"),
    ]
    session_events += [
        ("02", "end", None),
        ("03", "start", "tv"),
        ("04.25", "end", "tv"),
        ("05", "end", "tv"),
    ]
    events = [
        (0, 1, f"2024-01-01 00:00:{second}", f"session_{kind}", device)
        for second, kind, device in session_events
    ]
    assert query(
        "session_lengths", "device", "start_ts", "length_secs", app_events=events
    ) == [
        (None, parse_ts("2024-01-01 00:00:00"), 0.0),
        ("tv", parse_ts("2024-01-01 00:00:01"), None),
        ("tv", parse_ts("2024-01-01 00:00:03"), 1.25),
    ]


def test_win_back_requires_complete_and_inactive_month_two(query):
    users = [
        (1, "2024-01-31"),
        (2, "2024-01-01"),
        (3, "2024-02-01"),
        (4, "2024-01-01"),
        (5, "2024-01-01"),
    ]
    activity_by_user = {
        1: ["2024-01-31", "2024-02-29", "2024-02-29 23:59:59", "2024-04-01"],
        2: ["2024-01-01", "2024-03-01"],
        3: ["2024-02-01"],
        4: ["2023-12-31"],
        5: ["2024-01-01"],
    }
    events = [
        (0, user, time, "session_start")
        for user, times in activity_by_user.items()
        for time in times
    ]
    assert query(
        "win_back_candidates",
        app_users=users,
        app_events=[*events, (0, 5, "2024-03-05", "cancel")],
    ) == [
        (1, JANUARY, 2, parse_ts("2024-02-29 23:59:59"), parse_ts("2024-04-01")),
        (5, JANUARY, 1, parse_ts("2024-01-01"), None),
    ]


def test_forecast_applies_observed_state_transitions(query):
    # State transitions from January to February: paying -> paying, paying -> idle, active -> paying.
    forecast = query(
        "lifecycle_forecast",
        app_users=[(user, "2024-01-15") for user in (1, 2, 3)] + [(4, "2024-03-01")],
        app_events=[
            (0, 3, "2024-01-20", "activate"),
            (0, None, "2024-02-01", "signup"),
        ],
        subscriptions=[
            make_subscription("2024-01-15", "2024-03-01", user=1),
            make_subscription("2024-01-15", "2024-02-29 23:59:59", user=2),
            make_subscription("2024-02-01", user=3),
        ],
    )
    expected_by_month = [
        (0.0, 3 - 2 / 2**horizon, 2 / 2**horizon) for horizon in range(13)
    ]
    states = ("active", "idle", "paying")
    assert_rows_equal(
        forecast,
        [
            ("unknown", horizon, *row)
            for horizon in range(13)
            for row in zip(states, expected_by_month[horizon])
        ],
    )


def test_cohort_includes_last_microsecond_of_month(query):
    users = [(1, "2024-01-01"), (2, "2024-01-31 23:59:59.999999"), (3, "2024-02-01")]
    assert query("cohort_sizes", app_users=users) == [(JANUARY, 2), (FEBRUARY, 1)]


def test_subscription_lapses_only_if_expired_before_latest_transaction_date(query):
    payments = [
        make_transaction("a", "20240101", "20240229", "0.01"),
        make_transaction("a", "20240102", None, "0.00"),
    ]
    payments += [
        make_transaction("b", "20240101", "20240301"),
        make_transaction("unmapped", "20240301"),
    ]
    assert query(
        "transactions_to_subscriptions",
        raw_transactions=payments,
        id_map=[("a", 1), ("b", 2)],
    ) == [
        (1, parse_ts("2024-01-01"), "30", Decimal("0.01"), parse_ts("2024-02-29")),
        (2, parse_ts("2024-01-01"), "30", Decimal("9.00"), None),
    ]


def test_visit_allows_inactivity_gap_of_up_to_30_minutes(query):
    times = [
        parse_ts(f"2024-01-01 {time}")
        for time in ("10:00:00", "10:30:00", "11:00:00.000001")
    ]
    events = [(0, user, time, "signup") for user in (1, None) for time in times]
    assert query("activity_visits", app_events=events) == [
        (1, times[0], times[1], 2),
        (1, times[2], times[2], 1),
    ]


def test_retention_curve_excludes_incomplete_month(query):
    users = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-02-01")]
    events = [
        (0, user, time, "activate")
        for user, time in ((1, "2024-02-29"), (3, "2024-02-01"), (3, "2024-03-01"))
    ]
    columns = ("months_since_signup", "observed_users", "active_users")
    assert query("retention_curve", *columns, app_users=users, app_events=events) == [
        (0, 3, 1),
        (1, 2, 1),
    ]


@pytest.mark.parametrize(
    ("size", "verdicts"), [(4, ("unclear", "unclear")), (5, ("above", "below"))]
)
def test_channel_difference_is_significant_at_three_standard_errors(
    query, size, verdicts
):
    users = [(user, "2024-01-01", "ab"[user // size]) for user in range(2 * size)]
    events = [(0, user, "2024-01-08", "activate") for user in range(size)]
    actual = query(
        "channel_differences",
        "stage",
        "channel",
        "z_score",
        "verdict",
        app_users=users,
        app_events=events,
    )
    z_scores = math.sqrt(2 * size), -math.sqrt(2 * size)
    assert_rows_equal(
        actual[:2], [("activated_7d", *row) for row in zip("ab", z_scores, verdicts)]
    )
    assert actual[2:] == [
        ("subscribed_30d", channel, None, "unclear") for channel in "ab"
    ]


def test_trial_conversion_counts_payments_within_30_days_of_trial_end(query):
    payments = [
        make_transaction(member, "20231225", "20240101", "0.00")
        for member in ("in time", "late", "paid before")
    ]
    payments += [
        make_transaction("in time", "20240131"),
        make_transaction("late", "20240201"),
        make_transaction("paid before", "20231101"),
    ]
    payments += [make_transaction("undecided", "20231227", "20240103", "0.00")]
    assert query("trial_conversion", raw_transactions=payments) == [
        (DECEMBER_1, 2, 1, 0.5, 37.0)
    ]


def test_delivery_delays_report_cumulative_share_of_rows_with_valid_dates(query):
    log = [
        ("a", day, None, None, "2024-01-08")
        for day in ("20240108", "20240107", "20240107", "20240101", "bad")
    ]
    delays = query(
        "delivery_delays",
        "days_late",
        "delivered_rows",
        "share_arrived",
        raw_user_logs=log,
    )
    assert delays == [(0, 1, 0.25), (1, 2, 0.75), (7, 1, 1.0)]
