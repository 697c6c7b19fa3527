"""Tests for revenue recognition, attribution and experiment lift, using synthetic rows with hand-computed results."""

import math
from decimal import Decimal

from cohortline import schemas
from cohortline.models.nudge_experiment import estimate_nudge_lifts
from cohortline.operators import payments, revenue
from cohortline.operators.core import CoreTables
from tests.helpers import assert_rows_equal, make_df, parse_date, collect_sorted


def test_revenue_is_prorated_daily_over_paid_period(spark):
    rows = [
        # One of the three days falls in January. The duplicate delivery is ignored.
        ("a", 30, "10.00", "20240131", "20240203", "2024-02-01"),
        ("a", 30, "10.00", "20240131", "20240203", "2024-03-01"),
        # Half a cent rounds away from zero.
        (None, 7, "-0.01", "20240331", "20240402"),
        # The latest payment; its expiry date is not after its transaction date.
        ("b", 30, "5.00", "20240430", "19700101"),
        # 30 of the 100 days have elapsed by the end of the reporting period.
        ("c", None, "1.00", "20240401", "20240710"),
        ("d", 90, None, "20241201", "20250301"),
        ("d", 90, "9.00", "2024-12-01", "20250301"),
    ]
    expected = [
        (None, "2024-04-01", "1.00", "0.30", "0.70"),
        (7, "2024-03-01", "-0.01", "-0.01", "0"),
        (7, "2024-04-01", "0", "0", "0"),
        (30, "2024-01-01", "10.00", "3.33", "6.67"),
        (30, "2024-02-01", "0", "6.67", "0"),
        (30, "2024-03-01", "0", "0", "0"),
        (30, "2024-04-01", "5.00", "5.00", "0"),
    ]
    result = revenue.earned_revenue(make_df(spark, schemas.PAYMENTS, rows))
    assert collect_sorted(result) == [
        (plan, parse_date(month), *map(Decimal, amounts))
        for plan, month, *amounts in expected
    ]


def test_payments_are_combined_for_members_with_same_user_id(spark):
    rows = [
        ("a", 7, "1", "20240101", "20240108"),
        ("b", 30, "9", "20240201", "20240302"),
    ]
    payments_df = make_df(spark, schemas.PAYMENTS, rows)
    id_map = make_df(spark, schemas.ID_MAP, [("a", 1), ("b", 1)])
    assert collect_sorted(payments.last_paid_periods(payments_df, id_map)) == [
        (1, parse_date("2024-03-02"), 30, 9, None)
    ]


def test_attribution_splits_ties_and_uses_inclusive_lookback_window(spark):
    touchpoints = [
        ("2024-01-01 23:59:59", "too early"),
        ("2024-01-02", "mail"),
        ("2024-01-02", "mail"),
        ("2024-01-02", None),
        ("2024-01-02", "unknown"),
        ("2024-01-20", "push"),
        ("2024-02-01", "push"),
        ("2024-02-01 00:00:01", "too late"),
    ]
    events = [
        (event_id, 1, ts, "session_start", None, source)
        for event_id, (ts, source) in enumerate(touchpoints)
    ]
    subscriptions = [
        (2, 1, "2024-02-01", "30", "99"),
        (1, 1, "2024-02-01", "30", "8"),
        (3, 2, "2024-02-01"),
    ]
    tables = make_df(spark, schemas.EVENTS, events), make_df(
        spark, schemas.SUBSCRIPTIONS, subscriptions
    )
    assert collect_sorted(revenue.conversion_attribution(*tables)) == [
        ("first", None, 1, 1.0, 0.0),
        ("first", "mail", 1, 0.5, 4.0),
        ("first", "unknown", 1, 0.5, 4.0),
        ("last", None, 1, 1.0, 0.0),
        ("last", "push", 1, 1.0, 8.0),
        ("linear", None, 1, 1.0, 0.0),
        ("linear", "mail", 1, 0.25, 2.0),
        ("linear", "push", 1, 0.5, 4.0),
        ("linear", "unknown", 1, 0.25, 2.0),
    ]


def test_lifts_require_control_group_and_closed_observation_window(spark):
    users = [
        (user_id, "2024-01-01", "ads" if user_id < 6 else None)
        for user_id in range(1, 8)
    ]
    arms = [
        (1, "control"),
        (2, "control"),
        (3, "push"),
        (4, "push"),
        (5, "push"),
        (6, "push"),
        (7, None),
    ]
    # Only the activation window has closed. User 5 paid within that window.
    events = [(user_id, user_id, "2024-01-08", "activate") for user_id in (1, 3, 4, 5)]
    tables = CoreTables(
        make_df(spark, schemas.USERS, users),
        make_df(spark, schemas.EVENTS, events),
        make_df(spark, schemas.SUBSCRIPTIONS, [(1, 5, "2024-01-02")]),
    )
    assignments = make_df(spark, schemas.NUDGE_ARMS, arms)
    overall_margin = 1.96 * math.sqrt(2 / 27 + 1 / 8)
    ads_margin = 1.96 * math.sqrt(1 / 8)
    expected = [
        ("activation", "control", None, 2, 1, 0.5, None, None, None),
        ("activation", "control", "ads", 2, 1, 0.5, None, None, None),
        (
            "activation",
            "push",
            None,
            3,
            2,
            2 / 3,
            1 / 6,
            1 / 6 - overall_margin,
            1 / 6 + overall_margin,
        ),
        (
            "activation",
            "push",
            "ads",
            2,
            2,
            1.0,
            0.5,
            0.5 - ads_margin,
            0.5 + ads_margin,
        ),
        ("activation", "push", "unknown", 1, 0, 0.0, None, None, None),
    ]
    assert_rows_equal(
        collect_sorted(estimate_nudge_lifts(tables, assignments)), expected
    )
    all_user_lifts = estimate_nudge_lifts(tables, assignments, with_early_payers=True)
    assert collect_sorted(
        all_user_lifts.filter("arm = 'push' AND channel IS NULL"), "users", "hits"
    ) == [(4, 3)]
