"""Tests for the reports, using six users with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.operators import churn, funnel, retention
from cohortline.operators.core import CoreTables
from tests.helpers import make_df, parse_date, collect_sorted

JANUARY, FEBRUARY, MARCH, APRIL = (
    parse_date(f"2024-0{month}-01") for month in (1, 2, 3, 4)
)

# User 1 meets both deadlines exactly and user 2 misses them by one second. User 3 activates and user 5 subscribes
# before signing up. User 4 starts two subscriptions at the same time without activating. User 6 has no activity.
USERS = [
    (1, "2024-01-10", "Ads", "US", "iOS"),
    (2, "2024-01-31 10:00:00", "Ads", "DE", "Web"),
    (3, "2024-01-15"),
    (4, "2024-02-01", "SEO", "US", "Android"),
    (5, "2024-02-29", "unknown", "KZ", "Web"),
    (6, "2024-02-10", "SEO", "CA", "iOS"),
]
EVENTS = [
    (1, 1, "2024-01-17", "activate"),
    (2, 1, "2024-01-20", "session_start"),
    (3, 1, "2024-02-05", "session_start"),
    (4, 1, "2024-02-05", "session_start"),
    (5, 2, "2024-02-07 10:00:01", "activate"),
    (6, 2, "2025-01-31", "session_start"),
    (7, 2, "2025-02-01", "session_start"),
    (8, 3, "2023-12-31", "activate"),
    (9, 4, "2024-02-01", "signup"),
    (10, 4, "2024-03-02", "subscribe"),
    (11, 5, "2024-03-01", "session_start"),
    (12, 5, "2024-04-01", "cancel"),
]
SUBSCRIPTIONS = [
    (1, 1, "2024-02-09", "30", "9.99", "2024-03-09"),
    (2, 1, "2024-04-01", "90", "24.99"),
    (3, 2, "2024-03-01 10:00:01", "30", "10.00"),
    (4, 4, "2024-03-02", "7", None, "2024-03-09"),
    (5, 4, "2024-03-02", "365", "99.00"),
    (6, 5, "2024-02-01", None, "5.00", "2024-04-01"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return CoreTables(
        make_df(spark, schemas.USERS, USERS),
        make_df(spark, schemas.EVENTS, EVENTS),
        make_df(spark, schemas.SUBSCRIPTIONS, SUBSCRIPTIONS),
    )


def test_funnel(tables):
    assert funnel.conversion_funnel(tables).collect() == [(6, 2, 3)]
    assert funnel.funnel_by(tables).collect() == [
        ("Ads", 2, 1, 1, 50.0, 50.0),
        ("SEO", 2, 0, 1, 0.0, 50.0),
        ("unknown", 2, 1, 1, 50.0, 50.0),
    ]


def test_first_plan_and_price_come_from_same_row(tables):
    expected = [("30", 2, 1, 10.0), ("7", 1, 1, None), ("unknown", 3, 1, 5.0)]
    assert funnel.funnel_by_first_plan(tables).collect() == expected


def test_subscriber_without_activation_counts_in_signup_step(tables):
    expected = [("Signup", 4, 66.67), ("Activated", 1, 16.67), ("Subscribed", 1, 16.67)]
    assert funnel.funnel_step_share(tables).collect() == expected


def test_ordered_funnel_ignores_activity_before_signup(tables):
    assert collect_sorted(funnel.ordered_funnel(tables)) == [
        (JANUARY, 3, 1, 1),
        (FEBRUARY, 3, 0, 0),
    ]


def test_funnel_supports_custom_deadlines_and_dimensions(tables):
    report = funnel.funnel_by(
        tables, ["signup_month", "device"], funnel.FunnelDeadlines(8, 31)
    )
    assert report.columns[3:] == [
        "activated_8d",
        "subscribed_31d",
        "act_rate_8d_pct",
        "sub_rate_31d_pct",
    ]
    assert (JANUARY, "Web", 1, 1, 1, 100.0, 100.0) in report.collect()


def test_retention(tables):
    assert retention.cohort_retention(tables).collect() == [
        (JANUARY, -1, 1, 33.33),
        (JANUARY, 0, 1, 33.33),
        (JANUARY, 1, 2, 66.67),
        (JANUARY, 12, 1, 33.33),
        (JANUARY, 13, 1, 33.33),
        (FEBRUARY, 1, 2, 66.67),
    ]
    assert retention.retention_by(tables).collect() == [
        (JANUARY, "Ads", 0, 1, 50.0),
        (JANUARY, "Ads", 1, 2, 100.0),
        (JANUARY, "Ads", 12, 1, 50.0),
        (FEBRUARY, "SEO", 1, 1, 50.0),
        (FEBRUARY, "unknown", 1, 1, 100.0),
    ]


def test_retention_matrix_has_one_column_per_observed_month_offset(tables):
    matrix = retention.retention_matrix(retention.retention_counts(tables))
    assert matrix.columns == ["signup_month", "m_neg1", "m0", "m1", "m12", "m13"]
    assert collect_sorted(matrix) == [
        (JANUARY, 33.3, 33.3, 66.7, 33.3, 33.3),
        (FEBRUARY, None, None, 66.7, None, None),
    ]


def test_churn(tables):
    assert churn.churn_by_month(tables.subscriptions).collect() == [
        (FEBRUARY, 1.0),
        (MARCH, 1 / 3),
        (APRIL, 0.0),
    ]
    assert churn.churn_trend(tables.subscriptions, min_subs=3).collect() == [
        (MARCH, 3, 1 / 3)
    ]
    assert churn.churn_by(tables.subscriptions, ["plan_days"]).collect() == [
        ("30", 2, 1, 50.0),
        ("365", 1, 0, 0.0),
        ("7", 1, 1, 100.0),
        ("90", 1, 0, 0.0),
        ("unknown", 1, 1, 100.0),
    ]
    by_channel = churn.churn_by(tables.subscriptions, ["channel"], tables.users)
    assert by_channel.collect() == [
        ("Ads", 3, 1, 33.33),
        ("SEO", 2, 1, 50.0),
        ("unknown", 1, 1, 100.0),
    ]


def test_churn_by_user_dimension_requires_users_table(tables):
    with pytest.raises(ValueError, match="needs the users table"):
        churn.churn_by(tables.subscriptions, ["country"])


def test_funnel_supports_string_ids_and_numeric_dimensions(tables):
    users, events, subscriptions = (
        df.withColumn("user_id", F.concat(F.lit("u"), "user_id")) for df in tables
    )
    users = users.withColumn("channel", F.length("channel").cast("long"))
    retyped = CoreTables(
        users, events, subscriptions.withColumn("plan", F.col("plan").cast("int"))
    )
    assert collect_sorted(funnel.funnel_by(retyped), "channel", "subscribed_30d") == [
        ("3", 2),
        ("7", 1),
        ("unknown", 0),
    ]
    assert collect_sorted(funnel.funnel_by_first_plan(retyped)) == collect_sorted(
        funnel.funnel_by_first_plan(tables)
    )
