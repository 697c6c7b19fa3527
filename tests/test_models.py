"""Tests that validate the models against brute-force fits, known effects and held-out outcomes."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline import schemas
from cohortline.functions.parsing import parse_day
from cohortline.models.activation_effect import estimate_activation_effects
from cohortline.models.churn_drivers import FACTORS, estimate_odds_ratios
from cohortline.models.conversion import score_conversions
from cohortline.models.lifetime import fit_lifetimes
from cohortline.models.logistic import fit_logistic
from cohortline.models.member_value import forecast_value
from cohortline.models.renewal import score_renewals
from cohortline.models.segments import segment_listeners
from cohortline.operators.core import CoreTables
from cohortline.plans import forecasts
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_core_tables, read_table
from tests.helpers import (
    assert_rows_equal,
    make_df,
    in_order,
    collect_sorted,
    run_reference_sql,
    write_table_folder,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return (
        odd_folder
        if request.param == "odd"
        else str(request.getfixturevalue("data_dir") / "sf0.01")
    )


@pytest.fixture
def large_folder(data_dir):
    return str(data_dir / "sf0.1")


def fetch_reference_rows(folder, query):
    return in_order(run_reference_sql(folder, query).fetchall())


def pairwise_auc(labels_and_scores):
    labels, scores = np.array(labels_and_scores).T
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_weibull_brute_force(days, cancelled):
    log_days = np.log(days / days.max())
    low, high = 1e-3, 1e12
    for _ in range(200):
        shape = math.sqrt(low * high)
        gradient_positive = 1 / shape + log_days[cancelled].mean() > np.average(
            log_days, weights=np.exp(shape * log_days)
        )
        low, high = (shape, high) if gradient_positive else (low, shape)
    scale = days.max() * (np.exp(shape * log_days).sum() / cancelled.sum()) ** (
        1 / shape
    )
    return shape, scale, scale * math.log(2) ** (1 / shape)


def test_lifetime_fit_matches_brute_force_fit(spark, folder):
    durations_by_plan = fetch_reference_rows(
        folder,
        """SELECT coalesce(plan, 'unknown'), list(days), list(cancel_ts IS NOT NULL)
           FROM (SELECT *, date_diff('microsecond', start_ts, coalesce(cancel_ts,
                           max(greatest(start_ts, cancel_ts)) OVER ())) / 86400e6 AS days FROM subscriptions)
           WHERE days > 0 GROUP BY 1""",
    )
    fits = collect_sorted(forecasts.subscription_lifetime_fit(spark, folder))
    assert [fit[:3] for fit in fits] == [
        (plan, len(days), sum(cancelled)) for plan, days, cancelled in durations_by_plan
    ]
    for fit, (_, days, cancelled) in zip(fits, durations_by_plan):
        days, cancelled = np.array(days), np.array(cancelled)
        can_fit = len(set(days[cancelled])) >= 10
        assert fit[3:] == (
            pytest.approx(fit_weibull_brute_force(days, cancelled), rel=1e-7)
            if can_fit
            else (None,) * 3
        )


def test_lifetime_fit_handles_extreme_weibull_shapes(spark):
    rng = np.random.default_rng(1)
    start = datetime(2000, 1, 1)
    durations_us = {
        str(shape): (rng.weibull(shape, 500) * 2e11).astype(int) + 1
        for shape in (0.3, 1e6)
    }
    rows = [
        (0, None, start, plan, None, start + timedelta(microseconds=int(duration)))
        for plan, durations in durations_us.items()
        for duration in durations
    ]
    for plan, _, _, *fit in fit_lifetimes(
        make_df(spark, schemas.SUBSCRIPTIONS, rows)
    ).collect():
        assert fit == pytest.approx(
            fit_weibull_brute_force(durations_us[plan] / 86400e6, np.full(500, True)),
            rel=1e-6,
        )
        assert fit[0] == pytest.approx(float(plan), rel=0.1)


def assert_drivers_are_optimal(spark, folder):
    rows = fetch_reference_rows(
        folder,
        f"""SELECT coalesce(plan, 'unknown'), channel, device, year(start_ts)::VARCHAR, cancel_ts IS NOT NULL
            FROM subscriptions JOIN {sql.USERS} USING (user_id)""",
    )
    levels = sorted({level for row in rows for level in zip(FACTORS, row)})
    features = np.array(
        [[level in zip(FACTORS, row) for level in levels] + [True] for row in rows],
        float,
    )
    cancelled = np.array([row[-1] for row in rows], float)
    ridge = np.diag([0.001 * len(rows)] * len(levels) + [0])
    weights = np.zeros(len(levels) + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - cancelled) + ridge @ weights
        )

    result = collect_sorted(forecasts.churn_drivers(spark, folder))
    counts = zip(levels, features.sum(axis=0), cancelled @ features)
    assert [row[:4] for row in result] == [
        (*level, subs, churned) for level, subs, churned in counts
    ]
    assert [row[4] for row in result] == pytest.approx(np.exp(weights[:-1]), rel=1e-9)


def test_churn_drivers_match_newtons_method(spark, folder):
    assert_drivers_are_optimal(spark, folder)


def test_churn_drivers_stay_accurate_with_high_cardinality_factors(spark, tmp_path):
    rng = np.random.default_rng(0)
    users = [
        (user_id, "2023-01-01", f"channel {user_id % 600}", None, str(user_id % 3))
        for user_id in range(1_500)
    ]
    subscriptions = [
        (
            user_id,
            user_id,
            f"{2022 + user_id % 7}-01-01",
            str(user_id % 601),
            None,
            "2030-01-01" if cancelled else None,
        )
        for user_id, cancelled in enumerate(
            rng.random(1_500) < np.resize([0.1, 0.5, 0.8], 1_500)
        )
    ]
    assert_drivers_are_optimal(
        spark,
        write_table_folder(tmp_path, app_users=users, subscriptions=subscriptions),
    )


def test_logistic_model_handles_high_cardinality_categorical_features(spark):
    train_df = spark.range(120_000).selectExpr(
        "id AS name", "id % 2 AS side", "CAST(id % 4 = 1 AS INT) AS outcome"
    )
    probability = fit_logistic(train_df, "outcome", [], ["name", "side"]).chance()
    means = collect_sorted(train_df.groupBy("side").agg(F.avg(probability)))
    assert [mean for _, mean in means] == pytest.approx([0, 0.5], abs=0.01)


def test_odds_ratios_are_null_for_single_class_data(spark, odd_folder):
    users, _, subscriptions = read_core_tables(spark, odd_folder)
    result = estimate_odds_ratios(subscriptions.dropna(subset=["cancel_ts"]), users)
    assert set(collect_sorted(result, "odds_ratio")) == {(None,)}


def test_renewal_labels_match_reference_sql(spark, folder):
    reference_sql = f"""
        WITH known AS (
            SELECT msno, max(expiry) AS expiry, any_value(cutoff) AS cutoff
            FROM (SELECT *, (SELECT max(paid_on) - 60 FROM {sql.PAYMENTS}) AS cutoff FROM {sql.PAID_PERIODS})
            WHERE paid_on <= cutoff GROUP BY msno)
        SELECT msno, expiry, (NOT EXISTS (FROM {sql.PAID_PERIODS} p WHERE p.msno = k.msno AND p.expiry > k.expiry
                                          AND paid_on <= k.expiry + 30))::INT
        FROM known k WHERE expiry - cutoff BETWEEN 1 AND 30"""
    scored = collect_sorted(forecasts.renewal_churn_scores(spark, folder))
    assert [row[:3] for row in scored] == fetch_reference_rows(folder, reference_sql)
    assert all(0 < row[3] < 1 for row in scored)


def test_renewal_scores_beat_baseline_without_data_leakage(spark, large_folder):
    payments, log = (
        read_table(spark, large_folder, name)
        for name in ("raw_transactions", "raw_user_logs")
    )
    cutoff = date(2024, 11, 1)
    predictions, metrics = score_renewals(payments, log, cutoff)
    assert metrics["auc"] == pytest.approx(
        pairwise_auc(collect_sorted(predictions, "churned", "churn_score")), abs=1e-4
    )
    assert metrics["auc"] > metrics["baseline_auc"] + 0.05

    as_of_inputs = payments.filter(parse_day("transaction_date") <= cutoff), log.filter(
        parse_day("date") <= cutoff
    )
    as_of_predictions = score_renewals(*as_of_inputs, cutoff).predictions
    scores = dict(collect_sorted(predictions, "msno", "churn_score"))
    assert dict(
        collect_sorted(as_of_predictions, "msno", "churn_score")
    ) == pytest.approx(scores, abs=1e-6)


def test_conversion_labels_match_reference_sql(spark, folder):
    reference_sql = """
        SELECT user_id, coalesce(min(start_ts) <= signup_ts + INTERVAL 30 DAY, false)::INT
        FROM (SELECT *, max(signup_ts) OVER () AS latest FROM app_users) LEFT JOIN subscriptions USING (user_id)
        WHERE signup_ts > latest - INTERVAL 210 DAY AND signup_ts <= latest - INTERVAL 30 DAY
        GROUP BY user_id, signup_ts HAVING coalesce(min(start_ts) > signup_ts + INTERVAL 7 DAY, true)"""
    scored = collect_sorted(forecasts.conversion_scores(spark, folder))
    assert [row[:2] for row in scored] == fetch_reference_rows(folder, reference_sql)
    assert all(0 < row[2] < 1 for row in scored)


def test_conversion_scores_beat_baseline_without_data_leakage(spark, large_folder):
    tables = read_core_tables(spark, large_folder)
    predictions, metrics = score_conversions(tables)
    assert metrics["auc"] == pytest.approx(
        pairwise_auc(collect_sorted(predictions, "converted", "conversion_score")),
        abs=1e-4,
    )
    assert metrics["auc"] > metrics["baseline_auc"] + 0.02

    def filter_to_cutoff(df, ts_col):
        train_cutoff = tables.users.agg(
            F.expr("max(signup_ts) - INTERVAL 210 DAYS")
        ).scalar()
        cutoff = F.greatest(train_cutoff, F.expr("signup_ts + INTERVAL 7 DAYS"))
        return df.join(tables.users.select("user_id", "signup_ts"), "user_id").filter(
            F.col(ts_col) <= cutoff
        )

    as_of_tables = CoreTables(
        tables.users,
        filter_to_cutoff(tables.events, "event_ts"),
        filter_to_cutoff(tables.subscriptions, "start_ts"),
    )
    scores = dict(collect_sorted(predictions, "user_id", "conversion_score"))
    as_of_predictions = score_conversions(as_of_tables).predictions
    assert dict(
        collect_sorted(as_of_predictions, "user_id", "conversion_score")
    ) == pytest.approx(scores, abs=1e-6)


def test_member_amounts_match_reference_sql(spark, folder):
    reference_sql = f"""
        WITH paid AS (
            SELECT *, max(paid_on) OVER () - 180 AS cutoff
            FROM (SELECT DISTINCT * EXCLUDE (delivered_on), {sql.day("transaction_date")} AS paid_on
                  FROM raw_transactions) WHERE msno IS NOT NULL AND paid_on IS NOT NULL)
        SELECT msno, coalesce(sum(actual_amount_paid) FILTER (WHERE paid_on BETWEEN cutoff - 179 AND cutoff), 0),
               coalesce(sum(actual_amount_paid) FILTER (WHERE paid_on > cutoff), 0)
        FROM paid GROUP BY msno HAVING bool_or(paid_on <= cutoff)"""
    forecast = collect_sorted(forecasts.member_value_forecast(spark, folder))
    assert [row[:3] for row in forecast] == fetch_reference_rows(folder, reference_sql)
    assert all(row[3] >= 0 for row in forecast)


def test_member_value_beats_baseline_without_data_leakage(spark, large_folder):
    payments = read_table(spark, large_folder, "raw_transactions")
    cutoff = date(2024, 7, 4)
    predictions, metrics = forecast_value(payments, cutoff)
    baseline, actual, predicted = np.array(
        collect_sorted(predictions.drop("msno")), float
    ).T
    assert metrics["mean_error"] == pytest.approx(abs(predicted - actual).mean())
    assert metrics["mean_error"] < 0.8 * abs(baseline - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)

    as_of_predictions = forecast_value(
        payments.filter(parse_day("transaction_date") <= cutoff), cutoff
    ).predictions
    assert_rows_equal(
        collect_sorted(as_of_predictions, "msno", "predicted_amount"),
        collect_sorted(predictions, "msno", "predicted_amount"),
    )


def test_member_value_is_robust_to_outlier_account(spark, large_folder):
    payments = read_table(spark, large_folder, "raw_transactions")
    jittered_amount = F.col("actual_amount_paid") + (
        F.pmod(F.hash("msno"), F.lit(100)) / 100
    ).cast("decimal(3,2)")
    outlier_df = (
        payments.sample(0.5, seed=1)
        .withColumn("actual_amount_paid", jittered_amount)
        .withColumn("msno", F.lit("shop"))
    )
    metrics = forecast_value(payments.union(outlier_df)).quality
    assert metrics["mean_error"] < metrics["baseline_mean_error"]
    assert metrics["predicted_to_actual"] == pytest.approx(1, abs=0.15)


def min_cost_across_restarts(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segments_are_close_to_best_kmeans_clustering(spark, folder):
    features_sql = f"""
        SELECT msno, count(DISTINCT listen_day) AS days, sum(total_secs) / days,
               max(max(listen_day)) OVER () - max(listen_day)
        FROM {sql.LOG} WHERE total_secs BETWEEN 0 AND 86400 GROUP BY msno"""
    members = collect_sorted(forecasts.listener_segments(spark, folder))
    assert_rows_equal(
        [row[:4] for row in members], fetch_reference_rows(folder, features_sql)
    )

    log_features = np.log1p([row[1:4] for row in members])
    segments = np.array([row[4] for row in members])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() > 0.98
    assert (
        (points - centroids[segments]) ** 2
    ).sum() < 1.05 * min_cost_across_restarts(points)


@pytest.mark.parametrize(
    "seconds", [[60], [60, 60, 9_000], [0, 86_398, 86_399, 86_400, 86_400]]
)
def test_small_inputs_get_one_segment_per_distinct_point(spark, seconds):
    rows = [
        (str(member), "20240101", None, total_secs)
        for member, total_secs in enumerate(seconds)
    ]
    segments = collect_sorted(
        segment_listeners(make_df(spark, schemas.LISTENING_LOG, rows)), "segment"
    )
    assert sorted(set(segments)) == [(segment,) for segment in range(len(set(seconds)))]


def test_activation_effect_adjusts_for_channel_confounding(spark, odd_folder):
    """Channel confounds activation and both outcomes; the true effect is 0.1 on conversion and 0 on retention."""
    users = spark.range(40_000).selectExpr(
        "id AS user_id",
        "string(id % 2) AS channel",
        "timestamp_ntz'2023-01-01' AS signup_ts",
    )
    users = users.withColumn("activated", F.expr("rand(1) < 0.2 + 0.6 * channel"))
    users = users.withColumn(
        "paid", F.expr("rand(100) < 0.1 + 0.4 * channel + 0.1 * int(activated)")
    )
    users = users.withColumn("stayed", F.expr("rand(200) < 0.2 + 0.5 * channel"))

    def make_facts(condition, ts_col, offset_days, event_type=None):
        return users.filter(condition).selectExpr(
            "user_id",
            f"signup_ts + INTERVAL {offset_days} DAYS AS {ts_col}",
            f"'{event_type}' AS event_type",
        )

    events = make_facts("activated", "event_ts", 2, "activate").union(
        make_facts("stayed", "event_ts", 45, "session_start")
    )
    synthetic_tables = (
        users.select("user_id", "channel", "signup_ts"),
        events,
        make_facts("paid", "start_ts", 20),
    )
    edge_case_tables = read_core_tables(spark, odd_folder)
    tables = CoreTables(
        *[
            edge_case_df.unionByName(df, True)
            for edge_case_df, df in zip(edge_case_tables, synthetic_tables)
        ]
    )
    conversion, retention = estimate_activation_effects(tables).collect()
    assert conversion.raw_gap > 0.3 and retention.raw_gap > 0.25
    assert conversion.effect == pytest.approx(
        0.1, abs=0.02
    ) and retention.effect == pytest.approx(0, abs=0.02)
    assert 0.003 < conversion.std_error < 0.01
