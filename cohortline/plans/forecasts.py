"""Model-fitting queries. Predictive models log their test metrics alongside a baseline."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.models.activation_effect import estimate_activation_effects
from cohortline.models.churn_drivers import estimate_odds_ratios
from cohortline.models.conversion import score_conversions
from cohortline.models.lifecycle import forecast_states
from cohortline.models.lifetime import fit_lifetimes
from cohortline.models.member_value import TRAINING_CUTOFFS, forecast_value
from cohortline.models.nudge_experiment import estimate_nudge_lifts
from cohortline.models.renewal import TRAINING_STEPS, score_renewals
from cohortline.models.segments import segment_listeners
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_core_tables, read_table


def lifecycle_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast paying, active and idle users per channel for the next twelve months."""
    return forecast_states(read_core_tables(spark, folder))


LIFECYCLE_FORECAST_SQL = f"""
WITH RECURSIVE user_months AS (
    SELECT user_id, channel,
           unnest(generate_series(signup_month, (SELECT max(event_ts) FROM app_events), INTERVAL 1 MONTH)) AS opens
    FROM {sql.USERS}),
states AS (
    SELECT *, CASE WHEN EXISTS (FROM subscriptions s WHERE s.user_id = m.user_id
                                AND start_ts < opens + INTERVAL 1 MONTH
                                AND coalesce(cancel_ts, 'infinity') >= opens + INTERVAL 1 MONTH) THEN 'paying'
                   WHEN EXISTS (FROM app_events e WHERE e.user_id = m.user_id AND {sql.IS_ACTIVE}
                                AND {sql.month("event_ts")} = opens) THEN 'active' ELSE 'idle' END AS user_state
    FROM user_months m),
moves AS (
    SELECT channel, user_state, next_state, count(*) AS n
    FROM (SELECT *, lead(user_state) OVER (PARTITION BY user_id ORDER BY opens) AS next_state FROM states)
    GROUP BY ALL),
origins AS (
    SELECT channel, unnest(['paying', 'active', 'idle']) AS user_state FROM (SELECT DISTINCT channel FROM moves)),
chances AS (
    SELECT channel, user_state, next_state,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY channel, user_state),
                    (user_state = next_state)::INT) AS chance
    FROM (SELECT *, unnest(['paying', 'active', 'idle']) AS next_state FROM origins)
    LEFT JOIN moves USING (channel, user_state, next_state)),
forecast AS (
    SELECT channel, 0 AS months_ahead, user_state, coalesce(n, 0)::DOUBLE AS expected_users
    FROM origins LEFT JOIN (FROM moves WHERE next_state IS NULL) USING (channel, user_state)
    UNION ALL
    SELECT channel, months_ahead + 1, next_state, sum(expected_users * chance)
    FROM forecast JOIN chances USING (channel, user_state) WHERE months_ahead < 12 GROUP BY 1, 2, 3)
SELECT * FROM forecast"""


def subscription_lifetime_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Weibull lifetime curve per plan to extrapolate survival beyond the observed period."""
    return fit_lifetimes(read_table(spark, folder, "subscriptions"))


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate adjusted odds ratios of cancellation for plan, channel, device and start year."""
    return estimate_odds_ratios(
        read_table(spark, folder, "subscriptions"),
        read_table(spark, folder, "app_users"),
    )


def renewal_churn_scores(
    spark: SparkSession, folder: str, training_steps: int = TRAINING_STEPS
) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each member nearing expiry."""
    payments_df = read_table(spark, folder, "raw_transactions")
    logs_df = read_table(spark, folder, "raw_user_logs")
    return score_renewals(
        payments_df, logs_df, training_steps=training_steps
    ).predictions


def conversion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recent user's 30-day conversion probability, scored on day 7, and the actual outcome."""
    return score_conversions(read_core_tables(spark, folder)).predictions


def member_value_forecast(
    spark: SparkSession, folder: str, training_cutoffs: int = TRAINING_CUTOFFS
) -> DataFrame:
    """Return predicted and actual revenue per member for the last 180 days."""
    return forecast_value(
        read_table(spark, folder, "raw_transactions"), training_cutoffs=training_cutoffs
    ).predictions


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group members into four segments by listening frequency, duration and recency."""
    return segment_listeners(read_table(spark, folder, "raw_user_logs"))


def activation_effect_on_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the causal effect of early activation on conversion and retention, to value onboarding nudges."""
    return estimate_activation_effects(read_core_tables(spark, folder))


def nudge_experiment_report(
    spark: SparkSession, folder: str, with_early_payers: bool = False
) -> DataFrame:
    """Estimate each onboarding nudge's lift over control, overall and per channel, with 95% confidence intervals."""
    return estimate_nudge_lifts(
        read_core_tables(spark, folder),
        read_table(spark, folder, "nudge_arms"),
        with_early_payers,
    )


NUDGE_EXPERIMENT_REPORT_SQL = f"""
WITH enrolled AS (
    SELECT u.*, arm, EXISTS (FROM app_events e WHERE e.user_id = u.user_id AND event_type = 'session_start'
                             AND event_ts > signup_ts + INTERVAL 30 DAY
                             AND event_ts <= signup_ts + INTERVAL 60 DAY) AS retained
    FROM {sql.FUNNEL_USERS} u JOIN nudge_arms USING (user_id)
    WHERE arm IS NOT NULL AND NOT EXISTS (FROM subscriptions s WHERE s.user_id = u.user_id
                                          AND start_ts <= signup_ts + INTERVAL 7 DAY)),
cells AS (
    SELECT metric, arm, channel, count(*) AS users, {sql.count_where("reached")} AS hits, hits / users AS rate
    FROM (SELECT *, unnest(['activation', 'conversion', 'retention']) AS metric, unnest([7, 30, 60]) AS closes,
                 unnest([activated, subscribed, retained]) AS reached FROM enrolled)
    WHERE signup_ts + to_days(closes) <= (SELECT max(event_ts) FROM app_events)
    GROUP BY metric, arm, ROLLUP (channel))
SELECT * EXCLUDE (margin), lift - margin AS lift_low, lift + margin AS lift_high
FROM (SELECT a.*, a.rate - c.rate AS lift,
             1.96 * sqrt(a.rate * (1 - a.rate) / a.users + c.rate * (1 - c.rate) / c.users) AS margin
      FROM cells a LEFT JOIN cells c ON c.arm = 'control' AND a.arm != 'control' AND c.metric = a.metric
                                    AND c.channel IS NOT DISTINCT FROM a.channel)"""
