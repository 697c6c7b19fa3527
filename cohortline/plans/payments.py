"""Queries over payment transactions."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import payments, revenue
from cohortline.plans import sql_terms as sql
from cohortline.sources.folder import read_table

_LAST_PAYMENT_DAY = f"(SELECT max(paid_on) FROM {sql.PAYMENTS})"


def transactions_to_subscriptions(
    spark: SparkSession, folder: str, grace_days: int = 0
) -> DataFrame:
    """Derive one subscription per mapped member: first payment date, longest plan, mean price and any lapse date."""
    payments_df = read_table(spark, folder, "raw_transactions")
    id_map_df = read_table(spark, folder, "id_map")
    as_of = payments.last_payment_day(payments_df).scalar()
    return payments.derive_subscriptions(
        payments.summarize_member_payments(payments_df), id_map_df, grace_days, as_of
    ).drop("msno")


TRANSACTIONS_TO_SUBSCRIPTIONS_SQL = f"""
SELECT user_id, min(paid_on)::TIMESTAMP AS start_ts, max(plan_days)::VARCHAR AS plan,
       {sql.mean_amount("amount")} AS price,
       CASE WHEN max(expiry) < {_LAST_PAYMENT_DAY} THEN max(expiry)::TIMESTAMP END AS cancel_ts
FROM {sql.PAYMENTS} JOIN id_map USING (msno) GROUP BY msno, user_id"""


def derive_cancellations(
    spark: SparkSession, folder: str, grace_days: int = 0
) -> DataFrame:
    """Return each user's last paid period, with a cancellation timestamp if it expired without renewal."""
    id_map_df = read_table(spark, folder, "id_map")
    return payments.last_paid_periods(
        read_table(spark, folder, "raw_transactions"), id_map_df, grace_days
    )


DERIVE_CANCELLATIONS_SQL = f"""
SELECT DISTINCT ON (user_id) user_id, expiry AS last_expiry, plan_days AS last_plan_days, amount AS last_amount,
       CASE WHEN expiry < {_LAST_PAYMENT_DAY} THEN expiry::TIMESTAMP END AS cancel_ts
FROM {sql.PAYMENTS} JOIN id_map USING (msno)
ORDER BY user_id, expiry DESC NULLS LAST, paid_on DESC NULLS LAST, plan_days DESC NULLS LAST, amount DESC NULLS LAST"""


def membership_spells(
    spark: SparkSession, folder: str, grace_days: int = payments.RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Merge each member's paid periods into continuous membership spells."""
    return payments.membership_spells(
        read_table(spark, folder, "raw_transactions"), grace_days
    )


MEMBERSHIP_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(paid_on > 30 + max(expiry) OVER (PARTITION BY msno ORDER BY paid_on, expiry
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM {sql.PAID_PERIODS})
SELECT msno, spell_no, min(paid_on) AS spell_start, max(expiry) AS spell_end, count(*) AS periods
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY msno ORDER BY paid_on, expiry)::INT AS spell_no FROM marked)
GROUP BY ALL"""


def renewal_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 30-day membership renewal rate per expiry month."""
    return payments.renewal_rates(read_table(spark, folder, "raw_transactions"))


RENEWAL_RATE_BY_MONTH_SQL = f"""
SELECT {sql.month("expiry")} AS expiry_month, count(*) AS expiries, {sql.count_where("extended")} AS renewed,
       renewed / expiries AS renewal_rate
FROM (SELECT expiry, EXISTS (FROM {sql.PAID_PERIODS} p WHERE p.msno = e.msno AND p.expiry > e.expiry
                             AND p.paid_on <= e.expiry + 30) AS extended
      FROM (SELECT DISTINCT msno, expiry FROM {sql.PAID_PERIODS}) e WHERE expiry + 30 <= {_LAST_PAYMENT_DAY})
GROUP BY expiry_month"""


def trial_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trial-to-paid conversion rate and mean days to first payment per trial month."""
    return payments.trial_conversion(read_table(spark, folder, "raw_transactions"))


TRIAL_CONVERSION_SQL = f"""
WITH trials AS (
    SELECT *, (SELECT min(p.paid_on) FROM {sql.PAYMENTS} p
               WHERE p.msno = t.msno AND p.amount > 0 AND p.paid_on <= t.expiry + 30) - paid_on AS days_to_pay
    FROM (SELECT DISTINCT ON (msno) * FROM {sql.PAYMENTS}
          WHERE msno IS NOT NULL AND amount = 0 AND expiry > paid_on ORDER BY msno, paid_on, expiry) t)
SELECT {sql.month("paid_on")} AS trial_month, count(*) AS trials, count(days_to_pay) AS converted,
       converted / count(*) AS conversion_rate, avg(days_to_pay) AS mean_days_to_pay
FROM trials WHERE coalesce(days_to_pay, 1) > 0 AND expiry + 30 <= {_LAST_PAYMENT_DAY} GROUP BY trial_month"""


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count plan-length transitions (upgrades, downgrades and same-plan renewals) between consecutive payments."""
    return payments.plan_transitions(read_table(spark, folder, "raw_transactions"))


PLAN_TRANSITIONS_SQL = f"""
WITH paid AS (
    SELECT msno, paid_on, max(plan_days) AS plan_days FROM {sql.PAYMENTS}
    WHERE msno IS NOT NULL AND paid_on IS NOT NULL AND plan_days > 0 GROUP BY ALL)
SELECT a.plan_days AS from_plan_days, b.plan_days AS to_plan_days, count(*) AS transitions,
       count(DISTINCT a.msno) AS members, count(*) / sum(count(*)) OVER (PARTITION BY a.plan_days) AS transition_share
FROM paid a ASOF JOIN paid b ON a.msno = b.msno AND a.paid_on < b.paid_on GROUP BY 1, 2"""


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly, cumulative and per-signup revenue for each signup cohort."""
    table_names = ("raw_transactions", "id_map", "app_users")
    return payments.cohort_revenue(
        *[read_table(spark, folder, name) for name in table_names]
    )


COHORT_REVENUE_SQL = f"""
WITH cells AS (
    SELECT signup_month, {sql.offset("signup_ts", "paid_on")} AS months_since_signup,
           count(DISTINCT user_id) FILTER (WHERE amount > 0) AS payers, sum(amount)::DECIMAL(20,2) AS revenue
    FROM (SELECT DISTINCT * EXCLUDE (delivered_on), {sql.day("transaction_date")} AS paid_on,
                 actual_amount_paid AS amount FROM raw_transactions)
    JOIN id_map USING (msno) JOIN {sql.USERS} USING (user_id)
    WHERE paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY signup_month ORDER BY months_since_signup)::DECIMAL(20,2)
              AS cumulative_revenue,
       cumulative_revenue::DOUBLE / (SELECT count(*) FROM {sql.USERS} u WHERE u.signup_month = c.signup_month)
           AS revenue_per_signup
FROM cells c"""


def earned_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute billed, earned and deferred revenue per plan and month, prorating payments over their service days."""
    return revenue.earned_revenue(read_table(spark, folder, "raw_transactions"))


EARNED_REVENUE_SQL = f"""
WITH used AS (
    SELECT payment_plan_days AS plan_days, {sql.day("transaction_date")} AS paid_on,
           (actual_amount_paid * 100)::BIGINT AS cents, greatest({sql.day("membership_expire_date")} - paid_on, 1) AS n
    FROM (SELECT DISTINCT * EXCLUDE (delivered_on) FROM raw_transactions)
    WHERE paid_on IS NOT NULL AND cents IS NOT NULL),
months AS (
    SELECT plan_days, unnest(generate_series({sql.month("min(paid_on)")}, (SELECT max(paid_on) FROM used),
                                             INTERVAL 1 MONTH))::DATE AS report_month
    FROM used GROUP BY plan_days),
so_far AS (
    SELECT m.plan_days, report_month, sum(cents) AS b,
           sum(sign(cents) * ((2 * abs(cents) * least(last_day(report_month) - paid_on + 1, n) + n) // (2 * n))) AS e
    FROM months m JOIN used u ON u.plan_days IS NOT DISTINCT FROM m.plan_days AND paid_on <= last_day(report_month)
    GROUP BY ALL)
SELECT plan_days, report_month, ((b - lag(b, 1, 0) OVER w)::BIGINT * 0.01)::DECIMAL(20,2) AS billed,
       ((e - lag(e, 1, 0) OVER w)::BIGINT * 0.01)::DECIMAL(20,2) AS earned,
       ((b - e)::BIGINT * 0.01)::DECIMAL(20,2) AS deferred
FROM so_far WINDOW w AS (PARTITION BY plan_days ORDER BY report_month)"""


def conversion_attribution(
    spark: SparkSession, folder: str, lookback_days: int = revenue.LOOKBACK_DAYS
) -> DataFrame:
    """Attribute first subscriptions and their revenue to session sources: first-touch, last-touch and linear."""
    events_df = read_table(spark, folder, "app_events")
    subscriptions_df = read_table(spark, folder, "subscriptions")
    return revenue.conversion_attribution(events_df, subscriptions_df, lookback_days)


CONVERSION_ATTRIBUTION_SQL = """
WITH touches AS (
    SELECT DISTINCT c.user_id, coalesce(price, 0)::DOUBLE AS price, event_ts,
           CASE WHEN event_ts IS NOT NULL THEN coalesce(source, 'unknown') END AS source
    FROM (SELECT DISTINCT ON (user_id) * FROM subscriptions WHERE user_id IS NOT NULL
          ORDER BY user_id, start_ts, sub_id) c
    LEFT JOIN (FROM app_events WHERE event_type = 'session_start') e
           ON e.user_id = c.user_id AND event_ts BETWEEN start_ts - INTERVAL 30 DAY AND start_ts),
credited AS (
    FROM (SELECT *, unnest(['first', 'last', 'linear']) AS model FROM touches)
    QUALIFY event_ts IS NOT DISTINCT FROM CASE model WHEN 'first' THEN min(event_ts) OVER (PARTITION BY user_id)
                WHEN 'last' THEN max(event_ts) OVER (PARTITION BY user_id) ELSE event_ts END)
SELECT model, source, count(DISTINCT user_id) AS users, sum(part) AS conversions, sum(part * price) AS revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY user_id, model) AS part FROM credited) GROUP BY ALL"""
