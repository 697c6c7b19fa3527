"""SQL fragments shared by the DuckDB versions of the queries."""


def day(text: str) -> str:
    is_compact = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_compact} THEN try_strptime({text}, '%Y%m%d')::DATE END)"


def time(text: str) -> str:
    dashed_pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    )
    is_dashed = f"regexp_full_match({text}, '{dashed_pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_dashed} THEN try_cast({text} AS TIMESTAMP) ELSE {day(text)}::TIMESTAMP END)"


def parse_iso_timestamp(text: str) -> str:
    iso_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    is_iso = f"regexp_full_match({text}, '{iso_pattern}') AND {text} >= '0001'"
    return (
        f"(CASE WHEN {is_iso} THEN try_cast({text} AS TIMESTAMP) ELSE {time(text)} END)"
    )


def parse_price(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({text} AS DECIMAL(10,2)) END)"


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def offset(start: str, end: str) -> str:
    return f"date_diff('month', {month(start)}, {month(end)})::INT"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def basis_points(numerator: str, denominator: str) -> str:
    return f"((20000 * {numerator} + {denominator}) // (2 * {denominator}))"


def percent(numerator: str, denominator: str) -> str:
    return f"({basis_points(numerator, denominator)}::DOUBLE / 100)"


def mean_amount(amount: str) -> str:
    total_cents = f"sum(({amount} * 100)::BIGINT)"
    count = f"count({amount})"
    return f"((sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count})))::BIGINT * 0.01)::DECIMAL(10,2)"


def confidence_interval(rate: str, trials: str) -> str:
    margin = (
        f"1.96 * sqrt({rate} * (1 - {rate}) / {trials} + 0.9604 / {trials} / {trials})"
    )
    low, high = (
        f"({rate} + 1.9208 / {trials} {sign} {margin}) / (1 + 3.8416 / {trials})"
        for sign in "-+"
    )
    return f"{low} AS {rate}_low, {high} AS {rate}_high"


IS_ACTIVE = "event_type IN ('session_start', 'activate', 'subscribe')"
IS_VALID_EVENT_TYPE = "event_type IN ('signup', 'session_start', 'session_end', 'activate', 'subscribe', 'cancel')"
IS_SAMPLED = "('0x' || md5('42:' || msno)[:8])::BIGINT < 0.1 * 4294967296"

USERS = f"""(
    SELECT user_id, signup_ts, {month("signup_ts")} AS signup_month, coalesce(channel, 'unknown') AS channel,
           coalesce(country, 'unknown') AS country, coalesce(device, 'unknown') AS device
    FROM app_users)"""

FUNNEL_USERS = f"""(
    SELECT *, CASE WHEN NOT activated THEN 'Signup' WHEN subscribed THEN 'Subscribed' ELSE 'Activated' END
                  AS funnel_step
    FROM (SELECT u.*,
                 EXISTS (FROM app_events e WHERE e.user_id = u.user_id AND event_type = 'activate'
                         AND event_ts <= signup_ts + INTERVAL 7 DAY) AS activated,
                 EXISTS (FROM subscriptions s WHERE s.user_id = u.user_id
                         AND start_ts <= signup_ts + INTERVAL 30 DAY) AS subscribed
          FROM {USERS} u))"""

FIRST_PLAN_USERS = f"""(
    SELECT u.*, coalesce(plan, 'unknown') AS first_plan_days, start_ts, price
    FROM {USERS} u
    LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM subscriptions ORDER BY user_id, start_ts, sub_id) USING (user_id))"""

LOG = f"""(SELECT * FROM (SELECT *, {day("date")} AS listen_day FROM raw_user_logs)
           WHERE msno IS NOT NULL AND listen_day IS NOT NULL)"""

PAYMENTS = f"""(
    SELECT msno, {day("transaction_date")} AS paid_on, {day("membership_expire_date")} AS expiry,
           payment_plan_days AS plan_days, actual_amount_paid AS amount
    FROM raw_transactions)"""

PAID_PERIODS = f"(SELECT DISTINCT msno, paid_on, expiry FROM {PAYMENTS} WHERE msno IS NOT NULL AND expiry > paid_on)"

MEMBERS = f"""(
    SELECT DISTINCT ON (msno) msno, {day("registration_init_time")}::TIMESTAMP AS signup_ts,
           registered_via::VARCHAR AS channel, row_no
    FROM raw_members WHERE msno IS NOT NULL ORDER BY msno, row_no)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

FILE_LINES = f"""(
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
               [nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
                FOR c IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS cells
    FROM event_file_lines)"""


def retention_cells(users_sql: str = USERS, by: str = "signup_month") -> str:
    return f"""(
        SELECT {by}, {offset("signup_ts", "event_ts")} AS months_since_signup,
               count(DISTINCT user_id) AS active_users, any_value(cohort_size) AS cohort_size
        FROM (SELECT *, count(*) OVER (PARTITION BY {by}) AS cohort_size FROM {users_sql}) JOIN app_events USING (user_id)
        WHERE {IS_ACTIVE} GROUP BY ALL)"""
