"""Small synthetic test tables with a high density of edge cases.

They contain nulls, duplicates, ties, timestamps exactly on window boundaries and in daylight saving gaps,
deliberately malformed values, labels with special characters, and a hot key: one member with a third of all fact rows.
"""

import random
from datetime import date, datetime, timedelta
from functools import partial

from cohortline.schemas import EVENT_TYPES

CHANNEL_VALUES = [
    "2",
    "5",
    "5",
    None,
    "unknown",
    "ads ",
    "Ads",
    'say "hi", all',
    "店頭",
    "",
    "two\nlines",
    "a\\b",
]
SOURCE_VALUES = [
    "app",
    "app",
    None,
    ' padded, "quoted" ',
    "共有",
    "back\\slash",
    "#hash",
    "NULL",
    "line\nbreak",
]
INVALID_DATES = [
    None,
    "20230230",
    "2023011",
    "2023-04-05",
    " 20230101",
    "2230101 ",
    "00000101",
    "+2230101",
    "٢٠٢٣",
]
EXTREME_DATES = ["00010101", "09991231", "15821010", "19691231", "99991231"]
INVALID_TIMESTAMPS = [
    None,
    "soon",
    "2023-01-01T10:00:00",
    "2023-1-1",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:00.5",
]
VALID_PRICES = ["8.49", "8.485", "-8.485", "0.004999", "79", "007.50", None] * 3
INVALID_PRICES = ["free", "8,49", "99999999.995", "1e2", " 1", "1.", ".5", "+1"]
HEADERS = [
    "msno,event_ts,event_type,device,source",
    'source,"event_ts",build,msno',
    "first_activity_date,msno",
    "msno,first_activity_date,event_ts,event_ts",
    "msno,Event_TS",
    "event_ts,event_type",
    'msno,"event_ts',
    "device,msno,,first_activity_date,event_type",
]

SIGNUP_TIMESTAMPS = [
    datetime(2023, 1, 31, 23, 59, 59, 999_999),
    datetime(2023, 3, 5, 2, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 10, 29, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 7, 1),
]
DELAYS_IN_DAYS = [-40, -1, 0, 0, 1, 3, 7, 7, 14, 30, 30, 31, 61, 95, 366, 420]
JITTERS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, -1e-6, 1, 1800, 1800.000001, 3600, 5400, 40_000)
]


def _quote_csv_field(cell):
    return (
        ""
        if cell is None
        else '"{}"'.format(cell.replace('"', '""')) if {*'",'} & {*cell} else cell
    )


def generate_edge_case_tables(seed=1, num_users=60):
    """Generate rows for every table in a table folder, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    member_keys = [
        f"{pick('+/0AZaz é𝄞')}{rng.getrandbits(32):x}=" for _ in range(num_users)
    ]
    user_ids = rng.sample(range(2**33, 2**33 + 10 * num_users), num_users)
    signups = [pick(SIGNUP_TIMESTAMPS) for _ in range(num_users)]

    def pick_skewed_user_index():
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_users)

    def inject_edge_case(edge_cases, default, probability=0.08):
        return pick(edge_cases) if rng.random() < probability else default

    def make_timestamp(user_idx):
        return signups[user_idx] + timedelta(pick(DELAYS_IN_DAYS)) + pick(JITTERS)

    def make_member_key(user_idx):
        return inject_edge_case(
            [
                None,
                member_keys[user_idx].upper(),
                f"{member_keys[user_idx]} ",
                "stranger",
            ],
            member_keys[user_idx],
        )

    def make_user_id(user_idx):
        return inject_edge_case([None, -7], user_ids[user_idx])

    def make_raw_date(day):
        return inject_edge_case(INVALID_DATES, f"{day:%Y%m%d}")

    def make_raw_timestamp(ts):
        formatted = ts.strftime(pick(["%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y%m%d"]))
        return inject_edge_case(INVALID_TIMESTAMPS + EXTREME_DATES, formatted, 0.12)

    def make_delivery_date(ts):
        return date(ts.year, ts.month, ts.day) + timedelta(
            pick([-3, 1, 1, 1, 7, 8, 200])
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row(pick_skewed_user_index()) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def add_row_ids(rows, step=3):
        return [(step * (index + 1), *row) for index, row in enumerate(rows)]

    def make_event(user_idx):
        event_type = pick(
            [*EVENT_TYPES, "session_start", "session_start", "session_end"]
        )
        return (
            make_user_id(user_idx),
            make_timestamp(user_idx),
            event_type,
            pick([None, "iOS", "ios"]),
            pick(SOURCE_VALUES),
        )

    def make_feed_event(user_idx):
        _, ts, event_type, device, source = make_event(user_idx)
        return (
            make_member_key(user_idx),
            make_raw_timestamp(ts),
            inject_edge_case([None, "Activate", "cancel "], event_type),
            device,
            source,
            make_delivery_date(ts),
        )

    def make_subscription(user_idx):
        plan = pick(["30", "30", "7", "365", None, "unknown"])
        price = pick(["8.49", "0.01", "-4.24", None])
        return (
            make_user_id(user_idx),
            make_timestamp(user_idx),
            plan,
            price,
            pick([None, make_timestamp(user_idx)]),
        )

    def make_staged_subscription(user_idx):
        cancel_ts = pick([None, make_raw_timestamp(make_timestamp(user_idx))])
        sub_id = inject_edge_case(
            [None], 3 * rng.randrange(2 * num_users, 3 * num_users)
        )
        price = pick(VALID_PRICES + INVALID_PRICES)
        return (
            sub_id,
            make_user_id(user_idx),
            make_raw_timestamp(make_timestamp(user_idx)),
            pick([7, 30, None]),
            price,
            cancel_ts,
        )

    def make_transaction(user_idx):
        paid_at = make_timestamp(user_idx)
        plan_days = pick([0, 7, 30, 30, 365])
        expiry = inject_edge_case(
            ["19700101", "20991231"],
            make_raw_date(paid_at + timedelta(plan_days)),
            0.02,
        )
        amount = pick(["8.49", "8.50", "0.00", "-8.49", None])
        return (
            make_member_key(user_idx),
            inject_edge_case([None], plan_days),
            amount,
            make_raw_date(paid_at),
            expiry,
            make_delivery_date(paid_at),
        )

    def make_log_row(user_idx):
        day = make_timestamp(user_idx) + timedelta(rng.randrange(4))
        seconds = pick([0, 900, 900, 1800, 1801, 86_400])
        invalid_seconds = [None, -1, 86_401, 2**31 - 1, -(2**31)]
        raw_date = inject_edge_case(EXTREME_DATES, make_raw_date(day), 0.01)
        return (
            make_member_key(user_idx),
            raw_date,
            pick(SOURCE_VALUES),
            inject_edge_case(invalid_seconds, seconds),
            make_delivery_date(day),
        )

    def make_member(user_idx):
        return (
            make_member_key(user_idx),
            make_raw_date(make_timestamp(user_idx)),
            pick([2, 5, -1, None]),
            pick(SOURCE_VALUES),
        )

    def make_csv_line(header, user_idx):
        values = dict(
            zip(
                ["msno", "event_ts", "event_type", "device", "source"],
                make_feed_event(user_idx),
            )
        )
        fields = [
            values.pop(name.strip('"'), make_raw_timestamp(make_timestamp(user_idx)))
            for name in header.split(",")
        ]
        line = ",".join(map(_quote_csv_field, fields)).replace("\n", " ")
        return inject_edge_case(
            ["", header, f"{line},", f'{line}"', f'"{line}', line.partition(",")[2]],
            line,
            0.15,
        )

    events = add_row_ids(generate_with_duplicates(20 * num_users, make_event))
    redelivered_events = [
        (
            member_keys[user_ids.index(user_id)],
            f"{ts:%Y-%m-%d %H:%M:%S}",
            *rest,
            make_delivery_date(ts),
        )
        for _, user_id, ts, *rest in events[:num_users]
        if user_id in user_ids
    ]
    lines_by_file = {
        f"drop {index}+%.csv": [
            header,
            *generate_with_duplicates(num_users, partial(make_csv_line, header)),
        ]
        for index, header in enumerate(HEADERS)
    }
    return {
        "app_users": [
            (
                user_ids[user_idx],
                signups[user_idx],
                pick(CHANNEL_VALUES),
                pick(["BR", "JP", "NA", None]),
                pick(["iOS", "Android", None]),
            )
            for user_idx in range(num_users - 5)
        ],
        "app_events": events,
        "subscriptions": add_row_ids(
            generate_with_duplicates(2 * num_users + 20, make_subscription)
        ),
        "id_map": [
            (member_keys[user_idx], user_ids[user_idx])
            for user_idx in range(num_users)
            if user_idx % 7 != 3
        ]
        + [(None, 5)],
        "raw_members": add_row_ids(
            generate_with_duplicates(3 * num_users, make_member)
        )[::-1],
        "raw_transactions": generate_with_duplicates(8 * num_users, make_transaction),
        "raw_user_logs": generate_with_duplicates(20 * num_users, make_log_row),
        "event_feed": generate_with_duplicates(6 * num_users, make_feed_event)
        + redelivered_events,
        "legacy_feed": generate_with_duplicates(
            2 * num_users,
            lambda user_idx: (
                make_member_key(user_idx),
                make_raw_timestamp(make_timestamp(user_idx)),
            ),
        ),
        "event_file_lines": [
            (name, 2 * index + 5, line)
            for name, lines in (
                lines_by_file | {"header only.csv": HEADERS[:1]}
            ).items()
            for index, line in enumerate(lines)
        ][::-1],
        "staged_subscriptions": add_row_ids(
            generate_with_duplicates(3 * num_users, make_staged_subscription)
        ),
        "nudge_arms": [
            (user_id, pick(["control", "control", "push", "Push", None]))
            for user_id in user_ids[3:]
        ],
    }
