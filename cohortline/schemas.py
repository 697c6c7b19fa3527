"""Schemas for the warehouse tables and their source files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)

# Allowed event types, and the subset that marks a user as active.
EVENT_TYPES = (
    "signup",
    "session_start",
    "session_end",
    "activate",
    "subscribe",
    "cancel",
)
ACTIVE_EVENT_TYPES = ("session_start", "activate", "subscribe")

# Corrupt-record column: holds any raw line that a reader could not parse into the header's fields.
MALFORMED_LINE = "malformed_line"


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


# Warehouse tables. The first column of each is its primary key.
USERS = columns(user_id=LONG, signup_ts=TIME, channel=TEXT, country=TEXT, device=TEXT)
EVENTS = columns(
    event_id=LONG,
    user_id=LONG,
    event_ts=TIME,
    event_type=TEXT,
    device=TEXT,
    source=TEXT,
)
SUBSCRIPTIONS = columns(
    sub_id=LONG, user_id=LONG, start_ts=TIME, plan=TEXT, price=MONEY, cancel_ts=TIME
)
OPTIONAL_SUBSCRIPTION_COLUMNS = ("user_id", "plan", "price", "cancel_ts")
ID_MAP = columns(msno=TEXT, user_id=LONG)

# The onboarding experiment arm assigned to each enrolled user.
NUDGE_ARMS = columns(user_id=LONG, arm=TEXT)

# Rejected records: ``record`` holds the row as JSON and ``copies`` its occurrence count.
QUARANTINE = columns(
    target=TEXT, source_file=TEXT, reason=TEXT, record=TEXT, copies=LONG
)

# Source files. ``msno`` is the hashed member ID; dates and timestamps arrive as strings.
MEMBERS = columns(
    row_no=LONG, msno=TEXT, registration_init_time=TEXT, registered_via=INT
)
PAYMENTS = columns(
    msno=TEXT,
    payment_plan_days=INT,
    actual_amount_paid=MONEY,
    transaction_date=TEXT,
    membership_expire_date=TEXT,
    delivered_on=DAY,
)
OPTIONAL_PAYMENT_COLUMNS = ("delivered_on",)
LISTENING_LOG = columns(
    msno=TEXT, date=TEXT, source_system_tab=TEXT, total_secs=INT, delivered_on=DAY
)
OPTIONAL_LOG_COLUMNS = ("source_system_tab", "total_secs", "delivered_on")
EVENT_FEED = columns(
    msno=TEXT,
    event_ts=TEXT,
    event_type=TEXT,
    device=TEXT,
    source=TEXT,
    delivered_on=DAY,
)
LEGACY_FEED = columns(msno=TEXT, first_activity_date=TEXT)
EVENT_FILE_LINES = columns(file_name=TEXT, line_no=LONG, line_text=TEXT)
STAGED_SUBSCRIPTIONS = columns(
    row_no=LONG,
    sub_id=LONG,
    user_id=LONG,
    start_ts=TEXT,
    plan=INT,
    price=TEXT,
    cancel_ts=TEXT,
)
