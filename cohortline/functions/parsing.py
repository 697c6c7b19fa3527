"""Strict parsers for string columns. Input that does not match the exact format yields null, never an error.

Spark's casts tolerate whitespace, short fields and trailing text, so the format is always validated too.
Set ``spark.cohortline.isoDates`` in the session to also accept ISO 8601: dates with dashes, and timestamps
with a ``T`` separator, fractional seconds or a trailing ``Z``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from cohortline.functions.columns import ColumnOrName, as_column
from cohortline.schemas import INT, MONEY, TEXT, TIME

ISO_DATES_CONF_KEY = "spark.cohortline.isoDates"

_ISO_DATE_PATTERN = r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?Z?)?)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}(?:[0-9]{4}|-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?)\z"
_DASHED_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_LOCAL_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _iso_dates_enabled() -> bool:
    return SparkSession.active().conf.get(ISO_DATES_CONF_KEY, "false") == "true"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date.

    This runs on every row of the listening log, so it validates with arithmetic instead of a regex. With
    a 1 prepended, only eight digits can form a nine-digit number, which rules out signs and whitespace.
    """
    text = as_column(text).cast(TEXT)
    if _iso_dates_enabled():
        text = F.regexp_replace(text, _ISO_DATE_PATTERN, "$1$2$3")
    is_digits = (F.octet_length(text) == 8) & (
        F.concat(F.lit("1"), text).try_cast(INT) >= 10**8
    )
    number = text.try_cast(INT)
    year = (number / 10_000).cast(INT)
    month = (number / 100).cast(INT) % 100
    day = number % 100
    is_within_month = (day <= 28) | (
        day <= F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    is_valid = (
        is_digits & (year > 0) & month.between(1, 12) & (day > 0) & is_within_month
    )
    return F.when(is_valid, F.make_date(year, month, day))


def strip_date_dashes(text: ColumnOrName) -> Column:
    """Convert ``yyyy-MM-dd`` to ``yyyyMMdd`` for :func:`parse_day`, leaving other strings unchanged."""
    return F.regexp_replace(text, _DASHED_DATE_PATTERN, "$1$2$3")


def parse_time(text: ColumnOrName, iso_times: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` or ``yyyyMMdd`` string as a timestamp.

    With ``iso_times``, the first format also accepts a ``T`` separator and up to six fractional digits.
    """
    text = as_column(text).cast(TEXT)
    with_dashes = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    normalized = F.when(F.octet_length(text) == 8, with_dashes).otherwise(text)
    pattern = (
        f"{_TIMESTAMP_PATTERN}|{_ISO_DATE_PATTERN}"
        if _iso_dates_enabled()
        else _TIMESTAMP_PATTERN
    )
    if iso_times:
        pattern = f"{pattern}|{_LOCAL_ISO_TIMESTAMP_PATTERN}"
    return F.when(text.rlike(pattern), normalized.try_cast(TIME))


def parse_amount(text: ColumnOrName, data_type: DecimalType = MONEY) -> Column:
    """Parse a plain decimal number, rounding half away from zero. Return null on overflow."""
    text = as_column(text).cast(TEXT)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def coerce(value: ColumnOrName, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` from ``source_type`` to ``target_type``. Return null where the conversion fails."""
    if source_type == TEXT and target_type == TIME:
        return parse_time(value)
    if source_type == TEXT and isinstance(target_type, DecimalType):
        return parse_amount(value, target_type)
    return as_column(value).try_cast(target_type)
