"""Compare column functions with plain Python references. The malformed values are synthetic."""

import csv
import io
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortline.functions.csv_cells import cell_value, split_cells
from cohortline.functions.dates import micros_between, month_offset, add_days
from cohortline.functions.measures import floor_div, mean_amount, one_decimal, percent
from cohortline.functions.parsing import parse_amount, parse_day, parse_time
from tests.helpers import parse_ts, make_df


def apply(spark, function, schema, rows):
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [
        value for (value,) in df.select(function(*map(F.col, df.columns))).collect()
    ]


def parse_date_reference(text):
    try:
        return (
            date(int(text[:4]), int(text[4:6]), int(text[6:]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_calendar_dates(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    inputs = [
        f"{year:04}{month_day:04}"
        for year in (0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999)
        for month_day in range(1400)
    ]
    for invalid_char in " +-.\t\n\0eL٣":
        inputs += [
            "00240101"[:index] + invalid_char + "00240101"[index + num_replaced :]
            for index in range(9)
            for num_replaced in (0, 1)
        ]
    inputs += ["", "2024011", "2024-01-01", "240101.0"]
    assert apply(spark, parse_day, "text string", inputs) == [
        parse_date_reference(text) for text in inputs
    ]


def test_parse_day_accepts_integer_input(spark):
    assert apply(spark, parse_day, "day int", [20240229, 20230229, None]) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_parse_time(spark):
    valid_cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "20240229": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00",
        "2024-1-1",
    ]
    invalid_inputs += [
        "2024-01-01 10:00",
        "2024-01-01\n",
        " 20240101",
        "20240101 10:00:00",
        "0000-01-01",
        "2024",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_inputs)]
    assert (
        apply(spark, parse_time, "text string", [*valid_cases, *invalid_inputs])
        == expected
    )


def test_parse_amount(spark):
    valid_cases = {
        "8.485": "8.49",
        "-8.485": "-8.49",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "7": "7",
    }
    invalid_inputs = [
        "99999999.995",
        "1e2",
        "8,49",
        "1.",
        ".5",
        "+1",
        " 1",
        "NaN",
        None,
    ]
    expected = [*map(Decimal, valid_cases.values()), *[None] * len(invalid_inputs)]
    assert (
        apply(spark, parse_amount, "text string", [*valid_cases, *invalid_inputs])
        == expected
    )


def test_percent_rounds_exact_ties_half_up(spark):
    pairs = [(part, whole) for whole in (3, 160, 800) for part in range(whole + 1)] + [
        (201, 20_000),
        (10**12, 10**13),
    ]
    expected = [
        (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, whole in pairs
    ]
    assert apply(spark, percent, "part long, whole long", [*pairs, (0, 0)]) == [
        *map(float, expected),
        None,
    ]


def test_mean_amount_avoids_double_rounding(spark):
    totals = [("49999.96", 10_000_000), ("0.01", 2), ("-0.01", 2), (None, 0)]
    means = apply(spark, mean_amount, "total decimal(20,2), count long", totals)
    assert means == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_one_decimal_rounds_half_to_even(spark):
    assert apply(
        spark, one_decimal, "pct double", [0.15, 0.25, 12.35, 12.45, 99.95]
    ) == [0.2, 0.2, 12.4, 12.4, 100.0]


def test_floor_div(spark):
    assert apply(spark, lambda x: floor_div(x, 7), "x long", [-8, -7, -1, 0, 6, 7]) == [
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    schema = "start timestamp_ntz, end timestamp_ntz"
    intervals = [
        ("2024-03-09 02:30:00", "2024-03-10 02:30:00.000001"),
        ("2024-02-01", "2024-01-31 23:59:59"),
    ]
    assert apply(spark, micros_between, schema, intervals) == [
        86_400_000_001,
        -1_000_000,
    ]
    full_date_range = [("9999-12-31 00:00:00.250", "0001-01-01")]
    assert apply(spark, micros_between, schema, full_date_range) == [
        -315_537_811_200_250_000
    ]
    assert apply(spark, month_offset, schema, intervals) == [0, -1]
    assert apply(spark, lambda start, _: add_days(start, 1), schema, intervals[:1]) == [
        parse_ts("2024-03-10 02:30:00")
    ]


def cells_of(line):
    return F.transform(split_cells(line), cell_value)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a, "\\é#', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        apply(spark, cells_of, "line string", buffer.getvalue().splitlines())
        == expected
    )


def test_csv_parsing_returns_null_for_malformed_quotes_and_handles_long_lines(spark):
    malformed_lines = ['"a', 'a"', 'a"b"', '"a"b', ' "a"', '"a""', 'a,"']
    long_line = '"' + '""x' * 100_000 + '"' + "," * 100_000
    *malformed_results, long_line_fields = apply(
        spark, cells_of, "line string", [*malformed_lines, long_line]
    )
    assert malformed_results == [None] * len(malformed_lines)
    assert long_line_fields == ['"x' * 100_000, *[None] * 100_000]
