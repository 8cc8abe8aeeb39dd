"""Column functions. The malformed values are made up for the tests."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct

from tillmart.frames import create_small_df
from tillmart.functions import conversion, dates
from tillmart.functions.arithmetic import divide_money
from tillmart.functions.geo import great_circle_km, is_valid_coordinate
from tillmart.functions.orders import is_canceled, is_completed, line_total

few_batches = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.fixture(
    params=[(True, "UTC"), (False, "America/New_York")],
    ids=["ansi-utc", "lenient-new-york"],
)
def any_session(request, spark, configure):
    configure(
        dict(
            zip(["spark.sql.ansi.enabled", "spark.sql.session.timeZone"], request.param)
        )
    )
    return spark


def evaluate(spark, expression, schema, rows):
    """Evaluate the expression for each row, using generated code rather than the optimizer's constant folding."""
    indexed_df = create_small_df(
        spark, [(index, *row) for index, row in enumerate(rows)], f"index int, {schema}"
    )
    table = (
        indexed_df.repartition(1).select("index", expression.alias("result")).toArrow()
    )
    return table.sort_by("index")["result"].to_pylist()


def apply_conversion(spark, convert, texts):
    return dict(
        zip(
            texts,
            evaluate(
                spark, convert(col("text")), "text string", [(text,) for text in texts]
            ),
        )
    )


def test_clean_text_strips_spaces_only(any_session):
    cases = {
        "  rio ": "rio",
        "   ": None,
        "": None,
        None: None,
        "\tx\n": "\tx\n",
        " a  b ": "a  b",
    }
    assert apply_conversion(any_session, conversion.clean_text, cases) == cases


def test_to_int(any_session):
    valid = {
        "01037": 1037,
        " 12 ": 12,
        "+7": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = dict.fromkeys(
        ["1.0", "1e2", "", " ", "+", "1 2", "\t1", "1\n", "2147483648", "٣", "1L", None]
    )
    assert (
        apply_conversion(any_session, conversion.to_int, valid | invalid)
        == valid | invalid
    )


def test_to_unsigned_byte(any_session):
    cases = {
        "5": 5,
        "0": 0,
        "-0": 0,
        "200": 200,
        "255": 255,
        "256": None,
        "-1": None,
        "70000": None,
    }
    assert apply_conversion(any_session, conversion.to_unsigned_byte, cases) == cases


def test_to_decimal_rounds_half_away_from_zero(any_session):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " .5 ": "0.5",
        "7.": "7",
        "+3": "3",
        "0.004" + "9" * 60: "0",
    }
    invalid = [
        "1e2",
        "12,50",
        ".",
        "1.2.3",
        "$4",
        "NaN",
        "1d",
        "9" * 17,
        "9" * 16 + ".995",
        "9" * 60,
        "",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        apply_conversion(
            any_session,
            lambda text: conversion.to_decimal(text, "decimal(18,2)"),
            cases,
        )
        == cases
    )


def test_to_timestamp(any_session):
    valid = {
        "2018-01-01": datetime(2018, 1, 1),
        " 2018-01-01T08:09:10 ": datetime(2018, 1, 1, 8, 9, 10),
        "2018-12-31 23:59:59.5": datetime(2019, 1, 1),
        "2018-12-31 23:59:59.49999999": datetime(2018, 12, 31, 23, 59, 59),
        "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid = [
        "2018-02-30",
        "2018-01-01 24:00:00",
        "2018-01-01 23:59:60",
        "2018-01-01 10:00",
        "2018-1-1",
        "01/02/2018",
    ]
    invalid += [
        "2018-01-01 10:00:00Z",
        "2018-01-01 10:00:00.",
        "2018-01-01 soon",
        "0000-01-01",
        "9999-12-31 23:59:59.5",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert apply_conversion(any_session, conversion.to_timestamp, cases) == cases


def test_to_date_truncates_time_without_rounding(any_session):
    cases = {
        "2018-12-31 23:59:59.9": date(2018, 12, 31),
        "2018-12-31 25:00:00": None,
        "2018-13-01": None,
    }
    assert apply_conversion(any_session, conversion.to_date, cases) == cases


@few_batches
@given(st.lists(st.datetimes(max_value=datetime(9999, 12, 30)), min_size=1))
def test_to_timestamp_rounds_to_nearest_second(spark, timestamps):
    cases = {
        str(ts): (ts + timedelta(milliseconds=500)).replace(microsecond=0)
        for ts in timestamps
    }
    assert apply_conversion(spark, conversion.to_timestamp, cases) == cases


@few_batches
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**12)), min_size=1
    )
)
def test_divide_money_is_exact(spark, pairs):
    rows = [(Decimal(cents) / 100, count) for cents, count in pairs]
    with localcontext() as context:
        context.prec = 60
        expected = [
            (amount / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, count in rows
        ]
    assert (
        evaluate(
            spark, divide_money(col("a"), col("n")), "a decimal(38,2), n bigint", rows
        )
        == expected
    )


def test_divide_money_edge_cases(any_session):
    rows = [
        (Decimal("0.05"), 2),
        (Decimal("-0.05"), 2),
        (Decimal(500), 100_001),
        (Decimal(1), 0),
        (None, 2),
    ]
    results = evaluate(
        any_session, divide_money(col("a"), col("n")), "a decimal(38,2), n int", rows
    )
    assert results == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.00"), None, None]


def test_elapsed_time_counts_boundaries_and_ignores_dst(any_session):
    rows = [
        (datetime(2018, 1, 1, 10, 59, 59), datetime(2018, 1, 1, 11)),
        (datetime(2018, 1, 1, 23, 59, 59), datetime(2018, 1, 2)),
        (datetime(2018, 3, 11, 4), datetime(2018, 3, 11, 1)),
        (None, datetime(2018, 1, 1)),
    ]
    bounds = col("a"), col("b")
    elapsed = array(
        dates.days_between(*bounds),
        dates.hours_between(*bounds),
        dates.seconds_between(*bounds),
    )
    results = evaluate(any_session, elapsed, "a timestamp_ntz, b timestamp_ntz", rows)
    assert results == [[0, 1, 1], [1, 1, 1], [0, -3, -10_800], [None] * 3]


def test_date_keys_round_trip(any_session):
    days = [date(1, 1, 1), date(2018, 1, 7), date(9999, 12, 31), None]
    rows = [(day,) for day in days]
    assert evaluate(any_session, dates.date_key("d"), "d date", rows) == [
        10101,
        20180107,
        99991231,
        None,
    ]
    assert (
        evaluate(any_session, dates.date_from_key(dates.date_key("d")), "d date", rows)
        == days
    )


@pytest.mark.parametrize(("week_start", "number"), [("Monday", 7), ("Sunday", 1)])
def test_calendar_parts(any_session, week_start, number):
    parts = struct(
        *[
            part.alias(name)
            for name, part in dates.calendar_parts("d", week_start).items()
        ]
    )
    sunday_parts, null_parts = evaluate(
        any_session, parts, "d date", [(date(2018, 1, 7),), (None,)]
    )
    assert list(sunday_parts.values()) == [
        2018,
        1,
        1,
        "January",
        7,
        number,
        "Sunday",
        True,
    ]
    assert set(null_parts.values()) == {None}


def test_status_flags_ignore_case_and_are_never_null(spark):
    rows = [("Delivered",), ("UNAVAILABLE",), ("canceled",), ("cancelled",), (None,)]
    flags = evaluate(
        spark, array(is_completed(), is_canceled()), "order_status string", rows
    )
    assert flags == [
        [True, False],
        [False, True],
        [False, True],
        [False, False],
        [False, False],
    ]


def test_line_total_treats_null_amounts_as_zero(spark):
    schema = "price decimal(18,2), freight_value decimal(18,2)"
    assert evaluate(
        spark, line_total(), schema, [(None, Decimal("4.50")), (None, None)]
    ) == [Decimal("4.50"), 0]


def test_is_valid_coordinate_bounds_are_inclusive(spark):
    points = [(90.0, -180.0), (91.0, None), (None, -181.0), (0.0, None)]
    assert evaluate(
        spark, is_valid_coordinate("lat", "lng"), "lat double, lng double", points
    ) == [True, False, False, None]


def test_great_circle_distance(spark):
    origin, pole, antipode = (
        {"lat": lat, "lng": lng} for lat, lng in [(0.0, 0.0), (90.0, 5.0), (0.0, 180.0)]
    )
    schema = "a struct<lat: double, lng: double>, b struct<lat: double, lng: double>"
    rows = [(origin, destination) for destination in (origin, pole, antipode, None)]
    distances = evaluate(spark, great_circle_km(col("a"), col("b")), schema, rows)
    assert distances == [0, pytest.approx(10_007.543), pytest.approx(20_015.087), None]
