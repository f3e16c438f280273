from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spreadhouse.functions import numbers, times
from spreadhouse.functions.csv_text import field_text, split_fields
from tests.support import at, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Evaluate a column expression in a session time zone with DST and a half-hour offset."""

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        results = collect_tuples(df.select(expression(F.col("value"))))
        return {value: result for value, (result,) in zip(values, results)}

    timezone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
    with settings(spark, {"spark.sql.ansi.enabled": request.param, **timezone_conf}):
        yield evaluate_expression


def test_parse_double_accepts_only_finite_decimal_numbers(evaluate):
    expected = {
        "1": 1.0,
        "-2.5": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e-3": 0.001,
        " 7 ": 7.0,
    }
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
    ]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(lambda col: numbers.parse_double(col, trim=True), expected) == expected
    )


def test_parse_double_rejects_whitespace_without_trim(evaluate):
    assert evaluate(numbers.parse_double, [" 7", "7\n"]) == {" 7": None, "7\n": None}


def test_parse_long_accepts_only_64_bit_integers(evaluate):
    expected = {"+4": 4, "007": 7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", " 1", "A-1"])
    assert evaluate(numbers.parse_long, expected) == expected


def test_parse_amount_rounds_half_up_and_rejects_overflow(evaluate):
    max_amount = f"{'9' * 18}.{'9' * 18}"
    expected = {
        "2.5E+3": Decimal(2500),
        "0.0000000000000000005": Decimal("1e-18"),
        "-0.0000000000000000005": Decimal("-1e-18"),
        "0.0000000000000000004": Decimal(0),
        "1e-999999999": Decimal(0),
        max_amount: Decimal(max_amount),
    }
    expected |= dict.fromkeys([f"{max_amount}5", "1e18", "1e999999999", "12.5.0"])
    assert evaluate(numbers.parse_amount, expected) == expected


def test_negate_preserves_36_digit_precision(evaluate):
    amount = Decimal("123456789012345678.123456789012345671")
    assert evaluate(numbers.negate, [amount], "decimal(36,18)") == {
        amount: amount.copy_negate()
    }


def test_parse_instant_requires_valid_timestamp_with_offset(evaluate):
    expected = {
        "2022-05-23T10:15:00Z": at("2022-05-23T10:15"),
        "2022-05-23T10:15Z": at("2022-05-23T10:15"),
        "2022-05-22T19:30:00.25-06:00": at("2022-05-23T01:30:00.25"),
        "2022-05-23T10:15:00+0530": at("2022-05-23T04:45"),
    }
    invalid = [
        "2022-04-31T10:00:00Z",
        "2022-05-23T10:15:00",
        "2022-05-23 10:15:00Z",
        "now",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(times.parse_instant, expected) == expected


def test_parse_instant_can_assume_utc_when_offset_is_missing(evaluate):
    def parse(col):
        return times.parse_instant(col, allow_space=True, assume_utc=True)

    # This time falls in the session time zone's DST gap.
    expected = {"2022-03-13 02:30:00": at("2022-03-13T02:30"), "2022-03-13": None}
    assert evaluate(parse, expected) == expected


@pytest.mark.parametrize(
    ("expression", "results"),
    [
        (times.utc_date, [date(2022, 5, 31), date(2022, 6, 1), date(1969, 12, 31)]),
        (times.utc_month, [date(2022, 5, 1), date(2022, 6, 1), date(1969, 12, 1)]),
        (times.utc_hour, [23, 0, 23]),
        (times.utc_minute, [59, 0, 59]),
        (
            lambda timestamp: times.floor_timestamp(timestamp, times.HOUR),
            [at("2022-05-31T23:00"), at("2022-06-01"), at("1969-12-31T23:00")],
        ),
    ],
)
def test_time_functions_use_utc_regardless_of_session_timezone(
    evaluate, expression, results
):
    timestamps = [
        "2022-05-31T23:59:59.999999Z",
        "2022-06-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    actual = evaluate(lambda col: expression(col.cast("timestamp")), timestamps)
    assert list(actual.values()) == results


def test_split_fields_enforces_csv_quoting(evaluate):
    long_text = 'x""' * 50_000
    expected = {
        "a,,b": ["a", None, "b"],
        '"a,b","say ""no""",""': ["a,b", 'say "no"', None],
        'C:\\dir\\," x "': ["C:\\dir\\", " x "],
        f'"{long_text}"': ['x"' * 50_000],
    }
    expected |= dict.fromkeys(['"open', 'a"b', '"a"b,c'])
    assert (
        evaluate(lambda line: F.transform(split_fields(line), field_text), expected)
        == expected
    )
