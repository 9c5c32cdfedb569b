"""Edge case tests for column expressions."""

import itertools
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from timepoint.functions import numbers, service_time, text
from timepoint.functions.draws import row_hash


@pytest.fixture
def evaluate(spark):
    def evaluate(expr_fn, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expr_fn(col("x"))).collect()]

    return evaluate


def test_service_seconds_parses_only_valid_times(evaluate):
    parts = ["", "0", "7", "08", "59", "99", "125", "1000"]
    parts += ["+1", "-1", " 1", "1 ", "\t1", "1\n", "1.", ".5", "1e", "٣", "é"]
    inputs = [
        ":".join(fields)
        for n in (1, 2, 3)
        for fields in itertools.product(parts, repeat=n)
    ]
    inputs += [
        "  25:10:00  ",
        "1:2:3:4",
        "12:34:5:",
        ":12:34:5",
        "123456::",
        "12345678",
    ]
    matches = [
        re.fullmatch(r" *(\d{1,3}):(\d{1,3}):(\d{1,3}) *", value, re.ASCII)
        for value in inputs
    ]
    expected = [
        match and 3600 * int(match[1]) + 60 * int(match[2]) + int(match[3])
        for match in matches
    ]
    assert evaluate(service_time.service_seconds, [*inputs, None], "string") == [
        *expected,
        None,
    ]


def test_strict_parsing_error_includes_invalid_value(evaluate):
    with pytest.raises(PySparkException, match="not a service time: '07:45'"):
        evaluate(
            lambda x: service_time.service_seconds(x, strict=True),
            ["08:00:00", "07:45"],
            "string",
        )


def test_service_hour_ignores_text_after_first_colon(evaluate):
    hours = {
        "25:10:00": 25,
        "07:45": 7,
        " 9 ": 9,
        "8:xx": 8,
        "1000:00": None,
        "n/a": None,
        "": None,
        "-1:00": None,
    }
    assert evaluate(service_time.service_hour, hours, "string") == list(hours.values())


def test_shift_seconds_clamps_at_zero_and_does_not_wrap(evaluate):
    def format_shifted_time(minutes):
        return service_time.format_service_time(
            service_time.shift_seconds(lit(65), minutes)
        )

    expected = {
        -3: "00:00:00",
        0: "00:01:05",
        1449: "24:10:05",
        6000: "100:01:05",
        2**31 - 1: "35791394:08:05",
        None: None,
    }
    assert evaluate(format_shifted_time, expected, "int") == list(expected.values())


def test_clip_preserves_nulls(evaluate):
    assert evaluate(lambda x: numbers.clip(x, -2, 3), [-9, 0, 9, None], "int") == [
        -2,
        0,
        3,
        None,
    ]


def test_ratio_is_zero_for_null_or_non_positive_denominator(evaluate):
    assert evaluate(
        lambda x: numbers.ratio_or_zero(lit(1), x), [4, 0, -1, None], "int"
    ) == [0.25, 0, 0, 0]


def test_whole_minutes_round_half_to_even(evaluate):
    assert evaluate(
        numbers.whole_minutes, [-1.5, -0.5, 0.5, 1.5, 2.5, 2.51], "double"
    ) == [-2, 0, 0, 2, 2, 3]


def test_number_formatting_matches_python(evaluate):
    values = [n / 400 for n in range(-100, 900)] + [1234567.25]
    assert evaluate(text.one_decimal, values, "double") == [
        f"{value:.1f}" for value in values
    ]
    assert evaluate(text.percentage, values, "double") == [
        f"{value:.1%}" for value in values
    ]


def test_coalesce_non_empty_skips_empty_strings_but_keeps_whitespace(evaluate):
    names = evaluate(
        lambda x: text.coalesce_non_empty(x, lit("other")),
        ["own", " ", "", None],
        "string",
    )
    assert names == ["own", " ", "other", "other"]


def test_row_hash_depends_on_null_position(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert df.select(row_hash("a", "b")).distinct().count() == 2
