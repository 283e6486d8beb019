"""Unit tests for the parsing, JSON and money functions. All malformed inputs are synthetic."""

import itertools
import math
from datetime import UTC, datetime
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from stationlake.functions import money, text, times
from stationlake.functions.json_values import Json, parse_object
from tests.support.compare import collect_rows


def assert_function_results(spark, function, cases: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
    results = collect_rows(input_df.withColumn("result", function(F.col("given"))))
    assert {row["given"]: row["result"] for row in results} == cases


def member(line) -> Json:
    return Json(parse_object(line))["a"]


def test_parse_duration_allows_any_hours_but_requires_minutes_and_seconds_below_60(
    spark,
):
    invalid = [
        "00:60:00",
        "00:00:60",
        "1:00",
        "-1:00:00",
        "1:00:00:00",
        "1: 2:3",
        "٣:00:00",
        "",
        None,
    ]
    assert_function_results(
        spark,
        text.parse_duration,
        {"25:01:02": 90062, "　0:0:5\n": 5, **dict.fromkeys(invalid)},
    )


def test_parse_decimal_rejects_non_finite_and_malformed_values(spark):
    invalid = ["7,25", "NaN", "Infinity", "1e999", "0x10", "1d", ".", "1 000", "", None]
    assert_function_results(
        spark,
        text.parse_decimal,
        {"+1.5e1": 15.0, "\xa0-.5 ": -0.5, "3.": 3.0, **dict.fromkeys(invalid)},
    )


def test_parse_offset_time_requires_offset_and_valid_date(harsh_session):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid = [
        "2024-02-29T12:00:00Z",
        "2024-02-29T17:30:00+05:30",
        "2024-02-28T13:00:00-23:00",
    ]
    invalid = [
        "2024-02-29T12:00:00",
        "2025-02-29T12:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29 12:00:00Z",
    ]
    assert_function_results(
        harsh_session,
        times.parse_offset_time,
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid),
    )


def test_format_offset_timestamp_handles_daylight_saving(harsh_session):
    cases = {
        "2025-11-02T05:30:00Z": "2025-11-02T01:30:00-04:00",
        "2025-11-02T06:30:00Z": "2025-11-02T01:30:00-05:00",
    }
    assert_function_results(
        harsh_session,
        lambda utc: times.format_offset_timestamp(
            times.parse_offset_time(utc), "America/New_York"
        ),
        cases,
    )


def test_address_key_normalizes_case_and_whitespace(spark):
    cases = {" 12  mill\tway\xa0": "12 MILL WAY|00000", None: "|00000"}
    assert_function_results(
        spark, lambda address: text.address_key(address, F.lit(" 00000")), cases
    )


def test_plain_decimal_keeps_twelve_significant_digits_without_exponent(spark):
    cases = {
        0.0: "0",
        40.0: "40",
        0.25: "0.25",
        1.25e-5: "0.0000125",
        1e15: "1000000000000000",
        3.14159265358979: "3.14159265359",
        9.9999999999999: "10",
    }
    assert_function_results(spark, text.plain_decimal, cases)


def test_json_values_are_never_coerced(spark):
    invalid = [
        '{"a":"5"}',
        '{"a":true}',
        '{"a":2.5}',
        '{"a":[2]}',
        '{"a":null}',
        '{"a":1e30}',
        '{"A":2}',
        "{}",
    ]
    cases = {
        '{"a":2.0}': 2,
        '{"a":2e1}': 20,
        '{"a":9007199254740993}': 9007199254740993,
        '{"a":1,"a":3}': 3,
    }
    assert_function_results(
        spark, lambda line: member(line).whole_number(), cases | dict.fromkeys(invalid)
    )


def test_payload_must_be_a_single_json_object(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},2',
        '{"a":1}]',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        "",
        None,
    ]
    assert_function_results(
        spark,
        lambda line: member(line).whole_number(),
        {' {"a":1}\r': 1, **dict.fromkeys(invalid)},
    )


def test_bill_matches_exact_arithmetic_rounded_half_away_from_zero(spark):
    columns = (
        "power_kw",
        "seconds",
        "price_fen_per_kwh",
        "service_fee_fen_per_kwh",
        "discount_rate",
    )
    values = (
        (7.4, 3.5, 60.0, 0.0005),
        (0, 18, 90, 600, 4500, 10**13),
        (0, 125),
        (-5, 25, 30),
        (100, 80, 50),
    )
    orders = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in itertools.product(*values)]
    )
    rounding_ties = 0
    for row in collect_rows(
        spark.createDataFrame(orders).withColumn(
            "bill", money.bill("power_kw", "seconds")
        )
    ):
        power, seconds, price, fee, rate, bill = row.values()
        exact = Fraction(str(power)) * seconds / 3600 * (price + fee) * rate / 100
        rounding_ties += exact.denominator == 2
        assert bill == math.copysign(
            math.floor(abs(exact) + Fraction(1, 2)), exact
        ), row
    assert rounding_ties > 5
