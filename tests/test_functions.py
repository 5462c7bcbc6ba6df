"""Tests for the exact arithmetic and text helpers."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from registrum.functions.literals import subtract_days, literal
from registrum.functions.numbers import exact_mean, percentage, sum_modulo_sql
from registrum.functions.text import format_label, format_serial_number, format_yes_no


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (201, 20_000, "1.01"),
        (1, 3, "33.33"),
        (2, 3, "66.67"),
        (10**12, 10**12, "100.00"),
    ],
)
def test_percentage_avoids_floating_point_error(spark, part, whole, expected):
    assert evaluate_column(spark, percentage(str(part), str(whole))) == Decimal(
        expected
    )


def test_percentage_with_zero_denominator(spark):
    assert evaluate_column(spark, percentage("0", "0")) is None
    assert evaluate_column(spark, percentage("0", "0", if_empty=0)) == 0


@pytest.mark.parametrize(
    ("total", "expected"), [(1, "0.13"), (-1, "-0.13"), (-3, "-0.38")]
)
def test_mean_rounds_half_away_from_zero(spark, total, expected):
    assert evaluate_column(spark, exact_mean(str(total), "8")) == Decimal(expected)


@pytest.mark.parametrize("terms", [(2**63 - 1, 2**63 - 1), (-5, 1), (0, 0)])
def test_sum_modulo_is_non_negative_and_does_not_overflow(spark, terms):
    remainder_sql = sum_modulo_sql([f"{term}L" for term in terms], "7")
    assert evaluate_column(spark, F.expr(remainder_sql)) == sum(terms) % 7


def test_serial_numbers_are_padded_without_truncation(spark):
    numbers_df = spark.range(42, 1_234_568, 1_234_525).select(
        format_serial_number("CERT-", "id")
    )
    assert [row[0] for row in numbers_df.collect()] == ["CERT-000042", "CERT-1234567"]


@pytest.mark.parametrize(
    "value",
    [
        "it's a \\ 'test'",
        Decimal("1E+3"),
        datetime(2026, 3, 8, 2, 30, 0, 1),
        None,
        True,
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate_column(spark, literal(value)) == value


def test_subtract_days_ignores_daylight_saving(spark):
    actual = evaluate_column(spark, subtract_days(datetime(2026, 3, 9, 2, 30), 1))
    assert actual == datetime(2026, 3, 8, 2, 30)


def test_nulls_in_labels(spark):
    assert evaluate_column(spark, format_label("'Берг'", "string(NULL)")) is None
    assert evaluate_column(spark, format_yes_no("boolean(NULL)")) == "Нет"
