"""Test scalar functions against Python's exact arithmetic and date handling."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from fundkeel.functions import (
    date_from_key,
    divide_to_cents,
    exact_product,
    exact_share,
    is_yes,
    ratio,
    text_literal,
)
from tests.books import parse_date_key


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    units = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**scale)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_from_key_parses_only_valid_eight_digit_dates(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    keys = [
        year * 10_000 + month_day
        for year in (999, 1000, 1900, 2011, 2024, 9999)
        for month_day in range(1_400)
    ]
    keys += [None, 0, -20200101, 201906, 28062019, 201906280, 2**63 - 1, -(2**63)]
    dates_df = session.createDataFrame(
        [(key,) for key in keys], "key BIGINT"
    ).selectExpr(date_from_key("key"))
    assert [date for (date,) in dates_df.collect()] == [
        parse_date_key(key) for key in keys
    ]


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(3)
    cents = [
        (1, 200),
        (-1, 200),
        (1, -2_000_000),
        (49_999_999, 10**10),
        (10**19 - 1, 10**19 - 2),
        (4_999_999, 10**17),
    ]
    cents += [
        (rng.randrange(-(10**digits), 10**digits), 10**digits - 7)
        for digits in range(1, 20)
        for _ in range(40)
    ]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    result_df = spark.createDataFrame(
        pairs, "part DECIMAL(19,2), whole DECIMAL(19,2)"
    ).selectExpr(
        divide_to_cents("part", "whole"),
        ratio("part", "whole"),
        exact_share("part", "whole"),
    )
    assert [tuple(map(Fraction, row)) for row in result_df.collect()] == [
        tuple(round_half_away_from_zero(Fraction(*pair), scale) for scale in (2, 6, 10))
        for pair in cents
    ]


def test_division_by_zero_or_null_returns_null(spark):
    quotients = [
        function("1", divisor)
        for function in (ratio, divide_to_cents)
        for divisor in ("0", "int(NULL)")
    ]
    assert spark.range(1).selectExpr(*quotients).first() == (None,) * 4


def test_exact_product_preserves_eight_decimal_places_in_subtraction(spark):
    product = exact_product(
        "CAST(0.01 AS DECIMAL(19,2))", "CAST(0.000001 AS DECIMAL(18,6))"
    )
    assert spark.range(1).selectExpr(
        f"CAST(1 AS DECIMAL(19,2)) - {product}"
    ).first() == (Decimal("0.99999999"),)


def test_is_yes_parses_boolean_strings(spark):
    flags = {
        " yes": True,
        "Y": True,
        "TRUE": True,
        "1": True,
        "No": False,
        "0": False,
        "": False,
        None: False,
    }
    parsed_df = spark.createDataFrame(
        [(flag,) for flag in flags], "flag STRING"
    ).selectExpr("flag", is_yes("flag"))
    assert dict(parsed_df.collect()) == flags


def test_text_literal_round_trips_special_characters(spark):
    texts = ("", "it's", "back\\", "${spark.app.name}", "Zürich \U0001f600")
    assert spark.range(1).selectExpr(*map(text_literal, texts)).first() == texts
