"""Edge cases for rounding, date and text expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from stallbook.functions.dates import before, epoch_seconds
from stallbook.functions.draws import draw, random_choice
from stallbook.functions.money import percent_of, percentage, rounded_mean
from stallbook.functions.text import render_first_match, slug
from tests.support.frames import rows


@pytest.fixture
def value(spark):
    return (
        lambda column, **inputs: spark.range(1)
        .withColumns(inputs)
        .select(column)
        .first()[0]
    )


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 800, "0.13"),
        (-1, 800, "-0.13"),
        (1, -800, "-0.13"),
        (-1, -800, "0.13"),
        (1, 801, "0.12"),
        (0, -1, "0.00"),
        (10**15, 8 * 10**17, "0.13"),
        (1, 0, None),
        (10**15, 0, None),
    ],
)
def test_percentage_rounds_half_away_from_zero(value, part, whole, expected):
    assert value(percentage(f"{part}L", f"{whole}L")) == (
        expected and Decimal(expected)
    )


def test_mean_avoids_double_rounding(value):
    mean_below_half_cent = rounded_mean(
        expr("cast(4999999.99 as decimal(38,2))"), lit(10**9).cast("long")
    )
    assert value(mean_below_half_cent) == Decimal("0.00")


def test_percent_of_rounds_to_two_decimal_places(value):
    assert value(percent_of("999.99", "18")) == Decimal("180.00")
    assert value(percent_of("-0.25", "18")) == Decimal("-0.05")


def test_subtracting_months_preserves_time_and_clamps_day(value):
    assert value(before(datetime(2026, 3, 31, 12, 30), months=1)) == datetime(
        2026, 2, 28, 12, 30
    )


def test_epoch_seconds_ignores_session_timezone_dst_gap(value):
    assert value(epoch_seconds("timestamp_ntz '2026-03-08 02:30:00.9'")) == 1772937000


@pytest.mark.parametrize(
    "name", [" Bob's  ÉLAN Größe ", "İ ΟΔΟΣ Чайник’s", "".join(map(chr, range(256)))]
)
def test_slug_lowercases_unicode(value, name):
    assert value(slug("name"), name=lit(name)) == name.lower().replace(
        " ", "-"
    ).replace("'", "")


def test_first_match_skips_null_conditions_and_renders_template(value):
    rules = {"never": "null > 1", "it's {n}\\ now": "n = 3", "later": "true"}
    assert value(render_first_match(rules), n=lit(3)) == "it's 3\\ now"


def test_random_values_cover_range_and_are_independent_of_partitioning(spark):
    columns = ("id", draw(2, 4, "id, 'a'"), random_choice(["x", "y"], "id, 'b'"))
    samples = rows(spark.range(60, numPartitions=1), *columns)
    assert samples == rows(spark.range(60, numPartitions=7), *columns)
    assert {row[1:] for row in samples} == {
        (number, letter) for number in (2, 3, 4) for letter in "xy"
    }
