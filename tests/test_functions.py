import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions import cents_to_dollars, days_between, ratio, title_case
from shoplake.operators.core import date_spine, dim_dates


@pytest.mark.parametrize("raw, expected", [
    ("o'neil smith-jones", "O'Neil Smith-Jones"),
    ("  kessel", "  Kessel"),
    (" office", " Office"),
    ("Home & Garden", "Home & Garden"),
    ("ÉLODIE dU-pont 3RD", "Élodie Du-Pont 3rd"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(title_case("s")).first()[0] == expected


def test_ratio_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame([
        (Decimal("1234496.00"), Decimal("10000000.00")),
        (Decimal("-1.00"), Decimal("8.00")),
        (Decimal("1.00"), Decimal("0.00")),
        (Decimal("1.00"), Decimal("-4.00")),
    ], "n decimal(22,2), d decimal(22,2)")
    got = df.select(
        ratio("n", "d", on_zero=F.lit(0)).alias("zero"),
        ratio("n", "d").alias("null"),
        ratio("n", "d", positive_only=False).alias("signed"),
    ).collect()
    assert [r.zero for r in got] == [Decimal("0.1234"), Decimal("-0.1250"), Decimal("0"), Decimal("0")]
    assert got[2].null is None and got[3].null is None
    assert got[3].signed == Decimal("-0.2500")


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(12345,), (-5,), (0,), (None,)], "c bigint")
    assert [r[0] for r in df.select(cents_to_dollars("c")).collect()] == [
        Decimal("123.45"), Decimal("-0.05"), Decimal("0.00"), None]


def test_days_between_is_fractional_and_signed(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 12)),
                                (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [1.5, -1.0]


def test_date_spine_excludes_end(spark):
    days = [r[0] for r in date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 2)).collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_dim_dates_calendar_attributes(spark):
    cal = dim_dates(spark, dt.date(2022, 1, 1), dt.date(2027, 1, 1))
    assert cal.count() == 1826
    jan1 = cal.where(F.col("date_day") == F.lit(dt.date(2023, 1, 1))).first()
    assert (jan1.day_of_week, jan1.iso_week, jan1.is_weekend) == (0, 52, True)
    assert jan1.day_name == "Sunday   " and jan1.year_month == "2023-01" and jan1.month_short_name == "Jan"
    assert jan1.quarter_start_date == dt.date(2023, 1, 1)


def test_wall_clock_literal_ignores_session_zone(spark):
    from shoplake.functions.columns import wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.range(1).select(wall_clock(dt.datetime(2025, 7, 2, 0, 0, 0, 5)).alias("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2025, 7, 2, 0, 0, 0, 5)
