"""Unit tests of the column rules: word boundaries, trimming, times, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commerce_marts.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("embu-guacu", "Embu-Guacu"),
        ("sota d'oeste", "Sota D'Oeste"),
        (" são lamo ", "São Lamo"),
        ("RIO DE JANEIRO", "Rio De Janeiro"),
        ("ribaju-mirim", "Ribaju-Mirim"),
        ("city\t", "City\t"),
        ("a  b", "A  B"),
        ("2a b", "2a B"),
        ("", ""),
    ],
)
def test_clean_city(spark, raw, expected):
    assert one(spark, C.clean_city("v"), raw) == expected


def test_clean_city_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(None,), ("vila nova-acu",), (" santa d'oeste",)], "v string")
    once = df.select(C.clean_city("v").alias("v"))
    twice = once.select(C.clean_city("v").alias("v"))
    assert [r.v for r in once.collect()] == [None, "Vila Nova-Acu", "Santa D'Oeste"]
    assert once.collect() == twice.collect()


def test_trim_removes_spaces_only(spark):
    assert one(spark, C.clean_state("v"), " sp\t ") == "SP\t"
    assert one(spark, C.clean_state("v"), " rj ") == "RJ"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2018-01-02 03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
        ("2018-02-30 12:00:00", None),
        ("0000-00-00 00:00:00", None),
        (" 2018-01-02 03:04:05", None),
        ("2018-01-02", None),
        (None, None),
    ],
)
def test_parse_time(spark, text, expected):
    assert one(spark, C.parse_time("v"), text) == expected


def test_non_negative_and_clamp(spark):
    df = spark.createDataFrame([(None, None), (-3.5, -1), (2.25, 0), (7.0, 7), (1.0, 3)], "p double, s bigint")
    rows = df.select(C.non_negative("p").alias("p"), C.clamp_score("s").alias("s")).collect()
    assert [r.p for r in rows] == [0.0, 0.0, 2.25, 7.0, 1.0]
    assert [r.s for r in rows] == [None, 1, 1, 5, 3]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (0.375,), (-0.125,)], "v double")
    rows = df.select(C.round_half_even("v").alias("e"), C.round_half_up("v").alias("u")).collect()
    # Half to even works on the scaled double: 1.015 is stored just below the tie.
    assert [r.e for r in rows] == [1.01, 0.12, 0.38, -0.12]
    assert [r.u for r in rows] == [1.02, 0.13, 0.38, -0.13]


def test_mean_money_half_up_is_exact(spark):
    df = spark.createDataFrame([(201, 2), (-201, 2), (100, 3), (0, 0)], "s bigint, n bigint")
    rows = df.select(C.mean_money_half_up("s", "n").alias("m")).collect()
    assert [r.m for r in rows] == [1.01, -1.01, 0.33, None]


def test_calendar_days_and_hours(spark):
    df = spark.createDataFrame([("2018-01-01 23:59:00", "2018-01-02 00:01:00")], "a string, b string")
    a, b = C.parse_time("a"), C.parse_time("b")
    row = df.select(C.calendar_days_between(a, b).alias("d"), C.hours_between(a, b).alias("h")).first()
    assert row.d == 1
    assert row.h == pytest.approx(2 / 60)


def test_status_flags_never_null(spark):
    df = spark.createDataFrame([(None,), ("delivered",), ("Delivered",), ("canceled",), (" canceled",), ("unavailable",)],
                               "s string")
    rows = df.select(C.is_delivered("s").alias("d"), C.is_cancelled("s").alias("c"),
                     C.is_valid_status("s").alias("v")).collect()
    assert [r.d for r in rows] == [False, True, False, False, False, False]
    assert [r.c for r in rows] == [False, False, False, True, False, True]
    assert [r.v for r in rows] == [False, True, True, False, True, False]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)], "p double")
    assert df.agg(C.money_sum("p").alias("s")).first().s == 1.0
    assert spark.createDataFrame([(None,)], "p double").agg(C.money_sum("p").alias("s")).first().s is None
    assert df.select(F.lit(1)).count() == 11


def test_seconds_between_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2017-10-14 23:00:00", "2017-10-15 01:00:00")], "a string, b string")
    expr = C.seconds_between(C.parse_time("a"), C.parse_time("b")).alias("s")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Sao Paulo moved its clocks forward at midnight on this date.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = df.select(expr).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert shifted == 7200 == df.select(expr).first().s


def test_not_cancelled_is_the_negation(spark):
    df = spark.createDataFrame([(None,), ("canceled",), ("unavailable",), ("shipped",), ("Canceled",)], "s string")
    rows = df.select(C.is_cancelled("s").alias("c"), C.is_not_cancelled("s").alias("n")).collect()
    assert all(r.c != r.n for r in rows)
