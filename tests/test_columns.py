"""Scalar expressions on small invented rows, including odd ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from rankcast.functions.columns import (clamp_rank, fold_name, parse_utc_text,
                                        season_from_text, trim_ws, utc_date, utc_hour, utc_text)


def test_clamp_bounds_and_nulls(spark):
    df = spark.createDataFrame([(-3.0,), (1.0,), (7.25,), (20.0,), (31.0,), (None,),
                                (float("nan"),)], "x double")
    got = [r[0] for r in df.select(clamp_rank("x")).collect()]
    assert got == [1.0, 1.0, 7.25, 20.0, 20.0, None, None]


def test_season_text(spark):
    df = spark.createDataFrame([("2019",), ("019",), (" 2019",), ("2019/20",), ("next",),
                                (None,), (" 2025 ",), ("99999999999",)], "s string")
    got = [r[0] for r in df.select(season_from_text("s")).collect()]
    assert got == [2019, 19, 2019, None, None, None, 2025, None]


def test_trim_and_fold(spark):
    df = spark.createDataFrame([(" Cordra",), ("Vennor  ",), ("\tMÉGRO\n",), (None,)], "n string")
    rows = df.select(trim_ws("n").alias("t"), fold_name("n").alias("f")).collect()
    assert [r.t for r in rows] == ["Cordra", "Vennor", "MÉGRO", None]
    assert [r.f for r in rows] == ["cordra", "vennor", "mégro", None]


def test_parse_utc_text(spark):
    df = spark.createDataFrame([("2024-08-01T13:40:24.584Z",), ("2024-09-16 04:03:13",),
                                ("not-a-date",), (None,), ("2024-02-30T13:40:24.584Z",),
                                ("2024-08-01T13:40:24Z",)], "s string")
    strict = [r[0] for r in df.select(parse_utc_text("s")).collect()]
    assert strict[0] == dt.datetime(2024, 8, 1, 13, 40, 24, 584000)
    assert strict[1] == dt.datetime(2024, 9, 16, 4, 3, 13)
    assert strict[2:] == [None, None, None, None]
    loose = [r[0] for r in df.select(parse_utc_text("s", allow_plain=False,
                                                    optional_millis=True)).collect()]
    assert loose[1] is None and loose[5] == dt.datetime(2024, 8, 1, 13, 40, 24)


def test_utc_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-08-01T23:40:24.584Z",)], "s string").select(
        parse_utc_text("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_date("t").alias("d"), utc_text(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2024, 8, 1)
    assert row.h == "2024-08-01T23:00:00.000Z"


def test_clamp_keeps_fraction(spark):
    value = spark.range(1).select(clamp_rank(F.lit(3.14159))).first()[0]
    assert math.isclose(value, 3.14159)
