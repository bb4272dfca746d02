"""Scalar functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart.functions.casts import truncate_to_width, user_id_int
from playmart.functions.keys import key_md5, key_sequence
from playmart.functions.text import platform_of, region_of
from playmart.functions.time import (
    calendar_columns,
    elapsed_minutes,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    time_of_day,
)


def test_epoch_conversions_and_calendar(spark):
    row = spark.range(1).select(F.lit(1541106106796).alias("ts")).select(
        epoch_ms_to_timestamp("ts").alias("t"), epoch_ms_to_second("ts").alias("s")
    ).select("t", "s", *calendar_columns("t", "monday"), calendar_columns("t", "sunday")[-1].alias("sun"),
             time_of_day("t").alias("tod")).first()
    assert row.t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.s == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert (row.hour, row.day, row.week, row.month, row.year) == (21, 1, 44, 11, 2018)
    assert row.weekday == 3 and row.sun == 4
    assert row.tod == "21:01:46.796"


def test_iso_week_keeps_calendar_year(spark):
    row = spark.range(1).select(F.expr("TIMESTAMP_NTZ'2018-12-31 10:00:00'").alias("t")).select(
        *calendar_columns("t")
    ).first()
    assert (row.week, row.year) == (1, 2018)


def test_md5_key_whole_seconds(spark):
    row = spark.range(1).select(key_md5(F.lit(139), epoch_ms_to_second(F.lit(1541106106796)), "s").alias("k")).first()
    assert row.k == "e30eb65b5ce5534fed9764a7996916ec"


def test_elapsed_minutes_over_midnight(spark):
    row = spark.range(1).select(
        elapsed_minutes(F.expr("TIMESTAMP_NTZ'2018-11-01 23:59:50'"), F.expr("TIMESTAMP_NTZ'2018-11-02 00:01:10'")).alias("m")
    ).first()
    assert row.m == 1


def test_user_id_cast(spark):
    df = spark.createDataFrame([Row(u="39"), Row(u=""), Row(u=None), Row(u="x")])
    assert [r.v for r in df.select(user_id_int("u").alias("v")).collect()] == [39, None, None, None]


def test_truncate_to_width_keeps_valid_utf8(spark):
    text = "a" + "é" * 300
    row = spark.range(1).select(truncate_to_width(F.lit(text), 256).alias("t")).first()
    assert len(row.t.encode("utf-8")) == 255
    assert text.startswith(row.t)
    short = spark.range(1).select(truncate_to_width(F.lit("abc"), 256).alias("t")).first()
    assert short.t == "abc"


def test_region_and_platform(spark):
    rows = [
        Row(loc="City-Town, AB-CD", ua="Mozilla/5.0 (iPhone; CPU iPhone OS)"),
        Row(loc=" Lonely ", ua="Mozilla/5.0 (Windows NT 10.0) Linux"),
        Row(loc="A, B,  C ", ua="curl/8"),
        Row(loc=None, ua=None),
    ]
    got = spark.createDataFrame(rows).select(region_of("loc").alias("r"), platform_of("ua").alias("p")).collect()
    assert [(r.r, r.p) for r in got] == [("AB-CD", "iPhone"), ("Lonely", "Windows"), ("C", "other"), (None, "unknown")]


def test_key_sequence_numbers_in_order(spark):
    rows = [Row(t=dt.datetime(2024, 1, 1, h, m), s=s) for h in range(3) for m in (0, 30, 59) for s in (2, 1)]
    df = spark.createDataFrame(rows).repartition(4)
    out = key_sequence(df, [F.col("t"), F.col("s")], F.date_trunc("hour", "t"), "id").orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, len(rows) + 1))
    assert [(r.t, r.s) for r in out] == sorted((r.t, r.s) for r in rows)
