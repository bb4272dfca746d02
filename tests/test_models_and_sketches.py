"""Approximate aggregates within their error allowances, and the churn model on held-out users."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from playmart.operators.analytics import session_group_lengths
from playmart.operators.facts import keyed_songplays
from playmart.plans import queries as q
from playmart.sources.tables import log_events, song_records


def test_daily_unique_listeners_within_five_percent(spark, sf_dir):
    approx = {r.day: r.approx_listeners for r in q.approx_daily_unique_listeners(spark, sf_dir).collect()}
    events = log_events(spark, sf_dir).where("page = 'NextSong' AND userId <> ''")
    exact = {
        r.day: r.n
        for r in events.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(F.count_distinct("userId").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_session_length_quantiles_within_allowance(spark, sf_dir):
    lengths = session_group_lengths(keyed_songplays(log_events(spark, sf_dir), song_records(spark, sf_dir)))
    by_level = {}
    for r in lengths.collect():
        by_level.setdefault(r.level, []).append(r.minutes)
    got = {r.product_tier: r for r in q.approx_session_length_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(by_level)
    for level, values in by_level.items():
        values.sort()
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = values[max(0, math.ceil(p * len(values)) - 1)]
            assert abs(getattr(got[level], name) - exact) <= max(0.05 * exact, 1.0), (level, name)


def test_top_songs_within_allowance(spark, sf_dir):
    plays = log_events(spark, sf_dir).where("page = 'NextSong'")
    exact = {(r.song, r.artist): r.n for r in plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    got = q.approx_top_songs(spark, sf_dir).collect()
    assert len(got) == 20
    for r in got:
        c = exact[(r.song, r.artist)]
        assert abs(r.approx_plays - c) <= 0.01 * c
        assert c >= 0.99 * kth
    returned = {(r.song, r.artist) for r in got}
    assert all(pair in returned for pair, c in exact.items() if c > 1.01 * kth)


def _behaviour(spark):
    """Events made up for the test: 60 users over 8 weeks; every third one meets errors, then cancels in week 7."""
    users = spark.range(60).select(F.col("id").cast("string").alias("userId"), (F.col("id") % 3 == 0).alias("leaves"))
    days = users.crossJoin(spark.range(56).select(F.col("id").alias("day")))
    gone = F.col("leaves") & (F.col("day") > 44)
    page = (
        F.when(F.col("leaves") & (F.col("day") == 44), "Cancellation Confirmation")
        .when(F.col("leaves") & (F.col("day") % 2 == 0) & (F.col("day") > 27), "Error")
        .otherwise("NextSong")
    )
    return days.where(~gone).select(
        "userId", page.alias("page"), (F.col("day") * 86_400_000).alias("ts"), F.col("day").alias("sessionId"),
        F.lit(0.0).alias("registration"), F.lit(200.0).alias("length"), F.lit("free").alias("level"), F.lit("F").alias("gender"),
    )
