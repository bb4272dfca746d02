"""Runs, next-row lookups and skipped plays against brute-force pandas versions."""

from __future__ import annotations

import os
from itertools import groupby

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart.operators.sequences import runs, with_next, with_running_sum
from playmart.plans import queries as q


def test_with_next_crosses_chunk_boundaries(spark):
    rows = [Row(k=1, t=t) for t in (5, 9, 10, 31, 32, 70)] + [Row(k=2, t=1), Row(k=3, t=100), Row(k=3, t=160)]
    df = spark.createDataFrame(rows).repartition(3)
    out = with_next(df, ["k"], ["t"], F.floor(F.col("t") / 10), ["t"])
    got = sorted((r.k, r.t, r.next_t) for r in out.collect())
    assert got == [(1, 5, 9), (1, 9, 10), (1, 10, 31), (1, 31, 32), (1, 32, 70), (1, 70, None),
                   (2, 1, None), (3, 100, 160), (3, 160, None)]


def test_skipped_plays_match_brute_force(spark, sf_dir):
    events = pd.read_parquet(os.path.join(sf_dir, "log_events.parquet"))
    plays = events[events.page == "NextSong"].drop_duplicates()
    plays = plays.sort_values(["sessionId", "ts", "itemInSession"])
    plays["next_ts"] = plays.groupby("sessionId")["ts"].shift(-1)
    plays["skipped"] = (plays.next_ts - plays.ts) < plays.length * 1000
    expected = plays.groupby(["song", "artist", "level"], dropna=False).agg(plays=("ts", "size"), skipped=("skipped", "sum"))
    want = sorted((s, a, lv, int(p), int(k)) for (s, a, lv), (p, k) in expected.iterrows())
    got = sorted((r.song, r.artist, r.level, r.plays, r.skipped) for r in q.skipped_plays(spark, sf_dir).collect())
    assert got == want


def test_running_sum_crosses_chunks(spark):
    rows = [Row(k=1, t=t, v=v) for t, v in ((1, 1), (5, 0), (12, 1), (25, 1), (26, 1))] + [Row(k=2, t=3, v=1)]
    out = with_running_sum(spark.createDataFrame(rows), ["k"], ["t"], F.floor(F.col("t") / 10), "v", "before")
    assert sorted((r.k, r.t, r.before) for r in out.collect()) == [
        (1, 1, 0), (1, 5, 1), (1, 12, 1), (1, 25, 2), (1, 26, 3), (2, 3, 0)
    ]


def test_runs_match_brute_force_across_chunks(spark):
    rows = [(k, t, "free" if t * k % 7 < 4 else None if t % 5 == 0 else "paid") for k in (1, 2, 3) for t in range(0, 90, k)]
    df = spark.createDataFrame(rows, "k int, t int, level string").repartition(5)
    got = runs(df, ["k"], ["t"], F.floor(F.col("t") / 10), "level")
    want = []
    for k, own in groupby(rows, key=lambda r: r[0]):
        for number, (level, run) in enumerate(groupby(own, key=lambda r: r[2]), 1):
            run = list(run)
            want.append((k, number, level, run[0][1], len(run)))
    assert sorted((r.k, r.run, r.level, r.first_t, r.rows) for r in got.collect()) == sorted(want, key=lambda r: r[:2])


def test_periods_of_a_tier_read_the_log_once(spark, small_dir):
    plan = q.user_level_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
