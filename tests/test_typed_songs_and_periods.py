"""Hand-typed songs, period estimates and song sequences against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest

from playmart.operators.periods import daily_summaries, period_estimates
from playmart.operators.song_sequences import frequent_song_sequences
from playmart.operators.typed_songs import closest_songs

SONGS = "song_id string, title string, artist_name string"
TYPED = "import_id long, song string, artist string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_closest(typed, songs, most):
    for number, song, artist in typed:
        if song is None or artist is None:
            continue
        song, artist = song.strip().lower(), artist.strip().lower()
        found = [(edits(song, t.strip().lower()) + edits(artist, a.strip().lower()), i) for i, t, a in songs if i and t is not None]
        best = min(found, default=(most + 1, None))
        yield (number, best[1], best[0]) if best[0] <= most else (number, None, None)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_no_close_song_is_missed(spark, most):
    # made up: few letters, so that many texts are close, and some are empty
    pick = random.Random(most)

    def text(longest):
        return "".join(pick.choices("abé ", k=pick.randint(0, longest)))

    songs = [(f"S{i:03}", text(9), text(6)) for i in range(150)] + [(None, "abab", "a"), ("S9", None, "a")]
    typed = [(i, text(9), text(6)) for i in range(150)] + [(900, None, "a"), (901, "a", None), (902, "", "")]
    for i in range(200):  # typing mistakes in known songs
        both = list("\t".join(pick.choice(songs[:150])[1:]))
        for _ in range(pick.randint(0, 3)):
            place = pick.randint(0, len(both))
            both[place : place + pick.randint(0, 1)] = pick.choice(["", "a", "É", "x"])
        song, _, artist = "".join(both).partition("\t")
        typed.append((1000 + i, f" {song.upper()} ", artist))
    found = closest_songs(spark.createDataFrame(typed, TYPED), spark.createDataFrame(songs, SONGS), most)
    assert sorted(map(tuple, found.collect())) == sorted(plain_closest(typed, songs, most))


def test_songs_are_not_compared_pair_by_pair(spark):
    found = closest_songs(spark.createDataFrame([(1, "a", "b")], TYPED), spark.createDataFrame([("S", "a", "b")], SONGS))
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_period_estimates_are_close_to_exact_figures(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/log_events.parquet")
    found = {(r.period, r.period_start): r for r in period_estimates(daily_summaries(events.union(events))).collect()}
    listeners, first, last = defaultdict(set), {}, {}
    for r in events.where("page = 'NextSong'").select("ts", "userId", "sessionId").collect():
        day = datetime.fromtimestamp(r.ts / 1000, UTC).date()
        for period in (("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
            listeners[period] |= {r.userId} - {None, ""}
        first[r.sessionId] = min(r.ts, first.get(r.sessionId, r.ts))
        last[r.sessionId] = max(r.ts, last.get(r.sessionId, r.ts))
    lengths = defaultdict(list)
    for session, start in first.items():
        day = datetime.fromtimestamp(start / 1000, UTC).date()
        for period in (("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
            lengths[period].append((last[session] - start) / 60000)
    assert set(found) == set(listeners)
    for period, r in found.items():
        assert abs(r.approx_listeners - len(listeners[period])) <= 0.05 * len(listeners[period])
        exact = sorted(lengths[period])
        for q, estimate in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            low, high = (exact[max(0, math.ceil((q + by) * len(exact)) - 1)] for by in (-0.02, 0.02))
            assert low <= estimate <= high


def test_a_period_without_a_new_session_has_no_lengths(spark):
    # made up: a session that began in November goes on in December
    rows = [("NextSong", 1764547000000, "", 1), ("NextSong", 1764547300000, "5", 1)]
    found = period_estimates(daily_summaries(spark.createDataFrame(rows, "page string, ts long, userId string, sessionId long")))
    months = {str(r.period_start): (r.approx_listeners, r.p50_minutes) for r in found.where("period = 'month'").collect()}
    assert months == {"2025-11-01": (0, 5.0), "2025-12-01": (1, None)}


def test_song_sequences_equal_a_plain_search(spark):
    # made up: short sessions over few songs, two of which differ in the artist alone
    pick = random.Random(5)
    names = [("x", "a"), ("y", "a"), ("x", "b"), ("x", "c"), ("x", "d")]
    rows = [("NextSong", s, pick.randint(0, 3), i, *pick.choice(names)) for s in range(60) for i in range(pick.randint(1, 6))]
    rows += rows[:30] + [("NextSong", 70, 0, 0, None, "a"), ("Home", 71, 0, 0, "x", "a")]
    columns = "page string, sessionId long, ts long, itemInSession int, artist string, song string"
    sessions = defaultdict(list)
    for _, session, ts, item, artist, song in sorted(set(rows[:-2])):
        sessions[session].append((ts, item, artist, song))
    counts = Counter()
    for plays in sessions.values():
        songs = [play[2:] for play in sorted(plays)]
        counts.update({p for n in range(2, len(songs) + 1) for p in combinations(songs, n)})
    for share in (0.1, 0.05):
        found = frequent_song_sequences(spark.createDataFrame(rows, columns), share).collect()
        assert {tuple(map(tuple, r.songs)): r.sessions for r in found} == {p: n for p, n in counts.items() if n >= share * 60}
        assert len(found) == len({tuple(map(tuple, r.songs)) for r in found})
    assert frequent_song_sequences(spark.createDataFrame([], columns)).count() == 0
