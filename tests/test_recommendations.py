"""Recommended artists and artists played together, on the sample tables and on made-up listeners."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from conftest import duck_rows, rows_of

from playmart.operators.recommendations import ARTISTS_PLAYED_TOGETHER_SQL, artist_recommendations, artists_played_together, best_unplayed

PLAYS = "userId string, artist string, sessionId long, page string"


def test_companions_match_their_sql(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/log_events.parquet")
    expected = duck_rows(ARTISTS_PLAYED_TOGETHER_SQL, odd_dir)
    assert rows_of(artists_played_together(events)) == expected
    assert rows_of(artists_played_together(events, at_once=5)) == expected


def test_a_very_large_session_is_counted_in_blocks(spark):
    # made up: one session plays every artist, others two each
    rows = [("1", f"a{i:03}", 1, "NextSong") for i in range(300)] + [("2", f"a{i:03}", 2 + i // 2, "NextSong") for i in range(300)]
    found = artists_played_together(spark.createDataFrame(rows, PLAYS), top=2, at_once=20)
    best = {(r.artist, r["rank"]): (r.companion, r.shared_sessions, r.artist_sessions) for r in found.collect()}
    assert len(best) == 600
    assert best["a010", 1] == ("a011", 2, 2) and best["a010", 2] == ("a000", 1, 2)
    plan = artists_played_together(spark.createDataFrame(rows, PLAYS))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_taste_decides_what_is_recommended(spark):
    # made up: even listeners play even artists, odd ones odd artists; everybody misses a few of their own
    rows = [(str(u), f"{i % 2}-{i}", u, "NextSong") for u in range(60) for i in range(40) if i % 2 == u % 2 and (u + i) % 7]
    rows += [("", "0-0", 1, "NextSong"), ("5", None, 1, "NextSong"), ("99", "0-0", 1, "Home")]
    found = artist_recommendations(spark.createDataFrame(rows, PLAYS), top=3)
    played, picked = defaultdict(set), defaultdict(list)
    for user, artist, _, page in rows:
        if user and artist and page == "NextSong":
            played[int(user)].add(artist)
    for r in found.table.orderBy("user_id", "rank").collect():
        picked[r.user_id].append((r["rank"], r.artist, r.score))
    assert set(picked) == set(played)
    for user, best in picked.items():
        assert [rank for rank, _, _ in best] == [1, 2, 3] and not played[user] & {artist for _, artist, _ in best}
        assert [score for _, _, score in best] == sorted((score for _, _, score in best), reverse=True)
        own = 20 - len(played[user])
        assert all(artist.startswith(f"{user % 2}-") for _, artist, _ in best[:own])
    assert found.hit_rate > found.popular_hit_rate


def test_listeners_who_played_nearly_everything_get_fewer(spark):
    # made up: listener 1 has one artist left, listener 2 none
    rows = [("1", "a", 1, "NextSong"), ("2", "a", 2, "NextSong"), ("2", "b", 2, "NextSong")]
    events = spark.createDataFrame(rows, PLAYS)
    assert [(r.user_id, r["rank"], r.artist) for r in artist_recommendations(events).table.collect()] == [(1, 1, "b")]


def test_the_best_artists_are_found_without_scoring_all():
    # made up: whole numbers, so that many scores are equal; each artist is weaker than those before
    rng = np.random.default_rng(3)
    traits = rng.integers(-3, 4, (20_000, 4)).astype(np.float32)
    traits[2_000:] = np.sign(traits[2_000:])
    lengths = np.linalg.norm(traits, axis=1)
    order = np.argsort(-lengths, kind="stable")
    traits, lengths, numbers = traits[order], lengths[order], rng.permutation(20_000)
    taste = rng.integers(-3, 4, (50, 4)).astype(np.float32)
    taste[0] = 0  # every artist suits this listener equally
    listener, played = np.repeat(np.arange(50), 30), np.tile(np.arange(0, 60, 2), 50)

    class Watched:
        read = 0

        def __getitem__(self, rows):
            self.read = max(self.read, rows.stop)
            return traits[rows]

    def expected(user: int) -> list[tuple[int, int, float]]:
        left = np.setdiff1d(np.arange(20_000), played[listener == user])
        scores = traits[left] @ taste[user]
        best = np.lexsort((numbers[left], -scores))[:10]
        return [(user, int(numbers[left[i]]), float(scores[i])) for i in best]

    found = best_unplayed(taste, listener, played, numbers, traits, lengths, 10)
    assert list(zip(*(column.tolist() for column in found), strict=True)) == [row for user in range(50) for row in expected(user)]
    some, watched = taste[1:], Watched()
    best_unplayed(some[some.any(axis=1)], listener[:0], played[:0], numbers, watched, lengths, 10)
    assert watched.read < 10_000
