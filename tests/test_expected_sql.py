"""Queries against their expected-result SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from conftest import duck_rows, rows_of

from playmart.operators import approx
from playmart.plans import queries as q


def test_ranked_queries_are_ordered(spark, sf_dir):
    users = q.most_active_users(spark, sf_dir).collect()
    assert [(-r.unique_sessions, r.user_id) for r in users] == sorted((-r.unique_sessions, r.user_id) for r in users)
    artists = q.most_played_artists(spark, sf_dir).collect()
    keys = [(-r.unique_session_listens, r.artist_id) for r in artists]
    assert keys == sorted(keys)
    playlist = q.user_session_playlist(spark, sf_dir).collect()
    assert [r.item_in_session for r in playlist] == sorted(r.item_in_session for r in playlist)


def test_staged_songplays_match_and_are_numbered_in_order(spark, odd_dir):
    from playmart.plans.staged_star import STAGED_SONGPLAYS_WITHOUT_KEY_SQL

    df = q.staged_star_load(spark, odd_dir)
    assert rows_of(df.drop("songplay_id")) == duck_rows(STAGED_SONGPLAYS_WITHOUT_KEY_SQL, odd_dir)
    rows = sorted(df.collect(), key=lambda r: r.songplay_id)
    assert [r.songplay_id for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.start_time, r.session_id, r.song_id is not None, r.song_id or "") for r in rows]
    assert keys == sorted(keys)
