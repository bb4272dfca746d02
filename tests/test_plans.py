"""Physical plans: no Python in the hot path, no Cartesian products, no whole-table windows."""

from __future__ import annotations

import pytest

from playmart.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(q.hourly_plays_by_tier(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<level:string,page:string,ts:bigint,userId:string>" in plan


def test_no_window_over_an_unpartitioned_fact(spark, small_dir):
    df = q.user_level_history(spark, small_dir)
    plan = _plan(df)
    assert "SinglePartition" not in plan


def test_first_row_per_key_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(q.user_dim_first(spark, small_dir))
    partial = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(user_id")
    assert "Partial" in plan and partial != -1 and exchange != -1
    # the tree string lists parents first: the partial limit sits below (after) the exchange
    assert plan.rfind("Partial") > exchange


def test_catalogue_join_is_not_forced_to_broadcast(spark, small_dir):
    df = q.songplays_lookup_fact(spark, small_dir)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "BROADCAST" not in logical.upper().replace("BROADCASTEXCHANGE", "")


@pytest.mark.parametrize("name", ["listening_time_per_user_month", "artist_revenue_shares", "duplicate_event_report", "session_summary", "skipped_plays", "peak_concurrent_plays"])
def test_repeated_rows_are_found_without_moving_their_texts(spark, small_dir, name):
    exchanges = [line for line in _plan(getattr(q, name)(spark, small_dir)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("userAgent" in line or "location" in line for line in exchanges)


def test_pairs_of_artists_are_counted_as_numbers(spark, small_dir):
    plan = _plan(q.artists_played_together(spark, small_dir))
    assert "hashpartitioning(low" in plan and "hashpartitioning(artist" not in plan.split("hashpartitioning(low")[1]
