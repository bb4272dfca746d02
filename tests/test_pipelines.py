"""End-to-end pipelines: reruns, layouts and quality gates."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from playmart.plans.lookup_tables import load_lookup_tables
from playmart.plans.staged_star import staged_star_load
from playmart.sources.tables import event_csv_rows, log_events, song_records


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_staged_star_rerun_appends_again(spark, small_dir):
    root = _scratch()
    songs, events = song_records(spark, small_dir), log_events(spark, small_dir)
    star = staged_star_load(spark, songs, events, root)
    n = star.table("songplays").read().count()
    ids = [r.songplay_id for r in star.table("songplays").read().collect()]
    assert sorted(ids) == list(range(1, n + 1))
    staged_star_load(spark, songs, events, root)
    assert star.table("songplays").read().count() == 2 * n
    assert star.table("time").read().count() == 2 * events.count()


def test_lookup_tables_reload_is_a_no_op(spark, small_dir):
    root = _scratch()
    rows = event_csv_rows(spark, small_dir)
    tables, counts = load_lookup_tables(spark, rows, root)
    assert counts.rows_before == rows.count()
    assert counts.rows_after == rows.where("artist <> ''").count()
    before = {n: _sorted(tables.table(n).read()) for n in ("plays_by_session", "plays_by_user_session", "listeners_by_song")}
    tables, _ = load_lookup_tables(spark, rows, root)
    after = {n: _sorted(tables.table(n).read()) for n in before}
    assert before == after


def test_reset_tables_creates_empty_typed_tables(spark):
    from playmart.schemas import USERS_COLUMNS
    from playmart.sinks.catalog import reset_tables

    location = _scratch()
    schemas = {
        "users": spark.createDataFrame([], "user_id int, first_name string, last_name string, gender string, level string").schema
    }
    names = reset_tables(spark, "playmart_test", schemas, location)
    spark.sql("INSERT INTO playmart_test.users VALUES (1, 'A', 'B', 'F', 'free')")
    reset_tables(spark, "playmart_test", schemas, location)
    assert spark.table(names[0]).count() == 0
    assert spark.table(names[0]).columns == USERS_COLUMNS
    spark.sql("CREATE TABLE playmart_test.own (a int) USING parquet")
    with pytest.raises(ValueError, match="own"):
        reset_tables(spark, "playmart_test", schemas, location)


def test_star_is_open_to_sql_by_table_name(spark, small_dir):
    from playmart.plans.queries import star_sql_tables

    for _ in range(2):  # a second run leaves nothing over and doubles nothing
        described = star_sql_tables(spark, small_dir, "playmart_star_test").collect()
    types = {(r.table_name, r.column_name): r.data_type for r in described}
    assert types["songplays", "start_time"] == "timestamp_ntz" and types["users", "user_id"] == "int"
    assert [r.column_name for r in described if r.table_name == "users"] == ["user_id", "first_name", "last_name", "gender", "level"]
    counts = {r.table_name: r.row_count for r in described}
    assert counts["time"] == log_events(spark, small_dir).where("page = 'NextSong'").count()
    joined = "SELECT count(*) FROM playmart_star_test.songplays JOIN playmart_star_test.users USING (user_id)"
    assert 0 < spark.sql(joined).first()[0] <= counts["songplays"]


def test_sql_over_views_and_preview(spark, small_dir):
    from playmart.operators.projections import preview, sql_over_views

    events = log_events(spark, small_dir)
    top = sql_over_views(spark, "SELECT page, count(*) AS n FROM ev GROUP BY page", ev=events)
    assert top.where("page = 'NextSong'").first().n == events.where("page = 'NextSong'").count()
    rows = preview(events.select("ts"), 5, ["ts"]).collect()
    assert [r.ts for r in rows] == sorted(r.ts for r in events.select("ts").collect())[:5]


def test_numbering_the_staged_plays_joins_the_catalogue_once(spark, small_dir):
    from playmart.operators.facts import songplays_sequenced

    numbered = songplays_sequenced(log_events(spark, small_dir), song_records(spark, small_dir))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "artist_name" not in plan and numbered.count() > 0  # the matched plays are stored, then numbered
