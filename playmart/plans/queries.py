"""Runnable jobs: each function takes a session and the folder of landed input
tables and returns the result as a DataFrame (lazily; nothing is collected).

These are the entry points a scheduler or notebook calls; the transformations
themselves live in ``playmart.operators`` and take and return DataFrames.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import analytics, approx, dims, facts, income, lookups, reports
from playmart.sources.tables import INPUT_TABLES, event_csv_rows, log_events, log_lines, read_table, song_records

log = logging.getLogger(__name__)


# -- dimensions ----------------------------------------------------------------


def user_dim_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, one row per id from the first play: the tier first seen."""
    return dims.user_dim_first(log_events(spark, data_dir))


def user_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as distinct play rows: a user who changed tier has two rows."""
    return dims.user_dim_distinct(log_events(spark, data_dir))


def song_dim_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, the first catalogue record per song id by file name."""
    return dims.song_dim_first(song_records(spark, data_dir))


def song_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs as distinct catalogue rows: copies collapse, conflicting versions stay."""
    return dims.song_dim_distinct(song_records(spark, data_dir))


def song_dim_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs as every catalogue record with a song id, copies kept."""
    return dims.song_dim_nonnull(song_records(spark, data_dir))


def artist_dim_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists, the first catalogue record per artist id by file name."""
    return dims.artist_dim_first(song_records(spark, data_dir))


def artist_dim_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists as distinct catalogue rows: an artist seen at two locations has two rows."""
    return dims.artist_dim_distinct(song_records(spark, data_dir))


def time_dim_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar row per play, millisecond times, weekday 0 = Monday."""
    return dims.time_dim_from_plays(log_events(spark, data_dir))


def time_dim_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar row per logged event of any page, whole seconds, weekday 0 = Sunday."""
    return dims.time_dim_from_events(log_events(spark, data_dir))


def time_dim_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calendar row per row of the MD5-keyed fact, weekday 0 = Sunday."""
    fact = facts.songplays_hashed_fact(log_events(spark, data_dir), song_records(spark, data_dir))
    return dims.time_dim_from_fact(fact, "sunday")


# -- facts ---------------------------------------------------------------------


def songplays_lookup_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per play, matched to at most one song on exact title, artist and duration."""
    return facts.songplays_lookup_fact(log_events(spark, data_dir), song_records(spark, data_dir))


def songplays_hashed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows from a title, artist and whole-second duration match, keyed by MD5 of session and second."""
    return facts.songplays_hashed_fact(log_events(spark, data_dir), song_records(spark, data_dir))


# -- analytics -----------------------------------------------------------------


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by distinct sessions with plays, with name and first-seen tier."""
    return analytics.most_active_users(log_events(spark, data_dir))


def most_played_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue artists ranked by distinct sessions in which their songs were played."""
    return analytics.most_played_artists(log_events(spark, data_dir), song_records(spark, data_dir))


def avg_session_length_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-minute session length per tier."""
    return analytics.avg_session_length_by_tier(log_events(spark, data_dir), song_records(spark, data_dir))


def users_by_gender_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per gender and tier; a user who changed tier counts in both."""
    return analytics.users_by_gender_and_tier(log_events(spark, data_dir))


def activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, users and sessions per weekday of the staged star."""
    return analytics.activity_by_weekday(log_events(spark, data_dir), song_records(spark, data_dir))


def songs_by_artist_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct songs per artist spelling and release year, from 2010 on."""
    return analytics.songs_by_artist_and_year(song_records(spark, data_dir))


# -- lookup tables from the CSV export -----------------------------------------


def _stored_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one lookup table from the CSV export and return it as stored."""
    from playmart.plans.lookup_tables import LookupTables, load_lookup_table

    tables = LookupTables(spark, _run_dir(spark, name))
    return load_lookup_table(tables, name, lookups.play_extract(event_csv_rows(spark, data_dir)))


def plays_by_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-item lookup table from the CSV export, stored clustered by session."""
    return _stored_lookup(spark, data_dir, "plays_by_session")


def listeners_by_song_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title-listener lookup table from the CSV export, stored clustered by title."""
    return _stored_lookup(spark, data_dir, "listeners_by_song")


def song_at_session_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key lookup: the song of the first item of the latest session."""
    return lookups.song_at_session_item(_stored_lookup(spark, data_dir, "plays_by_session"))


def user_session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key lookup: user 9's latest session, in item order."""
    return lookups.user_session_playlist(_stored_lookup(spark, data_dir, "plays_by_user_session"))


def listeners_of_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key lookup: the listeners of the title with the most listeners."""
    return lookups.listeners_of_song(_stored_lookup(spark, data_dir, "listeners_by_song"))


def consolidation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, CSV records in, and play rows out of the CSV consolidation."""
    return lookups.consolidation_counts(event_csv_rows(spark, data_dir))


# -- raw log lines ---------------------------------------------------------------


def log_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the loadable lines, loaded next to their quarantine."""
    from playmart.plans.log_lines_load import load_log_lines

    return load_log_lines(spark, log_lines(spark, data_dir), _run_dir(spark, "log_lines")).events()


def log_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be loaded, with the reason, written next to the loaded events."""
    from playmart.plans.log_lines_load import load_log_lines

    return load_log_lines(spark, log_lines(spark, data_dir), _run_dir(spark, "log_lines")).quarantine()


# -- reports ---------------------------------------------------------------------


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per log file."""
    return reports.duplicate_event_report(log_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per file day and days late (file day minus event day)."""
    return reports.late_arrival_report(log_events(spark, data_dir))


def page_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, users and logged-out requests per day, page, method and status."""
    return reports.page_status_daily(log_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners, paid listeners and sessions per UTC day."""
    return reports.daily_active_users(log_events(spark, data_dir))


def listener_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the listeners who started in a week, how many still played in each later week."""
    return reports.listener_retention_weekly(log_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs playing at the same moment of each UTC day, and when that was."""
    return reports.peak_concurrent_plays(log_events(spark, data_dir))


def hourly_plays_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of day and tier."""
    return reports.hourly_plays_by_tier(log_events(spark, data_dir))


def listening_time_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listened seconds per user and month; repeated rows count once."""
    return reports.listening_time_per_user_month(log_events(spark, data_dir))


def artist_monthly_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners and plays per logged artist name and month."""
    return reports.artist_monthly_listeners(log_events(spark, data_dir))


def region_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per region code of the user's location."""
    return reports.region_play_counts(log_events(spark, data_dir))


def user_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per client platform named in the user agent."""
    return reports.user_platform_share(log_events(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played songs of each day, ties kept."""
    return reports.top_songs_per_day(log_events(spark, data_dir))


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: registration, first and last activity, active days."""
    return reports.user_first_last_seen(log_events(spark, data_dir))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per registration month, and how many played and paid."""
    return reports.registration_cohorts(log_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app session: user, start, end, events, plays, listening time, paid."""
    return reports.session_summary(log_events(spark, data_dir))


def skipped_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and skipped plays per song, artist and tier, with the skip rate."""
    return reports.skipped_plays(log_events(spark, data_dir))


def session_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions re-derived from 30-minute inactivity gaps per user, with the app sessions they span."""
    return reports.session_gap_sessions(log_events(spark, data_dir))


def tier_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade and downgrade submissions per day, with the users making them."""
    return reports.tier_changes_daily(log_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged service tier per user."""
    return reports.user_level_history(log_events(spark, data_dir))


# -- catalogue diagnostics -------------------------------------------------------


# -- approximate aggregates ------------------------------------------------------


def approx_daily_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog sketch)."""
    return approx.approx_daily_unique_listeners(log_events(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 session lengths per tier."""
    fact = facts.keyed_songplays(log_events(spark, data_dir), song_records(spark, data_dir))
    return approx.approx_session_length_quantiles(fact)


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most played songs with their play counts."""
    return approx.approx_top_songs(log_events(spark, data_dir))


# -- quality ---------------------------------------------------------------------


# -- loads and pipelines (write under the shared checkpoint folder) ----------------


def _run_dir(spark: SparkSession, job: str) -> str:
    from playmart.workspace import new_run_dir

    return new_run_dir(spark, job)


def star_sql_tables(spark: SparkSession, data_dir: str, database: str = "playmart_star") -> DataFrame:
    """Publishes the keyed star as SQL tables of a database, made anew; returns its columns and row counts."""
    from playmart.sinks.catalog import describe_tables, publish

    songs, events = song_records(spark, data_dir), log_events(spark, data_dir)
    frames = {
        "songplays": facts.keyed_songplays(events, songs).where("songplay_id IS NOT NULL"),
        "users": dims.user_dim_first(events),
        "songs": dims.song_dim_first(songs),
        "artists": dims.artist_dim_first(songs),
        "time": dims.time_dim_from_plays(events),
    }
    publish(spark, database, frames, _run_dir(spark, database))
    return describe_tables(spark, database, list(frames))


def lookup_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidates the CSV export and upserts the three lookup tables; returns plays_by_user_session."""
    from playmart.plans.lookup_tables import load_lookup_tables

    tables, _ = load_lookup_tables(spark, event_csv_rows(spark, data_dir), _run_dir(spark, "lookup_tables"))
    return tables.table("plays_by_user_session").read()


def staged_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages both inputs and appends the star schema; returns its numbered songplays."""
    from playmart.plans.staged_star import staged_star_load as load

    star = load(spark, song_records(spark, data_dir), log_events(spark, data_dir), _run_dir(spark, "staged_star"))
    return star.table("songplays").read()


def run_day_stage(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Stages the log files of one run day (default 2025-12-31), replacing earlier staging."""
    import datetime as dt

    from playmart.plans.staging import rows_of_run_day, stage

    day = run_date or dt.date(2025, 12, 31)
    return stage(spark, rows_of_run_day(log_events(spark, data_dir), day), _run_dir(spark, "run_day_stage"))


def event_csv_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quoted 11-column play extract; returns its rows with lineage."""
    from playmart.plans.lookup_tables import consolidate_event_csv

    rows = event_csv_rows(spark, data_dir)
    consolidate_event_csv(rows, _run_dir(spark, "extract") + "/extract_csv")
    return lookups.play_extract(rows)


def extract_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the play extract as quoted CSV and returns the rows read back."""
    from playmart.plans.lookup_tables import consolidate_event_csv, read_extract

    done = consolidate_event_csv(event_csv_rows(spark, data_dir), _run_dir(spark, "extract") + "/extract_csv")
    return read_extract(spark, done.extract_path)


def input_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and record counts of every input source."""
    from playmart.sources.inventory import file_inventory

    return file_inventory({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})


# -- recommendations ---------------------------------------------------------------


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed artists per listener; logs how often they hit a play kept from the model."""
    from playmart.operators.recommendations import artist_recommendations as recommend

    found = recommend(log_events(spark, data_dir))
    log.warning("held-out artists recommended: %s; by popularity alone: %s", found.hit_rate, found.popular_hit_rate)
    return found.table


def artists_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist, the ten others most often played in the same sessions."""
    from playmart.operators.recommendations import artists_played_together as together

    return together(log_events(spark, data_dir))


# -- imported plays, periods and sequences -------------------------------------------


def imported_play_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue song of every play imported from another player, typing mistakes allowed for."""
    from playmart.operators.typed_songs import closest_songs

    return closest_songs(read_table(spark, data_dir, "imported_plays"), song_records(spark, data_dir))


def listening_period_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores a summary of each day; estimates listeners and session lengths of weeks and months from them."""
    from playmart.operators.periods import daily_summaries, period_estimates
    from playmart.sinks.tables import CatalogTable

    days = CatalogTable(spark, _run_dir(spark, "listening_days") + "/days")
    days.upsert(daily_summaries(log_events(spark, data_dir)), ["day"], [])
    return period_estimates(days.read())


def frequent_song_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs that at least one session in fifty plays in the same order."""
    from playmart.operators.song_sequences import frequent_song_sequences as mine

    return mine(log_events(spark, data_dir))


# -- income --------------------------------------------------------------------------


def artist_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of a month's subscription income, pooled and listener by listener."""
    return income.artist_revenue_shares(log_events(spark, data_dir))


def account_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts still held at each age at which one cancels, in the own and the partner edition."""
    return income.account_survival({"own": log_events(spark, data_dir), "partner": read_table(spark, data_dir, "partner_log_events")})
