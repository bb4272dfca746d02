"""Fact-table builders: song plays matched to the catalogue.

Plays are matched to catalogue songs by equi-joins on title, artist name and
(optionally) duration.  The joins are left to Catalyst and adaptive query
execution: the catalogue is broadcast only when its measured size is under the
broadcast threshold, otherwise both sides are shuffled on the join keys, and
the skew-join rule splits the partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.casts import to_whole_number
from playmart.functions.keys import key_md5, key_monotonic, key_sequence
from playmart.functions.time import epoch_ms_to_second, epoch_ms_to_timestamp
from playmart.operators.dims import artist_dim_first, calendar_sql, song_dim_first
from playmart.operators.events import filter_plays, first_per_key, with_user_id
from playmart.schemas import SONGPLAYS_COLUMNS



def lookup_catalog(song_records: DataFrame) -> DataFrame:
    """``star_catalog`` of the first record per song id and per artist id, both by file name."""
    return star_catalog(song_dim_first(song_records), artist_dim_first(song_records))


def songs_of(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """The songs that one of a few ``plays`` may name, by title and duration.

    The plays go to every task, so the catalogue, which may be many times larger, is not shuffled.
    """
    played = plays.select(F.col("song").alias("title"), F.col("length").alias("duration")).distinct()
    return F.broadcast(songs.join(F.broadcast(played), ["title", "duration"], "left_semi"))


def star_catalog(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Catalogue keyed for exact play matching: one song per (title, artist name, duration).

    When several songs share the three keys the smallest song id wins.
    """
    catalog = songs.join(artists.select("artist_id", "name"), "artist_id")
    picked = catalog.groupBy("title", "name", "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_song")
    )
    return picked.select(
        F.col("title").alias("_title"),
        F.col("name").alias("_artist"),
        F.col("duration").alias("_duration"),
        F.col("_song.song_id").alias("song_id"),
        F.col("_song.artist_id").alias("artist_id"),
    )


def match_lookup(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join plays to at most one song of a ``star_catalog`` on exact title, artist and duration."""
    cond = (
        (plays["song"] == catalog["_title"])
        & (plays["artist"] == catalog["_artist"])
        & (plays["length"] == catalog["_duration"])
    )
    return plays.join(catalog, cond, "left").drop("_title", "_artist", "_duration")


def _finish(matched: DataFrame, start_time, key) -> DataFrame:
    out = with_user_id(matched).withColumn("start_time", start_time)
    return out.select(
        key.alias("songplay_id"),
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_lookup_fact(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Exactly one fact row per play (repeats kept) with nullable song and artist ids.

    The key is the MD5 of the session id and the millisecond start time.
    """
    matched = match_lookup(filter_plays(events), lookup_catalog(song_records))
    start = epoch_ms_to_timestamp("ts")
    return _finish(matched, start, key_md5(F.col("sessionId"), start, "ms"))


def keyed_plays(events: DataFrame) -> DataFrame:
    """Plays reduced to one row per (sessionId, ts), the first by itemInSession then file name.

    This is what a keyed load that ignores conflicting inserts stores: the
    songplay key is derived from the session and the millisecond time.
    """
    plays = filter_plays(events)
    cols = ["userId", "level", "location", "userAgent", "song", "artist", "length"]
    return first_per_key(plays, ["sessionId", "ts"], ["itemInSession", "file_name"], cols)


def keyed_songplays(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """The first-write-wins star's fact: one row per distinct session and millisecond time."""
    return keyed_songplays_of(events, lookup_catalog(song_records))


def keyed_songplays_of(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """``keyed_songplays`` matched against a ``star_catalog``."""
    matched = match_lookup(keyed_plays(events), catalog)
    start = epoch_ms_to_timestamp("ts")
    return _finish(matched, start, key_md5(F.col("sessionId"), start, "ms"))


def songplays_hashed_fact(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Three-key left match on title, artist and whole-second duration, keyed by MD5.

    Every matching catalogue record gives a row (fan-out); the key uses whole
    seconds, so it can repeat.
    """
    plays = filter_plays(events).withColumn("_len_s", to_whole_number("length"))
    songs = song_records.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        to_whole_number("duration").alias("_dur_s"),
        "song_id",
        "artist_id",
    )
    cond = (
        (plays["song"] == songs["_title"]) & (plays["artist"] == songs["_artist"]) & (plays["_len_s"] == songs["_dur_s"])
    )
    matched = plays.join(songs, cond, "left")
    start = epoch_ms_to_second("ts")
    return _finish(matched, start, key_md5(F.col("sessionId"), start, "s"))


def match_title_artist(plays: DataFrame, song_records: DataFrame, how: str) -> DataFrame:
    """Join plays to every catalogue record with the same title and artist name."""
    songs = song_records.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id", "artist_id"
    )
    cond = (plays["song"] == songs["_title"]) & (plays["artist"] == songs["_artist"])
    return plays.join(songs, cond, how).drop("_title", "_artist")


def songplays_sequenced(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Two-key left match with fan-out, whole-second times, numbered 1, 2, 3, ...

    Numbering follows start time, session id, then song id with nulls first.
    The rows are numbered within each minute of start time and offset by the
    rows of earlier minutes, so no single task sorts the whole fact.
    """
    matched = match_title_artist(filter_plays(events), song_records, "left")
    start = epoch_ms_to_second("ts")
    rows = _finish(matched, start, F.lit(None).cast("long"))
    numbered = key_sequence(
        rows.drop("songplay_id"),
        order=[F.col("start_time"), F.col("session_id"), F.col("song_id").asc_nulls_first()],
        bucket=F.date_trunc("minute", F.col("start_time")),
    )
    return numbered.select(*SONGPLAYS_COLUMNS)


def songplays_matched(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Catalogued plays only: inner join on title and artist name to each distinct song row.

    Adds ``year`` and ``month`` of the start time for partitioning; the key is
    a unique bigint without a sort.
    """
    songs = song_records.select("song_id", "title", "artist_id", "year", "duration", "artist_name").distinct()
    songs = songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id", "artist_id")
    plays = filter_plays(events)
    cond = (plays["song"] == songs["_title"]) & (plays["artist"] == songs["_artist"])
    matched = plays.join(songs, cond, "inner")
    start = epoch_ms_to_timestamp("ts")
    rows = _finish(matched, start, F.lit(None).cast("long")).drop("songplay_id")
    rows = rows.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    return key_monotonic(rows).select(*SONGPLAYS_COLUMNS, "year", "month")


# -- expected-result SQL (DuckDB) stating what each fact holds ----------------------------

# The exact-match catalogue: first record per song id and per artist id by file
# name; the smallest song id per (title, artist name, duration).
LOOKUP_CATALOG_CTE = """
first_songs AS (
    SELECT song_id, title, artist_id, duration FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn
        FROM song_records WHERE song_id IS NOT NULL) WHERE rn = 1
), first_artists AS (
    SELECT artist_id, artist_name AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn
        FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
), catalog AS (
    SELECT c.title, c.name, c.duration, c.song_id, s.artist_id
    FROM (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id
          FROM first_songs s JOIN first_artists a USING (artist_id) GROUP BY 1, 2, 3) c
    JOIN first_songs s USING (song_id)
)"""


def _lookup_fact_sql(plays: str) -> str:
    return f"""
WITH {LOOKUP_CATALOG_CTE}, plays AS ({plays})
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp(p.ts * 1000), '%Y-%m-%d %H:%M:%S.%g'))
           AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time,
       TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN catalog c ON p.song = c.title AND p.artist = c.name AND p.length = c.duration
"""


SONGPLAYS_LOOKUP_FACT_SQL = _lookup_fact_sql("SELECT * FROM log_events WHERE page = 'NextSong'")

# One play per (session, millisecond): the first by itemInSession, then file name.
KEYED_PLAYS_SQL = """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sessionId, ts
        ORDER BY itemInSession, file_name, userId NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
                 userAgent NULLS FIRST, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST) AS rn
    FROM log_events WHERE page = 'NextSong'
) WHERE rn = 1
"""

KEYED_SONGPLAYS_SQL = _lookup_fact_sql(KEYED_PLAYS_SQL)

SONGPLAYS_HASHED_FACT_SQL = """
WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_records s
  ON p.song = s.title AND p.artist = s.artist_name AND trunc(p.length) = trunc(s.duration)
"""

TIME_DIM_FROM_FACT_SQL = calendar_sql(f"SELECT start_time FROM ({SONGPLAYS_HASHED_FACT_SQL})", "sunday")
