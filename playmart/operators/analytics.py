"""Analytical questions over the star schema.

Distinct counts are grouped aggregates, so Spark de-duplicates map-side
(partial aggregation on the group and the counted value) before the shuffle;
a very active user or popular artist does not pile all of its rows into one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import elapsed_minutes, epoch_ms_to_second
from playmart.operators import dims, facts
from playmart.operators.dims import artist_dim_distinct, artist_dim_first, song_dim_nonnull, user_dim_distinct
from playmart.operators.events import filter_plays, first_per_key, with_user_id
from playmart.operators.facts import keyed_songplays, lookup_catalog, match_lookup


def most_active_users(events: DataFrame) -> DataFrame:
    """Users ranked by distinct sessions with plays, with name and first-seen tier."""
    plays = with_user_id(filter_plays(events)).where(F.col("user_id").isNotNull())
    sessions = plays.groupBy("user_id").agg(F.count_distinct("sessionId").alias("unique_sessions"))
    first = first_per_key(plays, ["user_id"], ["ts", "sessionId", "itemInSession"], ["firstName", "lastName", "level"])
    return (
        first.join(sessions, "user_id")
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "level",
            "unique_sessions",
        )
        .orderBy(F.desc("unique_sessions"), "user_id")
    )


def most_played_artists(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Catalogue artists ranked by distinct sessions in which their songs were played.

    Plays are first reduced to distinct (song, artist, length, session): a hit
    song played thousands of times in a session joins the catalogue once for
    that session, which shrinks the hot join keys before the shuffle.
    """
    sessions = filter_plays(events).select("song", "artist", "length", "sessionId").distinct()
    matched = match_lookup(sessions, lookup_catalog(song_records)).where(F.col("artist_id").isNotNull())
    counts = matched.groupBy("artist_id").agg(F.count_distinct("sessionId").alias("unique_session_listens"))
    names = artist_dim_first(song_records).select("artist_id", "name")
    return (
        counts.join(names, "artist_id")
        .select("artist_id", "name", "unique_session_listens")
        .orderBy(F.desc("unique_session_listens"), "artist_id")
    )


def session_group_lengths(fact: DataFrame) -> DataFrame:
    """Whole minutes from first to last play per (session_id, user_id, level) of a fact."""
    groups = fact.groupBy("session_id", "user_id", "level").agg(
        F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play")
    )
    return groups.select("level", elapsed_minutes("first_play", "last_play").alias("minutes"))


def avg_session_length_by_tier(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Mean whole-minute session length per tier over the keyed star's plays.

    A tier change inside a session splits it; a single play counts as 0.
    """
    lengths = session_group_lengths(keyed_songplays(events, song_records))
    return lengths.groupBy(F.col("level").alias("product_tier")).agg(
        F.avg(F.col("minutes").cast("double")).alias("average_session_length")
    )


def users_by_gender_and_tier(events: DataFrame) -> DataFrame:
    """Users per gender and tier; a user who changed tier counts in both."""
    users = user_dim_distinct(events)
    return (
        users.groupBy("gender", "level")
        .agg(F.count_distinct("user_id").alias("number_users"))
        .select("number_users", "gender", "level")
        .orderBy(F.desc("number_users"), "gender", "level")
    )


def activity_by_weekday(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Plays, users and sessions per weekday (Sunday = 0) of the staged star.

    The staged fact has a row per play and matching catalogue record (at least
    one per play), each with its own sequence key.  Counting its rows needs
    only the number of matches per play, so the catalogue is reduced to a
    count per (title, artist name) and the fan-out is never materialised.
    Users and sessions are distinct counts, which fan-out does not change.
    """
    matches = song_records.groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist")).agg(
        F.count(F.lit(1)).alias("_matches")
    )
    # Plays are counted per (song, artist, weekday, user, session) before the
    # join, so a popular song's plays reach the join as a few counted rows.
    plays = (
        with_user_id(filter_plays(events))
        .withColumn("weekday", (F.dayofweek(epoch_ms_to_second("ts")) - 1).cast("int"))
        .groupBy("song", "artist", "weekday", "user_id", "sessionId")
        .agg(F.count(F.lit(1)).alias("_plays"))
    )
    cond = (plays["song"] == matches["_title"]) & (plays["artist"] == matches["_artist"])
    joined = plays.join(matches, cond, "left")
    return joined.groupBy("weekday").agg(
        F.sum(F.col("_plays") * F.coalesce("_matches", F.lit(1))).cast("long").alias("number_song_plays"),
        F.count_distinct("user_id").alias("number_users"),
        F.count_distinct("sessionId").alias("number_sessions"),
    )


def songs_by_artist_and_year(song_records: DataFrame, since: int = 2010) -> DataFrame:
    """Distinct songs per artist (as spelled) and release year, for years from ``since``."""
    artists = artist_dim_distinct(song_records).select("artist_id", F.col("name").alias("artist_name")).distinct()
    songs = song_dim_nonnull(song_records).where(F.col("year") >= since).select("artist_id", "song_id", "year")
    return (
        artists.join(songs, "artist_id")
        .groupBy("artist_id", "artist_name", F.col("year").alias("song_year"))
        .agg(F.count_distinct("song_id").alias("number_songs"))
    )


# Expected-result SQL (DuckDB) stating what ``most_active_users`` returns.
MOST_ACTIVE_USERS_SQL = """
WITH plays AS (
    SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, sessionId, ts, itemInSession,
           firstName, lastName, level
    FROM log_events
    WHERE page = 'NextSong'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST, level NULLS FIRST
    ) AS rn
    FROM plays
    WHERE user_id IS NOT NULL
), sessions AS (
    SELECT user_id, count(DISTINCT sessionId) AS unique_sessions FROM plays
    WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT r.user_id, r.firstName AS first_name, r.lastName AS last_name, r.level, s.unique_sessions
FROM ranked r JOIN sessions s USING (user_id)
WHERE r.rn = 1
ORDER BY unique_sessions DESC, user_id
"""

MOST_PLAYED_ARTISTS_SQL = f"""
WITH fact AS ({facts.SONGPLAYS_LOOKUP_FACT_SQL}),
names AS (
    SELECT artist_id, artist_name AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn FROM song_records
    ) WHERE rn = 1
)
SELECT f.artist_id, n.name, count(DISTINCT f.session_id) AS unique_session_listens
FROM fact f JOIN names n USING (artist_id)
WHERE f.artist_id IS NOT NULL
GROUP BY f.artist_id, n.name
ORDER BY unique_session_listens DESC, artist_id
"""

AVG_SESSION_LENGTH_BY_TIER_SQL = f"""
WITH fact AS ({facts.KEYED_SONGPLAYS_SQL}),
groups AS (
    SELECT level, date_sub('minute', min(start_time), max(start_time)) AS minutes
    FROM fact GROUP BY session_id, user_id, level
)
SELECT level AS product_tier, avg(minutes) AS average_session_length FROM groups GROUP BY level
"""

USERS_BY_GENDER_AND_TIER_SQL = f"""
SELECT count(DISTINCT user_id) AS number_users, gender, level
FROM ({dims.USER_DIM_DISTINCT_SQL})
GROUP BY gender, level
ORDER BY number_users DESC
"""

ACTIVITY_BY_WEEKDAY_SQL = """
WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong'),
fact AS (
    SELECT p.*, s.song_id FROM plays p
    LEFT JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
)
SELECT CAST(dayofweek(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS weekday,
       count(*) AS number_song_plays,
       count(DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER)) AS number_users,
       count(DISTINCT sessionId) AS number_sessions
FROM fact GROUP BY 1
"""

SONGS_BY_ARTIST_AND_YEAR_SQL = f"""
SELECT a.artist_id, a.name AS artist_name, s.year AS song_year, count(DISTINCT s.song_id) AS number_songs
FROM ({dims.ARTIST_DIM_DISTINCT_SQL}) a
JOIN ({dims.SONG_DIM_NONNULL_SQL}) s ON a.artist_id = s.artist_id
WHERE s.year >= 2010
GROUP BY 1, 2, 3
"""
