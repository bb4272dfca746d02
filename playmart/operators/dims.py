"""Dimension builders of the star schema: songs, artists, users and time.

Each dimension comes in the variants the different load styles produce:
first row per key (a keyed insert-if-absent load), distinct rows (a
set-based ``SELECT DISTINCT`` load) or every row with a key (a plain insert).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import calendar_columns, epoch_ms_to_second, epoch_ms_to_timestamp
from playmart.operators.events import filter_plays, first_per_key, with_user_id
from playmart.operators.projections import project_rename
from playmart.schemas import ARTISTS_COLUMNS, SONGS_COLUMNS, TIME_COLUMNS, USERS_COLUMNS

# -- songs -------------------------------------------------------------------


def song_dim_first(song_records: DataFrame) -> DataFrame:
    """One row per non-null song_id, from its record with the smallest file name."""
    songs = song_records.where(F.col("song_id").isNotNull())
    return first_per_key(songs, ["song_id"], ["file_name"], SONGS_COLUMNS[1:]).select(*SONGS_COLUMNS)


def song_dim_distinct(song_records: DataFrame) -> DataFrame:
    """Distinct catalogue song rows; a null song id is kept as one value."""
    return song_records.select(*SONGS_COLUMNS).distinct()


def song_dim_nonnull(song_records: DataFrame) -> DataFrame:
    """Every catalogue record with a song id, copies kept."""
    return song_records.where(F.col("song_id").isNotNull()).select(*SONGS_COLUMNS)


# -- artists -----------------------------------------------------------------

_ARTIST_NAMES = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}


def artist_dim_first(song_records: DataFrame) -> DataFrame:
    """One row per artist id, from its record with the smallest file name."""
    rows = song_records.where(F.col("artist_id").isNotNull())
    first = first_per_key(rows, ["artist_id"], ["file_name"], list(_ARTIST_NAMES)[1:])
    return project_rename(first, _ARTIST_NAMES)


def artist_dim_distinct(song_records: DataFrame) -> DataFrame:
    """Distinct artist rows with an id; an artist recorded at two locations gives two rows."""
    return project_rename(song_records.where(F.col("artist_id").isNotNull()), _ARTIST_NAMES).distinct().select(*ARTISTS_COLUMNS)


# -- users -------------------------------------------------------------------

_USER_NAMES = {"user_id": "user_id", "firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def user_rows(events: DataFrame) -> DataFrame:
    """Typed user columns of event rows (user_id may be null)."""
    return project_rename(with_user_id(events), _USER_NAMES)


def user_dim_first(events: DataFrame, plays_only: bool = True) -> DataFrame:
    """One row per user id from the user's first play by ts, sessionId, itemInSession.

    The tier is the one first seen; a later change does not show.
    """
    rows = filter_plays(events) if plays_only else events
    rows = with_user_id(rows).where(F.col("user_id").isNotNull())
    first = first_per_key(rows, ["user_id"], ["ts", "sessionId", "itemInSession"], list(_USER_NAMES)[1:])
    return project_rename(first, _USER_NAMES)


def user_dim_distinct(events: DataFrame) -> DataFrame:
    """Distinct user rows of the plays; a user who changes tier has two rows."""
    return user_rows(filter_plays(events)).distinct().select(*USERS_COLUMNS)


def user_rows_ordered(events: DataFrame) -> DataFrame:
    """User columns of plays with a user id, with the event order (ts, sessionId, itemInSession)."""
    rows = with_user_id(filter_plays(events)).where(F.col("user_id").isNotNull())
    order = ["ts", "sessionId", "itemInSession"]
    return project_rename(rows, _USER_NAMES | {c: c for c in order})


# -- time --------------------------------------------------------------------


def time_rows(start_time, frame: DataFrame, first_day: str) -> DataFrame:
    """Calendar row per row of ``frame`` for the timestamp column ``start_time``."""
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return frame.select(t.alias("start_time")).select("start_time", *calendar_columns("start_time", first_day))


def time_dim_from_plays(events: DataFrame) -> DataFrame:
    """A calendar row per play, millisecond precision, weekday 0 = Monday; repeats kept."""
    return time_rows(epoch_ms_to_timestamp("ts"), filter_plays(events), "monday").select(*TIME_COLUMNS)


def time_dim_from_events(events: DataFrame) -> DataFrame:
    """A calendar row per event on any page, whole seconds, weekday 0 = Sunday; repeats kept."""
    return time_rows(epoch_ms_to_second("ts"), events, "sunday").select(*TIME_COLUMNS)


def time_dim_from_fact(fact: DataFrame, first_day: str = "sunday") -> DataFrame:
    """A calendar row per fact row, from its ``start_time``."""
    return time_rows("start_time", fact, first_day).select(*TIME_COLUMNS)


# -- expected-result SQL (DuckDB) stating what each dimension holds ----------------------

_PLAY_USERS = """
    SELECT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName, lastName, gender, level,
           ts, sessionId, itemInSession
    FROM log_events WHERE page = 'NextSong'
"""

USER_DIM_FIRST_SQL = f"""
WITH p AS ({_PLAY_USERS}), r AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST,
                 gender NULLS FIRST, level NULLS FIRST) AS rn
    FROM p WHERE user_id IS NOT NULL
)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM r WHERE rn = 1
"""

USER_DIM_DISTINCT_SQL = f"""
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM ({_PLAY_USERS})
"""

SONG_DIM_FIRST_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_name) AS rn
    FROM song_records WHERE song_id IS NOT NULL
) WHERE rn = 1
"""

SONG_DIM_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"

SONG_DIM_NONNULL_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL"

ARTIST_DIM_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name) AS rn
    FROM song_records WHERE artist_id IS NOT NULL
) WHERE rn = 1
"""

ARTIST_DIM_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""


def calendar_sql(source: str, first_day: str) -> str:
    """Calendar columns over ``source`` (a query with a ``start_time`` column)."""
    weekday = "isodow(start_time) - 1" if first_day == "monday" else "dayofweek(start_time)"
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday
FROM ({source})
"""


TIME_DIM_FROM_PLAYS_SQL = calendar_sql(
    "SELECT make_timestamp(ts * 1000) AS start_time FROM log_events WHERE page = 'NextSong'", "monday"
)

TIME_DIM_FROM_EVENTS_SQL = calendar_sql(
    "SELECT make_timestamp((ts // 1000) * 1000000) AS start_time FROM log_events", "sunday"
)
