"""Schemas of the raw inputs and of the tables the loads write.

Raw inputs are always read with an explicit schema: inference costs a pass over
the data, and a wrong guess (a JSON string read as an integer) turns values
into silent nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Fields of one catalogue JSON object, one song per file.
SONG_JSON_SCHEMA = StructType(
    [
        StructField("num_songs", IntegerType()),
        StructField("artist_id", StringType()),
        StructField("artist_latitude", DoubleType()),
        StructField("artist_longitude", DoubleType()),
        StructField("artist_location", StringType()),
        StructField("artist_name", StringType()),
        StructField("song_id", StringType()),
        StructField("title", StringType()),
        StructField("duration", DoubleType()),
        StructField("year", IntegerType()),
    ]
)

# Fields of one activity-log event, in the order the app writes them.
# userId is text: the app writes "" for logged-out events.
EVENT_JSON_SCHEMA = StructType(
    [
        StructField("artist", StringType()),
        StructField("auth", StringType()),
        StructField("firstName", StringType()),
        StructField("gender", StringType()),
        StructField("itemInSession", IntegerType()),
        StructField("lastName", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("location", StringType()),
        StructField("method", StringType()),
        StructField("page", StringType()),
        StructField("registration", DoubleType()),
        StructField("sessionId", LongType()),
        StructField("song", StringType()),
        StructField("status", IntegerType()),
        StructField("ts", LongType()),
        StructField("userAgent", StringType()),
        StructField("userId", StringType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_JSON_SCHEMA.fields]

# The CSV export: 17 text fields in file order (the JSON fields without userAgent).
EVENT_CSV_FIELDS = [f for f in EVENT_FIELDS if f != "userAgent"]

# Columns of the 11-field play extract built from the CSV export.
EXTRACT_FIELDS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]

SONGPLAYS_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]
USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Text columns of the warehouse tables hold at most 256 bytes.
TEXT_WIDTH = 256
