"""Query-shaped lookup tables built from the CSV activity export.

The CSV export is consolidated into an 11-column play extract, from which
three keyed tables are built, one per question: which song was item I of
session S, what a user played in a session, and who listened to a title.  An
insert on an existing key replaces the row (last write wins), with "last"
meaning the latest (file name, record number) of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.casts import cast_fields
from playmart.functions.keys import key_sequence
from playmart.operators.events import last_per_key
from playmart.schemas import EXTRACT_FIELDS

_ORDER = ["file_name", "row_no"]


def play_extract(event_csv_rows: DataFrame, lineage: bool = True) -> DataFrame:
    """CSV records with an artist (plays), the 11 extract fields as text, unchanged."""
    plays = event_csv_rows.where(F.col("artist") != "")
    cols = (_ORDER if lineage else []) + EXTRACT_FIELDS
    return plays.select(*cols)


def typed_extract(extract: DataFrame) -> DataFrame:
    """Extract rows with lookup-table names and typed keys: '' becomes null, numbers parse leniently."""
    item, session, user, length = cast_fields(
        {"itemInSession": "int", "sessionId": "bigint", "userId": "int", "length": "double"}
    )
    return extract.select(
        *[c for c in _ORDER if c in extract.columns],
        F.col("artist").alias("artist_name"),
        F.col("song").alias("song_title"),
        F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"),
        item.alias("item_in_session"),
        session.alias("session_id"),
        user.alias("user_id"),
        length.alias("song_length"),
    )


def plays_by_session(extract: DataFrame) -> DataFrame:
    """Last row per (session_id, item_in_session): artist, title and length."""
    rows = typed_extract(extract).where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
    return last_per_key(
        rows, ["session_id", "item_in_session"], _ORDER, ["artist_name", "song_title", "song_length"]
    ).select("session_id", "item_in_session", "artist_name", "song_title", "song_length")


def plays_by_user_session(extract: DataFrame) -> DataFrame:
    """Last row per (user_id, session_id, item_in_session): song and user name."""
    rows = typed_extract(extract).where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull()
    )
    cols = ["artist_name", "song_title", "user_first_name", "user_last_name"]
    return last_per_key(rows, ["user_id", "session_id", "item_in_session"], _ORDER, cols).select(
        "user_id", "session_id", "item_in_session", *cols
    )


def listeners_by_song(extract: DataFrame) -> DataFrame:
    """Last row per (song_title, user_id): who listened to each title.

    Repeat listens and different songs sharing a title collapse into one row;
    namesakes with different user ids stay separate.
    """
    rows = typed_extract(extract).where(F.col("user_id").isNotNull() & F.col("song_title").isNotNull())
    return last_per_key(rows, ["song_title", "user_id"], _ORDER, ["user_first_name", "user_last_name"]).select(
        "song_title", "user_id", "user_first_name", "user_last_name"
    )


# Clustering of each table: (partition key, clustering key).
LOOKUP_LAYOUT = {
    "plays_by_session": (["session_id"], ["item_in_session"]),
    "plays_by_user_session": (["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (["song_title"], ["user_id"]),
}


def clustered(df: DataFrame, table: str) -> DataFrame:
    """Rows of one partition key together and sorted by the clustering key, as the table stores them.

    The ranges also cut by the clustering key, so the listeners of a hit title
    may fill several neighbouring files instead of one task.
    """
    pk, ck = LOOKUP_LAYOUT[table]
    return df.repartitionByRange(*pk, *ck).sortWithinPartitions(*pk, *ck)


def song_at_session_item(table: DataFrame, session_id: int | None = None, item: int | None = None) -> DataFrame:
    """The song of item ``item`` of session ``session_id``: at most one row.

    Defaults: the largest session id and its smallest item.  They are looked up
    first, so that the key reaches the scan of a stored table as a value.
    """
    if session_id is None:
        session_id = table.agg(F.max("session_id")).first()[0]
    t = table.where(F.col("session_id") == F.lit(session_id).cast("bigint"))
    if item is None:
        item = t.agg(F.min("item_in_session")).first()[0]
    return t.where(F.col("item_in_session") == F.lit(item).cast("int")).select(
        "artist_name", "song_title", "song_length"
    )


def user_session_playlist(table: DataFrame, user_id: int = 9, session_id: int | None = None) -> DataFrame:
    """The songs ``user_id`` played in ``session_id`` in item order, with the user's name.

    Default session: the user's largest session id.
    """
    t = table.where(F.col("user_id") == F.lit(user_id).cast("int"))
    if session_id is None:
        session_id = t.agg(F.max("session_id")).first()[0]
    t = t.where(F.col("session_id") == F.lit(session_id).cast("bigint"))
    return t.select("artist_name", "song_title", "item_in_session", "user_first_name", "user_last_name").orderBy(
        "item_in_session"
    )


def listeners_of_song(table: DataFrame, title: str | None = None) -> DataFrame:
    """Names of every user who listened to ``title`` (exact match), ordered by user id.

    Default title: the one with the most listeners, ties to the smallest title.
    """
    return _title_rows(table, title).orderBy("user_id").select("user_first_name", "user_last_name")


def _title_rows(table: DataFrame, title: str | None) -> DataFrame:
    if title is None:
        counts = table.groupBy("song_title").agg(F.count(F.lit(1)).alias("_n"))
        top = counts.orderBy(F.desc("_n"), "song_title").first()
        title = top and top["song_title"]
    return table.where(F.col("song_title") == F.lit(title).cast("string"))


_ANSWER_COLUMNS = {
    "artist_name": "string",
    "song_title": "string",
    "song_length": "double",
    "item_in_session": "int",
    "user_first_name": "string",
    "user_last_name": "string",
}


def key_lookup_answers(by_session: DataFrame, by_user_session: DataFrame, by_song: DataFrame) -> DataFrame:
    """The three key lookups with their default keys, as one numbered list of answers.

    ``question`` is 1 for ``song_at_session_item``, 2 for ``user_session_playlist``
    and 3 for ``listeners_of_song``; ``position`` counts a question's rows in
    its order.  Columns a question does not answer are null.
    """
    answers = [
        (song_at_session_item(by_session).withColumn("_order", F.lit(0)), []),
        (user_session_playlist(by_user_session).withColumn("_order", F.col("item_in_session")), []),
        (_title_rows(by_song, None).withColumn("_order", F.col("user_id")), ["song_title"]),
    ]
    parts = []
    for question, (rows, unasked) in enumerate(answers, start=1):
        rows = rows.drop(*unasked)
        # numbered in blocks of the order, as a hit title can have very many listeners
        numbered = key_sequence(rows, [F.col("_order")], F.floor(F.col("_order") / 100_000), "position")
        columns = [
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in _ANSWER_COLUMNS.items()
        ]
        parts.append(
            numbered.select(F.lit(question).alias("question"), F.col("position").cast("int").alias("position"), *columns)
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def consolidation_counts(event_csv_rows: DataFrame) -> DataFrame:
    """Files, records before consolidation and play rows after it, in one pass."""
    return event_csv_rows.agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(F.col("artist") != "", 1)).alias("rows_after"),
    )


# -- expected-result SQL (DuckDB) stating what each lookup table holds --------------------

_TYPED_EXTRACT = """
    SELECT file_name, row_no, artist AS artist_name, song AS song_title, firstName AS user_first_name,
           lastName AS user_last_name,
           TRY_CAST(NULLIF(itemInSession, '') AS INTEGER) AS item_in_session,
           TRY_CAST(NULLIF(sessionId, '') AS BIGINT) AS session_id,
           TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id,
           TRY_CAST(NULLIF(length, '') AS DOUBLE) AS song_length
    FROM event_csv_rows WHERE artist <> ''
"""


def _last_row_sql(keys: str, cols: str) -> str:
    return f"""
SELECT {keys}, {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY file_name DESC, row_no DESC) AS rn
    FROM ({_TYPED_EXTRACT}) WHERE {" AND ".join(k.strip() + " IS NOT NULL" for k in keys.split(","))}
) WHERE rn = 1
"""


PLAYS_BY_SESSION_SQL = _last_row_sql("session_id, item_in_session", "artist_name, song_title, song_length")
PLAYS_BY_USER_SESSION_SQL = _last_row_sql(
    "user_id, session_id, item_in_session", "artist_name, song_title, user_first_name, user_last_name"
)
LISTENERS_BY_SONG_SQL = _last_row_sql("song_title, user_id", "user_first_name, user_last_name")

SONG_AT_SESSION_ITEM_SQL = f"""
WITH t AS ({PLAYS_BY_SESSION_SQL}),
s AS (SELECT max(session_id) AS session_id FROM t),
i AS (SELECT min(item_in_session) AS item_in_session FROM t JOIN s USING (session_id))
SELECT artist_name, song_title, song_length FROM t JOIN s USING (session_id) JOIN i USING (item_in_session)
"""

USER_SESSION_PLAYLIST_SQL = f"""
WITH t AS ({PLAYS_BY_USER_SESSION_SQL}),
s AS (SELECT max(session_id) AS session_id FROM t WHERE user_id = 9)
SELECT artist_name, song_title, item_in_session, user_first_name, user_last_name
FROM t JOIN s USING (session_id) WHERE user_id = 9 ORDER BY item_in_session
"""

LISTENERS_OF_SONG_SQL = f"""
WITH t AS ({LISTENERS_BY_SONG_SQL}),
top AS (SELECT song_title FROM t GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT user_first_name, user_last_name FROM t JOIN top USING (song_title) ORDER BY user_id
"""

KEY_LOOKUP_ANSWERS_SQL = f"""
WITH by_song AS ({LISTENERS_BY_SONG_SQL}),
top AS (SELECT song_title FROM by_song GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT 1 AS question, 1 AS position, artist_name, song_title, song_length, NULL AS item_in_session,
       NULL AS user_first_name, NULL AS user_last_name
FROM ({SONG_AT_SESSION_ITEM_SQL})
UNION ALL
SELECT 2, row_number() OVER (ORDER BY item_in_session), artist_name, song_title, NULL, item_in_session,
       user_first_name, user_last_name
FROM ({USER_SESSION_PLAYLIST_SQL})
UNION ALL
SELECT 3, row_number() OVER (ORDER BY user_id), NULL, NULL, NULL, NULL, user_first_name, user_last_name
FROM by_song JOIN top USING (song_title)
"""

CONSOLIDATION_ROW_COUNTS_SQL = """
SELECT count(DISTINCT file_name) AS files, count(*) AS rows_before,
       count(*) FILTER (WHERE artist <> '') AS rows_after
FROM event_csv_rows
"""

_EXTRACT_COLUMNS = "artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId"

EVENT_CSV_CONSOLIDATE_SQL = f"SELECT file_name, row_no, {_EXTRACT_COLUMNS} FROM event_csv_rows WHERE artist <> ''"

EXTRACT_CSV_ROUNDTRIP_SQL = f"SELECT {_EXTRACT_COLUMNS} FROM event_csv_rows WHERE artist <> ''"
