"""Raw file readers and the quoted CSV round trip, on files written by the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from playmart.schemas import EXTRACT_FIELDS


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Catalogue records made up for the test, with nulls, '' and non-ASCII text.
SONGS = {
    "song_data/A/B/C/TR1.json": {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": 2.5,
                                 "artist_location": "", "artist_name": "Zoë", "song_id": "SO1", "title": "Café, \"x\"",
                                 "duration": 123.45678, "year": 0},
    "song_data/A/B/D/TR2.json": {"num_songs": 1, "artist_id": "AR2", "artist_latitude": 1.0, "artist_longitude": None,
                                 "artist_location": None, "artist_name": "B", "song_id": None, "title": "夜の街",
                                 "duration": 1.0, "year": 2015},
}


def test_positional_projection_matches_named_extract(spark, small_dir):
    from playmart.operators.lookups import play_extract
    from playmart.operators.projections import EXTRACT_POSITIONS, project_by_position
    from playmart.schemas import EVENT_CSV_FIELDS
    from playmart.sources.tables import event_csv_rows

    rows = event_csv_rows(spark, small_dir)
    raw = rows.select(*EVENT_CSV_FIELDS)
    by_position = project_by_position(raw, EXTRACT_POSITIONS, EXTRACT_FIELDS).where("artist <> ''")
    assert sorted(map(tuple, by_position.collect())) == sorted(map(tuple, play_extract(rows, lineage=False).collect()))


def test_raw_csv_to_stored_tables_to_key_lookups(spark):
    from playmart.plans.lookup_tables import LookupTables, csv_lookup_answers
    from playmart.operators.lookups import song_at_session_item
    from playmart.schemas import EVENT_CSV_FIELDS

    def record(**values):
        return ",".join(values.get(f, "") for f in EVENT_CSV_FIELDS)

    # records made up for the test: the later record of an item wins, also from a later file
    first = record(artist="A", song="old", sessionId="7", itemInSession="0", userId="9", firstName="Ana", lastName="")
    last = record(artist="A", song='"new,\nsong"', sessionId="7", itemInSession="0", userId="9", firstName="Ana", lastName="")
    other = record(artist="B", song="old", sessionId="3", itemInSession="1", userId="8", firstName="Bo", lastName="Li")
    header = ",".join(EVENT_CSV_FIELDS)
    source, root = _scratch(), _scratch()
    _write(os.path.join(source, "x/a.csv"), "\n".join([header, first, last, ""]))
    _write(os.path.join(source, "y/b.csv"), "\n".join([header, other, ""]))
    answers = csv_lookup_answers(spark, source, root).orderBy("question", "position").collect()
    assert [(r.question, r.position, r.song_title, r.user_first_name, r.user_last_name) for r in answers] == [
        (1, 1, "new,\nsong", None, None),
        (2, 1, "new,\nsong", "Ana", ""),
        (3, 1, None, "Bo", "Li"),
        (3, 2, None, "Ana", ""),
    ]
    lookup = song_at_session_item(LookupTables(spark, root).table("plays_by_session").read(), 7, 0)
    assert "EqualTo(session_id,7)" in lookup._jdf.queryExecution().toString()
