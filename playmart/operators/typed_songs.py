"""Finding the catalogue song that a listener meant when typing its name by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import loose_key

MOST_EDITS = 2


def _piece(text: Column, length: Column, number: int, pieces: int, shift: int = 0) -> Column:
    """Hash of piece ``number`` of a text of ``length`` characters cut into ``pieces``, looked for ``shift`` characters on."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    return F.xxhash64(F.lit(number), length, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _stored_pieces(text: Column, most_edits: int) -> Column:
    pieces = most_edits + 1
    return F.array(*[_piece(text, F.length(text), i, pieces) for i in range(pieces)])


def _typed_pieces(text: Column, most_edits: int) -> Column:
    """Where the pieces of any text within ``most_edits`` may stand in this one.

    With fewer edits than pieces some piece has none.  There is one such piece with at most as many
    edits before it as there are pieces before it, and at most as many after it as pieces after it.
    This bounds how far it can have moved, seen from either end of the text.
    """
    found = []
    for longer in range(-most_edits, most_edits + 1):
        for i in range(most_edits + 1):
            rest = most_edits - i
            for shift in range(max(-i, longer - rest), min(i, longer + rest) + 1):
                found.append(_piece(text, F.length(text) - longer, i, most_edits + 1, shift))
    return F.array_distinct(F.array(*found))


def closest_songs(typed: DataFrame, song_records: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """For every typed play the catalogue song whose title and artist take the fewest edits.

    ``typed`` needs import_id, song and artist; plays that lack song or artist are left out.  Texts are
    compared without outer white space and case.  Inserting, deleting or replacing a character is an
    edit, and those of title and artist add up.  Returns import_id, song_id (the smallest of equally
    close songs) and edits, both null if every song takes more than ``most_edits``.

    Each different text is looked up once, however often it was played.  Songs are found by the
    pieces of title and artist that typing left intact, so no two tables are compared pair by pair.
    """
    plays = typed.select("import_id", loose_key("song").alias("song"), loose_key("artist").alias("artist")).dropna(subset=["song", "artist"])
    songs = song_records.where("song_id IS NOT NULL").groupBy(loose_key("title").alias("title"), loose_key("artist_name").alias("name")).agg(F.min("song_id").alias("song_id"))
    songs = songs.dropna(subset=["title", "name"])
    texts = plays.select("song", "artist").distinct()

    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("name"))
    exact = texts.join(songs, same).select("song", "artist", "song_id", F.lit(0).alias("edits"))
    found = exact
    if most_edits:
        stored = songs.select("title", "name", "song_id", F.explode(_stored_pieces(F.concat_ws("\n", "title", "name"), most_edits)).alias("piece"))
        others = texts.join(songs, same, "left_anti")
        others = others.select("song", "artist", F.explode(_typed_pieces(F.concat_ws("\n", "song", "artist"), most_edits)).alias("piece"))
        edits = [F.levenshtein(a, b, most_edits) for a, b in (("song", "title"), ("artist", "name"))]  # -1: more
        close = others.join(stored, "piece").select("song", "artist", "song_id", *[e.alias(f"edits{i}") for i, e in enumerate(edits)])
        close = close.where("edits0 >= 0 AND edits1 >= 0").withColumn("edits", F.col("edits0") + F.col("edits1")).where(F.col("edits") <= most_edits)
        best = close.groupBy("song", "artist").agg(F.min("edits").alias("edits"), F.min_by("song_id", F.struct("edits", "song_id")).alias("song_id"))
        found = exact.unionByName(best)
    return plays.join(found, ["song", "artist"], "left").select("import_id", "song_id", "edits")
