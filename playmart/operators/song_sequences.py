"""Songs that many sessions play in the same order."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.events import filter_plays
from playmart.workspace import new_run_dir

SHARE = 0.02
ANY_LENGTH = 2**31 - 1


def frequent_song_sequences(events: DataFrame, share: float = SHARE) -> DataFrame:
    """Lists of two or more songs that at least ``share`` of all sessions play in this order.

    Other plays may lie between the songs of a pattern.  Returns songs (artist and song of each, in
    order) and sessions, the number of sessions that hold the pattern.  A session's plays go by ts,
    itemInSession, artist and song; a row delivered twice counts once.

    A song in fewer sessions can be in no pattern, so rare songs are dropped before any play is
    moved: what remains of a session is a list of hits.
    """
    spark = events.sparkSession
    plays = filter_plays(events).where("sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL")
    sessions = plays.select("sessionId").distinct().count()
    least = max(1, int((Decimal(str(share)) * sessions).to_integral_value(ROUND_CEILING)))
    held = plays.select("artist", "song", "sessionId").distinct().groupBy("artist", "song").count().where(F.col("count") >= least)
    path = new_run_dir(spark, "song_sequences")
    # Ids follow the order of artist and song, so that plays of one moment can be sorted by them.
    held.orderBy("artist", "song").select(F.monotonically_increasing_id().alias("song_no"), "artist", "song").write.parquet(f"{path}/songs")
    songs = spark.read.parquet(f"{path}/songs")

    hits = plays.join(songs, ["artist", "song"]).distinct()
    ordered = F.array_sort(F.collect_list(F.struct("ts", "itemInSession", "song_no")))
    sequences = hits.groupBy("sessionId").agg(F.transform(ordered, lambda play: F.array(play["song_no"])).alias("sequence"))
    sequences.write.parquet(f"{path}/sequences")  # mining reads them several times
    sequences = spark.read.parquet(f"{path}/sequences")
    kept = sequences.count()
    if not kept:
        return spark.createDataFrame([], "songs array<struct<artist:string,song:string>>, sessions bigint")
    # Half a session less, so that rounding cannot ask for one more.
    mined = PrefixSpan(minSupport=(least - 0.5) / kept, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(sequences)

    patterns = mined.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"))
    named = patterns.select("pattern", "sessions", F.posexplode("pattern").alias("place", "song_no")).join(songs, "song_no")
    listed = F.array_sort(F.collect_list(F.struct("place", "artist", "song")))
    songs_of = F.transform(listed, lambda s: F.struct(s["artist"].alias("artist"), s["song"].alias("song"))).alias("songs")
    return named.groupBy("pattern", "sessions").agg(songs_of).select("songs", "sessions")
