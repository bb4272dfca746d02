"""What to listen to next: artists picked for each listener, and artists often played together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.keys import key_sequence
from playmart.operators.events import filter_plays, with_user_id
from playmart.workspace import ensure_checkpoint_dir, new_run_dir

TOP = 10
#: Strength of the factorisation: numbers per listener and artist, weight of a play, and damping.
RANK, ALPHA, REGULARISATION = 16, 3.0, 1.0
TRAITS_AT_ONCE = 1 << 24
SCORES_AT_ONCE = 1 << 22
USERS_AT_ONCE = 1024
ARTISTS_AT_ONCE = 500


@dataclass
class Recommendations:
    """Ten artists per listener, and how often an artist that was kept from the model is among them.

    ``popular_hit_rate`` is the same figure for recommending everyone the most popular unplayed artists.
    """

    table: DataFrame
    hit_rate: float | None
    popular_hit_rate: float | None


def best_unplayed(
    taste: np.ndarray, listener: np.ndarray, played: np.ndarray, numbers: np.ndarray, traits: np.ndarray, lengths: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``taste`` the ``top`` artists with the highest products, as (row, artist number, score).

    ``traits`` are ordered by their ``lengths``, longest first.  No product exceeds that of both
    lengths, so a listener is done once the artists still to come are too short to be among the best.
    ``listener`` and ``played`` name the places of the artists to leave out.  Equal scores go by number.
    """
    reach = np.linalg.norm(taste.astype(np.float64), axis=1) * 1.00001  # room for rounding in the products
    floor = np.full(len(taste), -np.inf)
    row, place, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    start, size = 0, 16 * top
    while start < len(numbers):
        open_rows = np.flatnonzero(reach * lengths[start] >= floor)
        if not len(open_rows):
            break
        end = start + min(size, max(1, SCORES_AT_ONCE // len(open_rows)))
        scores = taste[open_rows] @ traits[start:end].T
        at = np.full(len(taste), -1)
        at[open_rows] = np.arange(len(open_rows))
        known = (played >= start) & (played < end) & (at[listener] >= 0)
        scores[at[listener[known]], played[known] - start] = -np.inf
        found, column = np.nonzero((scores >= floor[open_rows, None]) & (scores > -np.inf))
        row, place, score = np.append(row, open_rows[found]), np.append(place, column + start), np.append(score, scores[found, column])
        order = np.lexsort((numbers[place], -score, row))
        row, place, score = row[order], place[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == top - 1
        floor[row[last]] = score[last]
        row, place, score = row[rank < top], place[rank < top], score[rank < top]
        start, size = end, 2 * size
    return row, numbers[place], score


def _unplayed(users: DataFrame, artists: DataFrame, top: int) -> DataFrame:
    """For each user (user_id, taste, played) the unplayed artists (artist_no, traits) with the highest products.

    Any artist may fit any user; each task searches a portion of the artists for its users
    (``best_unplayed``), so only ``top`` rows per user and portion leave it.
    """
    spark = users.sparkSession
    size = artists.agg(F.sum(F.size("traits"))).first()[0] or 0
    portions = -(-size // TRAITS_AT_ONCE)
    found = spark.createDataFrame([], "user_id int, artist_no int, score double")
    for portion in range(portions):
        rows = artists.where(F.pmod("artist_no", F.lit(portions)) == portion).orderBy("artist_no").toArrow()
        traits = np.stack(rows["traits"].to_numpy()).astype(np.float32)
        lengths = np.linalg.norm(traits.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        held = spark.sparkContext.broadcast((rows["artist_no"].to_numpy(), order, traits[order], lengths[order]))

        def best(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            numbers, order, traits, lengths = held.value
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            for batch in batches:
                for at in range(0, len(batch), USERS_AT_ONCE):
                    part = batch.slice(at, USERS_AT_ONCE)
                    taste = np.stack(part["taste"].to_numpy(zero_copy_only=False)).astype(np.float32)
                    played = part["played"].flatten().to_numpy()
                    user = np.repeat(np.arange(len(part)), part["played"].value_lengths().to_numpy())
                    number = np.minimum(np.searchsorted(numbers, played), len(numbers) - 1)
                    here = numbers[number] == played
                    row, artist, score = best_unplayed(taste, user[here], place[number[here]], numbers[order], traits, lengths, top)
                    yield pa.RecordBatch.from_arrays(
                        [part["user_id"].take(pa.array(row)), pa.array(artist), pa.array(score.astype(np.float64))],
                        names=["user_id", "artist_no", "score"],
                    )

        found = found.union(users.mapInArrow(best, "user_id int, artist_no int, score double"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "artist_no"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _by_taste(plays: DataFrame, known: DataFrame, top: int) -> DataFrame:
    """Recommendations from a factorisation of who played what; ``known`` (user_id, played) are left out."""
    als = ALS(userCol="user_id", itemCol="artist_no", ratingCol="weight", implicitPrefs=True, rank=RANK, regParam=REGULARISATION, alpha=ALPHA, maxIter=10, seed=7)
    model = als.fit(plays.withColumn("weight", F.log1p("plays")))
    tastes = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("taste"))
    return _unplayed(known.join(tastes, "user_id"), model.itemFactors.select(F.col("id").alias("artist_no"), F.col("features").alias("traits")), top)


def _by_popularity(plays: DataFrame, known: DataFrame, top: int) -> DataFrame:
    listeners = plays.groupBy("artist_no").agg(F.array(F.count("*").cast("float")).alias("traits"))
    return _unplayed(known.withColumn("taste", F.array(F.lit(1.0).cast("float"))), listeners, top)


def _known(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id").agg(F.collect_list("artist_no").alias("played"))


def artist_recommendations(events: DataFrame, top: int = TOP, evaluate: bool = True) -> Recommendations:
    """The ``top`` unplayed artists that suit each listener best, learned from the plays of all listeners.

    Returns user_id, rank (from 1), artist and score; listeners who played nearly every artist get
    fewer rows.  Plays without an artist or a user do not count.  To judge the model, one artist of
    each listener with several is kept from a second model, whose recommendations are then searched for it.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)  # the factorisation cuts its lineage there
    path = new_run_dir(spark, "artist_recommendations")
    pairs = with_user_id(filter_plays(events)).where("user_id IS NOT NULL AND artist IS NOT NULL")
    pairs.groupBy("user_id", "artist").agg(F.count("*").alias("plays")).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    place = F.xxhash64("artist")
    key_sequence(pairs.select("artist").distinct(), [place, F.col("artist")], F.shiftright(place, 52), "artist_no").withColumn("artist_no", F.col("artist_no").cast("int")).write.parquet(f"{path}/artists")
    artists = spark.read.parquet(f"{path}/artists")
    pairs.join(artists, "artist").select("user_id", "artist_no", "plays").write.parquet(f"{path}/plays")
    plays = spark.read.parquet(f"{path}/plays")

    rates = [None, None]
    if evaluate:
        order = F.min(F.struct(F.xxhash64("user_id", "artist_no").alias("place"), "artist_no")).alias("kept")
        kept = plays.groupBy("user_id").agg(order, F.count("*").alias("artists")).where("artists > 1").select("user_id", "kept.artist_no")
        kept.write.parquet(f"{path}/kept")
        kept = spark.read.parquet(f"{path}/kept")
        seen = plays.join(kept, ["user_id", "artist_no"], "left_anti")
        listeners = kept.count()
        if listeners:
            rates = [way(seen, _known(seen), top).join(kept, ["user_id", "artist_no"]).count() / listeners for way in (_by_taste, _by_popularity)]
    table = _by_taste(plays, _known(plays), top).join(artists, "artist_no").select("user_id", "rank", "artist", "score")
    return Recommendations(table, *rates)


def artists_played_together(events: DataFrame, top: int = TOP, at_once: int = ARTISTS_AT_ONCE) -> DataFrame:
    """For every artist, the ``top`` other artists that share most sessions with it.

    Returns artist, companion, rank (from 1), artist_sessions and shared_sessions; equal companions
    go by name.  A session's artists are dealt to blocks of about ``at_once``, and each pair of
    blocks is counted on its own, so a session with very many artists runs over many tasks.
    Pairs are by far the most rows, so they are counted once for both artists, and as numbers in
    the order of the names.
    """
    path = new_run_dir(events.sparkSession, "artists_played_together")
    held = filter_plays(events).where("sessionId IS NOT NULL AND artist IS NOT NULL").select("sessionId", "artist").distinct()
    held.write.parquet(f"{path}/held")
    held = events.sparkSession.read.parquet(f"{path}/held")
    totals = held.groupBy("artist").agg(F.count("*").alias("artist_sessions"))
    key_sequence(totals, [F.col("artist")], F.substring("artist", 1, 8), "number").write.parquet(f"{path}/artists")
    artists = events.sparkSession.read.parquet(f"{path}/artists")
    held = held.join(artists, "artist").select("sessionId", F.col("number").cast("int").alias("number"))
    sizes = held.groupBy("sessionId").agg(F.ceil(F.count("*") / at_once).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int")
    blocks = held.join(sizes, "sessionId").groupBy("sessionId", "blocks", block.alias("block")).agg(F.collect_list("number").alias("numbers"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = blocks.select("sessionId", "block", every_block.alias("other"), F.col("numbers").alias("ours"))
    right = blocks.select("sessionId", F.col("block").alias("other"), every_block.alias("block"), F.col("numbers").alias("theirs"))
    pairs = left.join(right, ["sessionId", "block", "other"]).select(F.explode("ours").alias("low"), "theirs")
    pairs = pairs.select("low", F.explode("theirs").alias("high")).where("low < high")
    shared = pairs.groupBy("low", "high").agg(F.count("*").alias("shared_sessions"))
    both_ways = F.inline(F.array(F.struct(F.col("low").alias("number"), F.col("high").alias("other")), F.struct(F.col("high").alias("number"), F.col("low").alias("other"))))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("shared_sessions"), "other"))
    best = shared.select("shared_sessions", both_ways).withColumn("rank", rank).where(F.col("rank") <= top)
    companions = artists.select(F.col("number").alias("other"), F.col("artist").alias("companion"))
    return best.join(artists, "number").join(companions, "other").select("artist", "companion", "rank", "artist_sessions", "shared_sessions")


ARTISTS_PLAYED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sessionId, artist FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL),
totals AS (SELECT artist, count(*) AS artist_sessions FROM held GROUP BY artist),
shared AS (
  SELECT a.artist, b.artist AS companion, count(*) AS shared_sessions
  FROM held a JOIN held b ON a.sessionId = b.sessionId AND a.artist <> b.artist GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY shared_sessions DESC, companion) AS rank FROM shared)
SELECT artist, companion, CAST(rank AS INTEGER) AS rank, artist_sessions, shared_sessions
FROM ranked JOIN totals USING (artist) WHERE rank <= 10
"""
