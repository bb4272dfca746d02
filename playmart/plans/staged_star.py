"""Staged star load: bulk-stage both inputs, then build the star with set-based appends.

Every table is appended to, so a rerun appends everything again (no keys are
enforced), as plain INSERT ... SELECT loads do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import dims, facts
from playmart.plans.staging import stage
from playmart.schemas import TEXT_WIDTH
from playmart.sinks.tables import CatalogTable


@dataclass
class StagedStar:
    spark: SparkSession
    root: str

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.root}/{name}")


def staged_star_load(spark: SparkSession, song_records: DataFrame, events: DataFrame, root: str) -> StagedStar:
    """Stage songs and events (text cut to 256 bytes), then append the five star tables.

    The fact matches plays to every catalogue record with the same title and
    artist name, using the text as delivered so that two long titles that
    share their first 256 bytes never match each other; it is numbered 1, 2,
    3, ... by start time, session and song.
    """
    star = StagedStar(spark, root)
    staged_events = stage(spark, events, f"{root}/staging_events", TEXT_WIDTH)
    staged_songs = stage(spark, song_records, f"{root}/staging_songs", TEXT_WIDTH)

    star.table("songplays").append(facts.songplays_sequenced(events, song_records))
    star.table("users").append(dims.user_dim_distinct(staged_events))
    star.table("songs").append(dims.song_dim_nonnull(staged_songs))
    star.table("artists").append(dims.artist_dim_distinct(staged_songs))
    star.table("time").append(dims.time_dim_from_events(staged_events))
    return star


# Expected-result SQL (DuckDB): the staged fact without its sequence key
# (numbered 1, 2, 3, ... by start time, session and song; ties in any order).
STAGED_SONGPLAYS_WITHOUT_KEY_SQL = """
WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong')
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_records s ON p.song = s.title AND p.artist = s.artist_name
"""
