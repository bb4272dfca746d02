"""Constraint-checked loading of the catalogue and the plays.

Every rule is evaluated before anything is written; if any fails the load is
refused with an error naming the failed rules, so a bad batch never half-lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import quality
from playmart.operators.events import filter_plays
from playmart.schemas import TEXT_WIDTH
from playmart.sinks.tables import CatalogTable

def star_input_rules() -> list[quality.Rule]:
    """Not-null and width rules of the star's inputs (built when a session is active)."""
    from pyspark.sql import functions as F

    return [
        quality.not_null_rule("songs_song_id_not_null", "songs", "song_id"),
        quality.width_rule("songs_title_width", "songs", "title", TEXT_WIDTH),
        quality.width_rule("artists_name_width", "songs", "artist_name", TEXT_WIDTH),
        quality.Rule("plays_start_time_not_null", "plays", F.col("ts").isNull()),
        quality.width_rule("plays_song_width", "plays", "song", TEXT_WIDTH),
    ]


def check_and_load_star_inputs(
    spark: SparkSession, song_records: DataFrame, events: DataFrame, root: str
) -> None:
    """Check all rules and write their report, then write songs and plays only if every rule passed.

    Raises ``QualityCheckFailed`` naming the failed rules otherwise.
    """
    plays = filter_plays(events)
    report = CatalogTable(spark, f"{root}/constraint_report")
    report.overwrite(quality.constraint_report({"songs": song_records, "plays": plays}, star_input_rules()))

    def write() -> None:
        CatalogTable(spark, f"{root}/songs").overwrite(song_records)
        CatalogTable(spark, f"{root}/plays").overwrite(plays)

    quality.load_checked(report.read(), write, "star input load")
