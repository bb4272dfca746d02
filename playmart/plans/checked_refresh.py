"""Checked refresh: stage one run's input, rebuild the hashed star by truncate-and-insert, then gate it.

This is the hourly job: staging is cleared and reloaded, the fact and the four
dimensions are replaced, and data-quality checks run after all loads.  The
check report is written before the run fails on a failed check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import dims, facts, quality
from playmart.plans.staging import stage
from playmart.sinks.tables import CatalogTable


@dataclass(frozen=True)
class KeyCheck:
    """A built-in check: 'Null' requires no null values, 'Records' at least one distinct value."""

    table: str
    column: str
    check_type: str


REFRESH_CHECKS = [
    KeyCheck("users", "user_id", "Null"),
    KeyCheck("users", "user_id", "Records"),
    KeyCheck("songs", "song_id", "Null"),
    KeyCheck("songs", "song_id", "Records"),
]


def key_check_report(tables: dict[str, DataFrame], checks: list[KeyCheck]) -> DataFrame:
    """One row per check with the observed figure and whether it passed; one aggregate per table."""
    parts = []
    for name in dict.fromkeys(c.table for c in checks):
        mine = [c for c in checks if c.table == name]
        aggs = []
        for i, c in enumerate(mine):
            if c.check_type == "Null":
                aggs.append(F.count_if(F.col(c.column).isNull()).alias(f"_c{i}"))
            elif c.check_type == "Records":
                aggs.append(F.count_distinct(F.col(c.column)).alias(f"_c{i}"))
            else:
                raise ValueError(f"unknown check type {c.check_type!r}")
        stats = tables[name].agg(*aggs)
        rows = [
            F.struct(
                F.lit(c.table).alias("check_table"),
                F.lit(c.column).alias("check_column"),
                F.lit(c.check_type).alias("check_type"),
                F.col(f"_c{i}").cast("long").alias("observed"),
                ((F.col(f"_c{i}") == 0) if c.check_type == "Null" else (F.col(f"_c{i}") > 0)).alias("passed"),
            )
            for i, c in enumerate(mine)
        ]
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return quality.union_all(parts)


@dataclass
class RefreshResult:
    report: CatalogTable
    tables: dict[str, CatalogTable]


def checked_refresh_run(
    spark: SparkSession, song_records: DataFrame, events: DataFrame, root: str, strict: bool = True
) -> RefreshResult:
    """Stage, replace fact and dimensions, check, write the report, then fail on a failed check."""
    root = root.rstrip("/")
    staged_events = stage(spark, events, f"{root}/staging_events")
    staged_songs = stage(spark, song_records, f"{root}/staging_songs")

    tables = {}

    def replace(name: str, df: DataFrame) -> DataFrame:
        tables[name] = CatalogTable(spark, f"{root}/{name}")
        tables[name].overwrite(df)
        return tables[name].read()

    fact = replace("songplays", facts.songplays_hashed_fact(staged_events, staged_songs))
    users = replace("users", dims.user_dim_distinct(staged_events))
    songs = replace("songs", dims.song_dim_distinct(staged_songs))
    replace("artists", dims.artist_dim_distinct(staged_songs))
    replace("time", dims.time_dim_from_fact(fact, "sunday"))

    report = key_check_report({"users": users, "songs": songs}, REFRESH_CHECKS)
    report_table = CatalogTable(spark, f"{root}/check_report")
    report_table.overwrite(report.coalesce(1))
    if strict:
        quality.enforce(report_table.read(), "refresh")
    return RefreshResult(report_table, tables)


# Expected-result SQL (DuckDB): the refresh's check report.
CHECKED_REFRESH_RUN_SQL = """
WITH users AS (
    SELECT DISTINCT TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName, lastName, gender, level
    FROM log_events WHERE page = 'NextSong'
),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records),
r AS (
    SELECT 'users' AS check_table, 'user_id' AS check_column, 'Null' AS check_type,
           count(*) FILTER (WHERE user_id IS NULL) AS observed FROM users
    UNION ALL SELECT 'users', 'user_id', 'Records', count(DISTINCT user_id) FROM users
    UNION ALL SELECT 'songs', 'song_id', 'Null', count(*) FILTER (WHERE song_id IS NULL) FROM songs
    UNION ALL SELECT 'songs', 'song_id', 'Records', count(DISTINCT song_id) FROM songs
)
SELECT check_table, check_column, check_type, observed,
       CASE WHEN check_type = 'Null' THEN observed = 0 ELSE observed > 0 END AS passed
FROM r
"""
