"""Reading the landed input tables.

The four raw inputs of the service are kept as Parquet tables in one folder:
``song_records`` (one row per catalogue JSON file), ``log_events`` (one row
per activity-log line), ``event_csv_rows`` (one row per CSV export record) and
``log_lines`` (raw JSON lines that arrive after the batch log).  Some jobs also
read ``late_song_records`` (catalogue files that arrive after the load),
``imported_plays`` (plays listeners bring from other players) or
``partner_log_events`` (the log of a partner edition).  Parquet scans prune
columns and push filters down, so readers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("song_records", "log_events", "event_csv_rows", "log_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def event_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_csv_rows")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
