"""Input discovery: which files each source holds and how many records each file carries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.quality import union_all
from playmart.operators.reports import file_day


def file_inventory(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (source, file): records in it and the day written in its name (null if none)."""
    parts = [
        df.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(source).alias("source"), "file_name", file_day().alias("file_day"), "records"
        )
        for source, df in sources.items()
    ]
    return union_all(parts)


def files_of(df: DataFrame, root: str | None = None) -> DataFrame:
    """Files a file-based DataFrame was read from, with record counts, from Spark's file metadata.

    File paths are made relative to ``root`` when it is given.
    """
    path = F.col("_metadata.file_path")
    if root is not None:
        path = F.regexp_replace(path, "^.*?" + _escape(root.rstrip("/")) + "/", "")
    return df.select(path.alias("file_name")).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def _escape(text: str) -> str:
    import re

    return re.escape(text)


# Expected-result SQL (DuckDB): files and records per source.
INPUT_FILE_INVENTORY_SQL = """
WITH f AS (
    SELECT 'song_records' AS source, file_name FROM song_records
    UNION ALL SELECT 'log_events', file_name FROM log_events
    UNION ALL SELECT 'event_csv_rows', file_name FROM event_csv_rows
    UNION ALL SELECT 'log_lines', file_name FROM log_lines
)
SELECT source, file_name,
       CAST(NULLIF(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS file_day,
       count(*) AS records
FROM f GROUP BY source, file_name
"""
