"""Column selection helpers: by position, by name mapping, SQL over named frames, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_by_position(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep the columns at ``positions`` (0-based) and name them ``names``."""
    if len(positions) != len(names):
        raise ValueError("one name per position")
    return df.select(*[F.col(df.columns[i]).alias(n) for i, n in zip(positions, names)])


# Positions of the play-extract fields in the 17-field activity CSV: artist,
# firstName, gender, itemInSession, lastName, length, level, location,
# sessionId, song, userId.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns: ``{source: target}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql`` over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a bounded top-n; ordered so it can be compared)."""
    return df.orderBy(*order).limit(n)
