"""Shared steps over activity-log events: play filter, typed ids, first and last rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.functions.casts import user_id_int

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays: events on the 'NextSong' page."""
    return events.where(F.col("page") == PLAY_PAGE)


def with_user_id(events: DataFrame) -> DataFrame:
    """Add ``user_id``: the text ``userId`` as an integer, null when empty or missing."""
    return events.withColumn("user_id", user_id_int("userId"))


def non_empty(c: str) -> Column:
    """A text value that is present and not empty."""
    return F.when(F.col(c) != "", F.col(c))


def with_short_texts(events: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The same rows with all text columns but ``keep`` replaced by one digest, ``_texts``.

    Two rows are equal in all columns just when they still are afterwards (SHA-256 tells the texts
    apart, nulls included), but finding repeated rows moves and holds a fraction of the bytes.
    """
    texts = [f.name for f in events.schema if isinstance(f.dataType, StringType) and f.name not in keep]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256)).alias("_texts")
    return events.select(*[c for c in events.columns if c not in texts], digest)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], last: bool) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tie_break = [F.col(c) for c in cols if c not in keys]
    if last:
        ordering = [c.desc_nulls_last() for c in order_cols + tie_break]
    else:
        ordering = [c.asc_nulls_first() for c in order_cols + tie_break]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*keys, *cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the row that sorts first by ``order``.

    Written as ``row_number() = 1`` over the key, which Spark plans with a
    partial group limit before the shuffle: every map task keeps only its
    first row per key, so a key that holds a third of all rows still sends
    one row per task, not all of its rows to one task.  Ties on ``order``
    are broken by the payload values, so the pick is deterministic.
    """
    return _pick(df, keys, order, cols, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str]) -> DataFrame:
    """One row per key from the row that sorts last by ``order`` (see ``first_per_key``)."""
    return _pick(df, keys, order, cols, last=True)
