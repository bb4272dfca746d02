"""Runs, next rows and running sums of a sequence without ordering a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from playmart.operators.events import first_per_key


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, carry: Sequence[str]) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value in the next row of the same key by ``order``.

    ``chunk`` must be monotone in ``order`` (for example the minute of a
    timestamp that leads the order).  Rows are ordered only within (key,
    chunk), so a key that holds a third of all rows is spread over many
    tasks; the first row of every chunk forms a small table that supplies
    the successor of each chunk's last row.  The last row of a key gets nulls.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    staged = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    staged = staged.select(
        "*",
        F.lead(F.lit(True)).over(within).alias("_has_next"),
        *[F.lead(c).over(within).alias(f"_in_{c}") for c in carry],
    )
    firsts = first_per_key(staged, keys + ["_chunk"], order, carry)
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    following = firsts.select(*keys, "_chunk", *[F.lead(c).over(by_chunk).alias(f"_after_{c}") for c in carry])
    joined = staged.join(following, keys + ["_chunk"], "left")
    nexts = [
        F.when(F.col("_has_next"), F.col(f"_in_{c}")).otherwise(F.col(f"_after_{c}")).alias(f"next_{c}") for c in carry
    ]
    return joined.select(*df.columns, *nexts)


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same key by ``order`` (0 for the first).

    As in ``with_next``, rows are ordered only within (key, chunk); each
    chunk's total goes into a small table whose running sum per key gives the
    offset of the chunk.
    """
    keys, order = list(keys), list(order)
    staged = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = df.withColumn("_chunk", chunk).groupBy(*keys, "_chunk").agg(F.sum(value).alias("_total"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_total").over(by_chunk), F.lit(0)).alias("_offset"))
    joined = staged.join(offsets, keys + ["_chunk"])
    return joined.select(*df.columns, (F.col("_offset") + F.col("_in")).alias(name))


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, value: str) -> DataFrame:
    """Maximal runs of consecutive rows of a key, by ``order``, that have one ``value`` (nulls are one value).

    Returns ``keys``, ``run`` (numbered from 1 in each key), ``value``, ``first_<o>`` for the
    leading column of ``order`` and ``rows``.  Each (key, chunk) is reduced to its runs where
    its rows are ordered; only these are ordered per key, and neighbours of equal value joined.
    """
    keys, lead = list(keys), order[0]

    def numbered(rows: DataFrame, window: WindowSpec) -> DataFrame:
        same = F.lag(F.struct(value)).over(window).eqNullSafe(F.struct(value))  # no struct before the first row
        return rows.withColumn("_starts", (~same).cast("int")).withColumn("run", F.sum("_starts").over(window))

    chunks = df.select(*dict.fromkeys([*keys, *order, value]), chunk.alias("_chunk"))
    inside = numbered(chunks, Window.partitionBy(*keys, "_chunk").orderBy(*order))
    short = inside.groupBy(*keys, "_chunk", "run", value).agg(F.min(lead).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    short = short.withColumnRenamed("run", "_place")
    whole = numbered(short, Window.partitionBy(*keys).orderBy("_chunk", "_place"))
    return whole.groupBy(*keys, "run", value).agg(F.min("_first").alias(f"first_{lead}"), F.sum("_rows").alias("rows"))
