"""Sharding documents along a Hilbert curve over their metadata.

The curve visits every cell of a grid over several columns and always steps to a
neighbouring cell.  Documents sorted along it and cut into runs give files in which every
one of the columns has a narrow range, so that a reader who filters on any of them can
skip most files by their statistics.  Sorting by one column after the other would help
with the first only.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.workspace import ensure_checkpoint_dir

GRID_BITS = 4
PARTS = 65_536
GROUPS = 256


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position on the Hilbert curve of a grid cell with ``bits`` bits a side (Skilling 2004)."""
    x, top = list(cell), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        if x[-1] & q:
            flip ^= q - 1
        q >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def text_cuts(values: DataFrame, parts: int) -> list[str]:
    """Strings that cut the rows of ``values``, one string column, into ``parts`` portions of similar size.

    Each distinct string is counted, the counts are added up in order in parallel, and only the
    cuts come to the driver.  Nulls are left out.
    """
    ensure_checkpoint_dir(values.sparkSession)
    counts = values.toDF("value").where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("range")).checkpoint()
    sizes = ranges.groupBy("range").agg(F.sum("n").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")  # one row for each partition
    sizes = sizes.select("range", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value")) + F.col("before")
    ranked = ranges.join(F.broadcast(sizes), "range").select("value", (upto * parts / F.col("total")).cast("int").alias("portion"))
    firsts = ranked.groupBy("portion").agg(F.min("value").alias("value")).collect()
    return [min(r["value"] for r in firsts if r["portion"] >= i) for i in range(1, parts)] if firsts else []


def curve_position(docs: DataFrame, dimensions: Mapping[str, Column], bits: int = GRID_BITS) -> Column:
    """Column: the place on the curve of each row's cell.

    Each dimension, a column of numbers or strings, is cut into portions with similar numbers of rows
    whatever its distribution (numbers at approximate quantiles); nulls share the lowest cell.
    """
    sides = (1 << bits) - 1
    texts = {name for name, column in dimensions.items() if docs.select(column).schema[0].dataType == StringType()}
    cuts = {name: text_cuts(docs.select(dimensions[name]), sides + 1) for name in texts}
    numbers = [F.percentile_approx(column, [i / (sides + 1) for i in range(1, sides + 1)], 10_000).alias(name) for name, column in dimensions.items() if name not in texts]
    if numbers:
        cuts |= docs.select(*numbers).first().asDict()
    cell = F.lit(0)
    for name, column in dimensions.items():
        step = sum((F.when(column > F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts[name] or []))), F.lit(0))
        cell = cell * (sides + 1) + step
    size, count = sides + 1, len(dimensions)
    order = [hilbert_index(tuple(i // size ** (count - 1 - d) % size for d in range(count)), bits) for i in range(size**count)]
    return F.get(F.lit(order), cell.cast("int"))


def shard_positions(docs: DataFrame, dimensions: Mapping[str, Column], shards: int, bits: int = GRID_BITS, together: Column | str = "doc_id") -> DataFrame:
    """Rows of ``docs`` with ``shard`` and ``slot``, their place in it, gapless from 0.

    Shards are runs of the curve with row counts at most one apart.  Rows of one cell that are equal in
    ``together`` lie close to each other, so few such groups are split.  ``docs`` needs a column
    doc_id; rows with a null or repeated one are numbered like any other.  Its other columns may have
    any names; only ``shard`` and ``slot`` are replaced.

    Whole rows are shuffled once, by ranges of the curve.  Cells are divided into parts by hash, the more
    the larger they are; rows are numbered within parts and moved up by the sizes of the parts before.
    So neither a cell nor a group with a third of all rows meets in one task, and the table of parts
    that is broadcast has at most ``PARTS`` rows and one for each cell, whatever the input's size.
    """
    together = F.xxhash64(together)
    fraction = (F.pmod(together, F.lit(GROUPS)) + F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)) / PARTS) / GROUPS
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", together).alias("place"), fraction.alias("fraction"), curve_position(docs, dimensions, bits).alias("cell"))
    held = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    sizes = [held.get(cell, 0) for cell in range(1 << bits * len(dimensions))]
    total = sum(sizes)
    divided = F.lit([1 + PARTS * size // max(total, 1) for size in sizes])
    rows = rows.withColumn("part", F.floor(F.col("fraction") * F.get(divided, F.col("cell"))).cast("int"))

    counts = rows.groupBy("cell", "part").agg(F.count("*").alias("n"))
    inside = F.sum("n").over(Window.partitionBy("cell").orderBy("part")) - F.col("n")
    above = F.lit([upto - size for upto, size in zip(accumulate(sizes), sizes)])
    starts = counts.select("cell", "part", (inside + F.get(above, F.col("cell"))).alias("start"))
    own = F.row_number().over(Window.partitionBy("cell", "part").orderBy("place")) - 1
    numbered = rows.repartitionByRange("cell", "part").withColumn("own", own).join(F.broadcast(starts), ["cell", "part"])
    placed = numbered.select("doc", (F.col("own") + F.col("start")).alias("rank")).withColumn("to", F.expr(f"rank * {shards} div {max(total, 1)}"))
    slot = F.col("rank") - F.expr(f"(to * {total} + {shards - 1}) div {shards}")
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.col("to").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(positions: DataFrame, path: str) -> None:
    """Write the result of ``shard_positions`` to ``path``, a folder for each shard, in curve order.

    Its rows come in ranges of the curve already, so every task writes a run of it; how many files
    that makes is left to the session's settings for shuffles.
    """
    positions.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
