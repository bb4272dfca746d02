"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Many random projections each turn a vector into one number.  Two similar vectors lie in
each other's window on most of the sorted projections, two unrelated ones on few, so the
number of collisions tells which pairs deserve an exact comparison.  A single sorted
projection of all vectors would have windows holding a fixed share of them; each
projection is therefore sorted within cells given by the signs of a few further
projections, with more signs for more vectors, and windows stay short at any size.

Pairs are counted where their vectors meet and never written out: each group of vectors
returns a count and a link towards the group's components for each vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import connected_components
from playmart.workspace import ensure_checkpoint_dir

CELL_ROWS = 1024
GROUP_ROWS = 4096
HOT_CELLS_BROADCAST = 100_000
#: Vectors and projections are rounded to whole numbers, so that sums are exact and every task finds the same cells.
VECTOR_SCALE, PROJECTION_SCALE = 1 << 20, 1 << 10
BLOCK = 256


@dataclass(frozen=True)
class Projections:
    """How many sorted lists there are, how many signs make a cell, and which pairs are verified."""

    signs: int
    lists: int
    window: float
    collisions: int
    seed: int = 7

    @staticmethod
    def calibrated(vectors: int, min_cosine: float, recall: float, collisions: int = 2) -> Projections:
        """Settings that verify a pair at exactly ``min_cosine`` with a probability of ``recall`` at least.

        One list catches such a pair with probability p: all signs agree and the values differ by
        less than the window.  The number of lists is the smallest for which a pair collides in at
        least ``collisions`` of them often enough.  More similar pairs are found more often still.
        """
        signs = max(0, math.ceil(math.log2(max(1, vectors) / CELL_ROWS)))
        window = 1.5 * math.sqrt(2 - 2 * min_cosine)
        caught = (1 - math.acos(min_cosine) / math.pi) ** signs * math.erf(1.5 / math.sqrt(2))
        lists = collisions
        while sum(math.comb(lists, i) * caught**i * (1 - caught) ** (lists - i) for i in range(collisions)) > 1 - recall:
            lists += 1
        return Projections(signs, lists, window, collisions)

    def of(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and value of each vector in each list."""
        random = np.random.default_rng([self.seed, unit.shape[1]])
        directions = np.rint(random.standard_normal((unit.shape[1], self.lists * (self.signs + 1))) * PROJECTION_SCALE)
        found = (np.rint(unit * VECTOR_SCALE) @ directions).reshape(len(unit), self.lists, self.signs + 1)
        cells = (found[:, :, 1:] > 0) @ (1 << np.arange(self.signs, dtype=np.int64))
        return cells.astype(np.int64), found[:, :, 0] / (VECTOR_SCALE * PROJECTION_SCALE)


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _link_group(table: pa.Table, which: int, crossing: bool, how: Projections, min_cosine: float) -> pa.Table:
    """Links found in one group of list ``which``: for each linked vector the copies it links to, and a node of its component.

    If ``crossing``, the group holds two parts and only pairs between them count.  A pair that
    collides in several lists counts in the first one only.
    """
    unit = _unit(table["vector"])
    cells, values = how.of(unit)
    order = np.argsort(values[:, which], kind="stable")
    unit, cells, values = unit[order], cells[order], values[order]
    node = table["node"].to_numpy()[order]
    copies = table["copies"].to_numpy()[order].astype(np.float64)
    part = table["part"].to_numpy()[order]
    own = values[:, which]
    reach = np.searchsorted(own, own + how.window, side="right")
    linked, root = np.zeros(len(node)), np.arange(len(node))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a in range(0, len(node), BLOCK):
        rows = slice(a, min(a + BLOCK, len(node)))
        cols = slice(a, reach[rows.stop - 1])
        met = np.arange(cols.start, cols.stop)[None, :] > np.arange(rows.start, rows.stop)[:, None]
        if crossing:
            met &= part[rows, None] != part[None, cols]
        count = np.zeros(met.shape, np.int16)
        for i in range(how.lists):
            hit = (cells[rows, i, None] == cells[None, cols, i]) & (np.abs(values[rows, i, None] - values[None, cols, i]) <= how.window)
            if i < which:
                met &= ~hit
            elif i == which:
                met &= hit
            if not met.any():
                break
            count += hit
        met &= count >= how.collisions
        if not met.any():
            continue
        at_row, at_col = np.flatnonzero(met.any(1)), np.flatnonzero(met.any(0))
        close = met[np.ix_(at_row, at_col)] & (unit[a + at_row] @ unit[a + at_col].T >= min_cosine)
        linked[a + at_row] += close @ copies[a + at_col]
        linked[a + at_col] += copies[a + at_row] @ close
        for i, hits in zip(a + at_row, close, strict=True):
            mine = top(i)
            for other in np.unique(root[a + at_col[hits]]):
                root[top(other)] = mine
    has = np.flatnonzero(linked)
    tops = np.array([top(i) for i in has], np.int64)
    return pa.table({"node": node[has], "links": linked[has].astype(np.int64), "toward": node[tops]})


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.9995) -> DataFrame:
    """Link vectors (vec_id long, vector array of float or double) with a cosine of at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links, itself included) and kept (whether it
    is that one).  No linked pair is below ``min_cosine``; one at exactly that value is found
    with probability ``recall``, closer ones more often.

    A vector that is null, empty or all zero, or holds a null or a number that is not finite,
    links with nothing, as does a row without vec_id; vectors of different lengths do not link.
    Equal vectors are put together first, so a vector that repeats many times is searched once.
    A cell with more vectors than one task should hold is dealt out as pairs of its parts.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("vec_id").isNotNull() & fine, F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("vector")).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    how = Projections.calibrated(classes.count(), min_cosine, recall)
    vector_type = classes.schema["vector"].dataType.simpleString()

    def place(batches):
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells, _ = how.of(_unit(part["vector"]))
                for i in range(how.lists):
                    yield pa.RecordBatch.from_arrays(
                        [part["node"], part["copies"], part["vector"], pa.array(np.full(len(part), size, np.int32)), pa.array(np.full(len(part), i, np.int32)), pa.array(cells[:, i])],
                        names=["node", "copies", "vector", "length", "list", "cell"],
                    )

    placed = classes.mapInArrow(place, f"node long, copies long, vector {vector_type}, length int, list int, cell long")
    cell = ["length", "list", "cell"]
    hot = placed.groupBy(*cell).count().where(F.col("count") > GROUP_ROWS).select(*cell, F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")).checkpoint()
    if hot.count() <= HOT_CELLS_BROADCAST:
        hot = F.broadcast(hot)
    parts = F.coalesce("parts", F.lit(1))
    dealt = placed.join(hot, cell, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).drop("parts", "other")

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        which, low, high = key[1].as_py(), key[3].as_py(), key[4].as_py()
        return _link_group(table, which, low != high, how, min_cosine)

    found = dealt.groupBy(*cell, "low", "high").applyInArrow(link, "node long, links long, toward long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("toward").alias("b")))
    results = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(results, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")
    )
