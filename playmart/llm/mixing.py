"""Choosing documents so that sources make up given shares of the training tokens.

Documents form a tree, for example domain, then language, then source.  The token budget
runs down the tree: every node shares its budget among its children by weight.  A child
that cannot fill its share passes the rest to its siblings; only what all of them together
cannot fill goes up to the siblings of their parent.  Within a leaf, documents are taken in
a seeded order until its budget is full, whole epochs first if the leaf must repeat.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.workspace import new_run_dir

BROADCAST_LEAVES = 100_000
BUCKET_SHIFT = 52  # of 64 bits, leaves 12: one of 4096 buckets


def word_count(text: Column | str = "text") -> Column:
    """Words of a text, the default measure of its tokens; null or empty text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children (capacity, weight) as ``given``.

    Children fill up in the order of capacity per weight.  Those that are full before their share
    is reached leave the rest to the others, which all get the same amount per weight.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("capacity") / F.col("weight"), F.col("node"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = nodes.withColumn("rate", left / weight)
    full = F.col("capacity") <= F.col("rate") * F.col("weight")
    level = F.max(F.when(~full, F.col("rate"))).over(family)  # of the first that is not full; later ones are lower
    return rate.withColumn("level", level).withColumn("given", F.when(full, F.col("capacity")).otherwise(F.col("level") * F.col("weight"))).drop("rate", "level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float, max_epochs: float) -> DataFrame:
    """Token budget of each leaf (``levels`` columns and ``supply``), as column ``given``."""
    nodes = leaves.withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
    for names, value in weights.items():
        if value <= 0:  # what gets nothing must not count as room either
            nodes = nodes.where(~reduce(and_, [F.col(level).eqNullSafe(F.lit(name)) for level, name in zip(levels, names, strict=False)]))
    root = nodes.agg(F.sum("capacity").alias("capacity"))
    parents = root.select(F.least("capacity", F.lit(float(budget))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                here = F.lit(True)
                for level, name in zip(path, names, strict=True):
                    here &= F.col(level).eqNullSafe(F.lit(name))
                weight = F.when(here, F.lit(float(value))).otherwise(weight)
        level = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight).where("weight > 0")
        if above:
            named = parents.select(*[F.col(c).alias(f"above_{c}") for c in above], "budget")
            match = F.lit(True)
            for c in above:
                match &= F.col(c).eqNullSafe(F.col(f"above_{c}"))
            level = level.join(named, match).drop(*[f"above_{c}" for c in above])
        else:
            level = level.join(F.broadcast(parents))  # the root's one row
        shared = _share_out(level.withColumn("node", F.coalesce(F.col(path[-1]), F.lit(""))), above)
        parents = shared.select(*path, F.col("given").alias("budget"))
    return parents.withColumnRenamed("budget", "given")


def choose(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    column: str = "copies",
) -> DataFrame:
    """Every row of ``docs`` with the number of times it is taken (0 if it is not), as a new ``column``.

    ``levels`` names the tree's levels from the top, each with the column that gives a document's
    node.  ``weights`` maps paths such as ("web", "en") to weights among siblings; nodes without
    one have weight 1, those with weight 0 get nothing.  The budget is ``budget_share`` of all
    tokens; a leaf repeats its documents at most ``max_epochs`` times.  ``tokens`` measures a
    document and defaults to its words; it is computed once and stored in the shared folder.

    A document is taken if the leaf's budget is not full before it, so a leaf exceeds its budget by
    less than one document.  Whether it is taken depends on a hash of seed, epoch and doc_id and on
    one bound for each leaf: no document is shuffled with its text, and a leaf with a third of
    all rows is summed up in 4096 buckets.  Nulls in a level make a node of their own; rows that
    repeat a doc_id are taken together; documents without tokens cost nothing and are taken when
    their leaf gets anything.  An empty table gives an empty result.
    """
    names = [f"__level_{name}" for name in levels]
    paths = {path: float(weight) for path, weight in weights.items()}
    tagged = docs.select("*", *[column.cast("string").alias(name) for name, column in zip(names, levels.values(), strict=True)])
    order = [F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id") for epoch in range(max_epochs)]
    measured = new_run_dir(docs.sparkSession, "mixing")
    tagged.select(*names, "doc_id", (word_count() if tokens is None else tokens).alias("tokens")).write.parquet(measured)
    light = docs.sparkSession.read.parquet(measured)
    supply = light.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    total, leaves = supply.agg(F.sum("supply"), F.count("*")).first()
    given = leaf_budgets(supply, names, paths, (total or 0) * budget_share, max_epochs)

    def same(left: str, right: str) -> Column:
        match = F.lit(True)
        for name in names:
            match &= F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        return match

    epochs = supply.alias("s").join(given.alias("g"), same("s", "g")).select(*[f"s.{n}" for n in names], "supply", "given")
    whole = F.when(F.col("supply") > 0, F.floor(F.col("given") / F.col("supply"))).otherwise(max_epochs).cast("int")
    epochs = epochs.withColumn("__whole", F.least(whole, F.lit(max_epochs))).withColumn("rest", F.col("given") - F.col("__whole") * F.col("supply"))

    # Order of the epoch that is only partly taken, and the last document of its prefix.
    rank = F.element_at(F.array(*order, F.lit(0).cast("long")), F.col("__whole") + 1)
    part = light.alias("d").join(epochs.where("rest > 0").alias("e"), same("d", "e")).select(*[f"d.{n}" for n in names], "doc_id", "tokens", "rest", rank.alias("rank"))
    part = part.withColumn("bucket", F.shiftright("rank", BUCKET_SHIFT))
    sums = part.groupBy(*names, "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    running = F.sum("sum").over(Window.partitionBy(*names).orderBy("bucket"))
    edge = sums.withColumn("before", running - F.col("sum")).where("before < rest and before + sum >= rest").select(*names, F.col("bucket").alias("edge"), "before")
    inside = part.alias("p").join(edge.alias("b"), same("p", "b") & (F.col("bucket") == F.col("edge"))).select(*[f"p.{n}" for n in names], "rank", "tokens", "rest", "before")
    full = F.sum("tokens").over(Window.partitionBy(*names).orderBy("rank")) + F.col("before")
    bound = inside.withColumn("full", full).where("full >= rest").groupBy(*names).agg(F.min("rank").alias("__bound"))

    plan = epochs.alias("e").join(bound.alias("b"), same("e", "b"), "left").select(*[F.col(f"e.{n}").alias(f"{n}_") for n in names], "__whole", F.when(F.col("rest") > 0, F.coalesce("__bound", F.lit((1 << 63) - 1))).alias("__bound"))
    if leaves <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)  # a row for each leaf; texts then stay where they are
    match = F.lit(True)
    for name in names:
        match &= F.col(name).eqNullSafe(F.col(f"{name}_"))
    taken = F.coalesce(F.col("__whole") + F.when(rank <= F.col("__bound"), 1).otherwise(0), F.lit(0)).cast("int")
    return tagged.join(plan, match, "left").select(*[docs[c] for c in docs.columns], taken.alias(column))
