"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are near
copies.  Comparing all fingerprints does not scale, so each one is mapped to the number
of set bits in each of its segments.  Two fingerprints that differ in d bits have counts
at a Manhattan distance of at most d, which makes the count vectors a grid to join on:
each side visits the grid points within half the distance of its own, and pairs that
meet on a point are compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.components import connected_components
from playmart.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 16
HASH_SEED = 42
SPACE = re.compile(rb"[ \t-\r]")
PART_BYTES = 1 << 20


def _parts(data: bytes) -> Iterator[bytes]:
    """``data`` cut at white space into parts of about a megabyte, to bound the memory of long texts."""
    at = 0
    while at < len(data):
        cut = SPACE.search(data, at + PART_BYTES)
        end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit is set if it
    is set in over half the shingles' XXH64 hashes.  A text with fewer words than a shingle
    is one shingle; a text without words, or null, has fingerprint zero.
    """
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for part in _parts((text or "").encode().lower()):  # bytes.lower changes A-Z only
        words = rest + part.split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(shingle)))]
        rest = words[max(0, len(words) - shingle + 1) :]
        total += len(hashes)
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    if not total:
        if not rest:
            return 0
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(rest), HASH_SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(shingle: int = SHINGLE_WORDS) -> Callable[[Column | str], Column]:
    """Column function: the fingerprint of a text column."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_fingerprint(text, shingle)).astype("int64")

    return fingerprint


def _ball(radius: int, segments: int, base: int) -> list[int]:
    """Key differences to all grid points within a Manhattan distance of ``radius``."""
    found = {(0,) * segments}
    for _ in range(radius):
        found |= {p[:i] + (p[i] + step,) + p[i + 1 :] for p in found for i in range(segments) for step in (-1, 1)}
    return sorted(sum(x * base**i for i, x in enumerate(p)) for p in found)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` (node long, fingerprint long) holds each fingerprint once.  With 16 segments
    the counts tell about 30 bits of a fingerprint, so few unrelated pairs meet.  The number
    of visited grid points grows as segments**max_bits; beyond 4 bits take fewer segments.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    size = 64 // segments
    if size * segments != 64:
        raise ValueError("segments must divide 64")
    base = size + 1 + 2 * far
    if base**segments >= 1 << 63:
        raise ValueError("too many segments for this distance")
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", size * i).bitwiseAND(F.lit((1 << size) - 1))) + far for i in range(segments)]
    key = sum((c.cast("long") * F.lit(base**i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    placed = prints.select("node", "fingerprint", key.alias("point"))

    def visits(radius: int, node: str, fingerprint: str) -> DataFrame:
        steps = F.explode(F.array(*[F.lit(x).cast("long") for x in _ball(radius, segments, base)]))
        moved = placed.select("node", "fingerprint", "point", steps.alias("step"))
        return moved.select((F.col("point") + F.col("step")).alias("point"), F.col("node").alias(node), F.col("fingerprint").alias(fingerprint))

    # Spark sizes the visits like the fingerprints, of which they are a multiple, and might send them all through the driver.
    met = visits(near, "a", "fa").join(visits(far, "b", "fb").hint("merge"), "point")
    differ = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    return met.where((F.col("fa") < F.col("fb")) if near == far else (F.col("fa") != F.col("fb"))).where(differ <= max_bits).select("a", "b").distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents (doc_id long, text string) that are near copies, directly or in steps.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of its group.  Equal fingerprints, those of exact copies among them, are
    put together before the search, so a large group of copies costs one search.  Rows
    without a doc_id get a fingerprint, link with nothing and have no component_id.
    Repeated rows each get their row; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(shingle)("text").alias("fingerprint")).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, max_bits))
    labels = nodes.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels.hint("merge"), "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that are left when one of each group of near copies stays, the one with the smallest doc_id.

    All columns of ``docs`` are kept.  Texts are grouped whatever their doc_id, so unrelated texts
    that share one all stay, and of repeated rows one does.  Rows without a doc_id cannot be
    grouped and stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.xxhash64("text")
    prints = docs.where("doc_id is not null").select("doc_id", content.alias("content"), simhash(shingle)("text").alias("node")).checkpoint()
    # A fingerprint is its own node here: a doc_id may stand for several texts.
    nodes = prints.groupBy("node").agg(F.min(F.struct("doc_id", "content")).alias("first"))
    groups = connected_components(fingerprint_links(nodes.select("node", F.col("node").alias("fingerprint")), max_bits))
    first = nodes.join(groups.hint("merge"), "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    first = first.select(F.col("first.doc_id").alias("__first"), F.col("first.content").alias("__first_content"))
    marked = docs.withColumn("__content", content)
    staying = marked.join(first.hint("merge"), (F.col("doc_id") == F.col("__first")) & (F.col("__content") == F.col("__first_content")), "left").where("__first is not null or doc_id is null")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "__content").orderBy("__content"))
    return staying.withColumn("__repeat", repeat).where("__repeat = 1 or doc_id is null").select(*docs.columns)
