"""Removing lines that many documents share, such as menus, notices and licence headers.

Lines that repeat are kept in an index split into shards.  A shard holds a minimal
perfect hash of its lines' hashes and, in its order, plain arrays: a fingerprint that
tells members from strangers, the number of documents and the document that keeps the
line.  Documents ask the arrays about their lines by hash; neither the lines nor a join
on them are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.perfect_hash import PerfectHash
from playmart.workspace import ensure_checkpoint_dir

MIN_DOCS = 3
MIN_CHARS = 20
SHARD_LINES = 1 << 20
GROUP_PROBES = 1 << 20
BROADCAST_LINES = 2_000_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What makes lines equal: ASCII white space at the ends removed, A-Z in lower case.  None if it is too short to judge."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and not key.isascii() and len(key.decode()) < min_chars:
        return None
    return key


def _line_hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, print): two independent 64-bit hashes of each distinct line key of each document."""
    for batch in batches:
        counts, digests = [], []
        for text in batch["text"]:
            keys = {line_key(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
            counts.append(len(keys))
            digests.extend(map(xxhash.xxh3_128_digest, keys))
        pairs = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        doc_id = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), counts)
        yield pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["doc_id", "place", "print"])


def _build_shard(lines: pa.Table) -> pa.Table:
    """One shard of the index, as one row of arrays."""
    places = lines["place"].to_numpy().view(np.uint64)
    places, first = np.unique(places, return_index=True)
    hashed = PerfectHash.build(places)
    at = np.empty(len(places), np.int64)
    at[hashed(places)] = first
    arrays = {"slots": hashed.slots, "bits": hashed.bits, "prints": lines["print"].to_numpy()[at], "docs": lines["docs"].to_numpy()[at].astype(np.uint32), "keepers": lines["keeper"].to_numpy()[at]}
    return pa.table({"shard": lines["shard"][:1], **{name: pa.array([x.tobytes()], pa.binary()) for name, x in arrays.items()}})


def _probe(probes: pa.Table, shard: pa.Table, min_docs: int) -> pa.Table:
    """The probes that hit a repeated line which another document keeps."""
    found = np.zeros(0, np.int64)
    if len(shard) and len(probes):
        read = {name: np.frombuffer(shard[name][0].as_py(), kind) for name, kind in (("slots", np.int64), ("bits", np.uint64), ("prints", np.int64), ("docs", np.uint32), ("keepers", np.int64))}
        at = PerfectHash(read["slots"], read["bits"])(probes["place"].to_numpy().view(np.uint64))
        member = (at >= 0) & (read["prints"][at] == probes["print"].to_numpy()) & (read["docs"][at] >= min_docs)
        found = np.flatnonzero(member & (read["keepers"][at] != probes["doc_id"].to_numpy()))
    return probes.select(["doc_id", "place"]).take(pa.array(found))


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, place): for each document the hashes of the lines it should lose."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(lambda b: _line_hashes(b, min_chars), "doc_id long, place long, print long").checkpoint()
    repeated = lines.groupBy("place", "print").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper")).where(F.col("docs") >= min_docs).checkpoint()
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    # A line that very many documents hold would fill one shard's group with probes; lanes deal them out by document.
    lanes = max(1, -(-lines.count() // (shards * GROUP_PROBES)), docs.sparkSession.sparkContext.defaultParallelism * 2 // shards)
    shard = F.pmod("place", F.lit(shards)).cast("int").alias("shard")

    def build(table: pa.Table) -> pa.Table:
        return _build_shard(table)

    index = repeated.select("*", shard).groupBy("shard").applyInArrow(build, "shard int, slots binary, bits binary, prints binary, docs binary, keepers binary")
    index = index.checkpoint().withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    probes = lines.select("*", shard, F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).cast("int").alias("lane"))

    def probe(left: pa.Table, right: pa.Table) -> pa.Table:
        return _probe(left, right, min_docs)

    return probes.groupBy("shard", "lane").cogroup(index.groupBy("shard", "lane")).applyInArrow(probe, "doc_id long, place long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold, everywhere but in the largest doc_id among them.

    ``docs`` needs doc_id (long) and text.  Returns one row per input row: doc_id, text (the lines
    left, joined by a line feed), n_lines before and n_dropped.  Lines are equal if they are so
    without ASCII white space at their ends and in lower case (A-Z only); keys of fewer than
    ``min_chars`` characters stay.  Null or empty text is one empty line.  Rows without doc_id are
    not counted and keep all lines; rows that repeat a doc_id count as documents of their own.
    """
    hits = repeated_lines(docs, min_docs, min_chars).checkpoint()
    small = hits.count() <= BROADCAST_LINES
    lost = hits.groupBy("doc_id").agg(F.collect_set("place").alias("lost"))
    joined = docs.select("doc_id", "text").join(F.broadcast(lost) if small else lost, "doc_id", "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(batch["text"], batch["lost"], strict=True):
                lines = (text.as_py() or "").encode().split(b"\n")
                stay = lines
                if lost.is_valid:
                    gone = set(lost.as_py())
                    keys = [line_key(line, min_chars) for line in lines]
                    stay = [line for line, key in zip(lines, keys, strict=True) if key is None or int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True) not in gone]
                texts.append(b"\n".join(stay).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(stay))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long")
