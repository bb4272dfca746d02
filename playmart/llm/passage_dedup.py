"""Removing passages that an earlier document holds already, byte by byte.

A passage repeats if a string of ``width`` bytes does.  Strings are compared by sorting suffixes,
but only where it can matter:

0. A whole text that an earlier document has too goes at once, and no more needs to be searched.
1. Every string is known by the smallest hash of the short grams in it, which neighbours mostly
   share.  Grams that stand for strings of one document only are dropped.
2. The remaining runs of neighbouring strings are cut out, equal ones are merged, and all with one
   gram come to one shard, whatever documents they are from.
3. Each shard sorts the suffixes of its runs, so that equal strings lie side by side, and finds
   the smallest document of each.  A run that is alone with its gram shares no string with others.
4. Documents lose the strings for which that is another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import by_size
from playmart.llm.hash_parts import SpanHashes, bitmap_of, deal, is_set, mix, share_of_bitmap, short
from playmart.llm.suffix_sort import ROOM, Spool, scratch, suffix_neighbours
from playmart.workspace import new_run_dir

WIDTH = 50
PORTION_BYTES = 4_000_000
PART_BYTES = 16 << 20
SHARD_BYTES = 8 << 20
RUNS_AT_ONCE = 50_000
BROADCAST_SPANS = 2_000_000


class Runs:
    """The runs of neighbouring strings of ``width`` bytes in a batch (doc_id, text) that have their smallest gram hash in common."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        texts = [(text or "").encode() for text in batch["text"].to_pylist()]
        self.text = b"".join(texts)
        size = np.array([len(text) for text in texts], np.int64)
        end = np.cumsum(size)
        gram = width // 2
        n = len(self.text) - width + 1
        if n <= 0:
            self.start = self.doc = self.offset = self.strings = np.zeros(0, np.int64)
            self.hash = self.name = np.zeros(0, np.uint64)
            return
        hashes = SpanHashes(np.frombuffer(self.text, np.uint8))
        least, seen, wanted = hashes(slice(0, -gram), slice(gram, None)), 1, width - gram + 1
        while seen < wanted:  # the smallest of twice as many grams each time
            step = min(seen, wanted - seen)
            least, seen = np.minimum(least[:-step], least[step:]), seen + step
        inside = np.zeros(n + 1, np.int64)
        whole = size >= width
        np.add.at(inside, (end - size)[whole], 1)
        np.add.at(inside, (end - width + 1)[whole], -1)
        inside = np.cumsum(inside[:-1]) > 0
        opening = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1]) & inside
        self.start = np.flatnonzero(opening)
        stop = np.flatnonzero(np.append(opening[1:] | ~inside[1:], True) & inside) + 1
        self.strings = stop - self.start
        self.hash = mix(least[self.start])  # the smallest of many are all small, but parts and bitmap need them spread evenly
        self.name = hashes(self.start, self.start + self.strings + width - 1)
        self.doc = np.searchsorted(end, self.start, side="right")
        self.offset = self.start - (end - size)[self.doc]


def _shared_grams(docs: DataFrame, width: int, bits: int) -> np.ndarray:
    """Bitmap of the gram hashes that runs of at least two documents have.

    A document lies in one portion, so a hash that comes from two portions is from two documents.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, PORTION_BYTES):
            runs = Runs(batch, width)
            keys, docs = short(runs.hash, bits), batch["doc_id"].to_numpy()[runs.doc]
            order = np.argsort(keys)
            keys, docs = keys[order], docs[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts) if len(starts) else np.zeros(0, bool)
            yield deal(keys[starts], shared=several)

    def _by_key(keys: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key once, with whether it came several times or was shared before."""
        order = np.argsort(keys)
        keys, shared = keys[order], shared[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        if not len(starts):
            return keys, shared
        return keys[starts], np.logical_or.reduceat(shared, starts) | (np.diff(np.append(starts, len(keys))) > 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            keys, shared = _by_key(*map(np.concatenate, zip(*found, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([share_of_bitmap(keys[shared], bits)], pa.binary())], names=["part", "held"])

        part, found, size = None, [], 0
        for batch in batches:
            for now, keys, shared in zip(*(batch[name].to_pylist() for name in ("part", "keys", "shared")), strict=True):
                if now != part:
                    if found:
                        yield result()
                    part, found, size = now, [], 0
                found.append((np.frombuffer(keys, np.uint32), np.frombuffer(shared, bool)))
                if sum(len(keys) for keys, _ in found) > 2 * size + PORTION_BYTES // 4:
                    found = [_by_key(*map(np.concatenate, zip(*found, strict=True)))]
                    size = len(found[0][0])
        if found:
            yield result()

    dealt = docs.mapInArrow(collect, "part int, keys binary, shared binary")
    return bitmap_of(dealt.repartition(1 << bits, "part").sortWithinPartitions("part").mapInArrow(merge, "part int, held binary").toLocalIterator(), bits)


def _cut_out(batches: Iterator[pa.RecordBatch], width: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where runs with a shared gram lie; the first of equal ones in a batch also has the text, and the documents it is from."""
    for batch in by_size(batches, PORTION_BYTES):
        runs = Runs(batch, width)
        wanted = np.flatnonzero(is_set(bitmap, runs.hash))
        start, end = runs.start[wanted], runs.start[wanted] + runs.strings[wanted] + width - 1
        name = np.column_stack([runs.hash[wanted], runs.name[wanted]]).view(np.int64)
        doc = batch["doc_id"].to_numpy()[runs.doc[wanted]]
        order = np.lexsort([doc, name[:, 1], name[:, 0]])
        opening = np.flatnonzero(np.append(True, (name[order[1:]] != name[order[:-1]]).any(axis=1))[: len(order)])
        first, last = order[opening], order[np.append(opening[1:], len(order)) - 1] if len(order) else order
        texts, least, most = np.full(len(wanted), None, object), np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        texts[first] = [runs.text[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
        least[first], most[first] = doc[first], doc[last]
        columns = [pa.array(doc), batch["text_hash"].take(pa.array(runs.doc[wanted])), pa.array(runs.offset[wanted]), pa.array(name[:, 0]), pa.array(name[:, 1]), pa.array(least), pa.array(most), pa.array(texts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "start", "gram", "name", "least", "most", "text"])


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Sorted runs (gram, name, least, most) with equal ones merged, whether others have the same gram, and their texts."""
    rows, texts, before = np.zeros((0, 4), np.int64), [], None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.concatenate([rows, np.column_stack([batch[name].to_numpy() for name in ("gram", "name", "least", "most")])])
            texts += batch["text"].to_pylist()
        if not len(rows):
            continue
        first = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        rows = np.column_stack([rows[first, :2], np.minimum.reduceat(rows[:, 2], first), np.maximum.reduceat(rows[:, 3], first)])
        texts = [texts[i] for i in first]
        same = np.append(rows[0, 0] == before, rows[1:, 0] == rows[:-1, 0])
        n = len(rows) - (batch is not None)  # the last run may go on in the next batch
        yield rows[:n], (same | np.append(same[1:], False))[:n], texts[:n]
        before = rows[n - 1, 0] if n else before
        rows, texts = rows[n:], texts[n:]


def _sort_shard(batches: Iterator[pa.RecordBatch], width: int, room: int) -> Iterator[pa.RecordBatch]:
    """Stretches of strings in the runs (gram, name, least, most, text) that an earlier document holds, with the earliest."""

    def stretches(rows: np.ndarray, skip: np.ndarray, strings: np.ndarray, earliest: np.ndarray) -> pa.RecordBatch:
        lost = earliest < rows[:, 3]
        return pa.RecordBatch.from_arrays([pa.array(x[lost]) for x in (rows[:, 0], rows[:, 1], skip, strings, earliest)], names=["gram", "name", "skip", "strings", "earliest"])

    spooled, held = Spool(np.uint8, room), Spool(np.int64, room)
    for rows, several, texts in _different(batches):
        alone = np.flatnonzero(~several)
        yield stretches(rows[alone], np.zeros(len(alone), np.int64), np.array([len(texts[i]) - width + 1 for i in alone], np.int64), rows[alone, 2])
        held.add(rows[several].ravel())
        # No byte of UTF-8 is 0xFE; 0 is kept for the end.
        spooled.add(np.frombuffer(b"".join(texts[i] + b"\xfe" for i in np.flatnonzero(several)), np.uint8) + np.uint8(1))
    if not held.size:
        return
    spooled.add(np.zeros(1, np.uint8))
    text, rows = spooled.array(), held.array().reshape(-1, 4)
    ends = np.flatnonzero(text == 0xFF) + 1
    at, common = suffix_neighbours(text, width, room)
    earliest = scratch(len(text), room)
    start = 0
    while start < len(at):
        stop = start + room
        while stop < len(at) and common[stop] >= width:  # equal strings stay together
            stop += 1
        here = at[start:stop]
        group = np.flatnonzero(np.append(True, common[start + 1 : stop] < width))
        owner = rows[np.searchsorted(ends, here, side="right"), 2]
        earliest[here] = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(here))))
        start = stop
    begins = np.append(0, ends[:-1])
    for i in range(0, len(ends), RUNS_AT_ONCE):
        strings = ends[i : i + RUNS_AT_ONCE] - begins[i : i + RUNS_AT_ONCE] - width
        run = np.repeat(np.arange(len(strings)), strings)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
        owner = earliest[begins[i : i + RUNS_AT_ONCE][run] + offset]
        opening = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])))
        yield stretches(rows[i + run[opening]], offset[opening], np.diff(np.append(opening, len(run))), owner[opening])


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of it, which tells texts of a repeated doc_id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))


def _copies(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, size) of the rows whose whole text a smaller doc_id has too; the texts are compared by SHA-256."""
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "passage_copies")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    docs.where("text is not null").select("doc_id", "text_hash", F.octet_length("text").alias("size"), digest).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    texts.join(first, "digest").where("doc_id > first").select("doc_id", "text_hash", "size").write.parquet(f"{path}/copies")
    return spark.read.parquet(f"{path}/copies")


def repeated_spans(docs: DataFrame, width: int = WIDTH, room: int = ROOM) -> DataFrame:
    """(doc_id, text_hash, begin, end): bytes covered by a string of ``width`` bytes that also starts in a smaller doc_id; spans may overlap."""
    spark = docs.sparkSession
    docs = _identified(docs).where("doc_id is not null")
    copies = _copies(docs)
    docs = docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_SPANS else copies, ["doc_id", "text_hash"], "left_anti")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bitmap = spark.sparkContext.broadcast(_shared_grams(docs, width, max(3, (size // PART_BYTES).bit_length())))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut_out(batches, width, bitmap.value)

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_shard(batches, width, room)

    path = new_run_dir(spark, "passage_runs")
    docs.mapInArrow(cut_out, "doc_id long, text_hash long, start long, gram long, name long, least long, most long, text binary").write.option("compression", "zstd").parquet(path)
    runs = spark.read.parquet(path)
    texts = runs.where("text is not null").select("gram", "name", "least", "most", "text")
    shards = max(spark.sparkContext.defaultParallelism, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    found = texts.repartition(shards, "gram").sortWithinPartitions("gram", "name").mapInArrow(sort_shard, "gram long, name long, skip long, strings long, earliest long")
    begin = F.col("start") + F.col("skip")
    spans = runs.select("doc_id", "text_hash", "gram", "name", "start").join(found, ["gram", "name"]).where("earliest < doc_id")
    spans = spans.select("doc_id", "text_hash", begin.alias("begin"), (begin + F.col("strings") + width - 1).alias("end"))
    whole = copies.where(F.col("size") >= width)
    return spans.unionByName(whole.select("doc_id", "text_hash", F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each document, sorted and without overlaps."""
    for batch in batches:
        begins, ends = [], []
        for begin, end in zip(batch["begins"], batch["ends"], strict=True):
            begin, end = begin.values.to_numpy(), end.values.to_numpy()
            order = np.argsort(begin)
            begin, end = begin[order], np.maximum.accumulate(end[order])
            apart = begin[1:] > end[:-1]
            begins.append(begin[np.append(True, apart)])
            ends.append(end[np.append(apart, True)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(begins, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "begins", "ends"])


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH, room: int = ROOM) -> DataFrame:
    """Remove each byte that is covered by a string of ``width`` bytes which also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id (a whole number) and text.  Strings are compared as UTF-8 bytes on the texts
    as they come, never across documents, and may overlap.  Returns one row per input row: doc_id,
    kept (the bytes left, which may begin or end inside a character), n_bytes before, n_removed and
    n_spans, the number of gaps.  Null text is empty.  Rows that repeat a doc_id are one document in
    comparisons and keep what they share; rows without doc_id are neither searched nor changed.
    ``room`` is the number of suffixes that a task sorts in memory; more go through files.
    """
    spans = repeated_spans(docs, width, room).groupBy("doc_id", "text_hash").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    path = new_run_dir(docs.sparkSession, "passage_spans")
    spans.mapInArrow(_merged, "doc_id long, text_hash long, begins array<long>, ends array<long>").write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    few = (spans.agg(F.sum(F.size("begins") + 1)).first()[0] or 0) <= BROADCAST_SPANS
    joined = _identified(docs).join(F.broadcast(spans) if few else spans, ["doc_id", "text_hash"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, PORTION_BYTES):
            kept, before, gaps = [], [], []
            for text, begins, ends in zip(batch["text"], batch["begins"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                text = (text.as_py() or "").encode()
                before.append(len(text))
                gaps.append(len(begins or []))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(ends or [])], [*(begins or []), len(text)], strict=True)))
            before = np.array(before, np.int64)
            removed = before - np.array([len(text) for text in kept], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), pa.array(before), pa.array(removed), pa.array(gaps, pa.int64())], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
