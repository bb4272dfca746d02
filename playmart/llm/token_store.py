"""Storing a corpus as compressed token ids.

The corpus is one long sequence of ids in doc_id order, every document closed by an end
id.  It is cut into blocks that are coded independently (see ``id_coder``), so a reader
can start anywhere, and a damaged block costs only itself.

The files are Parquet, which Spark commits as a whole and reads from any store.  Each row
is a block: its run (the task that wrote it, in doc_id order), ``first`` (ids before it in
the run), ``n_ids``, ``crc32`` of its ids, the coded ``data``, and for each document piece in
it the doc_id, the document's number in the run and the piece's length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from playmart.llm.batches import by_size
from playmart.llm.encoding import TextEncoder, default_tokenizer_file
from playmart.llm.id_coder import BLOCK_IDS, decode, encode

END_ID = 2
ID_BITS = 16
LANES = 512
PORTION_BYTES = 4 << 20
RUN_BYTES, LEAST_RUN_BYTES = 256 << 20, 4 << 20
BLOCK = "run int, first long, n_ids int, crc32 long, data binary, doc_ids array<long>, numbers array<long>, lengths array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID, id_bits: int = ID_BITS) -> None:
    """Encode whole texts of ``docs`` (doc_id long, text) and write them to the new folder ``path`` in doc_id order.

    Null text counts as empty.  ``tokenizer`` is the path of a byte-level BPE file on every machine,
    by default the one in the folder that TOKENIZER_DIR names; its ids must be below 2**``id_bits``.
    Rows without doc_id come first; rows that repeat one stand in the order of their texts.
    """
    tokenizer = tokenizer or default_tokenizer_file()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, encoder = TaskContext.get().partitionId(), TextEncoder(tokenizer)
        written = number = 0
        ids, doc_ids, numbers, lengths = [], [], [], []  # what waits for a full set of blocks

        def blocks(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal written, ids, doc_ids, numbers, lengths
            held = np.concatenate(ids)
            owner, name, length = np.concatenate(doc_ids), np.concatenate(numbers), np.concatenate(lengths)
            stop = np.cumsum(length)
            use = len(held) if last else len(held) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, use, BLOCK_IDS * LANES):
                parts = [held[i : min(i + BLOCK_IDS, use)] for i in range(at, min(at + BLOCK_IDS * LANES, use), BLOCK_IDS)]
                rows = []
                for i, part, data in zip(range(at, use, BLOCK_IDS), parts, encode(parts, id_bits), strict=False):
                    docs = slice(np.searchsorted(stop, i, side="right"), np.searchsorted(stop, i + len(part), side="left") + 1)
                    piece = np.minimum(stop[docs], i + len(part)) - np.maximum(stop[docs] - length[docs], i)
                    rows.append((run, written + i, len(part), zlib.crc32(part.astype("<u4").tobytes()), data, owner[docs], name[docs], piece.astype(np.int32)))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCK.split(", ")]).astype({"run": "int32", "n_ids": "int32"}), schema=SCHEMA, preserve_index=False)
            rest = np.searchsorted(stop, use, side="right")
            length = length[rest:].copy()
            if len(length):
                length[0] = stop[rest] - use
            written += use
            ids, doc_ids, numbers, lengths = [held[use:]], [owner[rest:]], [name[rest:]], [length]

        for batch in by_size(batches, PORTION_BYTES):
            found, sizes = encoder.encode(batch["text"].to_pylist())
            ids.append(np.insert(found, np.cumsum(sizes), end_id).astype(np.uint32))
            doc_ids.append(np.array(batch["doc_id"].to_pylist(), object))
            numbers.append(np.arange(number, number + len(batch)))
            lengths.append(sizes + 1)
            number += len(batch)
            if sum(map(len, ids)) >= BLOCK_IDS * LANES:
                yield from blocks(last=False)
        if sum(map(len, ids)):
            yield from blocks(last=True)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    runs = max(1, -(-size // RUN_BYTES), min(4 * cores, size // LEAST_RUN_BYTES))
    ordered = docs.select("doc_id", "text").repartitionByRange(runs, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, BLOCK).write.parquet(path)


SCHEMA = pa.schema([("run", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("numbers", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])


def _decoded(batches: Iterator[pa.RecordBatch], id_bits: int) -> Iterator[tuple[dict, np.ndarray]]:
    """Blocks of written files with their ids, checked against their checksums."""
    waiting: list[dict] = []

    def read() -> Iterator[tuple[dict, np.ndarray]]:
        for block, ids in zip(waiting, decode([b["data"] for b in waiting], [b["n_ids"] for b in waiting], id_bits), strict=True):
            if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
                raise ValueError(f"token block at {block['first']} of run {block['run']} is damaged")
            yield block, ids

    for batch in batches:
        for at in range(0, len(batch), LANES):
            waiting += batch.slice(at, LANES).to_pylist()
            if len(waiting) >= LANES:
                yield from read()
                waiting.clear()
    yield from read()


def read_blocks(spark: SparkSession, path: str, id_bits: int = ID_BITS) -> DataFrame:
    """The ids of the files in ``path``: run, first (position in the run) and ids, a row for each block."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decoded(batches, id_bits):
            yield pa.RecordBatch.from_arrays([pa.array([block["run"]], pa.int32()), pa.array([block["first"]], pa.int64()), pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))], names=["run", "first", "ids"])

    return spark.read.parquet(path).mapInArrow(unpack, "run int, first long, ids array<int>")


@F.pandas_udf(LongType())
def _joined_crc(pieces: pd.Series) -> pd.Series:
    """CRC-32 of a document from those of its pieces in order."""

    def join(parts) -> int:
        whole = int(parts[0]["crc"])
        for part in parts[1:]:
            # CRC-32 is linear: moving the state past as many zero bytes and adding the piece's own CRC gives the CRC of both.
            zeros = bytes(4 * part["n"])
            whole = zlib.crc32(zeros, whole) ^ zlib.crc32(zeros) ^ part["crc"]
        return whole

    return pieces.map(join).astype("int64")


def stored_documents(spark: SparkSession, path: str, id_bits: int = ID_BITS) -> DataFrame:
    """What the files in ``path`` hold, read and decoded: a row for each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (its ids, the end id included) and
    ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit numbers).
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decoded(batches, id_bits):
            stop = np.cumsum(block["lengths"])
            crc = [zlib.crc32(part.astype("<u4").tobytes()) for part in np.split(ids, stop[:-1])]
            n = len(crc)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["run"]] * n, pa.int32()), pa.array(block["numbers"], pa.int64()), pa.array(block["doc_ids"], pa.int64()), pa.array(block["first"] + stop - block["lengths"], pa.int64()), pa.array(block["lengths"], pa.int32()), pa.array(crc, pa.int64())],
                names=["run", "number", "doc_id", "at", "n", "crc"],
            )

    files = spark.read.parquet(path)
    runs = files.groupBy("run").agg(F.sum("n_ids").alias("ids"))
    before = runs.select("run", (F.sum("ids").over(Window.orderBy("run")) - F.col("ids")).alias("before"))  # a row for each writing task
    found = files.mapInArrow(pieces, "run int, number long, doc_id long, at long, n int, crc long")
    docs = found.groupBy("run", "number").agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), F.sum("n").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("at", "n", "crc"))).alias("pieces"))
    return docs.join(F.broadcast(before), "run").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", _joined_crc("pieces").alias("ids_crc32"))
