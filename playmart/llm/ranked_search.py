"""Ranking documents for queries by the words they share.

Rare words, repeated words and short documents score higher.  Documents are read once, into
blocks that hold their counts of the queries' words.  In a block, each query groups the documents
by which of its words they hold: a bitmap for each word, combined to one mask for each document.
A mask tells how high its documents can score at most, so masks are worked through from the
highest on, until no other can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playmart.llm.batches import by_size
from playmart.workspace import new_run_dir

BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 2_000
WORDS_AT_ONCE = 1 << 20
QUERY_CHARS_AT_ONCE = 1 << 20
#: Letters (A-Z as a-z), digits and all bytes of characters beyond ASCII make words; other bytes part them.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
INDEX = "doc_ids array<long>, lengths array<long>, places array<int>, terms array<int>, counts array<long>, docs long, words long"


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that stay small for a very long text."""
    spaced = (text or "").encode().translate(WORD_BYTES)
    at = 0
    while at < len(spaced):
        end = spaced.find(b" ", at + WORDS_AT_ONCE)
        end = len(spaced) if end < 0 else end
        yield spaced[at:end].split()
        at = end


def _block(batch: pa.RecordBatch, numbers: dict[bytes, int]) -> pa.RecordBatch:
    """One row for a batch of documents: how often each holds the words that ``numbers`` numbers."""
    lengths, places, terms, counts = [], [], [], []
    for place, text in enumerate(batch["text"]):
        held: Counter = Counter()
        length = 0
        for words in words_of(text.as_py()):
            held.update(map(numbers.get, words))
            length += len(words)
        held.pop(None, None)
        lengths.append(length)
        places.extend([place] * len(held))
        terms.extend(held)
        counts.extend(held.values())
    columns = [batch["doc_id"].to_pylist(), lengths, places, terms, counts]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    arrays = [pa.array([column], pa.list_(kind)) for column, kind in zip(columns, kinds, strict=True)]
    totals = [pa.array([sum(n > 0 for n in lengths)], pa.int64()), pa.array([sum(lengths)], pa.int64())]
    return pa.RecordBatch.from_arrays(arrays + totals, names=["doc_ids", "lengths", "places", "terms", "counts", "docs", "words"])


class Best:
    """The highest-scoring documents of one query so far; equal scores go to the smaller doc_id."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, limit: int) -> None:
        self.terms, self.weights, self.limit = terms, weights, limit
        self.docs = np.zeros(0, np.int64)
        self.scores = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort([docs, -scores])[: self.limit]
        self.docs, self.scores = docs[order], scores[order]

    def search(self, docs: np.ndarray, parts: np.ndarray, most: np.ndarray) -> None:
        """Look through a block: ``parts`` has a row for each word and a column for each document."""
        held = parts[self.terms]
        bits = np.packbits(held > 0, axis=0)
        masks = np.zeros((-(-len(bits) // 8) * 8, len(docs)), np.uint8)
        masks[: len(bits)] = bits
        masks = np.ascontiguousarray(masks.T).view(np.uint64)
        by_mask = np.lexsort(masks.T)
        masks = masks[by_mask]
        starts = np.flatnonzero(np.append(True, (masks[1:] != masks[:-1]).any(axis=1)))
        reach = np.unpackbits(masks[starts].view(np.uint8), axis=1)[:, : len(self.terms)].astype(np.int64) @ (self.weights * most[self.terms])
        stops = np.append(starts[1:], len(docs))
        order = np.argsort(-reach)
        at, step = 0, self.limit
        while at < len(order) and reach[order[at]] > 0 and (len(self.docs) < self.limit or reach[order[at]] >= self.scores[-1]):
            now = order[at : at + step]
            members = by_mask[np.concatenate([np.arange(starts[g], stops[g]) for g in now])]
            self.add(docs[members], self.weights @ held[:, members])
            at, step = at + step, step * 2


def _parts(block: dict[str, np.ndarray], docs: int, words: int, n_terms: int) -> np.ndarray:
    """What each word adds to each document's score, before the word's weight."""
    places, terms, counts = block["places"], block["terms"], block["counts"]
    size = 75 + 25 * block["lengths"] * docs // max(words, 1)
    parts = np.zeros((n_terms, len(size)), np.int64)
    parts[terms, places] = 1_000_000_000 * counts // (1000 * counts + 12 * size[places])
    return parts


def _queries_at_once(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """All different queries as (item_id, words), in portions that fit a task's memory."""
    items = items.select("item_id", "text").distinct()
    portions = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS_AT_ONCE))
    for i in range(portions):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == i).collect()
        queries = [(r.item_id, Counter(word for words in words_of(r.text) for word in words)) for r in rows]
        yield [query for query in queries if query[1]]


def search(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` best documents (doc_id long, text) for each query in ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, all scores above zero.  A word that ``df`` of
    the N documents with words hold weighs w = 1000 ln((2N + 2) / (2 df + 1)); occurring ``tf``
    times in a document it adds w * 10^9 tf / (1000 tf + 12 m), where m grows from 75 with the
    document's length and is 100 at the average; each division rounds down.  A word that a query
    repeats counts as often.  Words are runs of letters, digits and characters beyond ASCII; A-Z
    equal a-z.

    Equal scores go by ascending doc_id.  Null, empty or wordless texts match nothing.  Rows that
    repeat a doc_id are documents of their own, and rows without one count in the statistics but are
    not returned.  Equal rows of ``items`` are one query; different texts of one item_id are
    ranked each by itself.  Queries are a small set beside the documents; a large one is searched in
    several passes.
    """
    spark = docs.sparkSession
    id_kind = items.schema["item_id"].dataType
    found = None
    for queries in _queries_at_once(items):
        numbers = {word: i for i, word in enumerate(sorted({word for _, words in queries for word in words}))}
        held = spark.sparkContext.broadcast((queries, numbers))

        def index(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, BLOCK_BYTES, BLOCK_DOCS):
                yield _block(batch, held.value[1])

        path = new_run_dir(spark, "ranked_search")
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEX).write.parquet(path)
        blocks = spark.read.schema(INDEX).parquet(path)
        n_docs, n_words = blocks.agg(F.sum("docs"), F.sum("words")).first()
        # Each document lists a word once, so the rows of a word are the documents that hold it.
        rows = blocks.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(numbers), np.int64)
        for r in rows:
            weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

        def rank(batches: Iterator[pa.RecordBatch], held=held, weights=weights, n_docs=n_docs, n_words=n_words) -> Iterator[pa.RecordBatch]:
            queries, numbers = held.value
            bests = []
            for _, words in queries:
                terms = np.array([numbers[word] for word in words], np.int64)
                bests.append(Best(terms, weights[terms] * np.array(list(words.values()), np.int64), limit))
            for batch in batches:
                for i in range(len(batch)):
                    ids = batch["doc_ids"][i].values
                    block = {name: batch[name][i].values.to_numpy() for name in ("lengths", "places", "terms", "counts")}
                    parts = _parts(block, n_docs, n_words, len(numbers))[:, ids.is_valid().to_numpy(zero_copy_only=False)]
                    ids = ids.drop_null().to_numpy()
                    if len(ids):
                        most = parts.max(axis=1)
                        for best in bests:
                            best.search(ids, parts, most)
            sizes = [len(best.docs) for best in bests]
            if sum(sizes):
                number = np.repeat(np.arange(len(bests), dtype=np.int32), sizes)
                item = pa.array([queries[i][0] for i in number], to_arrow_type(id_kind))
                yield pa.RecordBatch.from_arrays([pa.array(number), item, pa.array(np.concatenate([b.docs for b in bests])), pa.array(np.concatenate([b.scores for b in bests]))], names=["number", "item_id", "doc_id", "score"])

        nearest = blocks.mapInArrow(rank, f"number int, item_id {id_kind.simpleString()}, doc_id long, score long")
        order = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
        part = nearest.withColumn("rank", order).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found
