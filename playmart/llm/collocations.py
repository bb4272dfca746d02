"""Finding collocations: phrases whose words follow each other more often than chance has it.

Counting every phrase of a large corpus takes more memory than the corpus.  Most phrases are
rare, though, and only frequent ones matter.  A first pass keeps a Misra-Gries summary for each
part of the phrases' hash range.  A summary with more counters than the part's phrases divided
by the wanted frequency cannot lose a phrase that reaches it.  The surviving hashes, as a bitmap of
fixed size, tell the second pass which phrases to count exactly, by their text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.batches import by_size
from playmart.llm.hash_parts import ODD, SpanHashes, bitmap_of, deal, is_set, mix, share_of_bitmap, short
from playmart.workspace import new_run_dir

PORTION_BYTES = 1_000_000
CAPACITY = 1 << 20
NO_LANG = "und"
BREAK = b"\n"
#: A-Z as a-z, tabs as spaces, and the marks that no phrase crosses as line feeds.
PLAIN = bytes(0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in bytes(range(256)).lower())
SPACES = re.compile(rb"  +")


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and plain texts in portions of about ``PORTION_BYTES``; longer texts are cut where no phrase crosses."""
    langs, texts, size = [], [], 0
    for batch in by_size(batches, PORTION_BYTES):
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            text = SPACES.sub(b" ", (text.as_py() or "").encode().translate(PLAIN))
            at = 0
            while at < len(text):
                stop = text.find(BREAK, at + PORTION_BYTES - size)
                stop = len(text) if stop < 0 else stop + 1
                langs.append(lang.as_py() or NO_LANG)
                texts.append(text[at:stop])
                size += stop - at
                at = stop
                if size >= PORTION_BYTES:
                    yield langs, texts
                    langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class Words:
    """The words of some texts, with the phrases that they make."""

    def __init__(self, langs: list[str], texts: list[bytes]) -> None:
        self.text = BREAK.join(texts) + BREAK
        raw = np.frombuffer(self.text, np.uint8)
        inside = (raw != 0x20) & (raw != 0x0A)
        edge = np.flatnonzero(np.diff(inside, prepend=False))
        self.start, self.end = edge[::2], edge[1::2]
        self.piece = np.cumsum(raw == 0x0A)[self.start]
        self.langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        self.lang = lang[np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.start, side="right")]
        self.hash = SpanHashes(raw)(self.start, self.end)

    def phrases(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words up to ``most``: the first words and the hashes of all phrases in their language."""
        seen = np.array([_hash_text(lang) for lang in self.langs], np.uint64)[self.lang]
        for size in range(1, min(most, len(self.hash)) + 1):
            n = len(self.hash) - size + 1
            seen = mix(seen[:n] * ODD + self.hash[size - 1 :])
            first = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :])
            yield size, first, seen[first]

    def counts(self, most: int, bitmap: np.ndarray) -> Iterator[tuple[list[str], list[str], int, np.ndarray]]:
        """Languages, texts, number of words and exact counts of the phrases whose hash is in the bitmap."""
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        word = np.fromiter(map(numbers.__getitem__, self.text.split()), np.int64, len(self.start))
        for size, first, hashes in self.phrases(most):
            first = first[is_set(bitmap, hashes)]
            code = self.lang[first]
            for i in range(size):
                code = code * len(numbers) + word[first + i]
                if i < size - 1 and i:  # numbered anew, as the product of more words could pass 64 bits
                    code = np.unique(code, return_inverse=True)[1]
            _, at, times = np.unique(code, return_index=True, return_counts=True)
            at = first[at]
            texts = [self.text[a:b].decode() for a, b in zip(self.start[at].tolist(), self.end[at + size - 1].tolist(), strict=True)]
            yield self.langs[self.lang[at]].tolist(), texts, size, times


def _hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return xxhash.xxh64_intdigest(text.encode())


class Summary:
    """A Misra-Gries summary: counts of at most ``capacity`` keys, each too low by ``error`` at most."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        """Add up what waits; if too many keys are left, lower all counts by the one that makes room."""
        keys = np.concatenate([self.keys, *(keys for keys, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self.waiting)])
        self.waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.error += cut
            counts -= cut
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts


def _first_pass(docs: DataFrame, min_count: int, most: int, bits: int, capacity: int) -> DataFrame:
    """For each of 2^bits parts of the hash range: its summary's error, and its share of the bitmap."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _portions(batches):
            hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes for _, _, hashes in Words(langs, texts).phrases(most))])
            hashes, counts = np.unique(short(hashes, bits), return_counts=True)
            yield deal(hashes, counts=counts.astype(np.uint32))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            summary.merge()
            frequent = summary.keys[summary.counts + summary.error >= min_count]
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([summary.error], pa.int64()), pa.array([share_of_bitmap(frequent, bits)], pa.binary())], names=["part", "error", "held"])

        part, summary = None, None
        for batch in batches:
            for now, *found in zip(*(batch[name].to_pylist() for name in ("part", "keys", "counts")), strict=True):
                if now != part:
                    if summary:
                        yield result()
                    part, summary = now, Summary(capacity)
                summary.add(*(np.frombuffer(x, np.uint32) for x in found))
        if summary:
            yield result()

    counted = docs.mapInArrow(summarise, "part int, keys binary, counts binary")
    return counted.repartition(1 << bits, "part").sortWithinPartitions("part").mapInArrow(merge, "part int, error long, held binary")


def frequent_phrases(docs: DataFrame, min_count: int, most: int, capacity: int = CAPACITY) -> DataFrame:
    """(lang, phrase, words, count): every phrase of up to ``most`` words that a language has ``min_count`` times, with its exact count.

    The empty phrase, of no words, has the number of all words of the language.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", "text")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # Words are separated, so a text has at most half as many as bytes; each starts at most ``most`` phrases.
    bits = max(3, (most * size // (2 * min_count * capacity)).bit_length())
    while True:
        parts = _first_pass(docs, min_count, most, bits, capacity).collect()
        if all(r.error < min_count for r in parts):
            break
        bits += 1  # phrases were dealt out unevenly: smaller parts
    bitmap = spark.sparkContext.broadcast(bitmap_of(parts, bits))

    def count_exactly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _portions(batches):
            words = Words(langs, texts)
            everything = (words.langs.tolist(), [""] * len(words.langs), 0, np.bincount(words.lang, minlength=len(words.langs)))
            for lang, phrase, size, times in chain([everything], words.counts(most, bitmap.value)):
                yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array([size] * len(lang), pa.int32()), pa.array(times)], names=["lang", "phrase", "words", "count"])

    counted = docs.mapInArrow(count_exactly, "lang string, phrase string, words int, count long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("words") == 0))


def _score(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each phrase at its weakest cut."""
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.selectExpr("lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - words) as rest")
    for part, name in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    # The products of three counts pass 64 bits.
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _longest_inside(phrases: DataFrame, most: int) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer phrase around each phrase of two words or more."""
    words = F.split("phrase", " ")
    inner = [F.when(F.col("words") >= start + size - 1, F.array_join(F.slice(words, start, size), " ")) for size in range(2, most) for start in range(1, most - size + 2)]
    if not inner:
        return phrases.select("lang", "phrase", F.lit(0).alias("longer")).limit(0)
    longer = phrases.where("words > 2").select("lang", "words", "count", F.explode(F.array_distinct(F.array(*inner))).alias("inner"))
    longer = longer.where("inner is not null and size(split(inner, ' ')) < words")
    return longer.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("count").alias("longer"))


def collocations(docs: DataFrame, min_count: int = 10, most: int = 3, covered: int = 50, limit: int = 2000, capacity: int = CAPACITY) -> DataFrame:
    """The ``limit`` strongest collocations of each language in ``docs`` (lang, text).

    Phrases have two to ``most`` words, occur ``min_count`` times in their language and cross no
    sentence mark or line end.  A phrase that occurs a times is cut in two parts that occur l and r
    times; the cut with the lowest score, 10^6 a^2 / (l r) rounded down, counts, the first of equal
    ones.  A phrase is left out if a longer one holds it and occurs at least ``covered`` per cent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score, ranked by
    score, then a, then phrase.  A-Z equal a-z.  Null texts are empty, and a null lang is ``und``.
    Every row counts, repeated ones too.  ``capacity`` is the number of counters in a summary.
    """
    path = new_run_dir(docs.sparkSession, "collocations")
    frequent_phrases(docs, min_count, most, capacity).write.parquet(path)
    phrases = docs.sparkSession.read.parquet(path)
    totals = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = phrases.where("words > 0")
    scored = _score(phrases).join(_longest_inside(phrases, most), ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= limit)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
