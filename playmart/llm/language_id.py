"""Language identification with a string kernel, learned from labelled documents.

Two texts are similar if they share many distinct character n-grams of one to three
letters (the blended-spectrum presence kernel).  A kernel machine over all labelled
texts would grow with them, so every text is compared with a few landmark texts only
(Nystrom approximation) and a ridge regression per language, one versus the rest, is
fitted on those similarities.  All of it is linear in the n-grams a text holds, so a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 3
BUCKETS = 1 << 16
DOCS_PER_LANGUAGE = 500
LANDMARKS = 256
RIDGE = 1e-3
SHARPNESS = 4.0
PART_CHARS = 1 << 20
BATCH = 64


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def mark_grams(text: str | None, letters: np.ndarray, present: np.ndarray) -> bool:
    """Set the buckets of all n-grams of ``text`` in ``present``; false if the text has no letter.

    Letters are taken in lower case; everything else counts as a space.  n-grams share
    65,536 buckets by hash.
    """
    found = False
    for at in range(0, len(text or ""), PART_CHARS):  # parts overlap by an n-gram; a long text needs no more memory
        codes = np.frombuffer(text[at : at + PART_CHARS + LONGEST_GRAM - 1].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters[codes]
        found |= bool(letter.any())
        codes = np.where(letter, codes, np.uint32(32))
        gram = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST_GRAM):
            gram = gram[: max(0, len(codes) - n)] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            present[(gram * np.uint32(0x9E3779B1)) >> np.uint32(16)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Weight of each n-gram bucket for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None], letters: np.ndarray) -> tuple[list[str | None], np.ndarray]:
        """Language and score, from 0 to 1, of each text."""
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            part = texts[at : at + BATCH]
            present = np.zeros((len(part), BUCKETS), np.float32)
            known = [mark_grams(text, letters, row) for text, row in zip(part, present, strict=True)]
            if not self.languages:
                names += [None if k else UNKNOWN for k in known]
                scores += [0.0] * len(part)
                continue
            size = np.sqrt(np.maximum(present.sum(1), 1))
            value = SHARPNESS * (present @ self.weights) / size[:, None]
            share = np.exp(value - value.max(1, keepdims=True))
            names += [self.languages[i] if k else UNKNOWN for i, k in zip(value.argmax(1), known, strict=True)]
            scores += [float(s) if k else 0.0 for s, k in zip(1 / share.sum(1), known, strict=True)]
        return names, np.array(scores, np.float64)


def _fit(grams: pa.Table) -> pa.Table:
    """Kernel ridge regression on landmarks, folded into one weight per bucket and language."""
    names, label = np.unique(grams["lang"].to_numpy(), return_inverse=True)
    held = [np.array(g, np.int64) for g in grams["grams"].to_pylist()]
    turn = np.argsort(np.argsort(label, kind="stable") - np.searchsorted(np.sort(label), label), kind="stable")  # languages take turns
    marks = turn[: max(LANDMARKS, 4 * len(names))]
    landmarks = np.zeros((BUCKETS, len(marks)), np.float32)
    for j, i in enumerate(marks):
        landmarks[held[i], j] = 1 / np.sqrt(max(1, len(held[i])))
    kernel = np.stack([landmarks[g].sum(0, dtype=np.float64) / np.sqrt(max(1, len(g))) for g in held])
    value, vector = np.linalg.eigh(kernel[marks])
    steady = value > 1e-6 * value.max()
    inverse_root = vector[:, steady] / np.sqrt(value[steady])
    features = kernel @ inverse_root
    goal = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = 1 / np.bincount(label)[label]  # every language weighs the same
    left = features.T * balance @ features + RIDGE * np.eye(features.shape[1])
    weights = landmarks @ (inverse_root @ np.linalg.solve(left, features.T * balance @ goal)).astype(np.float32)
    return pa.table({"languages": pa.array([list(names)], pa.list_(pa.string())), "weights": pa.array([weights.astype("<f4").tobytes()], pa.binary())})


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents (doc_id, text, lang) with a text and a language.

    At most ``docs_per_language`` documents of each language are used, chosen by a hash of
    doc_id, so rare languages are learned like common ones.  Without any, the model knows none.
    """
    usable = labelled.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "text", "lang")
    # A common language is thinned out by hash before its documents are ranked, to about four times what is used.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("docs"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    thinned = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(share * F.col("docs") <= 4 * docs_per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = thinned.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= docs_per_language).select("doc_id").distinct()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = []
            for text in batch["text"]:
                present = np.zeros(BUCKETS, np.uint8)
                mark_grams(text.as_py(), letters, present)
                found.append(np.flatnonzero(present).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(found, pa.list_(pa.int32()))], names=["lang", "grams"])

    def fit(table: pa.Table) -> pa.Table:
        return _fit(table)

    sample = usable.join(F.broadcast(chosen), "doc_id").select("lang", "text").mapInArrow(grams, "lang string, grams array<int>")
    model = sample.groupBy().applyInArrow(fit, "languages array<string>, weights binary").first()
    if model is None:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    return LanguageModel(model.languages, np.frombuffer(model.weights, "<f4").reshape(BUCKETS, -1))


def language_of(docs: DataFrame, model: LanguageModel, text: Column | str = "text") -> Column:
    """Column of (lang, score) for a text column of ``docs``.

    ``lang`` is one of the learned languages, or 'und' with score 0 if the text is null or has no
    letter; it is null if the model knows no language.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            names, scores = held.value.predict(list(batch), letters)
            yield pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": scores})

    return predict(text)
