"""Suffix sorting and removal of repeated passages against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.passage_dedup import Runs, drop_repeated_passages
from playmart.llm.suffix_sort import suffix_neighbours, suffix_order
from playmart.workspace import new_run_dir


def shared(a: bytes, b: bytes, limit: int) -> int:
    return next((i for i, (x, y) in enumerate(zip(a[:limit], b[:limit], strict=False)) if x != y), min(len(a), len(b), limit))


@pytest.mark.parametrize("room", [3, 40, 1 << 20])
def test_suffixes_and_shared_lengths_equal_a_plain_sort(room):
    pick = random.Random(room)
    for _ in range(60):
        symbols, limit = pick.choice([1, 2, 4, 250]), pick.choice([1, 5, 50])
        text = bytes(pick.randint(1, symbols) for _ in range(pick.randint(0, 80))) * pick.randint(1, 3) + b"\0"
        plain = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_order(np.frombuffer(text, np.uint8), room).tolist() == plain
        at, common = suffix_neighbours(np.frombuffer(text, np.uint8), limit, room)
        assert at.tolist() == plain[:0:-1]
        assert common[1:].tolist() == [shared(text[a:], text[b:], limit) for a, b in zip(at, at[1:], strict=False)]


def plain_removal(docs, width):
    first: dict[bytes, int] = {}
    for doc, text in docs:
        for i in range(len(text) - width + 1) if doc is not None else ():
            first[text[i : i + width]] = min(doc, first.get(text[i : i + width], doc))
    for doc, text in docs:
        lost = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1) if doc is not None else ():
            if first[text[i : i + width]] < doc:
                lost[i : i + width] = True
        gaps = int((np.diff(lost.astype(int), prepend=0) == 1).sum())
        yield doc, bytes(np.frombuffer(text, np.uint8)[~lost]), len(text), int(lost.sum()), gaps


@pytest.mark.parametrize(("width", "room"), [(50, 1 << 20), (50, 200), (9, 1 << 20)])
def test_repeated_passages_go_from_later_documents(spark, width, room, monkeypatch):
    monkeypatch.setattr("playmart.llm.passage_dedup.PORTION_BYTES", 3_000)
    pick = random.Random(width)
    passages = ["".join(pick.choices("abcdeé \n", k=pick.randint(20, 200))) for _ in range(12)] + ["-" * 130, "ab" * 60]
    texts = ["".join(pick.choice(passages)[pick.randint(0, 60) :] if pick.random() < 0.4 else "".join(pick.choices("xyzw ü", k=pick.randint(0, 90))) for _ in range(pick.randint(0, 8))) for _ in range(120)]
    # A very common text, a repeated doc_id, rows without one, and texts as long as one string or shorter.
    texts += [passages[0] * 2] * 40 + ["q" * width, "q" * width, "q" * (width - 1), "", None]
    rows = [(i * 7 % len(texts), text, "clash") for i, text in enumerate(texts)] + [(3, texts[3], ""), (None, passages[1], ""), (-5, passages[2], "")]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, kept string"), width, room)
    expected = plain_removal([(doc, (text or "").encode()) for doc, text, _ in rows], width)
    assert sorted(((r.doc_id, bytes(r.kept), *r[2:]) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_documents_and_no_repeats(spark):
    docs = spark.createDataFrame([(1, "one text of its own"), (2, None)], "doc_id int, text string")
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_passages(docs).collect()} == {(1, 0), (2, 0)}
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_copies_of_whole_texts_store_no_runs(spark, monkeypatch):
    folders = []
    monkeypatch.setattr("playmart.llm.passage_dedup.new_run_dir", lambda *job: folders.append(new_run_dir(*job)) or folders[-1])
    texts = ["".join(random.Random(i % 5).choices("abcdefgh", k=400)) for i in range(60)]
    left = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in left.collect()} == {i: 0 if i < 5 else 400 for i in range(60)}
    assert spark.read.parquet(next(f for f in folders if "passage_runs" in f)).count() == 0


def test_gram_hashes_are_spread_evenly():
    text = "".join(random.Random(1).choices("abcdefgh", k=100_000))
    hashes = Runs(pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]}), 50).hash
    shares = np.bincount((hashes >> np.uint64(61)).astype(int), minlength=8) / len(hashes)
    assert 0.1 < shares.min() and shares.max() < 0.15
