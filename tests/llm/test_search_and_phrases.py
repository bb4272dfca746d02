"""Ranked search and collocations against plain Python versions, on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm.collocations import Summary, collocations
from playmart.llm.ranked_search import search

SYLLABLES = ("la", "mo", "Ti", "ré", "ku", "the", "of", "7", "ß")


def invented_texts(seed: int, n: int, marks: str) -> list[str | None]:
    pick = random.Random(seed)
    texts = ["".join(pick.choice(SYLLABLES) + (pick.choice(marks) if pick.random() < 0.7 else "") for _ in range(int(pick.paretovariate(0.7) * 5))) for _ in range(n)]
    return [*texts, *texts[:5], None, "", " \t\n", "\x00"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_search(docs, items, limit):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))

    held = [(doc, terms(text)) for doc, text in docs]
    n_docs, n_words = sum(bool(t) for _, t in held), sum(t.total() for _, t in held)
    df = Counter(word for _, t in held for word in t)
    for item, text in items:
        scores = []
        for doc, t in held:
            m = 75 + 25 * t.total() * n_docs // n_words
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1))) * (10**9 * t[word] // (1000 * t[word] + 12 * m)) for word, times in terms(text).items() if t[word])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1))


@pytest.mark.parametrize("limit", [1, 20])
def test_search_finds_the_best_documents(spark, limit, monkeypatch):
    monkeypatch.setattr("playmart.llm.ranked_search.BLOCK_DOCS", 40)
    monkeypatch.setattr("playmart.llm.ranked_search.WORDS_AT_ONCE", 50)
    docs = [*enumerate(invented_texts(1, 300, " .-\n ")), (None, "la mo ti")]
    # The last query has more different words than one 64-bit mask holds.
    docs += [(1000 + i, f"x{i} x{i + 1} x{i % 7}") for i in range(100)]
    items = [*enumerate(invented_texts(2, 20, " ,")[:20]), (50, None), (51, "?!"), (None, "mo mo la"), (52, " ".join(f"x{i}" for i in range(100)))]
    frame = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, score string")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search(frame, queries, limit)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_search(docs, items, limit), key=repr)
    assert search(frame.limit(0), queries).count() == search(frame, queries.limit(0)).count() == 0


def plain_collocations(docs, min_count, most, covered, limit):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + size])) for size in range(1, most + 1) for i in range(len(words) - size + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    rows = []
    for (lang, words), a in candidates.items():
        inside = any(other == lang and len(longer) > len(words) and 100 * f >= covered * a and any(longer[i : i + len(words)] == words for i in range(len(longer))) for (other, longer), f in candidates.items())
        if not inside:
            cuts = [(10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    for lang in {row[0] for row in rows}:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(row for row in rows if row[0] == lang)[:limit], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("most", "capacity"), [(3, 1 << 20), (3, 60), (2, 100), (4, 200)])
def test_collocations_equal_a_full_count(spark, most, capacity, monkeypatch):
    monkeypatch.setattr("playmart.llm.collocations.PORTION_BYTES", 700)
    docs = [(pick, text) for pick, text in zip(random.Random(3).choices(["en", "fr", None, "und"], k=500), invented_texts(4, 491, "  \t  .\n\x0b "), strict=True)]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, a int")
    found = collocations(frame, 10, most, 50, 40, capacity)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(docs, 10, most, 50, 40))
    assert collocations(frame.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    keys = np.random.default_rng(5).zipf(1.3, 20_000).astype(np.uint32)
    summary = Summary(capacity=500)
    for part in np.array_split(keys, 50):
        summary.add(*(x.astype(np.uint32) for x in np.unique(part, return_counts=True)))
    summary.merge()
    assert len(summary.keys) <= 500 and 0 < summary.error <= len(keys) // 500
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist(), strict=True))
    for key, times in Counter(keys.tolist()).items():
        assert times - summary.error <= kept.get(key, 0) <= times
