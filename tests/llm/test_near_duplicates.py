"""Near-duplicate search against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from playmart.llm import embedding_dedup
from playmart.llm.components import connected_components
from playmart.llm.embedding_dedup import Projections, near_vectors
from playmart.llm.simhash_dedup import fingerprint_links, keep_one_of_each, near_copies, text_fingerprint


def smallest_reachable(nodes, links):
    """Component of each node, by repeated sweeps over the links."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    middle = rng.standard_normal((40, 16))
    near = np.repeat(middle, 10, axis=0) + rng.standard_normal((400, 16)) * 0.2
    return np.vstack([near, rng.standard_normal((200, 16)), near[:5]]).astype(np.float32)


@pytest.mark.parametrize("group_rows", [4096, 50])
def test_vector_links_match_brute_force(spark, vectors, monkeypatch, group_rows):
    """Also when a cell is dealt out in parts."""
    monkeypatch.setattr(embedding_dedup, "GROUP_ROWS", group_rows)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>")).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert sum(r.n_links for r in found.values()) >= 0.999 * linked.sum()
    label = smallest_reachable(range(len(rows)), np.argwhere(linked))
    assert {i: r.component_id for i, r in found.items()} == label
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert all(r.n_links <= linked[i].sum() for i, r in found.items())


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(10, [1.0, 1.0]), (11, [2.0, 2.0]), (12, [1.0, 1.0]), (None, [1.0, 1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (0, i, True) for i in range(7)} | {10: (2, 10, True), 11: (2, 10, False), 12: (2, 10, False), None: (0, None, False)}
    assert near_vectors(spark.createDataFrame([], "vec_id long, vector array<float>")).collect() == []


def test_calibration_reaches_the_recall_it_promises():
    how = Projections.calibrated(50_000, 0.95, 0.999)
    rng = np.random.default_rng(5)
    a = rng.standard_normal((4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * side
    (cells_a, values_a), (cells_b, values_b) = how.of(a), how.of(b)
    hits = ((cells_a == cells_b) & (np.abs(values_a - values_b) <= how.window)).sum(1)
    assert (hits >= how.collisions).mean() > 0.995


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5), (300, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a is not None and a != b for n in (a, b)}
    assert found == smallest_reachable(nodes, [(a, b) for a, b in links if a in nodes and b in nodes])


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "one two", "A b\nC d e f a b c", "ÄÖ ß x y", "w " * 700_000])
def test_fingerprint_by_definition(text):
    assert text_fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_fingerprint_links_match_brute_force(spark, bits):
    rng = np.random.default_rng(bits)
    start = rng.integers(-(2**63), 2**63 - 1, 60)
    near = [int(x) ^ int(sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))) for x in np.repeat(start, 6)]
    prints = {x: i for i, x in enumerate(sorted(set(near)))}
    found = fingerprint_links(spark.createDataFrame([(i, x) for x, i in prints.items()], "node long, fingerprint long"), bits, segments=8)
    expected = {(i, j) for x, i in prints.items() for y, j in prints.items() if i < j and ((x ^ y) % 2**64).bit_count() <= bits}
    assert {tuple(sorted(r)) for r in found.collect()} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(4, text, "x"), (2, text + " ", "y"), (9, "something else entirely here", "z"), (9, "something else entirely here", "z"), (5, None, "n"), (6, "", "e"), (None, text, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == {4: 2, 2: 2, 9: 9, 5: 5, 6: 5, None: None}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.fingerprint) for r in kept.collect()) == [(0, "q"), (2, "y"), (5, "n"), (9, "z")]


def test_unrelated_texts_with_one_doc_id_all_stay(spark):
    first, second = (" ".join(f"{word}{i}" for i in range(300)) for word in ("word", "other"))
    rows = [(5, first, "a"), (5, second, "b"), (5, second, "b"), (3, first + " ", "c"), (7, second + " ", "d")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id, r.source) for r in kept.collect()) == [(3, "c"), (5, "b")]


def test_near_copies_are_found_without_a_broadcast(spark):
    """A few rows by Spark's estimate may be very many visits and links, too many for the driver."""
    docs = spark.createDataFrame([(i, f"text number {i} of a few") for i in range(50)], "doc_id long, text string")
    prints = spark.createDataFrame([(i, i * 3) for i in range(50)], "node long, fingerprint long")
    for found in (near_copies(docs), keep_one_of_each(docs), fingerprint_links(prints)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
