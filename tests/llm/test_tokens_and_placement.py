"""Token ids, token files, shards and URL rules."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import id_coder
from playmart.llm.encoding import TextEncoder, default_tokenizer_file
from playmart.llm.hilbert_shards import hilbert_index, shard_positions, text_cuts, write_shards
from playmart.llm.host_trust import Rule, host_scores, judge_urls
from playmart.llm.token_counts import owners, section_tokens
from playmart.llm.token_store import read_blocks, stored_documents, write_tokens

TEXTS = [None, "", " a", "a ", "a  b", "\n\n x y", "don't  you 's ok", " ", "<|endoftext|> x", "mid<|endoftext|>word <|endoftext|>\n\nx", "日本語" * 3000, "日本 語 é è", "a  b", "x\n y \n z", "a\t b", "long words " * 30_000]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_encoder_equals_the_library_on_whole_texts(library):
    ids, sizes, ends = TextEncoder(default_tokenizer_file()).encode_spans(TEXTS)
    expected = [library(text) for text in TEXTS]
    assert ids.tolist() == [i for e in expected for i in e.ids]
    assert sizes.tolist() == [len(e.ids) for e in expected]
    assert ends.tolist() == [end for e in expected for _, end in e.offsets]


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    full = id_coder.BLOCK_IDS
    blocks = [np.zeros(0), [5], np.zeros(full), rng.integers(0, 1 << 16, full), rng.integers(0, 50, 3000), np.tile(rng.integers(0, 5000, 100), 40), np.arange(full)]
    blocks = [np.array(b, np.uint32) for b in blocks]
    coded = id_coder.encode(blocks, 16)
    for block, back in zip(blocks, id_coder.decode(coded, [len(b) for b in blocks], 16), strict=True):
        assert np.array_equal(block, back)
    assert id_coder.encode(blocks[3:4], 16) == coded[3:4]  # a block does not depend on its neighbours
    assert len(coded[5]) < 400


def test_token_files_hold_every_document(spark, library, tmp_path):
    docs = spark.createDataFrame([(3 * i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    path = str(tmp_path / uuid.uuid4().hex)
    write_tokens(docs, path)
    start = 0
    for i, row in enumerate(stored_documents(spark, path).orderBy("doc_id").collect()):
        ids = [*library(TEXTS[i]).ids, 2]
        assert tuple(row) == (3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sum(len(r.ids) for r in read_blocks(spark, path).collect()) == start
    damaged = spark.read.parquet(path).withColumn("crc32", F.col("crc32") + 1)
    damaged.write.parquet(path + "-damaged")
    with pytest.raises(Exception, match="damaged"):
        stored_documents(spark, path + "-damaged").collect()
    write_tokens(docs.limit(0), path + "-empty")
    assert stored_documents(spark, path + "-empty").count() == 0


def test_section_tokens_add_up(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = section_tokens(docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("chars"), F.count("*").alias("sections")).collect()
    assert {r.doc_id: (r.n, r.chars, r.sections) for r in found} == {i: (len(library(t).ids), len(t or ""), (t or "").count("\n") + 1) for i, t in enumerate(TEXTS)}


def test_tokens_across_a_boundary_follow_the_rule():
    begin, end, starts = np.array([0, 2, 8]), np.array([2, 8, 9]), np.array([0, 3, 5])
    assert owners(begin, end, starts, "first").tolist() == [0, 0, 2]
    assert owners(begin, end, starts, "last").tolist() == [0, 2, 2]
    assert owners(begin, end, starts, "most").tolist() == [0, 2, 2]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_curve_visits_neighbours(dimensions, bits):
    cells = list(np.ndindex(*[1 << bits] * dimensions))
    order = sorted(cells, key=lambda c: hilbert_index(c, bits))
    assert sorted(hilbert_index(c, bits) for c in cells) == list(range(len(cells)))
    assert all(np.abs(np.subtract(a, b)).sum() == 1 for a, b in zip(order, order[1:]))


def test_shards_are_equal_gapless_runs(spark, tmp_path):
    rows = [(i if i % 50 else None, ["en", None, "de"][i % 3] if i > 300 else "en", i % 97, "kept", i) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long, shard string, part int")
    docs = docs.select("*", *[F.col("part").alias(name) for name in ("cell", "rank", "total", "doc", "n", "start")])
    placed = shard_positions(docs, {"lang": F.col("lang"), "size": F.col("size")}, 4)
    found = placed.collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [250, 251, 251, 251] and all(s == list(range(len(s))) for s in slots)
    assert sorted(r.part for r in found) == sorted(r.doc for r in found) == list(range(1003))
    write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1003
    assert len([d for d in os.listdir(tmp_path / "shards") if d.startswith("shard=")]) == 4
    assert shard_positions(docs.limit(0), {"size": F.col("size"), "lang": F.col("lang")}, 4).count() == 0


def test_strings_are_cut_at_equal_shares_of_rows(spark):
    values = [f"https://example.org/{i * i % 101:03}" for i in range(1000)] + ["https://example.org/"] * 500
    cuts = text_cuts(spark.createDataFrame([(v,) for v in values] + [(None,)], "v string"), 6)
    ordered = sorted(values)
    assert cuts == [ordered[len(values) * i // 6 - 1] for i in range(1, 6)]
    assert text_cuts(spark.createDataFrame([(None,)], "v string"), 6) == []


def test_a_filter_on_any_dimension_skips_files(spark):
    rows = [(i, f"https://example.org/{i * 7919 % 16:02}", i * 104_729 % 1_000, f"text {i // 4}") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, text string")
    found = shard_positions(docs, {"source": F.col("source"), "size": F.col("size")}, 16).collect()
    for column in ("source", "size"):
        own = [[r[column] for r in found if r.shard == s] for s in range(16)]
        held = [sum(min(o) <= value <= max(o) for o in own) for value in {r[column] for r in found}]
        assert max(held) <= 8 and np.mean(held) < 6


def test_equal_texts_of_a_cell_are_seldom_split(spark):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "concat('text ', id % 500) AS text", "1 AS size")
    found = shard_positions(docs, {"size": F.col("size")}, 8, together="text")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange rangepartitioning") == 1
    assert found.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() < 30


def test_rules_and_links_judge_pages(spark):
    link = '<a href="https://{}/x">x</a>'.format
    pages = [
        (1, "https://Good.org/a?q=/b", link("fine.net") + link("good.org")),
        (2, "http://bad.com/de/1", ""),
        (3, "http://fine.net/x#y", ""),
        (4, "http://shady.net", link("bad.com")),
        (5, "no scheme", None),
        (6, None, None),
        (7, "http://sub.good.org/de/x", ""),
        (8, "http://notgood.organic/", ""),
    ]
    rules = [Rule("allow", "org"), Rule("block", "com", "/de/"), Rule("block", "good.org", "/de/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("good.org", "/a", "org/", "allow"),
        2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("fine.net", "/x", None, "allow"),
        4: ("shady.net", "", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("sub.good.org", "/de/x", "good.org/de/", "block"),
        8: ("notgood.organic", "/", None, "allow"),
    }


def test_trust_is_a_personalised_pagerank(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2)]
    seeds = spark.createDataFrame([("a", 1, 0), ("b", 0, 1)], "host string, allowed long, blocked long")
    found = {r.host: r.trust for r in host_scores(seeds, spark.createDataFrame(links, "source string, target string, links long"), rounds=6).collect()}
    step = np.array([[0, 0, 1], [0.25, 0, 0], [0.75, 1, 0]])
    score = start = np.array([0.5, 0, 0])
    for _ in range(6):
        score = 0.85 * step @ score + 0.15 * start
    assert [found[h] for h in "abc"] == pytest.approx(score)
