"""Line dedup, decontamination, language identification and mixing on small invented texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.decontaminate import Matcher, closest, drop_contaminated, find_passages, normal
from playmart.llm.language_id import language_of, train
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.mixing import choose
from playmart.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("n", [0, 1, 5, 20_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(len(keys)))


def test_shared_lines_stay_in_one_document(spark):
    menu = "Home   About   Contact us today"
    rows = [(i, f"own line number {i} of this text\n {menu.upper()}\t\nshort\n{menu}") for i in range(6)]
    rows += [(20, "only twice, so this line stays"), (21, "only twice, so this line stays"), (30, None), (31, ""), (None, menu)]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if i in (5, None) or line.strip().lower() != menu.lower()]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_dropped_lines_equal_brute_force(spark):
    pick = random.Random(3)
    lines = [f"{'é' * pick.randint(0, 4)}line {i} {'x' * pick.randint(5, 15)}" for i in range(40)]
    rows = [(i, "\n".join(pick.choice([str.upper, str.title, " {}\t".format, str])(pick.choice(lines)) for _ in range(pick.randint(0, 6)))) for i in range(80)]

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        kept = [line for line in text.split("\n") if len(key(line)) < 20 or len(holders[key(line)]) < 3 or i == max(holders[key(line)])]
        want[i] = "\n".join(kept)
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == want and want != dict(rows)


def test_edit_distance_to_a_part_matches_the_plain_table():
    pick = random.Random(1)
    for _ in range(200):
        pattern, text = ("".join(pick.choices("abc", k=pick.randint(*size))) for size in ((1, 12), (0, 30)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert closest(pattern, text)[0] == min(row)


def test_passages_are_found_despite_small_edits(spark):
    item = "Which of the following rivers flows through the largest number of countries in Europe, and where does it end?"
    changed = item.replace("largest", "largst").replace("rivers", "riverz").upper().replace(" ", "\n", 3)
    far = item.replace("countries", "towns").replace("following rivers", "lakes")
    rows = [(1, f"intro {item} outro", 0), (2, changed, 0), (3, far, 0), (4, None, 0), (5, "", 0), (None, item, 0), (7, "clean text " * 50, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_passages(docs, items).collect()} == {(1, 10, 0), (2, 10, 2), (None, 10, 0)}
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 7]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert find_passages(docs, items.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Q: What is 7 times 8? A: 56", "what is 7 times 8", "what is 7 times 80", "somewhat is 7 times 8", "what is 7 times 9", "So, WHAT is\n7 times 8", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "?!"), (3, None)], "item_id long, text string")
    assert {tuple(r) for r in find_passages(docs, items).collect()} == {(i, 1, 0, "what is 7 times 8") for i in (0, 1, 5)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3, 4, 6]


def test_short_items_are_found_despite_edits_and_in_text_without_spaces(spark):
    question, chinese = "How many moons does the planet have?", "中国历史上第一个统一的封建王朝是哪一个朝代请回答"
    texts = [f"Q: {question} A: 2", "how many moons does the plamet have", f"他问我{chinese}然后就走了", "how many suns does any planet have", "chow many moons does the planet haven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, chinese)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_passages(docs, items).collect()} == {(0, 1, 0), (1, 1, 1), (2, 2, 0)}


def test_passages_found_equal_brute_force():
    pick = random.Random(5)

    def words(n: int) -> str:
        return " ".join("".join(pick.choices("abcde", k=pick.randint(1, 6))) for _ in range(n))

    def edited(text: str) -> str:
        for _ in range(pick.randint(0, 5)):
            at = pick.randrange(len(text))
            text = text[:at] + pick.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
        return text

    items = [words(pick.randint(1, 25)) for _ in range(60)]
    matcher, hits = Matcher(items, 0.05, 40), 0
    for _ in range(300):
        text = f"{words(5)}{pick.choice([' ', ''])}{edited(pick.choice(items))}{pick.choice([' ', ''])}{words(5)}"
        want = {}
        for i, item in enumerate(items):
            edits, _ = closest(item if len(item) >= 40 else f" {item} ", f" {normal(text)} ")
            if edits <= len(item) * 0.05:
                want[i] = edits
        assert {m.item: m.edits for m in matcher.find(text)} == want
        hits += len(want)
    assert hits > 150


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang is not null")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    tested = docs.where(held)
    found = tested.select("lang", language_of(tested, train(docs.where(~held))).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in found)


def test_text_without_letters_has_no_language(spark):
    docs = spark.createDataFrame([(1, "hello there friend", "en"), (2, "bonjour mes amis", "fr"), (3, "123 !?", "en"), (4, None, "fr"), (5, "hello friend", None), (6, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", language_of(docs, train(docs)).alias("found")).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["en", "fr", "und", "und", "en", "und"]
    untrained = docs.select("doc_id", language_of(docs, train(docs.limit(0))).alias("found")).collect()
    assert {r.found.lang for r in untrained} == {None, "und"}


def test_shortage_goes_to_siblings_before_others(spark):
    rows = [(i, " ".join(["w"] * 10), *leaf) for i, leaf in enumerate([("a", "x")] * 100 + [("a", "y")] * 10 + [("b", "x")] * 100 + [(None, "x")] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    taken = defaultdict(int)
    for r in choose(docs, levels, {("a",): 2.0}, budget_share=160 / 310).collect():
        taken[r.top, r.leaf] += r.copies
    # "a" gets half of 1600 words; its small leaf fills up at 100 and the large one takes the rest.
    expected = {("a", "x"): 70, ("a", "y"): 10, ("b", "x"): 40, (None, "x"): 40}
    assert all(abs(taken[leaf] - n) <= 1 for leaf, n in expected.items())


def test_what_weighs_nothing_leaves_its_room_to_others(spark):
    leaves = [("a", "x")] * 6 + [("a", "y")] * 60 + [("b", "x")] * 60
    docs = spark.createDataFrame([(i, "w", *leaf, "clash") for i, leaf in enumerate(leaves)], "doc_id long, text string, top string, leaf string, copies string")
    chosen = choose(docs, {"top": F.col("top"), "leaf": F.col("leaf")}, {("a", "y"): 0.0}, budget_share=40 / 126, column="taken")
    taken = defaultdict(int)
    for r in chosen.collect():
        taken[r.top, r.leaf] += r.taken
    assert taken == {("a", "x"): 6, ("a", "y"): 0, ("b", "x"): 34}


def test_small_sources_repeat_up_to_the_allowed_epochs(spark):
    docs = spark.createDataFrame([(i, "w w w w", "few" if i < 10 else "many") for i in range(110)], "doc_id long, text string, source string")
    chosen = choose(docs, {"source": F.col("source")}, {}, budget_share=0.5, max_epochs=3).collect()
    copies = defaultdict(list)
    for r in chosen:
        copies[r.source].append(r.copies)
    assert len(chosen) == 110 and sum(copies["few"]) in (27, 28, 29) and set(copies["few"]) <= {2, 3} and abs(sum(copies["many"]) - 27) <= 1
    assert choose(docs.limit(0), {"source": F.col("source")}, {}, 0.5).collect() == []
