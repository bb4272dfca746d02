"""Stages of the corpus pipeline on small invented texts."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm.encoding import default_tokenizer_file
from playmart.llm.queries import source_mix


def test_documents_without_a_label_get_their_language(spark):
    known = {"en": "hello there my good friend", "fr": "bonjour mes chers amis"}
    rows = [(i, f"{known[lang]} {i}", lang, "kept") for i in range(40) for lang in [["en", "fr"][i % 2]]]
    rows += [(100, known["en"], None, "kept"), (101, known["fr"], None, "kept"), (102, "123 !?", None, "kept"), (103, None, "en", "kept"), (109, known["fr"], "en", "kept")]  # the last is held out from learning
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {**{i: ["en", "fr"][i % 2] for i in range(40)}, 100: "en", 101: "fr", 109: "en"}


def test_shares_are_of_tokens_not_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = {"en": "one two three four five", "ja": "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0\u306f\u7a7a\u767d\u3092\u542b\u307e\u306a\u3044" * 3}
    size = {lang: len(tokenizer.encode(text, add_special_tokens=False).ids) for lang, text in texts.items()}
    rows = [(i, texts[lang], lang, "one") for i in range(2_000) for lang in [["en", "ja"][i % 20 == 0]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    folder = str(tmp_path / uuid.uuid4().hex)
    docs.write.parquet(f"{folder}/documents.parquet")
    mix = source_mix(spark, folder)
    assert {(r.lang, r.n_tokens) for r in mix.select("lang", "n_tokens").distinct().collect()} == set(size.items())
    total = sum(size[lang] for _, _, lang, _ in rows)
    taken = {r.lang: r.n * size[r.lang] for r in corpus_pipeline.mix(spark, docs, folder).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # Each language is due half of 80 % of the tokens; what one cannot fill goes to the other.
    supply = {lang: size[lang] * n for lang, n in (("en", 1_900), ("ja", 100))}
    few = min(supply, key=supply.get)
    expected = {lang: min(supply[few], 0.4 * total) if lang == few else 0.8 * total - min(supply[few], 0.4 * total) for lang in supply}
    assert all(abs(taken[lang] - expected[lang]) <= size[lang] for lang in supply)


def test_the_whole_pipeline_runs_on_awkward_rows(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns({"copies": F.lit("clash"), "cell": F.lit(1)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{odd_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert 0 < len(found) < docs.count()
    assert [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
    assert {r.doc_id for r in found} <= {r.doc_id for r in docs.select("doc_id").collect()}
