"""From raw documents to token files for training: five stages, each a table written and read again.

1. language: documents without a language label get the recognised one; those without letters go.
2. copies: of each group of near copies one document stays.
3. leaks: documents that hold benchmark passages go.
4. mix: documents are taken so that forms, languages and sources get their share of the tokens.
5. tokens: what is left is written as compressed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontaminate import drop_contaminated
from playmart.llm.language_id import UNKNOWN, language_of, train
from playmart.llm.mixing import choose
from playmart.llm.queries import FORM_WEIGHTS, held_out, mix_levels
from playmart.llm.simhash_dedup import keep_one_of_each
from playmart.llm.token_counts import token_count
from playmart.llm.token_store import stored_documents, write_tokens
from playmart.sources.tables import read_table
from playmart.workspace import new_run_dir

MIX_SHARE = 0.8


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language, the recognised one where ``lang`` is null; those without text or letters go."""
    found = language_of(docs, train(docs.where(~held_out())))
    # As a generator's output the prediction is made once; a filter on a plain column would repeat it.
    judged = docs.select("*", F.explode(F.array(found["lang"])).alias("__found"))
    kept = judged.where(F.coalesce(F.col("__found") != UNKNOWN, F.lit(True)))
    return kept.withColumn("lang", F.coalesce("lang", "__found")).select(*docs.columns)


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents taken, once each, for the target shares."""
    chosen = choose(docs, mix_levels(), FORM_WEIGHTS, MIX_SHARE, tokens=token_count()("text"), column="__copies")
    return chosen.where("__copies > 0").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns where each document lies in them."""
    path = new_run_dir(spark, "corpus_tokens")
    write_tokens(docs, path)
    return stored_documents(spark, path)


STAGES = [("language", language), ("copies", copies), ("leaks", leaks), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
