"""Runnable jobs over the landed corpus tables, one for each operator.

Each takes a session and the folder of input tables (``documents``, ``embeddings``,
``pages``, ``benchmark``) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.collocations import collocations
from playmart.llm.decontaminate import find_passages
from playmart.llm.embedding_dedup import near_vectors
from playmart.llm.hilbert_shards import shard_positions, write_shards
from playmart.llm.host_trust import Rule, judge_urls
from playmart.llm.language_id import language_of, train
from playmart.llm.line_dedup import drop_repeated_lines
from playmart.llm.mixing import choose
from playmart.llm.passage_dedup import drop_repeated_passages
from playmart.llm.ranked_search import search
from playmart.llm.simhash_dedup import near_copies
from playmart.llm.token_counts import section_tokens, token_count
from playmart.llm.token_store import stored_documents, write_tokens
from playmart.sources.tables import read_table
from playmart.workspace import new_run_dir

SHARDS = 8
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Long texts are rare but teach long-range structure, so they get more than their share; short ones less.
FORM_WEIGHTS = {("short",): 0.1, ("article",): 0.5, ("long",): 0.4}


def text_form(text: Column | str = "text") -> Column:
    """Domain of a document by its length: short, article or long."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size < 1_000, "short").when(size < 8_000, "article").otherwise("long")


def mix_levels() -> dict[str, Column]:
    """The tree that documents are mixed by: form, then language, then source."""
    return {"form": text_form(), "lang": F.col("lang"), "source": F.col("source")}


def held_out() -> Column:
    """The quarter of all documents that language identification never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links at a cosine of 0.95 or more, and the groups they form."""
    return near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passage and its edits."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and list each document as read back from the files."""
    path = new_run_dir(spark, "token_files")
    write_tokens(read_table(spark, data_dir, "documents"), path)
    return stored_documents(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    found = language_of(docs, train(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken for a mix with target shares by form, language and source."""
    measured = new_run_dir(spark, "source_mix")
    docs = read_table(spark, data_dir, "documents")
    docs.select("doc_id", text_form().alias("form"), "lang", "source", token_count()("text").alias("n_tokens")).write.parquet(measured)
    levels = {name: F.col(name) for name in mix_levels()}
    return choose(spark.read.parquet(measured), levels, FORM_WEIGHTS, budget_share=0.8, max_epochs=4, tokens=F.col("n_tokens"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return near_copies(read_table(spark, data_dir, "documents"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, adding up to the tokens of the whole text."""
    return section_tokens(read_table(spark, data_dir, "documents"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines they share with others: line counts and a digest of the text left."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, or by its host's links where no rule fits."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards of equal row counts, each a run of a curve over language, source and size.

    Lists each document as read back from the files, with its size in bytes and the checksum of its text.
    """
    docs = read_table(spark, data_dir, "documents")
    path = new_run_dir(spark, "shards")
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "size": F.octet_length("text")}
    placed = shard_positions(docs, dimensions, SHARDS, together="text")
    write_shards(placed, path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema(placed.schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by the weight of the words they hold."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one holds: sizes and a digest of what is left."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
