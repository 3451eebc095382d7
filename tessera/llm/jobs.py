"""Jobs that apply the operators to a folder of tables, one file or folder of Parquet per table.

Each takes ``(spark, data_dir)`` and returns a DataFrame keyed by the integer
``doc_id`` (``page_id`` for web pages). Columns of the input are selected by
name, so tables may carry others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (adaptive_rules, centroids, decontamination, language_model, license_scan, line_dedup, mixing,
                         near_duplicates, quality_model, repeats, sharding, source_audit, token_store)
from tessera.session import checkpoint_path, cut_lineage
from tessera.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 8
QUALITY_CUT = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return each one's place and checksum.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = checkpoint_path(spark, f"tokens-{uuid.uuid4().hex}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(read(spark, data_dir, "documents"), path, "doc_id", "text", tokenizer, end_id=1)
    return token_store.read_documents(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item, its position in words and the share of equal words."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"),
                                      "doc_id", "text", "item_id", "text")


def mix_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Sizes in words, targets and copies of all documents, with the columns ``keep``."""
    sized = cut_lineage(docs.select(*(keep or []), "doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(sized, "doc_id", "source", "size")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 in turn."""
    mixed = mix_documents(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among eight equal shards, and its shard after a ninth is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = cut_lineage(read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")))
    tree = sharding.balanced_tree(SHARDS)
    placed = sharding.assign_shards(sized, "doc_id", tree, sharding.with_new_region(tree, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read(spark, data_dir, "pages").select(
        "page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(pages, "host", "text")


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed minimum rules and its group's adaptive limits."""
    measured = cut_lineage(adaptive_rules.measure_texts(
        read(spark, data_dir, "documents"), ["doc_id", "lang", "source"], "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return adaptive_rules.adaptive_verdicts(measured, "lang", "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("within_range")).alias("kept"))


def key_share(key: Column, parts: int) -> Column:
    """The remainder of the CRC-32 of the key's digits, a repeatable way to hold documents out."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def with_quality(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, by a model that never saw the held-out fifth of the labels."""
    seen = labels.filter(key_share(F.col("doc_id"), 5) != 0)
    model = quality_model.fit_quality_model(docs, seen, "doc_id", "text", "quality")
    return quality_model.score_quality(docs.select(*keep), "text", model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, whether its label was held out, and the decision at 0.3."""
    scored = with_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), ["doc_id", "text"])
    return scored.select("doc_id", (key_share(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), "doc_id", "text", size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a model of nine tenths of the documents, beside a unigram score."""
    docs = read(spark, data_dir, "documents")
    train = docs.filter(key_share(F.col("doc_id"), 10) != 0).select("text")
    return language_model.score_texts(docs, "doc_id", "text", train).withColumn(
        "held_out", key_share(F.col("doc_id"), 10) == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier, as a SHA-256."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"), "doc_id", "text", least=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, by phrases and by whole notices.

    ``score`` is the largest share of a notice found in the document, and 1 where a phrase stands.
    """
    found = license_scan.scan_licenses(read(spark, data_dir, "documents"), ["doc_id"], "text")
    joined = [F.array_join(F.array_sort(F.array_distinct(labels)), ",") for labels in (
        F.col("phrases.label"), F.concat("phrases.label", "notices.label"))]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's use of words lies from the other sources of its language, and its most typical terms."""
    return source_audit.audit_sources(read(spark, data_dir, "documents"), "lang", "source", "text")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with distances and each final centroid's SHA-256."""
    found = centroids.cluster_vectors(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
