"""From raw documents to shards of training text, one written table per stage.

``run(spark, data_dir)`` applies the stages to the documents of a folder of
Parquet tables. Each stage reads what the one before has written, so a lost
executor repeats tasks of the current stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jobs, near_duplicates, sharding
from tessera.session import checkpoint_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels of the folder, rejects.

    Each row is judged by its text alone; null and empty texts are scored too.
    """
    names = [c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)]  # other names may clash
    scored = jobs.with_quality(docs.toDF(*names), jobs.read(spark, data_dir, "labels"), names).toDF(*docs.columns, "_quality")
    return scored.filter(F.col("_quality") >= jobs.QUALITY_CUT).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group that shares 80% of its five-word shingles.

    Rows with one key stay or go together. Rows without a key or without words stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs, "doc_id", "text", size=5, percent=80)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item; rows without a key or text stay."""
    leaks = decontamination.find_leaks(docs, jobs.read(spark, data_dir, "benchmark"), "doc_id", "text", "item_id", "text")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its part of the words.

    Equal rows are taken alike, each as often as the mix says. A null source is one of its own; null keys are fine.
    """
    row = F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")
    mixed = jobs.mix_documents(docs.withColumn("_row", row), ["_row"])
    copies = mixed.filter("copies > 0").dropDuplicates(["_row"]).select("_row", F.expr("array_repeat(0, int(copies))").alias("_copies"))
    return docs.withColumn("_row", row).join(copies, "_row").withColumn("_copies", F.explode("_copies")).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard on which each document lies; copies lie together, as do rows without a key.

    A column ``shard`` that is there already is replaced.
    """
    return docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.balanced_tree(jobs.SHARDS)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded training documents of ``data_dir``; stages are written to the shared checkpoint folder."""
    docs = jobs.read(spark, data_dir, "documents")
    folder = checkpoint_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
