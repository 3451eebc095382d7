"""Find benchmark passages in training documents, also with words replaced.

A spaced seed is a fixed mask over consecutive words: it hashes the selected
positions and ignores the others, so a replaced word at an ignored position
leaves the hash unchanged. Hashes of every position of every document are
joined with those of the benchmark; around each hit the aligned words are then
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Selected positions of each mask. In 6 to 13 consecutive words of which four fifths are equal, wherever the others
# stand, at least one of the two masks fits somewhere on equal words only.
MASKS = ((0, 1, 2, 4), (0, 3, 4, 5))
SEPARATORS = r"[^\p{L}\p{N}]+"
# Windows of the benchmark that are sent to every task at most (16 bytes each); above, the join shuffles.
BROADCAST_WINDOWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; the first and last may be empty, where a text does not begin or end in one."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def seed_table(df: DataFrame, key: str, words: str, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """One row per position and mask: ``key``, ``pos`` and ``seed``, null where the mask would pass the end.

    Shifted copies of the word array are zipped, so that one generated row
    holds all words under the masks and is hashed in compiled code.
    """
    steps = sorted({step for mask in masks for step in mask})
    shifted = F.arrays_zip(*[F.slice(words, step + 1, F.size(words)).alias(f"w{step}") for step in steps])
    laid = df.select(key, F.posexplode(shifted).alias("pos", "at"))
    fields = dict(zip(steps, (f.name for f in laid.schema["at"].dataType.fields)))
    seeds = [F.when(F.col("at")[fields[mask[-1]]].isNotNull(),
                    F.xxhash64(F.lit(i), *[F.col("at")[fields[step]] for step in mask]))
             for i, mask in enumerate(masks)]
    return laid.select(key, "pos", F.explode(F.array(*seeds)).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_key: str, doc_text: str, item_key: str, item_text: str,
               window: int = 13, least_share: float = 0.8,
               masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """One row per document and benchmark item that it repeats: the keys, ``position`` and ``share``.

    An item counts as repeated when, aligned at a seed hit, some ``window``
    consecutive words (all words of a shorter item) agree in at least
    ``least_share`` of the positions. ``position`` is the item's first aligned
    word in the document, negative when only a later part of it is there;
    ``share`` is the best window's share of equal words.

    Documents with a null key and null or empty texts match nothing, nor do items of fewer than six words.
    Benchmark items with equal words are compared once and all reported.
    Repeated document rows give one result row. Empty tables give an empty
    result.
    """
    items = (benchmark.select(F.col(item_key).alias("_item"), F.filter(
        words_of(F.col(item_text)), lambda w: w != "").alias("_item_words"))
             .filter(F.col("_item").isNotNull()))
    texts = items.groupBy("_item_words").agg(F.min("_item").alias("_text_id"), F.collect_set("_item").alias("_items"))
    marks = seed_table(texts, "_text_id", "_item_words", masks).select(
        "_text_id", F.col("pos").alias("_item_pos"), "seed")
    if marks.count() <= BROADCAST_WINDOWS:
        marks = F.broadcast(marks)
    texts_of_docs = docs.select(F.col(doc_key).alias("_doc"), F.col(doc_text).alias("_text")).filter("_doc is not null")
    words = words_of(F.col("_text")).alias("_words")
    hits = (seed_table(texts_of_docs.select("_doc", words), "_doc", "_words", masks).join(marks, "seed")
            .select("_doc", "_text_id", (F.col("pos") - F.col("_item_pos")).alias("_shift")).distinct())

    equal = F.transform("_item_words", lambda w, i: F.when(
        (i + F.col("_shift") >= 0) & (F.get("_words", F.greatest(i + F.col("_shift"), F.lit(0))) == w), 1).otherwise(0))
    span = F.least(F.lit(window), F.size("_equal"))
    shares = F.transform(F.sequence(F.lit(1), F.size("_equal") - span + 1), lambda i: F.aggregate(
        F.slice("_equal", i, span), F.lit(0), lambda a, b: a + b) / span)
    best = (hits.join(texts_of_docs, "_doc").select("_doc", "_text_id", "_shift", words).join(texts, "_text_id")
            .select("_doc", "_items", equal.alias("_equal"),
                    (F.col("_shift") - (F.get("_words", F.lit(0)) == "").cast("int")).alias("_shift"))
            .withColumn("share", F.array_max(shares))
            .filter(F.col("share") >= least_share))
    return (best.select("_doc", F.explode("_items").alias("_item"), F.col("_shift").alias("position"), "share")
            .groupBy("_doc", "_item").agg(F.max_by(F.struct("position", "share"), F.struct(
                "share", -F.col("position"))).alias("_best"))
            .select(F.col("_doc").alias(doc_key), F.col("_item").alias(item_key), "_best.position", "_best.share"))
