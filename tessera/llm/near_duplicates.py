"""Group documents whose sets of word shingles overlap strongly.

Every text is reduced to MinHash values in bands and to an odd sketch: its
MinHash samples folded into a bitmap of parities. The bits in which two odd
sketches differ count the samples in which the texts differ, which is most
precise where texts are most alike. Texts that share a band are compared by
sketch, and what may reach the limit is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.token_store import mixed
from tessera.session import cut_lineage

BANDS, ROWS = 25, 5
SAMPLES = 1024  # bins of which each gives its smallest shingle hash to the sketch
SKETCH_WORDS = 32  # 64 bits each
DEVIATIONS = 4.0  # standard errors that a sketch's estimate may lie under the limit
BLOCK = 500  # texts of a band that one task compares with as many others
SLACK = 2  # differing bits allowed besides, for short texts in which a few shingles share a bin
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z. A shorter text is one run; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    runs = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        runs = mixed(runs + hashes[i:i + n])
    return np.unique(runs)


def band_values(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the smallest values under its permutations."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i:i + 4096][None, :] * _FACTORS[:, None]).min(axis=1))
    value = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        value = mixed(value + column)
    return value


def odd_sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The parity bitmap of the set's one-permutation MinHash samples, and how many samples there are."""
    spread = mixed(shingles + np.uint64(77))
    ordered = np.sort(spread)
    bins = ordered >> np.uint64(54)
    samples = ordered[np.flatnonzero(np.diff(bins, prepend=np.uint64(SAMPLES)))] if len(ordered) else ordered
    at = (mixed(samples) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = (np.bincount(at, minlength=64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64), len(samples)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: key, set size, two sums that stand for the set, band values, sketch and its sample count."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), size)
                sketch, samples = odd_sketch(s)
                rows.append((len(s), *np.array([s.sum(), mixed(s).sum()], np.uint64).view(np.int64).tolist(),
                             band_values(s).view(np.int64) if len(s) else [], sketch.view(np.int64), samples))
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds))],
                ["doc", "n_shingles", "sum_a", "sum_b", "bands", "sketch", "samples"])
    return docs.mapInArrow(sign, "doc long, n_shingles long, sum_a long, sum_b long, bands array<long>, "
                                 "sketch array<long>, samples long")


def _sketches_of(sketches: DataFrame, side: str) -> DataFrame:
    """The sketches as columns of side ``a`` or ``b`` of a pair."""
    return sketches.toDF(side, f"size_{side}", f"samples_{side}", *[f"{side}{i}" for i in range(SKETCH_WORDS)])


def most_differing(size_a, size_b, samples_a, samples_b, limit: float):
    """The most bits in which two sketches differ that leave a similarity of ``limit`` possible.

    Plain arithmetic, so that it takes columns and arrays alike.
    A bin that holds shingles of either side has equal samples with a chance
    that is the similarity; otherwise it adds one sample per side that has any.
    How many such bins there are follows from both sides' empty bins, so the
    expected number of differing samples holds for short and long texts alike.
    Chance enters only where shingles share a bin: the fewer do, the less the
    estimate may be off.
    From the share p of differing bits, the number of samples that differ is
    -n/2 ln(1 - 2p) for n bits; it is solved for the bits here.
    """
    bits = 64 * SKETCH_WORDS
    filled = SAMPLES * (1 - ((1 - samples_a / SAMPLES) * (1 - samples_b / SAMPLES)) ** (1 / (1 + limit)))
    joint = (size_a + size_b) / (1 + limit)
    error = (limit * (1 - limit)) ** 0.5 * ((1 / filled - 1 / joint) ** 2) ** 0.25
    apart = samples_a + samples_b - 2 * (limit - DEVIATIONS * error) * filled
    return SLACK + bits / 2 * (1 - math.e ** (apart * (-2 / bits)))


def _may_match(limit: float) -> Column:
    """Whether the set sizes and sketches of a pair's sides leave a similarity of ``limit`` possible.

    Each word is a column that is never null: then Spark compiles the test to
    a few instructions per word, over ten times as fast as on arrays.
    """
    differ = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    sides = [F.col(c) for c in ("size_a", "size_b", "samples_a", "samples_b")]
    return (F.least(*sides[:2]) >= (limit - 1e-9) * F.greatest(*sides[:2])) & (differ <= most_differing(*sides, limit))


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets have 100 * intersection >= percent * union."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    return (pairs.join(sets.toDF("a", "_set_a"), "a").join(sets.toDF("b", "_set_b"), "b")
            .filter(alike("_set_a", "_set_b")).select("a", "b"))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py(), size).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])
    return docs.join(wanted, "doc", "left_semi").mapInArrow(build, "doc long, shingles binary")


def links_between_groups(members: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links of two texts that join different groups, as few as join the same ones.

    ``members`` share the band at position ``place`` of their ``bands`` and come from the
    blocks ``low`` and ``high``. Two are compared only if they share no earlier band, and two
    of one block only where that block stands alone.
    """
    docs, groups, sizes, samples = (members[c].to_numpy() for c in ("doc", "group", "n_shingles", "samples"))
    sketches = np.stack([members[f"word_{i}"].to_numpy() for i in range(SKETCH_WORDS)], axis=1).view(np.uint64)
    bands = np.array(members["bands"].to_pylist())
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"].to_pylist()]
    own, alone = members["own"].to_numpy(), members["low"][0].as_py() == members["high"][0].as_py()
    place, limit, links = members["place"][0].as_py(), percent / 100, []
    for i in range(len(docs) - 1):
        rest = i + 1 + np.flatnonzero((groups[i + 1:] != groups[i]) & (alone | (own[i + 1:] != own[i])))
        near = np.minimum(sizes[rest], sizes[i]) >= (limit - 1e-9) * np.maximum(sizes[rest], sizes[i])
        rest = rest[near & ~(bands[rest, :place] == bands[i, :place]).any(axis=1)]
        differ = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        for j in rest[differ <= most_differing(sizes[i], sizes[rest], samples[i], samples[rest], limit)]:
            if groups[i] != groups[j] and _alike(sets[i], sets[j], percent):
                links.append((int(docs[i]), int(docs[j])))
                groups = np.where(groups == groups[j], groups[i], groups)
    return links


def _remaining_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between different groups among the ``members`` of each band, compared in blocks of a bounded size."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = members.withColumn("own", F.pmod(F.xxhash64("doc"), blocks).cast("int"))
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).drop("other", "members")

    def compare(block: pa.Table) -> pa.Table:
        links = links_between_groups(block, percent)
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return dealt.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links, for each row.

    Two texts are linked when 100 times their common shingles is at least
    ``percent`` times their joint ones. Texts with equal sets are grouped
    first and one of them stands for all. Null, empty and wordless texts have
    no shingles and stay alone. Keys are 64-bit integers, one per row.

    Within a band, all texts are first compared with the one that shares bands
    with the most others, usually the original of a group of edited copies.
    Where this leaves a band's texts in different groups, blocks of them are
    compared within tasks, which give back only links that join two groups: no
    table holds all pairs of a group.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = cut_lineage(_signatures(texts, size))
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("class"))
    first = signed.join(classes.withColumnRenamed("class", "doc"), [*same, "doc"], "left_semi").dropDuplicates(["doc"])

    banded = first.select("doc", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    banded = cut_lineage(banded.join(shared, "band"))
    reach = banded.groupBy("doc").agg(F.sum("members").alias("reach"))
    hubs = banded.join(reach, "doc").groupBy("band").agg(F.max(F.struct("reach", -F.col("doc"))).alias("hub"))
    words = [F.coalesce(F.col("sketch")[i], F.lit(0)).alias(f"word_{i}") for i in range(SKETCH_WORDS)]
    sketches = cut_lineage(first.join(reach, "doc", "left_semi").select("doc", *[F.coalesce(c, F.lit(1)).alias(c) for c in ("n_shingles", "samples")], *words))
    sets = cut_lineage(_shingle_sets(texts, sketches.select("doc"), size))

    def with_sketches(pairs: DataFrame) -> DataFrame:
        return (pairs.join(_sketches_of(sketches, "a"), "a").join(_sketches_of(sketches, "b"), "b")
                .filter(_may_match(percent / 100)).select("a", "b"))

    hubs = hubs.select("band", -F.col("hub").getField(hubs.schema["hub"].dataType.names[1]).alias("b")).toDF("band", "b")
    to_hub = banded.select("band", F.col("doc").alias("a")).join(hubs, "band").filter("a != b").select("a", "b").distinct()
    links = cut_lineage(_confirmed(with_sketches(to_hub), sets, percent))

    groups = connected_components(links).toDF("doc", "group")
    placed = (banded.join(groups, "doc", "left")
              .withColumn("group", F.coalesce("group", "doc")))
    of_hub = hubs.toDF("band", "doc").join(groups, "doc", "left").select("band", F.coalesce("group", "doc").alias("hub_group"))
    split = placed.join(of_hub, "band").filter("group != hub_group").select("band").distinct()
    members = (placed.join(split, "band", "left_semi").join(first.select("doc", "bands"), "doc")
               .join(sketches, "doc").join(sets, "doc"))
    more = cut_lineage(_remaining_links(members, percent))
    if not more.isEmpty():
        groups = connected_components(links.union(more)).toDF("doc", "group")
    groups = groups.withColumnRenamed("doc", "class")

    return (signed.select("doc", *same).join(classes, same, "left").join(groups, "class", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("group", "class", "doc").alias("component_id")))
