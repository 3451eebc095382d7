"""Exact k-means over vectors stored as bit planes.

Components are turned into integers and cut into planes: plane ``i`` of a
vector is one 64-bit word that holds bit ``i`` of all its 64 components. The dot
product of two vectors is then a weighted sum of population counts,
``sum(weight[i] * weight[j] * popcount(a[i] & b[j]))``, and each plane's set bits
added up per component give the sums that the next centroids need. All
arithmetic is on integers, so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_path

DIMENSIONS = 64  # components in one machine word
MOST_PLANES = 28  # beyond, a squared distance may not fit into 64 bits


def plane_weights(planes: int) -> np.ndarray:
    """The value of a set bit in each plane; the last one is the sign of two's complement."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Integers of shape (rows, 64) as 64-bit words of shape (rows, planes)."""
    return np.concatenate([np.packbits(((values >> i) & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")
                           for i in range(planes)], axis=1)


def dot_products(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The exact dot product of each of ``rows`` with the vector ``one``, both as planes."""
    weights, total = plane_weights(rows.shape[1]), np.zeros(len(rows), np.int64)
    for weight, plane in zip(weights, one):
        total += weight * (np.bitwise_count(rows & plane).astype(np.int64) @ weights)
    return total


def nearest_centroids(rows: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, the smaller on ties, and the squared distance to it."""
    packed = pack_planes(centroids, rows.shape[1])
    distances = np.stack([norms - 2 * dot_products(rows, p) + int(c @ c) for c, p in zip(centroids, packed)])
    nearest = distances.argmin(axis=0)
    return nearest, distances[nearest, np.arange(len(rows))]


def component_sums(rows: np.ndarray) -> np.ndarray:
    """The sum of ``rows`` in each component, from the number of set bits of each plane."""
    bits = np.unpackbits(np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8), axis=2, bitorder="little")
    return plane_weights(rows.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _unpacked(batch: pa.RecordBatch, planes: int) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8")
    return words.reshape(-1, planes), batch.column("norm").to_numpy()


def pack_vectors(df: DataFrame, key: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """``key``, ``planes`` and ``norm`` of every whole vector, written to the shared folder, and the number of planes."""
    values = F.col(vector)
    whole = df.filter((F.size(values) == DIMENSIONS) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    low, high = whole.agg(F.min(F.array_min(values).cast("double")), F.max(F.array_max(values).cast("double"))).first()
    reach = max(abs(np.floor(x * scale)) for x in (low or 0.0, high or 0.0))
    planes = int(reach).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components times {scale} must stay below 2^{MOST_PLANES - 1}, but reach {reach:.3g}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            numbers = np.floor(flat * scale).astype(np.int64).reshape(-1, DIMENSIONS)
            words = pa.array([w.tobytes() for w in pack_planes(numbers, planes)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), words, pa.array((numbers * numbers).sum(axis=1))], ["key", "planes", "norm"])

    path = checkpoint_path(df.sparkSession, f"planes-{uuid.uuid4().hex}")
    kind = df.select(key).schema[0].dataType.simpleString()
    rows = whole.select(F.col(key).alias("key"), values.cast("array<double>").alias("vector"))
    rows.mapInArrow(pack, f"key {kind}, planes binary, norm long").write.parquet(path)
    return df.sparkSession.read.parquet(path), planes


def first_centroids(packed: DataFrame, planes: int, k: int, order: Column) -> np.ndarray:
    """The ``k`` vectors that come first by ``order``, or all if there are fewer; ties go by the vectors themselves."""
    rows = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).select("planes").collect()
    words = np.frombuffer(b"".join(r.planes for r in rows), "<u8").reshape(len(rows), planes)
    return np.stack([component_sums(w[None]) for w in words]) if rows else np.zeros((0, DIMENSIONS), np.int64)


def tally(packed: DataFrame, planes: int, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each centroid with vectors: their number, summed distance and sums by component."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), 2 + DIMENSIONS), np.int64)
        for batch in batches:
            rows, norms = _unpacked(batch, planes)
            nearest, distances = nearest_centroids(rows, norms, centroids)
            for c in np.unique(nearest):
                own = nearest == c
                totals[c] += [own.sum(), distances[own].sum(), *component_sums(rows[own])]
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, totals[used].T)],
                                         ["cluster", *(f"t{i}" for i in range(totals.shape[1]))])

    names = [f"t{i}" for i in range(2 + DIMENSIONS)]
    parts = packed.select("planes", "norm").mapInArrow(count, ", ".join(["cluster int", *(f"{n} long" for n in names)]))
    return {r[0]: (r[1], r[2], list(r[3:])) for r in parts.groupBy("cluster").agg(*map(F.sum, names)).collect()}


def cluster_vectors(df: DataFrame, key: str, vector: str, k: int = 8, rounds: int = 10, scale: int = 1024,
                    salt: str = "3:") -> DataFrame:
    """Each vector's ``cluster``, squared ``distance`` to its centroid, and the summed distances and centroid of that cluster.

    ``vector`` holds arrays of 64 numbers; each component ``x`` counts as
    ``floor(scale * x)``. Rows whose array is null, has another length or holds
    nulls, NaN or infinities are left out. The first centroids are the ``k``
    vectors with the smallest SHA-256 of ``salt`` and the key's digits; each
    round moves a centroid to the floor of its vectors' mean, and one without
    vectors stays. The result has ``key``, ``cluster``, ``distance``,
    ``cluster_inertia``, ``inertia`` and ``centroid`` (64 integers).

    Null keys are clustered, but start no centroid while there are others.
    Repeated rows count each time. With fewer than ``k`` vectors there are fewer
    clusters; an empty table gives an empty result. Components of ``2**27`` or
    more after scaling raise a ValueError, as distances would not fit into 64
    bits. Only centroids and their ``k`` sums reach the driver.
    """
    packed, planes = pack_vectors(df, key, vector, scale)
    centroids = first_centroids(packed, planes, k, F.sha2(F.concat(F.lit(salt), F.col("key").cast("string")), 256))
    for _ in range(rounds if len(centroids) else 0):
        for c, (n, _, sums) in tally(packed, planes, centroids).items():
            centroids[c] = [total // n for total in sums]
    inertia = {c: distance for c, (_, distance, _) in tally(packed, planes, centroids).items()} if len(centroids) else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distances = nearest_centroids(*_unpacked(batch, planes), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(nearest, pa.int32()), pa.array(distances)], [key, "cluster", "distance"])

    kind = packed.schema["key"].dataType.simpleString()
    assigned = packed.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long")
    per_cluster = F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))])
    places = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids])
    return assigned.select("*", F.get(per_cluster, F.col("cluster")).cast("long").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                           F.get(places, F.col("cluster")).cast("array<long>").alias("centroid"))
