"""A store of token ids with constant-time access by document key.

The store is a Parquet table with one row per shard, so that Spark commits and
retries its files on any storage. A shard's ``payload`` is the raw ids of its
documents, one after the other in key order, as little-endian unsigned 32-bit
integers. Its index is a minimal perfect hash: ``pilots`` sends each of the n
keys to a slot of its own in 0..n-1, and ``slots`` holds there the document's
offset and length in the payload and a fingerprint of the key, by which keys
that the shard lacks are told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import WordEncoder

SHARD_BYTES = 4 << 20
KEYS_PER_PILOT = 4
SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("offset", "<u8")])
SCHEMA = ("shard long, first_key long, last_key long, n_docs long, n_tokens long, keys array<long>, "
          "pilots binary, slots binary, payload binary")
_encoders: dict[str, WordEncoder] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def key_hashes(keys: list[int | None], copies: np.ndarray) -> np.ndarray:
    """A hash of each key and of how many equal keys precede it; null is a key of its own."""
    missing = np.array([k is None for k in keys], bool)
    numbers = np.array([k or 0 for k in keys], np.int64).view(np.uint64)
    return mixed(mixed(numbers + np.uint64(0x9E3779B97F4A7C15)) + copies.astype(np.uint64) * np.uint64(2)
                 + missing.astype(np.uint64))


def _slots(hashes: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return ((mixed(hashes ^ mixed(pilots + np.uint64(1))) >> np.uint64(11)) % np.uint64(n)).astype(np.int64)


def build_pilots(hashes: np.ndarray) -> np.ndarray:
    """One pilot per small group of keys, such that all keys get slots of their own.

    Larger groups choose first; each tries pilots in blocks until its keys
    fall on free slots.
    """
    n = len(hashes)
    groups = (hashes % np.uint64(max(1, n // KEYS_PER_PILOT))).astype(np.int64)
    order = np.argsort(groups, kind="stable")
    bounds = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
    pilots, taken = np.zeros(max(1, n // KEYS_PER_PILOT), np.uint32), np.zeros(n, bool)
    members = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for group in sorted(members, key=len, reverse=True):
        start, block = 0, 16
        while True:
            tried = np.arange(start, start + block, dtype=np.uint64)
            slots = _slots(hashes[group][None, :], tried[:, None], n)
            free = ~taken[slots].any(axis=1)
            if len(group) > 1:
                free &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
            if free.any():
                best = int(free.argmax())
                pilots[groups[group[0]]] = start + best
                taken[slots[best]] = True
                break
            start, block = start + block, min(4096, block * 4)
    return pilots


def look_up(keys: list[int | None], copies: np.ndarray, pilots: bytes, slots: bytes) -> np.ndarray:
    """The slot entries of ``keys``; ``length`` is the largest 32-bit number where the shard lacks the key."""
    table, seeds = np.frombuffer(slots, SLOT), np.frombuffer(pilots, "<u4")
    hashes = key_hashes(keys, copies)
    chosen = seeds[(hashes % np.uint64(len(seeds))).astype(np.int64)].astype(np.uint64)
    found = table[_slots(hashes, chosen, len(table))].copy()
    found["length"][found["fingerprint"] != (hashes >> np.uint64(32)).astype(np.uint32)] = 0xFFFFFFFF
    return found


def copy_numbers(keys: list[int | None]) -> np.ndarray:
    """For sorted keys: how many equal keys stand before each."""
    starts = np.array([i == 0 or k != keys[i - 1] for i, k in enumerate(keys)], bool)
    at = np.arange(len(keys))
    return at - np.maximum.accumulate(np.where(starts, at, 0)) if len(keys) else at


def _shard_row(number: int, keys: list[int | None], parts: list[bytes]) -> dict:
    hashes = key_hashes(keys, copy_numbers(keys))
    pilots = build_pilots(hashes)
    lengths = np.array([len(p) // 4 for p in parts], np.int64)
    slots = np.zeros(len(keys), SLOT)
    own = _slots(hashes, pilots[(hashes % np.uint64(len(pilots))).astype(np.int64)].astype(np.uint64), len(keys))
    slots["fingerprint"][own] = (hashes >> np.uint64(32)).astype(np.uint32)
    slots["length"][own] = lengths
    slots["offset"][own] = np.cumsum(lengths) - lengths
    present = [k for k in keys if k is not None]
    return {"shard": (TaskContext.get().partitionId() << 32) + number, "first_key": min(present, default=None),
            "last_key": max(present, default=None), "n_docs": len(keys), "n_tokens": int(lengths.sum()), "keys": keys,
            "pilots": pilots.astype("<u4").tobytes(), "slots": slots.tobytes(), "payload": b"".join(parts)}


def _writer(tokenizer: str, end_id: int, shard_bytes: int, schema: pa.Schema) -> Callable:
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder, number, keys, parts, held = _encoders[tokenizer], 0, [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held >= shard_bytes and key != keys[-1]:
                    yield pa.RecordBatch.from_pylist([_shard_row(number, keys, parts)], schema)
                    number, keys, parts, held = number + 1, [], [], 0
                keys.append(key)
                parts.append(encoder.encode(text.as_py()) + end)
                held += len(parts[-1])
        if keys:
            yield pa.RecordBatch.from_pylist([_shard_row(number, keys, parts)], schema)
    return write


def write_store(docs: DataFrame, path: str, key: str, text: str, tokenizer: str, end_id: int,
                shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text whole, close it with ``end_id`` and write the store to the new folder ``path``.

    ``tokenizer`` is the path of a vocabulary file that every task can read.
    Keys are 64-bit integers in ascending order, null first. Rows with equal
    keys stay in one shard and are numbered. A null text has the end id only;
    an empty table gives an empty store. Shards close at ``shard_bytes``, so a
    task holds one shard and one batch of texts whatever the table's size.
    """
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    schema = pa.schema([("shard", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64()),
                        ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("pilots", pa.binary()), ("slots", pa.binary()), ("payload", pa.binary())])
    ordered.mapInArrow(_writer(tokenizer, end_id, shard_bytes, schema), SCHEMA).write.parquet(path)


def with_starts(store: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all shards before this one.

    Shard numbers hold their writing task in the upper half; running sums go
    over each task's shards and over the tasks' totals, one row per task.
    """
    sizes = store.select("shard", "n_tokens", F.shiftright("shard", 32).alias("_task"))
    tasks = sizes.groupBy("_task").agg(F.sum("n_tokens").alias("_sum"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("_task", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_task"))), F.lit(0)).alias("_a"))
    own = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("_task").orderBy("shard"))), F.lit(0))
    starts = (sizes.withColumn("_b", own).join(tasks, "_task")
              .select("shard", (F.col("_a") + F.col("_b")).alias("start")))
    return store.join(starts, "shard")


def read_documents(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Read documents back through the index: ``key``, ``start`` (ids before it in the store) and ``ids`` as bytes.

    Without ``keys`` all documents are returned. With a short list of keys
    only shards whose key range holds one are read; keys that the store lacks
    give no row.
    """
    store = with_starts(spark.read.parquet(path))
    if keys is not None:
        wanted = F.array(*[F.lit(int(k)) for k in keys]).cast("array<long>")
        store = (store.withColumn("keys", F.filter(wanted, lambda k: k.between(F.col("first_key"), F.col("last_key"))))
                 .filter(F.size("keys") > 0))
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    once = keys is not None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, start, pilots, slots, payload = (batch.column(c)[i].as_py() for c in range(5))
                own = sorted(set(own)) if once else own
                found = look_up(own, copy_numbers(own), pilots, slots)
                rows = [(k, start + int(f["offset"]), payload[4 * int(f["offset"]):4 * (int(f["offset"]) + int(f["length"]))])
                        for k, f in zip(own, found) if f["length"] != 0xFFFFFFFF]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
                    zip(*rows) if rows else ([], [], []), schema.types)], schema=schema)

    return store.select("keys", "start", "pilots", "slots", "payload").mapInArrow(read, "key long, start long, ids binary")
