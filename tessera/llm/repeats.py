"""Find long byte strings that texts share, with a suffix array and its tree of common-prefix intervals.

All suffixes of a large corpus cannot meet in one place. Every window of
``least`` bytes is therefore dealt out by the smallest hash among its shorter
substrings: equal windows have equal smallest hashes and always meet, and
neighbouring windows mostly share one, so that they travel as one piece.
Pieces met only once are dropped as hashes, without their bytes; equal pieces
are settled as hashes too. For pieces that share a part only, the bytes are
fetched and sorted into a suffix array, whose intervals give all maximal
repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.token_store import mixed
from tessera.session import cut_lineage

GRAM = 32
BLOCK_BYTES = 1 << 21
HELD_PIECES = 1_000_000
ARRAY_BYTES = 1 << 21
NO_KEY = -(1 << 63)
_LETTERS = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PIECE = np.dtype([("anchor", "i8"), ("content", "i8"), ("doc", "i8"), ("start", "i8"), ("windows", "i8")])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _running_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def cut_pieces(texts: list[bytes], docs: list[int], least: int) -> np.ndarray:
    """The pieces of some texts: runs of windows with their smallest substring hash in the same place.

    Equal windows have it at the same distance, so no two windows of one piece are equal.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not (sizes >= least).any():
        return np.zeros(0, PIECE)
    gram = min(GRAM, least)
    inverse = _powers(_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)), out=sums[1:])
    grams = mixed((sums[gram:] - sums[:-gram]) * inverse[:len(data) - gram + 1])
    smallest = _running_least(grams, least - gram + 1)

    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - least + 1, 0))
    first = np.cumsum(np.maximum(sizes - least + 1, 0)) - np.maximum(sizes - least + 1, 0)
    offset = np.arange(len(owner)) - first[owner]
    anchors = smallest[begins[owner] + offset]
    # A piece also ends after the window that begins with its smallest substring: the next one has it elsewhere.
    passed = grams[begins[owner] + offset] == anchors
    heads = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.concatenate([[True], (anchors[1:] != anchors[:-1]) | passed[:-1]]))
    windows = np.diff(heads, append=len(owner))
    at = begins[owner[heads]] + offset[heads]
    out = np.zeros(len(heads), PIECE)
    out["anchor"] = anchors[heads].view(np.int64)
    out["content"] = mixed((sums[at + windows + least - 1] - sums[at]) * inverse[at] + windows.astype(np.uint64)).view(np.int64)
    out["doc"], out["start"], out["windows"] = np.array(docs, np.int64)[owner[heads]], offset[heads], windows
    return out


def _split_firsts(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pieces that come first among their equals, and all later ones. The same place twice counts once."""
    pieces = pieces[np.lexsort((pieces["start"], pieces["doc"], pieces["content"], pieces["anchor"]))]
    if not len(pieces):
        return pieces, pieces
    changed = lambda *names: np.concatenate([[True], np.any([pieces[n][1:] != pieces[n][:-1] for n in names], axis=0)])
    first = changed("anchor", "content")
    return pieces[first], pieces[~first & changed("anchor", "content", "doc", "start")]


def _as_batch(pieces: np.ndarray, state: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(pieces[n])) for n in PIECE.names),
                                       pa.array(np.full(len(pieces), state))], [*PIECE.names, "state"])


PIECE_SCHEMA = "anchor long, content long, doc long, start long, windows long, state long"
OPEN, COPY = 0, 1  # a piece that may have equals elsewhere, and one with an earlier equal


def _pieces(docs: DataFrame, least: int) -> DataFrame:
    """All pieces; equal ones within a task are settled there, so a frequent string leaves one open piece per task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, docs_, size = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            firsts, copies = _split_firsts(np.concatenate(held))
            held.clear()
            copies["anchor"] = copies["content"] + copies["start"]  # settled: they need not meet anyone
            for part, state in ((firsts, OPEN), (copies, COPY)):
                for i in range(0, len(part), 50_000):
                    yield _as_batch(part[i:i + 50_000], state)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                texts.append(data)
                docs_.append(doc)
                size += len(data)
                if size >= BLOCK_BYTES:
                    held.append(cut_pieces(texts, docs_, least))
                    texts, docs_, size = [], [], 0
                    if sum(map(len, held)) >= HELD_PIECES:
                        yield from flush()
        held.append(cut_pieces(texts, docs_, least))
        yield from flush()
    return docs.mapInArrow(cut, PIECE_SCHEMA)


def _settled(pieces: DataFrame) -> DataFrame:
    """Pieces with an earlier equal (``COPY``), and one of each kind that shares its anchor with other kinds (``OPEN``)."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parted(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            firsts, copies = rows
            same = firsts["anchor"][1:] == firsts["anchor"][:-1]
            mixed_anchor = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            yield _as_batch(firsts[mixed_anchor], OPEN)
            yield _as_batch(copies, COPY)
        held = np.zeros(0, PIECE)
        for batch in batches:
            rows = np.zeros(batch.num_rows, PIECE)
            for i, name in enumerate(PIECE.names):
                rows[name] = batch.column(i).to_numpy()
            done = batch.column(len(PIECE.names)).to_numpy() == COPY
            if done.any():
                yield _as_batch(rows[done], COPY)
            held = np.concatenate([held, rows[~done]])
            if len(held) < 200_000:
                continue
            ready = held["anchor"] != held["anchor"][-1]
            yield from parted(_split_firsts(held[ready]))
            held, copies = _split_firsts(held[~ready])  # of a frequent anchor only its kinds are kept
            yield _as_batch(copies, COPY)
        yield from parted(_split_firsts(held))
    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, PIECE_SCHEMA)


def suffix_order(data: np.ndarray, left: np.ndarray, starts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` and give each one's common prefix with the one before.

    ``left`` says how many bytes a suffix at each place has. Ranks of 8-byte
    strings are doubled until they cover ``reach`` bytes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(data), np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | np.where(left > i, padded[i:i + len(data)], 0).astype(np.uint64)
    ranks, size = [(8, np.unique(word, return_inverse=True)[1].astype(np.int64) + 1)], 8
    while size < reach:
        rank = ranks[-1][1]
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:]
        after[left <= size] = 0
        size *= 2
        ranks.append((size, np.unique((rank << 32) | after, return_inverse=True)[1].astype(np.int64) + 1))
    order = starts[np.argsort(ranks[-1][1][starts], kind="stable")]
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, len(order) - 1), np.int64)
    last = len(data) - 1
    for size, rank in reversed(ranks):
        equal = (rank[np.minimum(a, last)] == rank[np.minimum(b, last)]) & (common < np.minimum(left[order[:-1]], left[order[1:]]))
        common, a, b = common + size * equal, a + size * equal, b + size * equal
    pairs = np.minimum(left[order[:-1]], left[order[1:]])
    # Below 8 bytes the remainder is compared byte by byte.
    for _ in range(7):
        inside = common < pairs
        equal = inside & (data[np.minimum(order[:-1] + common, last)] == data[np.minimum(order[1:] + common, last)])
        common = common + equal
    return order, np.concatenate([[0], np.minimum(common, pairs)]) if len(order) else common


def prefix_intervals(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats as ``(first, last, length)`` of the suffix order.

    A stack holds the open intervals of the common-prefix tree. An interval
    is closed where the common prefix shrinks below its length, and is a
    maximal repeat if the bytes ``before`` its suffixes differ.
    """
    turns = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]) if len(before) else before
    stack: list[tuple[int, int]] = []
    busy = np.flatnonzero(common >= least).tolist()
    previous = -1
    for i in [*busy, len(common) + 1]:
        if i != previous + 1:  # the run of long common prefixes has ended at ``previous``
            while stack:
                first, length = stack.pop()
                if turns[previous] > turns[first]:
                    yield first, previous, length
        if i > len(common):
            return
        first = i - 1
        while stack and stack[-1][1] > common[i]:
            first, length = stack.pop()
            if turns[i - 1] > turns[first]:
                yield first, i - 1, length
        if not stack or stack[-1][1] < common[i]:
            stack.append((first, int(common[i])))
        previous = i


def maximal_repeats(texts: list[bytes], places: list[tuple[int, int]],
                    least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """The length and all occurrences of every maximal repeat of at least ``least`` bytes.

    ``places`` holds the document and offset at which each text begins;
    occurrences are given as such places.
    """
    if not texts:
        return
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inner = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
    left = sizes[owner] - inner
    order, common = suffix_order(data, left, np.flatnonzero(left >= least), int(sizes.max()))
    # A text's first suffix has no byte before it, which differs from every other.
    before = np.where(inner[order] > 0, data[order - 1].astype(np.int64), -1 - order)
    for first, last, length in prefix_intervals(common, before, least):
        at = order[first:last + 1]
        yield length, [(places[o][0], places[o][1] + i) for o, i in zip(owner[at].tolist(), inner[at].tolist())]


def later_spans(texts: list[bytes], places: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """The bytes (document, offset, length) of all but the first occurrence of every maximal repeat, as separate runs.

    Repeats lie within each other; joined to runs, they give a few rows per text however many others share them.
    """
    longest: dict[tuple[int, int], int] = {}
    for length, found in maximal_repeats(texts, places, least):
        first = min(found)
        for place in found:
            if place != first and longest.get(place, 0) < length:
                longest[place] = length
    runs: list[tuple[int, int, int]] = []
    for (doc, start), length in sorted(longest.items()):
        if runs and runs[-1][0] == doc and start <= runs[-1][1] + runs[-1][2]:
            runs[-1] = (doc, runs[-1][1], max(runs[-1][2], start + length - runs[-1][1]))
        else:
            runs.append((doc, start, length))
    return runs


def _partial_repeats(texts: DataFrame, open_pieces: DataFrame, least: int) -> DataFrame:
    """Spans of all but the first occurrence in each group of maximal repeats among the pieces."""
    wanted = open_pieces.groupBy("doc").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("pieces"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, pieces in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = (text or "").encode()
                rows += [(p["anchor"], doc, p["start"], data[p["start"]:p["start"] + p["windows"] + least - 1]) for p in pieces]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)],
                                             ["anchor", "doc", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: dict) -> pa.RecordBatch:
            later = later_spans(list(rows.values()), [place[1:] for place in rows], least)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.int64()) for c in (zip(*later) if later else [()] * 3)], ["doc", "start", "length"])
        held: dict[tuple[int, int, int], bytes] = {}
        size = 0
        for batch in batches:
            for anchor, doc, start, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size >= ARRAY_BYTES and anchor != next(reversed(held))[0]:
                    yield found(held)
                    held, size = {}, 0
                held[anchor, doc, start] = data
                size += len(data)
        yield found(held)
    fetched = texts.join(wanted, "doc").select("doc", "text", "pieces").mapInArrow(
        fetch, "anchor long, doc long, start long, bytes binary")
    return (fetched.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "doc long, start long, length long"))


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """Spans of bytes (``doc``, ``start``, ``length``) that repeat an earlier string of at least ``least`` bytes.

    ``texts`` has the columns ``doc`` and ``text``. Earlier means in a smaller
    ``doc``, or further left in the same one. Together the spans cover exactly
    the bytes of all such strings.
    """
    settled = cut_lineage(_settled(_pieces(texts, least)))
    copies = settled.filter(F.col("state") == COPY).select("doc", "start", (F.col("windows") + least - 1).alias("length"))
    return copies.union(_partial_repeats(texts, settled.filter(F.col("state") == OPEN), least))


def remove_repeats(docs: DataFrame, key: str, text: str, least: int = 100) -> DataFrame:
    """Cut every byte out of the texts that belongs to an earlier string of at least ``least`` bytes.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the remaining bytes of the UTF-8 text. What repeats is
    judged on the whole input, not on what is left of it. Null texts are
    empty. Rows with equal keys count as one document, and must have one text.
    A null key comes before all others; the smallest 64-bit integer stands for it.
    """
    # Without nulls in the key, both joins with the texts read the same shuffled copy of them.
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    spans = repeated_spans(texts, least).groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, doc in enumerate(batch.column(0).to_pylist()):
                data, found = (batch.column(1)[i].as_py() or "").encode(), batch.column(2)[i].as_py() or []
                kept, at, runs = [], 0, 0
                for start, end in sorted((s["start"], s["start"] + s["length"]) for s in found):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), runs, kept))
            kinds = [*[pa.int64()] * 4, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                             ["doc", "n_bytes", "n_removed", "n_spans", "kept"])
    return (texts.join(spans, "doc", "left").select("doc", "text", "spans")
            .mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc", F.nullif("doc", F.lit(NO_KEY))).withColumnRenamed("doc", key))
