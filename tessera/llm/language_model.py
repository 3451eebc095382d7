"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Each word that is frequent enough for the size of the corpus is a symbol with
vectors of its own; rarer words share symbols by their ending. The vectors of
the last few symbols, weighted by position, add up to one context vector, and
its products with the vectors of all symbols give the next symbol's
probability. Symbols are dealt to groups of similar frequency, and a
probability is that of the group times that within the group, so that batched
matrix products stay small and every probability is normalised.

Each task trains a copy of the model on the texts of its partition, and the
copies are averaged, weighted by their tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

ENDINGS = 64
END = ENDINGS  # the ending that stands for the end of a text
BEFORE = 4  # symbols that make up a context
WIDTH = 24
NOISE = 20.0
# A word has its own vectors if it occurs this often, times the square root of all tokens. The number of such words
# grows about as that root: 2,500 for 27 million tokens, half a million (100 MB in each task) for 100 TB of text.
OWN_COUNT = 0.2
# Counts of about this many words go to every task (16 bytes each); those of rarer words are joined.
COMMON_WORDS = 200_000
END_HASH = 0
FLUSH_WORDS = 400_000
SLICE_BYTES = 8 << 20
# Words whose symbols a task remembers. Frequent words come early; most later ones are rare and not worth their memory.
KNOWN_WORDS = 200_000
BATCH = 4096  # symbols in a training step; the first steps take fewer
BLOCK = 1 << 16  # floats that are averaged together
FIRST_SHARE = 8  # one in so many texts trains the common start; the copies go on from there with all others


def ending_of(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-2:]) % ENDINGS


def word_hash(word: bytes) -> int:
    """A signed 64-bit hash; the end of a text has ``END_HASH``."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63) or 1


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of whole texts with about ``SLICE_BYTES`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        reach = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
        yield start, stop - start
        start = stop


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words, each word's index among them, and the number of words of each text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text, words = pc.list_parent_indices(parts), parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    lengths = np.bincount(text.filter(filled).to_numpy(zero_copy_only=False), minlength=len(texts))
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy(zero_copy_only=False), lengths


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash``, ``count`` and ``ending`` of every distinct token of a table with one text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            ends = seen.pop(b"", 0)
            rows = [(word_hash(w), c, ending_of(w)) for w, c in seen.items()] + [(END_HASH, ends, END)] * bool(ends)
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)] if rows else
                                              [pa.array([], pa.int64())] * 3, ["hash", "count", "ending"])
        seen: Counter = Counter()
        for batch in batches:
            for start, length in slices(batch.column(0)):
                words, at, _ = split_words(batch.column(0).slice(start, length))
                for word, times in zip(words, np.bincount(at, minlength=len(words)).tolist()):
                    seen[word] += times
                seen[b""] += length
                if len(seen) > FLUSH_WORDS:
                    yield flush()
        yield flush()
    return (texts.mapInArrow(count, "hash long, count long, ending long")
            .groupBy("hash").agg(F.sum("count").alias("count"), F.min("ending").alias("ending")))


@dataclass
class Vocabulary:
    """Exact counts of the most frequent tokens, and the symbols of all tokens.

    Symbols are numbered by falling frequency; the number after the last stands before each text.
    """

    hashes: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    alone: np.ndarray  # whether the token has a symbol of its own
    symbols: np.ndarray  # of each frequent token
    ending_symbols: np.ndarray
    sizes: np.ndarray  # tokens of each symbol


def learn_vocabulary(counts: DataFrame, endings: np.ndarray, most: int = COMMON_WORDS) -> Vocabulary:
    """``endings`` has the tokens of each ending. Frequent are all words with vectors of their own, and all
    at least as frequent as the lowest count that at most ``most`` words reach."""
    by_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words"))
    reach = by_count.withColumn("reach", F.sum("words").over(Window.orderBy(F.desc("count"))))
    lowest = reach.filter(F.col("reach") <= most).agg(F.min("count")).first()[0]
    least = max(2.0, OWN_COUNT * endings.sum() ** 0.5)
    rows = counts.filter(F.col("count") >= min(lowest or 1 << 62, least)).toPandas().sort_values(
        ["count", "hash"], ascending=[False, True])
    hashes, times, ending = (rows[c].to_numpy(np.int64) for c in ("hash", "count", "ending"))
    own = (times >= least) & (ending != END)
    shared = endings - np.bincount(ending[own], times[own], ENDINGS + 1)
    sizes = np.concatenate([shared, times[own]])
    order = np.argsort(-sizes, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    symbols = number[ending]
    symbols[own] = number[ENDINGS + 1:]
    return Vocabulary(hashes, times, ending, own | (ending == END), symbols, number[:ENDINGS + 1], sizes[order])


class Reader:
    """Turns texts into frequent tokens and symbols, looking up the distinct words of a slice that it doesn't remember."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.place = {h: i for i, h in enumerate(vocabulary.hashes.tolist())}
        self.symbols, self.endings = vocabulary.symbols.tolist(), vocabulary.ending_symbols.tolist()
        self.before = len(vocabulary.sizes)
        self.known: dict[bytes, tuple[int, int]] = {}

    def look_up(self, word: bytes) -> tuple[int, int]:
        i = self.place.get(word_hash(word), -1)
        found = i, self.symbols[i] if i >= 0 else self.endings[ending_of(word)]
        if len(self.known) < KNOWN_WORDS:
            self.known[word] = found
        return found

    def read(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words, each word's index among them, their places among the frequent ones (or -1), the
        number of words of each text, and one line of the symbols of all texts.

        In the line ``BEFORE`` marks stand before each text, and an end after it.
        """
        words, at, lengths = split_words(texts)
        known, look_up = self.known, self.look_up
        found = np.array([known.get(w) or look_up(w) for w in words], np.int64).reshape(-1, 2)
        line = np.full(len(at) + len(lengths) * (BEFORE + 1), self.before)
        line[np.arange(len(at)) + np.repeat(np.arange(len(lengths)) * (BEFORE + 1) + BEFORE, lengths)] = found[at, 1]
        line[np.cumsum(lengths + BEFORE + 1) - 1] = self.endings[END]
        return words, at, found[:, 0], lengths, line


def by_value(values: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts integers under ``below``, where each run of equal ones starts in it, and their values."""
    order = np.argsort(values.astype(np.min_scalar_type(below)), kind="stable")  # short integers sort in linear time
    ranked = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return order, starts, ranked[starts]


class LogBilinear:
    """The model's vectors and biases, in one flat array of 32-bit floats."""

    def __init__(self, sizes: np.ndarray, seed: int = 1) -> None:
        self.members = int(np.ceil(np.sqrt(len(sizes))))
        self.groups = -(-len(sizes) // self.members)
        smooth = np.zeros(self.groups * self.members)
        smooth[:len(sizes)] = sizes + 0.1
        smooth = smooth.reshape(self.groups, self.members)
        total = smooth.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore"):
            self.group_noise = np.log(total[:, 0] / total.sum()).astype(np.float32)
            self.noise = np.maximum(np.log(smooth / total), -60).astype(np.float32)
        shapes = [(len(sizes) + 1, WIDTH), (BEFORE, WIDTH), (self.groups, WIDTH), (self.groups,),
                  (self.groups, self.members, WIDTH), (self.groups, self.members)]
        self.cuts = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
        self.shapes = shapes
        rng = np.random.default_rng(seed)
        flat = rng.normal(0, 0.1, self.cuts[-1]).astype(np.float32)
        context, places, _, group_bias, _, bias = self.split(flat)
        context *= 3
        places[:] = 1 / np.arange(1, BEFORE + 1)[:, None] ** 0.5
        group_bias[:] = self.group_noise
        bias[:] = np.where(smooth > 0, self.noise, -100)
        self.load(flat)

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        return [flat[a:b].reshape(s) for a, b, s in zip(self.cuts, self.cuts[1:], self.shapes)]

    def load(self, flat: np.ndarray) -> None:
        self.flat = flat
        self.context, self.places, self.group_vectors, self.group_bias, self.vectors, self.bias = self.split(flat)

    def contexts(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        return sum(self.context[line[at - d]] * self.places[d - 1] for d in range(1, BEFORE + 1))

    def log_chances(self, line: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each symbol of the line that isn't a mark before a text."""
        places = np.flatnonzero(line < len(self.context) - 1)
        out = np.empty(len(places), np.float32)
        for start in range(0, len(places), 2 * BATCH):
            at = places[start:start + 2 * BATCH]
            order, starts, groups = by_value(line[at] // self.members, self.groups)
            at = at[order]  # symbols of one group stand together
            hidden, (group, member) = self.contexts(line, at), np.divmod(line[at], self.members)
            part = _log_share(hidden @ self.group_vectors.T + self.group_bias, group)
            for g, a, b in zip(groups.tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
                part[a:b] += _log_share(hidden[a:b] @ self.vectors[g].T + self.bias[g], member[a:b])
            out[start + order] = part
        return out


class Trainer:
    """Fits a model by noise-contrastive estimation with steps that shrink as gradients add up.

    The model learns to tell each real symbol from ``NOISE`` symbols drawn by frequency.
    These are weighted by their expected counts, so nothing is sampled.
    """

    def __init__(self, model: LogBilinear, squares: np.ndarray, rate: float = 0.15) -> None:
        self.model, self.rate, self.squares, self.seen = model, rate, squares, 0
        self.parts = list(zip(model.split(model.flat), model.split(squares)))

    def step(self, part: int, rows, change: np.ndarray) -> None:
        values, squares = self.parts[part]
        total = squares[rows] + change * change
        squares[rows] = total
        values[rows] -= self.rate * change / np.sqrt(total)

    def learn(self, line: np.ndarray) -> None:
        places = np.flatnonzero(line < len(self.model.context) - 1)
        start = 0
        while start < len(places):
            size = min(BATCH, max(256, self.seen // 16))
            self.learn_batch(line, places[start:start + size])
            self.seen += len(places[start:start + size])
            start += size

    def learn_batch(self, line: np.ndarray, at: np.ndarray) -> None:
        """One step towards the symbols at these places of the line."""
        model, scale = self.model, np.float32(1 / len(at))
        order, starts, groups = by_value(line[at] // model.members, model.groups)
        at = at[order]  # symbols of one group stand together
        group, member = np.divmod(line[at], model.members)
        before = [line[at - d] for d in range(1, BEFORE + 1)]
        vectors = [model.context[b] for b in before]
        hidden = sum(v * place for v, place in zip(vectors, model.places))
        error = _noise_error(hidden @ model.group_vectors.T, model.group_bias, model.group_noise, group, scale)
        back = error @ model.group_vectors
        self.step(2, slice(None), error.T @ hidden)
        self.step(3, slice(None), error.sum(axis=0))
        for g, start, stop in zip(groups.tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
            near, own = hidden[start:stop], model.vectors[g]
            error = _noise_error(near @ own.T, model.bias[g], model.noise[g], member[start:stop], scale)
            back[start:stop] += error @ own
            self.step(4, g, error.T @ near)
            self.step(5, g, error.sum(axis=0))
        weights = np.stack([np.einsum("ij,ij->j", back, v) for v in vectors])
        spread = np.concatenate([back * place for place in model.places])
        order, starts, values = by_value(np.concatenate(before), len(model.context))
        self.step(0, values, np.add.reduceat(spread[order], starts))
        self.step(1, slice(None), weights)


def _log_share(score: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    score -= score.max(axis=1, keepdims=True)
    real = score[np.arange(len(score)), chosen]
    return real - np.log(np.exp(score, out=score).sum(axis=1))


def _noise_error(score: np.ndarray, bias: np.ndarray, noise: np.ndarray, chosen: np.ndarray, scale: np.float32) -> np.ndarray:
    """The gradient, times ``scale``, of the noise-contrastive loss by each score before its bias; overwrites ``score``.

    ``noise`` has the log share of each choice.
    """
    noise = noise + np.float32(np.log(NOISE))
    np.subtract(noise - bias, score, out=score)
    with np.errstate(over="ignore"):  # an infinite value stands for a certain choice
        np.exp(score, out=score)
    score += 1
    rows = np.arange(len(score))
    real = 1 / score[rows, chosen]
    np.divide(np.exp(noise) * scale, score, out=score)
    score[rows, chosen] -= (1 - real) * scale
    return score


def train_copies(texts: DataFrame, vocabulary: Vocabulary, state: np.ndarray, first: bool) -> np.ndarray:
    """The mean, weighted by tokens, of the copies of a model that the tasks train on their texts.

    ``state`` has the model's floats, then the squares that its steps have added up. The ``first``
    call reads one in ``FIRST_SHARE`` texts of each batch, the other call the rest.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (flat, squares) = LogBilinear(vocabulary.sizes), state.copy().reshape(2, -1)
        model.load(flat)
        trainer, reader = Trainer(model, squares), Reader(vocabulary)
        for batch in batches:
            texts = batch.column(0).filter(pa.array((np.arange(batch.num_rows) % FIRST_SHARE == 0) == first))
            for start, length in slices(texts):
                trainer.learn(reader.read(texts.slice(start, length))[4])
        if trainer.seen:
            yield from blocks(np.concatenate([flat, squares]) * np.float32(trainer.seen), trainer.seen)

    def blocks(values: np.ndarray, weight: int) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(values), BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([weight]), pa.array(
                [values[i:i + BLOCK].astype(np.float32).tobytes()], pa.binary())], ["start", "weight", "floats"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for start, weight, floats in zip(*(c.to_pylist() for c in batch.columns)):
                found = sums.setdefault(start, [0, 0.0])
                found[0] += weight
                found[1] = found[1] + np.frombuffer(floats, np.float32).astype(np.float64)
        for start, (weight, floats) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([weight]), pa.array(
                [(floats / weight).astype(np.float32).tobytes()], pa.binary())], ["start", "weight", "floats"])

    schema = "start long, weight long, floats binary"
    mean = state.copy()
    for row in texts.mapInArrow(train, schema).repartition("start").mapInArrow(add, schema).collect():
        values = np.frombuffer(row["floats"], np.float32)
        mean[row["start"]:row["start"] + len(values)] = values
    return mean


def fit_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """A model trained once on every text of a table with one text column."""
    model = LogBilinear(vocabulary.sizes)
    state = np.concatenate([model.flat, np.full(len(model.flat), 1e-6, np.float32)])
    for first in (True, False):
        state = train_copies(texts, vocabulary, state, first)
    model.load(state[:len(model.flat)])
    return model


def score_texts(docs: DataFrame, key: str, text: str, train: DataFrame) -> DataFrame:
    """Per row of ``docs``: token counts, a unigram score and the model's score, all whole texts.

    ``train`` has the training texts as its one column. Words are lower-cased
    (A-Z) runs without ASCII white space; each text ends in one end token.
    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by frequency plus 0.1)
    and ``score``. Null texts are empty. Repeated rows give repeated results.
    Without training texts every token is unknown.

    A word without vectors of its own gets its share, by frequency, of the
    symbol of its ending. One that training lacks gets the share that words
    seen once have there, as one word.
    """
    counts = cut_lineage(word_counts(train))
    totals, once = np.zeros((2, ENDINGS + 1), np.int64)
    distinct = 0
    for r in counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words"),
                                          F.sum((F.col("count") == 1).cast("long")).alias("once")).collect():
        totals[r["ending"]], once[r["ending"]] = r["count"], r["once"]
        distinct += r["words"]
    vocabulary = learn_vocabulary(counts, totals)
    model = fit_model(train, vocabulary)

    n, spread = int(totals.sum()), float(totals.sum() + 0.1 * (distinct + 1))
    held = vocabulary.sizes[vocabulary.ending_symbols]
    unseen = (once + 0.5) / (held + once + 0.5)
    unseen[END] = 0.0
    log_unseen = np.log10(np.maximum(unseen, 1e-12))
    log_share = np.log10(np.maximum(1 - unseen, 1e-12)) - np.log10(np.maximum(held, 1))
    # By place among the frequent tokens; the last entry is for all others.
    word_share = np.append(np.where(vocabulary.alone, 0.0, log_share[vocabulary.endings] + np.log10(vocabulary.counts)), 0.0)
    base = np.append(np.log10((vocabulary.counts + 0.1) / spread), 0.0)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["row", "key", "hash", "ending", "times", "n_tokens", "n_known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(vocabulary)
        end = reader.place.get(END_HASH, -1)
        for batch in batches:
            for start, length in slices(batch.column(2)):
                part = batch.slice(start, length)
                words, at, place, lengths, line = reader.read(part.column(2))
                token_place = np.full(len(at) + length, end)
                token_place[np.arange(len(at)) + np.repeat(np.arange(length), lengths)] = place[at]
                first = np.cumsum(lengths + 1) - lengths - 1
                chances = model.log_chances(line) / np.log(10) + word_share[token_place]
                sums = [np.add.reduceat(x, first) for x in ((token_place >= 0).astype(np.int64), base[token_place], chances)]
                number = part.column(0).to_numpy()
                none, one = np.zeros(length, np.int64), np.ones(length, np.int64)
                # Rows of totals join no word; their spread hashes keep them apart.
                yield emit(part, np.arange(length), number * np.int64(0x1E3779B97F4A7C15), none - 1, one, lengths + 1, *sums)
                rare = place[at] < 0
                pairs, times = np.unique((np.repeat(np.arange(length), lengths) * len(words) + at)[rare], return_counts=True)
                owner, word = np.divmod(pairs, max(len(words), 1))
                facts = np.zeros((len(words), 2), np.int64)
                for i in np.flatnonzero(place < 0):
                    facts[i] = word_hash(words[i]), ending_of(words[i])
                yield emit(part, owner, facts[word, 0], facts[word, 1], times)
                if end < 0:
                    yield emit(part, np.arange(length), none + END_HASH, none + END, one)

    def emit(part: pa.RecordBatch, owner: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        zeros = [np.zeros(len(owner), np.int64)] * 2 + [np.zeros(len(owner))] * 2
        columns = [*columns, *(zeros if len(columns) == 3 else [])]
        return pa.RecordBatch.from_arrays([*(part.column(i).take(pa.array(owner)) for i in range(2)),
                                           *(pa.array(c) for c in columns)], names)

    key_type = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"row long, key {key_type}, hash long, ending long, times long, n_tokens long, "
                                    "n_known long, base double, score double")
    logs = F.broadcast(docs.sparkSession.createDataFrame(
        [(c, float(log_unseen[c]), float(log_share[c])) for c in range(ENDINGS + 1)],
        "ending long, log_unseen double, log_share double"))
    seen, rare = F.col("count").isNotNull(), F.col("ending") >= 0
    joined = (scored.join(counts.select("hash", "count"), "hash", "left").join(logs, "ending", "left")
              .select("row", "key", "n_tokens", (F.col("n_known") + F.when(rare & seen, F.col("times")).otherwise(0)).alias("n_known"),
                      (F.col("base") + F.when(rare, F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 0.1) / spread))
                       .otherwise(0.0)).alias("base"),
                      (F.col("score") + F.when(rare, F.col("times") * F.when(seen, F.log10("count") + F.col("log_share"))
                                               .otherwise(F.col("log_unseen"))).otherwise(0.0)).alias("score")))
    return (joined.groupBy("row", "key").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))
        .withColumnRenamed("key", key).drop("row"))
