"""A quality classifier that learns which passages of a document decide its label.

Labels belong to whole documents, but junk may fill only a part of one. Each
passage is encoded on its own; gated attention, learned from document labels
alone, weighs the passages, and their weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSAGE_WORDS = 150
N_FEATURES = 256 + 5
# At most this many labelled documents are collected to fit the model; its own size is fixed.
TRAINING_DOCUMENTS = 6000


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of about 150 words; an empty text has one row of zeros.

    Features are the square roots of byte shares, which tell scripts, case and
    symbols apart, and how varied the words and three-word runs are.
    """
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), N_FEATURES), np.float32)
    for i in range(0, len(words), PASSAGE_WORDS):
        part = words[i:i + PASSAGE_WORDS]
        data = b" ".join(part)
        row = rows[i // PASSAGE_WORDS]
        row[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data))
        runs = list(zip(part, part[1:], part[2:]))
        row[256:] = (1, len(part) / PASSAGE_WORDS, len(set(part)) / len(part),
                     len(set(runs)) / len(runs) if runs else 1, len(data) / len(part) / 10)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over the encoded passages of each document, fitted by Adam on the log loss."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES, hidden), "shift": (hidden,), "tanh": (hidden, gate), "gate": (hidden, gate),
                  "weigh": (gate,), "score": (hidden,), "bias": ()}
        self.params = {k: np.asarray(rng.normal(0, 1 / np.sqrt(s[0]) if s else 0, s), np.float32)
                       for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        p, sizes = self.params, np.diff(starts, append=len(x))
        h = np.tanh(x @ p["encode"] + p["shift"])
        t, g = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["gate"])
        e = (t * g) @ p["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, t, g, a, z, _sigmoid(z @ p["score"] + p["bias"]), sizes

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document's passages."""
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self._forward((np.concatenate(bags) - self.mean) / self.scale, starts)[5].astype(float)

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        h, t, g, a, z, out, sizes = self._forward(x, starts)
        error = (out - y) / len(y)
        dz = np.repeat(error[:, None] * p["score"], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dt, dg = de[:, None] * p["weigh"] * g * (1 - t * t), de[:, None] * p["weigh"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "shift": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
                "weigh": (t * g).T @ de, "score": z.T @ error, "bias": error.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64,
            rate: float = 0.004, decay: float = 1e-4, seed: int = 5) -> AttentionModel:
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.01
        bags, rng, step = [(b - self.mean) / self.scale for b in bags], np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                chosen, step = order[i:i + batch], step + 1
                own = [bags[j] for j in chosen]
                grads = self._gradients(np.concatenate(own), np.cumsum([0, *map(len, own[:-1])]), labels[chosen])
                for k, grad in grads.items():
                    grad = grad + decay * self.params[k]
                    first[k] = 0.9 * first[k] + 0.1 * grad
                    second[k] = 0.999 * second[k] + 0.001 * grad * grad
                    self.params[k] = self.params[k] - np.float32(rate) * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _encoded(docs: DataFrame) -> DataFrame:
    """The first column and the features of the second, as bytes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([encode_passages(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), features], ["label", "features"])
    return docs.mapInArrow(encode, "label double, features binary")


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                      most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fit on at most ``most`` labelled documents, those with the smallest key hashes.

    Rows with a null key or label are not used. Without any labelled document
    there is no model (None).
    """
    order = F.xxhash64(F.col(key))
    chosen = (labels.select(key, F.col(label).cast("double").alias("_label")).dropna()
              .orderBy(order, key).limit(most))
    pairs = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key)
    rows = sorted((r.label, bytes(r.features)) for r in _encoded(pairs.select("_label", "_text")).collect())
    if not rows:
        return None
    bags = [np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for _, f in rows]
    return AttentionModel().fit(bags, np.array([y for y, _ in rows], np.float32))


def score_quality(docs: DataFrame, text: str, model: AttentionModel | None, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: the probability of label 1 of each whole text.

    Null and empty texts are scored as a passage without words. Without a
    model all scores are 0.5. Repeated rows are scored alike.
    """
    names, place = [*docs.columns, score], docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                scores = (np.full(part.num_rows, 0.5) if model is None
                          else model.predict([encode_passages(t.as_py()) for t in part.column(place)]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names)
    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))
