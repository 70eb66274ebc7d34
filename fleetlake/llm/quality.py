"""A document quality classifier by attention-based multiple-instance learning.

A label says whether a document is good, not which passage made it so. Every
passage of a document is encoded; learned gated attention weighs the passages,
and the weighted mean of their representations is scored. The model is small,
so it is trained on a bounded sample of labelled documents and then applied to
every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import SubstringHashes, slices, utf8_bytes

PASSAGE_BYTES = 1024
SAMPLE_DOCUMENTS = 4000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Shares of these kinds of bytes describe a passage's look.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".,;:'\"()-", "!?",
         "#$%&*+=@^~", "/\\<>[]_`{|}")
_KIND = np.full(256, len(KINDS) + 1, np.uint8)
_KIND[128:] = len(KINDS)
for _i, _chars in enumerate(KINDS):
    _KIND[list(_chars.encode())] = _i
N_FEATURES = len(KINDS) + 2 + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row for each passage of ``PASSAGE_BYTES`` of every text, and
    each text's bounds among them. An empty or null text is one empty passage."""
    data, bounds = utf8_bytes(column)
    size = np.diff(bounds)
    count = np.maximum(1, -(-size // PASSAGE_BYTES))
    out = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(count)), count)
    starts = bounds[owner] + (np.arange(out[-1]) - out[owner]) * PASSAGE_BYTES
    lengths = np.minimum(bounds[owner + 1] - starts, PASSAGE_BYTES)
    passage = np.repeat(np.arange(out[-1]), lengths)
    kinds = np.bincount(passage * 16 + _KIND[data], minlength=int(out[-1]) * 16).reshape(-1, 16)[:, :len(KINDS) + 2]

    # A word belongs to the passage it starts in.
    word = ~SPACE[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    filled = np.flatnonzero(size)
    before[bounds[filled]] = False
    after[bounds[filled + 1] - 1] = False
    first, last = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    hashes, home = SubstringHashes(data).of(first, last), passage[first]
    total = np.bincount(home, minlength=out[-1])
    order = np.lexsort((hashes, home))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(home[order]) != 0)
    distinct = np.bincount(home[order][new], minlength=out[-1])
    echoed = np.zeros(len(home), bool)
    echoed[1:] = (hashes[1:] == hashes[:-1]) & (home[1:] == home[:-1])
    words = np.maximum(total, 1)
    features = np.column_stack([
        kinds / np.maximum(lengths, 1)[:, None], distinct / words, np.bincount(home[echoed], minlength=out[-1]) / words,
        np.minimum(np.bincount(home, last - first, minlength=out[-1]) / words, 40) / 10, np.log1p(lengths) / 7])
    return features.astype(np.float32), out


@dataclass
class AttentionModel:
    """Gated attention over passages (Ilse, Tomczak and Welling, 2018)."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fit(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, hidden: int = 16, passes: int = 60,
            rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Minimise log loss by Adam over shuffled batches; the same input gives the same model."""
        draw = np.random.Generator(np.random.PCG64(1))
        mean, scale = x.mean(0), x.std(0) + 1e-3
        w = {"embed": draw.normal(0, 0.3, (x.shape[1], hidden)), "embed0": np.zeros(hidden),
             "look": draw.normal(0, 0.3, (hidden, hidden)), "gate": draw.normal(0, 0.3, (hidden, hidden)),
             "attend": draw.normal(0, 0.3, hidden), "score": draw.normal(0, 0.3, hidden), "score0": np.zeros(1)}
        model = AttentionModel(w | {"mean": mean, "scale": scale})
        first, second, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
        for _ in range(passes):
            for rows in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 128)):
                count = np.diff(bounds)[rows]
                at = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in rows])
                slope = model._slopes(x[at], np.concatenate([[0], np.cumsum(count)]), labels[rows])
                step += 1
                for k, g in slope.items():
                    g = g + decay * w[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    model.weights[k] = w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return model

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        w, starts, count = self.weights, bounds[:-1], np.diff(bounds)
        x = (x - w["mean"]) / w["scale"]
        h = np.tanh(x @ w["embed"] + w["embed0"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        pull = (look * gate) @ w["attend"]
        share = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), count))
        share /= np.repeat(np.add.reduceat(share, starts), count)
        whole = np.add.reduceat(share[:, None] * h, starts)
        return x, h, look, gate, share, whole, 1 / (1 + np.exp(-(whole @ w["score"] + w["score0"])))

    def scores(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each document's probability of label 1; every document has a passage."""
        return self._forward(x, bounds)[-1] if len(bounds) > 1 else np.empty(0)

    def _slopes(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, count = self.weights, bounds[:-1], np.diff(bounds)
        x, h, look, gate, share, whole, p = self._forward(x, bounds)
        off = (p - labels) / len(labels)
        d_whole = np.repeat(off[:, None] * w["score"], count, axis=0)
        d_share = (d_whole * h).sum(1)
        d_pull = share * (d_share - np.repeat(np.add.reduceat(share * d_share, starts), count))
        d_look = d_pull[:, None] * w["attend"] * gate * (1 - look**2)
        d_gate = d_pull[:, None] * w["attend"] * look * gate * (1 - gate)
        d_h = (share[:, None] * d_whole + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - h**2)
        return {"embed": x.T @ d_h, "embed0": d_h.sum(0), "look": h.T @ d_look, "gate": h.T @ d_gate,
                "attend": (look * gate).T @ d_pull, "score": whole.T @ off, "score0": off.sum(keepdims=True)}


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``docs``: (doc_id, text). ``labels``: (doc_id, label), label 0 or 1; rows
    with a null are no labels. Without both kinds of label there is no model.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x, bounds = passages(part["text"])
            bags = [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(bags, pa.binary())], ["doc_id", "label", "bag"])

    # At most ``sample`` ids are broadcast, and as many short feature tables come back.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("string").alias("doc_id"), F.col("label").cast("int").alias("label"), "text").mapInArrow(
        encode, "doc_id string, label int, bag binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["bag"]))
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        return None
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    return AttentionModel.fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), y)


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is good.

    Only ``text`` enters the score; other columns are kept as they are, an old
    ``score`` is replaced. Null and empty texts are scored as one empty passage,
    repeated rows alike. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = shared.value.scores(*passages(part["text"]))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "score"])

    schema = docs.schema
    return docs.mapInArrow(score, type(schema)([*schema.fields]).add("score", "double"))
