"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, yet often a few passages decide.  Every
passage is encoded on its own; a gated attention, learned from the document
labels, weighs the encodings; and their weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import labelled_sample
from sitecat.llm.shipping import ship
from sitecat.llm.words import find_words, text_slices

PASSAGE_WORDS = 100
LABELLED_ROWS = 8_000  # documents that the model is fitted on, at most
LABELLED_PASSAGES = 64  # of each such document, evenly spread, at most; scoring sees all passages
KEEP_FROM = 0.3

FEATURES = 128 + 5


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, features) of every passage; a text without words has one empty passage.

    The features are the shares of the 128 ASCII characters, the share of other
    bytes, the shares of distinct words and of words equal to the one before,
    the mean word length, and the share of a full passage that is filled.
    """
    texts = len(offsets) - 1
    doc, start, end, words = find_words(data, offsets, lower=False)
    counts = np.bincount(doc, minlength=texts)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    place = np.arange(len(doc)) - (np.cumsum(counts) - counts)[doc]
    of = first[doc] + place // PASSAGE_WORDS
    total = int(passages.sum())
    out = np.zeros((total, FEATURES), np.float32)
    owner = np.repeat(np.arange(texts), passages)
    if not len(doc):
        return owner, out
    size = end - start
    byte_of = np.repeat(of, size)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] = 1
    np.subtract.at(inside, end, 1)
    used = data[np.cumsum(inside[:-1]) > 0]
    histogram = np.bincount(byte_of * 129 + np.minimum(used, 128), minlength=total * 129).reshape(total, 129)
    length = np.maximum(1, histogram.sum(axis=1))
    in_passage = np.bincount(of, minlength=total)
    some = np.maximum(1, in_passage)
    order = np.lexsort((words, of))
    new = np.ones(len(order), bool)
    new[1:] = (of[order][1:] != of[order][:-1]) | (words[order][1:] != words[order][:-1])
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    out[:, :129] = np.sqrt(histogram / length[:, None])
    out[:, 129] = np.bincount(of[order][new], minlength=total) / some
    out[:, 130] = np.bincount(of[same], minlength=total) / some
    out[:, 131] = length / some / 10
    out[:, 132] = in_passage / PASSAGE_WORDS
    return owner, out


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Their product, row by row: a fast matrix product rounds a row differently beside other rows."""
    return np.einsum("ij,jk->ik", rows, weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and output layer; ``owner`` of a passage is its document, in ascending order."""

    def __init__(self, seed: int = 7, hidden: int = 24, gate: int = 12) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "tanh": (hidden, gate), "gate": (hidden, gate), "attend": (gate, 1), "score": (hidden, 1)}
        self.p = {name: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32) for name, shape in shapes.items()}
        self.p |= {"encode_bias": np.zeros(hidden, np.float32), "score_bias": np.zeros(1, np.float32)}
        self.centre, self.spread = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)

    def _forward(self, x: np.ndarray, owner: np.ndarray) -> tuple:
        p = self.p
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        group = np.cumsum(np.append(False, owner[1:] != owner[:-1]))
        h = np.tanh(_times(x, p["encode"]) + p["encode_bias"])
        t, g = np.tanh(_times(h, p["tanh"])), _sigmoid(_times(h, p["gate"]))
        raw = _times(t * g, p["attend"])[:, 0]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[group])
        weight /= np.add.reduceat(weight, starts)[group]
        z = np.add.reduceat(weight[:, None] * h, starts)
        return _sigmoid(_times(z, p["score"])[:, 0] + p["score_bias"][0]), z, weight, h, t, g, starts, group

    def _gradients(self, x: np.ndarray, owner: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        score, z, weight, h, t, g, starts, group = self._forward(x, owner)
        error = ((score - y) / len(y))[:, None]
        dz = (error @ p["score"].T)[group]
        dweight = (dz * h).sum(axis=1)
        draw = weight * (dweight - np.add.reduceat(weight * dweight, starts)[group])
        dmix = draw[:, None] @ p["attend"].T
        dt, dg = dmix * g * (1 - t * t), dmix * t * g * (1 - g)
        dh = weight[:, None] * dz + dt @ p["tanh"].T + dg @ p["gate"].T
        dpre = dh * (1 - h * h)
        return {
            "encode": x.T @ dpre, "encode_bias": dpre.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ draw[:, None], "score": z.T @ error, "score_bias": error.sum(axis=0),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4) -> AttentionModel:
        """Adam on the cross-entropy of the document labels.  Without documents the model stays as it began."""
        if not bags:
            return self
        every = np.concatenate(bags)
        self.centre, self.spread = every.mean(axis=0), every.std(axis=0) + 0.01
        bags = [(bag - self.centre) / self.spread for bag in bags]
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                owner = np.repeat(np.arange(len(chosen)), [len(bags[i]) for i in chosen])
                found = self._gradients(np.concatenate([bags[i] for i in chosen]), owner, labels[chosen])
                step += 1
                for name, gradient in found.items():
                    gradient = gradient + decay * self.p[name]
                    mean[name] = 0.9 * mean[name] + 0.1 * gradient
                    square[name] = 0.999 * square[name] + 0.001 * gradient**2
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.p[name] = (self.p[name] - rate * change).astype(np.float32)
        return self

    def score(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """One score for each document in ``owner``, 0 to 1."""
        return self._forward((features - self.centre) / self.spread, owner)[0]


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED_ROWS) -> AttentionModel:
    """A model of ``label``, fitted on at most ``most`` labelled documents."""
    ship(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for _, data, offsets in text_slices(batch["text"]):
                owner, features = passage_features(data, offsets)
                for bag in np.split(features, np.flatnonzero(np.diff(owner)) + 1):
                    spread = np.unique(np.linspace(0, len(bag) - 1, LABELLED_PASSAGES).astype(int))
                    bags.append(bag[spread].astype("<f2").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast("int64"), batch["label"].cast("int32"), pa.array(bags, pa.binary())], ["doc_id", "label", "bag"])

    sample = labelled_sample(documents, labels, label, most).withColumnRenamed(label, "label")
    # A bounded number of documents with a bounded number of passages each.
    rows = sorted(map(tuple, sample.mapInArrow(encode, "doc_id long, label int, bag binary").collect()))
    bags = [np.frombuffer(bag, "<f2").reshape(-1, FEATURES).astype(np.float32) for _, _, bag in rows]
    return AttentionModel().fit(bags, np.array([label for _, label, _ in rows], np.float32))


def score_quality(documents: DataFrame, model: AttentionModel, score_col: str = "score") -> DataFrame:
    """Add ``score_col``, 0 to 1, from all passages of every text; null counts as empty.

    All rows stay, repeated ones too; equal texts have equal scores.  An
    existing column of that name is replaced.
    """
    ship(documents.sparkSession)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for _, data, offsets in text_slices(batch):
                owner, features = passage_features(data, offsets)
                found.append(model.score(features, owner).astype(float))
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return documents.withColumn(score_col, score(F.col("text").cast("string")))
