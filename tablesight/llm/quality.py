"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Each passage
is encoded from its words and their shapes; gated attention, learned from the
document labels, says how much each passage counts; and the weighted passage
representation gives the score. A long text with one bad stretch is thus judged
by the stretches that matter and not by its average.

The model is fitted in numpy on at most ``TRAIN_DOCS`` labelled documents.
Training and scoring read every passage of a text.

Defined results: a null or empty text is one passage without words and gets a
score like any other; rows without a label or id are not learned from, and of
rows that share an id only one is; without any labelled row every score is 0.5. Input columns named like an added column
are replaced.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, utf8

PASSAGE_WORDS = 64
TRAIN_DOCS = 6_000
SHAPES, WORDS, HIDDEN, GATES = 256, 768, 32, 16
ENCODED_PASSAGES = 2_048
CACHED_WORDS = 200_000
_REPEATED, _EMPTY = SHAPES - 1, SHAPES - 2
#: Letters become a or A, digits 9, everything beyond ASCII a letter; other characters stay.
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 57 if 48 <= b <= 57 else b for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.S)


class _Codes(dict):
    """Code of a word: the bucket of its shape and, above it, the bucket of the word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        shape = zlib.crc32(_RUN.sub(rb"\1", word.translate(_SHAPE))) % _EMPTY
        self[word] = code = shape + SHAPES * (zlib.crc32(word.lower()) % WORDS)
        return code


_codes = _Codes()


def passage_codes(text: bytes) -> np.ndarray:
    """Word codes, one row a passage, -1 after the last word; a word met before in its passage has its sign flipped below -1."""
    words = text.split()
    codes = np.full(max(1, -(-len(words) // PASSAGE_WORDS)) * PASSAGE_WORDS, -1, np.int32)
    codes[:len(words)] = [_codes[w] for w in words]
    codes = codes.reshape(-1, PASSAGE_WORDS)
    order = np.argsort(codes, axis=1, kind="stable")
    ranked = np.take_along_axis(codes, order, 1)
    again = np.zeros(codes.shape, bool)
    np.put_along_axis(again, order[:, 1:], (ranked[:, 1:] == ranked[:, :-1]) & (ranked[:, 1:] >= 0), 1)
    return np.where(again, -2 - codes, codes)


def features(codes: np.ndarray) -> np.ndarray:
    """Square roots of the shares of shapes, words and repeated words in each passage."""
    row = np.arange(len(codes))[:, None] * (SHAPES + WORDS)
    word = np.where(codes < -1, -2 - codes, codes)
    there = codes != -1
    at = [(row + word % SHAPES)[there], (row + SHAPES + word // SHAPES)[there], (row + _REPEATED + 0 * codes)[codes < -1],
          row[~there.any(1), 0] + _EMPTY]
    counts = np.bincount(np.concatenate(at), minlength=len(codes) * (SHAPES + WORDS)).reshape(len(codes), -1)
    return np.sqrt(counts / np.maximum(there.sum(1), 1)[:, None]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the passage encoder, the attention and its gate, and the output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, rng: np.random.Generator) -> QualityModel:
        size = {"encode": (SHAPES + WORDS, HIDDEN), "encode0": (HIDDEN,), "attend": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
                "focus": (GATES,), "out": (HIDDEN,), "out0": ()}
        return cls({k: (rng.normal(0, 0.5 / np.sqrt(s[-1]), s) if len(s) and k != "encode0" else np.zeros(s)).astype(np.float32)
                    for k, s in size.items()})

    def encode(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.tanh(features(codes[i:i + ENCODED_PASSAGES]) @ self.weights["encode"] + self.weights["encode0"])
                 for i in range(0, len(codes), ENCODED_PASSAGES)]
        return np.concatenate(parts)

    def pool(self, hidden: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Attention within each bag, whose first rows are ``starts``, and the probability of label 1."""
        w, sizes = self.weights, np.diff(starts, append=len(hidden))
        attend, gate = np.tanh(hidden @ w["attend"]), _sigmoid(hidden @ w["gate"])
        raw = (attend * gate) @ w["focus"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        bag = np.add.reduceat(hidden * share[:, None], starts)
        return {"attend": attend, "gate": gate, "share": share, "bag": bag, "p": _sigmoid(bag @ w["out"] + w["out0"])}

    def gradients(self, codes: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the bags."""
        w, sizes = self.weights, np.diff(starts, append=len(codes))
        x = features(codes)
        hidden = np.tanh(x @ w["encode"] + w["encode0"])
        f = self.pool(hidden, starts)
        error = (f["p"] - labels) / len(labels)
        bag = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        pull = (bag * hidden).sum(1)
        raw = f["share"] * (pull - np.repeat(np.add.reduceat(f["share"] * pull, starts), sizes))
        both = raw[:, None] * w["focus"]
        attend = both * f["gate"] * (1 - f["attend"] ** 2)
        gate = both * f["attend"] * f["gate"] * (1 - f["gate"])
        back = (bag * f["share"][:, None] + attend @ w["attend"].T + gate @ w["gate"].T) * (1 - hidden**2)
        return {"encode": x.T @ back, "encode0": back.sum(0), "attend": hidden.T @ attend, "gate": hidden.T @ gate,
                "focus": (f["attend"] * f["gate"]).T @ raw, "out": f["bag"].T @ error, "out0": error.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator, rounds: int = 12,
            bags_a_step: int = 64, rate: float = 3e-3, decay: float = 1e-4) -> None:
        """Adam over shuffled bags."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(rounds):
            for chosen in np.array_split(rng.permutation(len(bags)), -(-len(bags) // bags_a_step)):
                own, step = [bags[i] for i in chosen], step + 1
                starts = np.cumsum([0, *(len(b) for b in own[:-1])])
                for k, g in self.gradients(np.concatenate(own), starts, labels[chosen]).items():
                    g = g + decay * self.weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    ahead = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * ahead).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  label_col: str = "quality", train_docs: int = TRAIN_DOCS, seed: int = 11) -> QualityModel:
    """Fit the model on up to ``train_docs`` of the labelled documents, chosen by a hash of their id."""
    rng = np.random.default_rng(seed)
    model = QualityModel.new(rng)
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max(label_col).cast("double").alias("__label"))
              .orderBy(F.xxhash64(id_col, F.lit(seed)), id_col).limit(train_docs))

    def bag(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([passage_codes(t).tobytes() for t in utf8(batch, text_col)], pa.binary())]

    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    rows = annotate(rows, bag, "__bag binary", keep=[id_col, "__label"])
    # However often an id repeats, one bag of it reaches the driver.
    rows = rows.groupBy(id_col, "__label").agg(F.min("__bag").alias("__bag")).toPandas().sort_values(id_col)
    if not len(rows):
        model.weights = {k: np.zeros_like(v) for k, v in model.weights.items()}
        return model
    bags = [np.frombuffer(b, np.int32).reshape(-1, PASSAGE_WORDS) for b in rows["__bag"]]
    model.fit(bags, rows["__label"].to_numpy(np.float32), rng)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) of ``docs`` with ``score``, the probability of label 1."""
    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.concatenate(list(_scores(model, utf8(batch, text_col)))).astype(float))]

    return annotate(docs, score, "score double", keep)


def _scores(model: QualityModel, texts: list[bytes]) -> Iterator[np.ndarray]:
    for i in range(0, len(texts), 100):
        codes = [passage_codes(t) for t in texts[i:i + 100]]
        starts = np.cumsum([0, *(len(c) for c in codes[:-1])])
        hidden = model.encode(np.concatenate(codes))
        yield model.pool(hidden, starts)["p"]
