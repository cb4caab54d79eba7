"""Toxicity by class-conditional Kneser-Ney models of the letters of words.

Two models give every letter a probability after those before it in its word:
one counts toxic documents, one ordinary documents. What a class has rarely or
never seen, it takes from Kneser-Ney backoff counts that both classes share, so
a rare expression speaks for a class only as far as that class has seen it, and
a form of a known insult is recognised by its stem.

A word's evidence is the difference of its two log-likelihoods, and a text's is
the mean over its words, so that long and short texts compare. Two things keep
the mean to the point: the text's own median word is taken as zero, as a
language that has more toxic documents is not itself toxic; and ordinary words
that one class knows by heart count against toxicity only down to ``LEAST``.
The mean becomes a probability by a curve fitted to documents held back from
the counts.

The models are fitted on at most ``TRAIN_DOCS`` labelled documents, whole texts;
a word counts once for each document, however often it is repeated there.

Defined results: a null or empty text, or one without letters, has evidence
zero; rows without a label or id are not learned from, and of rows that share
an id only one is; without labelled rows of both kinds every score is 0.5.
Input columns named like an added column are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, utf8

ORDER = 6
DISCOUNT = 0.75
TRAIN_DOCS = 30_000
#: Letter sequences found in fewer words of documents keep to the backoff.
MIN_COUNT = 2
LEAST = -0.5
#: Words without evidence that join each text, so that a text of one word is not its own yardstick.
NEUTRAL_WORDS = 4
CACHED_WORDS = 200_000
START, END, UNSEEN = "^", "$", "\0"
_WORD = re.compile(r"[^\W\d_]+")


def word_list(text: bytes) -> list[str]:
    return _WORD.findall(text.decode().lower())


def _context_sums(grams: pd.Series, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: the count of its context (all but the last letter), and the share of it that the discount frees."""
    context = pd.factorize(grams.str[:-1])[0]
    total = np.bincount(context, counts)[context]
    return total, np.bincount(context, np.minimum(counts, DISCOUNT))[context] / np.maximum(total, 1)


def backoff(grams: pd.Series, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Interpolated Kneser-Ney probability of the last letter of each sequence after the letters before it.

    Shorter sequences count the different letters found before them; those that
    begin a word keep their own counts, as nothing else comes before."""
    total, free = _context_sums(grams, counts)
    if order == 1:
        lower = np.full(len(grams), 1 / max(len(grams), 1))
    else:
        whole = (grams.str.len() < order).to_numpy()
        shorter = grams.where(whole, grams.str[1:]).to_numpy()
        below = pd.Series(np.where(whole, counts, counts > 0)).groupby(shorter).sum()
        chance = pd.Series(backoff(pd.Series(below.index), below.to_numpy(float), order - 1), below.index)
        lower = chance.reindex(shorter).to_numpy()
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + free * lower


def class_chances(grams: pd.Series, counts: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One class's probability of each sequence's last letter, and the share that its context leaves to the ``shared`` one."""
    total, free = _context_sums(grams, counts)
    free = np.where(total > 0, free, 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1) + free * shared, free


def log_ratios(table: pd.DataFrame) -> dict[str, float]:
    """Log of toxic over ordinary probability for each letter sequence, and for each context before an unseen letter.

    ``table`` has ``gram`` and its counts in both classes, ``toxic`` and
    ``ordinary``. For an unseen letter the shared probability cancels out."""
    counts = {c: table[c].to_numpy(float) for c in ("toxic", "ordinary")}
    both = counts["toxic"] + counts["ordinary"]
    shared = backoff(table["gram"], both)
    (toxic, left), (ordinary, right) = (class_chances(table["gram"], counts[c], shared) for c in ("toxic", "ordinary"))
    contexts = pd.Series(np.log(left / right), table["gram"].str[:-1] + UNSEEN)
    seen = pd.Series(np.log(toxic / ordinary), table["gram"])[both >= MIN_COUNT]
    return dict(zip(contexts.index, contexts.to_list())) | dict(zip(seen.index, seen.to_list()))


@dataclass
class ToxicityModel:
    """Log ratios of letter sequences, and the curve that turns a text's evidence into a probability."""

    ratios: dict[str, float]
    scale: tuple[float, float] = (0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict)

    def word_evidence(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            whole, total = START + word + END, 0.0
            for end in range(2, len(whole) + 1):
                gram = whole[max(0, end - ORDER):end]
                ratio = self.ratios.get(gram)
                total += self.ratios.get(gram[:-1] + UNSEEN, 0.0) if ratio is None else ratio
            self.known[word] = max(total, LEAST)
        return self.known[word]

    def evidence(self, text: bytes) -> float:
        values = np.array([0.0] * NEUTRAL_WORDS + [self.word_evidence(w) for w in word_list(text)])
        return float(values.mean() - np.median(values))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (self.scale[0] * evidence + self.scale[1]))


def fit_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the evidence."""
    spread = max(evidence.std(), 1e-9)
    x, scale = np.stack([evidence / spread, np.ones(len(evidence))], 1), np.zeros(2)
    for _ in range(25):
        p = 0.5 + 0.5 * np.tanh(0.5 * x @ scale)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        scale = scale - np.linalg.solve(curve, x.T @ (p - labels) + 0.1 * scale)
    return float(scale[0] / spread), float(scale[1])


def count_grams(words: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: how many rows of each class (``toxic`` 1 or 0) have a ``word`` with this letter sequence."""
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    whole = F.concat(F.lit(START), "word", F.lit(END))
    grams = F.transform(F.sequence(F.lit(2), F.length("word") + 2), lambda end: F.substring(
        whole, F.greatest(end - ORDER + 1, F.lit(1)), F.least(end, F.lit(ORDER))))
    return words.select(F.explode(grams).alias("gram"), "toxic", "ordinary").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def train_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   label_col: str = "toxic", train_docs: int = TRAIN_DOCS, seed: int = 13) -> ToxicityModel:
    """Fit the models on up to ``train_docs`` labelled documents, chosen by a hash of their id; a fifth of them fits the curve."""
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max(label_col).cast("int").alias("__toxic")).orderBy(draw, id_col).limit(train_docs))
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    # However often an id repeats, one text of it is learned from.
    rows = rows.groupBy(id_col, "__toxic").agg(F.min(text_col).alias(text_col))
    held_back = F.pmod(draw, F.lit(5)) == 0

    def split(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([sorted(set(word_list(t))) for t in utf8(batch, text_col)], pa.list_(pa.string()))]

    words = annotate(rows.filter(~held_back), split, "__words array<string>", keep=["__toxic"])
    table = count_grams(words.select(F.explode("__words").alias("word"), F.col("__toxic").alias("toxic"))).toPandas()
    if not (table["toxic"].any() and table["ordinary"].any()):
        return ToxicityModel({})
    model = ToxicityModel(log_ratios(table))
    found = _weigh(rows.filter(held_back), model, text_col, "evidence", ["__toxic"]).toPandas()
    if found["__toxic"].nunique() == 2:
        model.scale = fit_curve(found["evidence"].to_numpy(), found["__toxic"].to_numpy(float))
    return model


def _weigh(docs: DataFrame, model: ToxicityModel, text_col: str, name: str, keep: list[str] | None) -> DataFrame:
    """``docs`` with the ``evidence`` of each text, or the ``score`` that follows from it."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.array([sent.value.evidence(t) for t in utf8(batch, text_col)])
        return [pa.array(sent.value.probability(found) if name == "score" else found, pa.float64())]

    return annotate(docs, read, f"{name} double", keep)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) of ``docs`` with ``score``, the probability of label 1."""
    return _weigh(docs, model, text_col, "score", keep)
