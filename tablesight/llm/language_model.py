"""Scoring of texts by a log-bilinear language model.

Two words of context predict the next by a bilinear score, trained with
noise-contrastive estimation: every task fits a copy of the model to the word
triples of its own documents, and the copies are averaged, round by round, so
all training texts take part and none leaves its task. Products of the trained
matrices give the normaliser of every context at once, and with it normalised
probabilities.

The model's outputs are the most frequent words, the end of the text, and
classes of all other words by their last letters. Within a class a word has its
smoothed share of the class's counts, so the probabilities of all words, seen
and unseen, sum to one.

Counts are exact and cover the whole corpus. The most frequent words go to all
tasks as a table of fixed size; the occurrences of rarer ones are joined with
the counts.

Defined results: a null or empty text is its end token alone; an empty training
table leaves every word unseen; repeated rows count and are scored as often as
they occur. Input columns named like an added column are replaced.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, slices, utf8
from tablesight.session import cut_lineage

END = b""
OUTPUTS, CLASSES, WIDTH = 1024, 256, 16
SENT_WORDS = 1 << 18
FLUSHED_WORDS = 400_000
NOISE, SHARED_NOISE = 16, 64
ROWS_A_STEP, MOST_AT_ONCE, FITTED_TOKENS = 2_048, 16, 4_000_000


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (ASCII), then the end token."""
    return [*text.lower().split(), END]


def word_class(word: bytes) -> int:
    """The output of a word that has none of its own."""
    return OUTPUTS - CLASSES + zlib.crc32(word[-3:]) % CLASSES


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (binary) and ``n`` over all texts, end tokens included."""
    def flush(counts: Counter[bytes]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                           ["word", "n"])
        counts.clear()
        return batch

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in utf8(part, text_col):
                counts.update(tokens(text))
            if len(counts) > FLUSHED_WORDS:
                yield flush(counts)
        yield flush(counts)

    return docs.select(text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The frequent words with their counts and outputs, and the totals over all words."""

    known: dict[bytes, int]
    counts: np.ndarray
    outputs: np.ndarray
    output_counts: np.ndarray
    rest: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        sent = 0
        # The least count, by steps of a twentieth, that leaves SENT_WORDS words at most.
        step = F.floor(20 * F.log("n"))
        least = 10**6
        for size, at in sorted(((r["count"], r.step) for r in counts.groupBy(step.alias("step")).count().collect()),
                               key=lambda r: -r[1]):
            if (sent := sent + size) > SENT_WORDS:
                break
            least = at
        rows = counts.filter(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        words = [bytes(w) for w in rows["word"]]
        own = [w for w in words[:OUTPUTS - CLASSES] if w != END][:OUTPUTS - CLASSES - 1]
        output = {END: 0} | {w: i for i, w in enumerate(own, 1)}
        # Counts and distinct words of each class, without the words that are outputs themselves.
        suffix = F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")) % CLASSES
        per_class = np.zeros((OUTPUTS, 2))
        for c, n, v in counts.filter(F.length("word") > 0).groupBy(suffix.alias("c")).agg(F.sum("n"), F.count(F.lit(1))).collect():
            per_class[OUTPUTS - CLASSES + c] = n, v
        number = dict(zip(words, rows["n"].tolist()))
        for w in own:
            per_class[word_class(w)] -= number[w], 1
        seen = per_class[:, 0].copy()
        for w, i in output.items():
            seen[i] = number.get(w, 0)
        return cls({w: i for i, w in enumerate(words)}, rows["n"].to_numpy(np.float64),
                   np.array([output[w] if w in output else word_class(w) for w in words], np.int32),
                   seen, np.log10(per_class.sum(1) + 1), int(total), int(distinct))

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Place among the frequent words (-1: none) and output of each token, and the tokens without a place."""
        words = tokens(text)
        place = np.array([self.known.get(w, -1) for w in words], np.int64)
        output = np.zeros(len(words), np.int32)
        there = place >= 0
        output[there] = self.outputs[place[there]]
        rare = [words[i] for i in np.flatnonzero(~there)]
        output[~there] = [word_class(w) if w else 0 for w in rare]
        return place, output, rare


def contexts(output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs two and one places before each token; a text begins after an end."""
    before = np.concatenate([[0, 0], output])
    return before[:-2], before[1:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sums(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by their place."""
    order = np.argsort(at, kind="stable")
    places, starts = np.unique(at[order], return_index=True)
    out = np.zeros((size, *rows.shape[1:]), np.float32)
    out[places] = np.add.reduceat(rows[order], starts)
    return out


class LogBilinear:
    """Context vectors, their weights by position, output vectors and biases."""

    shapes = {"word": (OUTPUTS, WIDTH), "output": (OUTPUTS, WIDTH), "bias": (OUTPUTS,), "far": (WIDTH,), "near": (WIDTH,)}

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32)
        bounds = np.cumsum([0, *(math.prod(s) for s in self.shapes.values())])
        self.part = {k: self.flat[a:b].reshape(s) for (k, s), a, b in zip(self.shapes.items(), bounds, bounds[1:])}

    @classmethod
    def new(cls, noise: np.ndarray, seed: int) -> LogBilinear:
        model = cls(np.random.default_rng(seed).normal(0, 0.1, sum(math.prod(s) for s in cls.shapes.values())))
        model.part["bias"][:] = np.log(noise)
        model.part["far"][:] = model.part["near"][:] = 1
        return model

    def gradients(self, far: np.ndarray, near: np.ndarray, target: np.ndarray, weight: np.ndarray, log_noise: np.ndarray,
                  drawn: np.ndarray) -> np.ndarray:
        """Of the noise-contrastive loss; the ``drawn`` outputs stand for ``NOISE`` draws a token."""
        p = self.part
        guess = p["far"] * p["word"][far] + p["near"] * p["word"][near]
        true = (guess * p["output"][target]).sum(1) + (p["bias"] - log_noise)[target]
        true = (_sigmoid(true) - 1) * weight
        false = _sigmoid(guess @ p["output"][drawn].T + (p["bias"] - log_noise)[drawn])
        false *= weight[:, None] * np.float32(NOISE / len(drawn))
        back = true[:, None] * p["output"][target] + false @ p["output"][drawn]
        output = _sums(true[:, None] * guess, target, OUTPUTS) + _sums(false.T @ guess, drawn, OUTPUTS)
        bias = np.bincount(target, true, OUTPUTS) + np.bincount(drawn, false.sum(0), OUTPUTS)
        word = _sums(back, far, OUTPUTS) * p["far"] + _sums(back, near, OUTPUTS) * p["near"]
        return np.concatenate([word.ravel(), output.ravel(), bias, (back * p["word"][far]).sum(0),
                               (back * p["word"][near]).sum(0)]).astype(np.float32)

    def fit(self, triples: np.ndarray, counts: np.ndarray, noise: np.ndarray, rng: np.random.Generator, rate: float) -> None:
        """One pass of Adam over the counted triples; a frequent triple comes in many steps."""
        times = -(-counts // MOST_AT_ONCE)
        triples, weight = np.repeat(triples, times), np.repeat((counts / times).astype(np.float32), times)
        mean, square = np.zeros_like(self.flat), np.zeros_like(self.flat)
        log_noise = np.log(NOISE * noise).astype(np.float32)
        order = rng.permutation(len(triples))
        steps = -(-len(order) // ROWS_A_STEP)
        for step, at in enumerate(np.array_split(order, steps), 1):
            rest, target = np.divmod(triples[at], OUTPUTS)
            far, near = np.divmod(rest, OUTPUTS)
            drawn = rng.choice(OUTPUTS, SHARED_NOISE, p=noise)
            g = self.gradients(far, near, target, weight[at] / weight[at].sum(), log_noise, drawn)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.flat -= rate * (1 - (step - 1) / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each output after a far and after a near word (bias included), and the log normaliser of every pair."""
        p = self.part
        far = (p["far"] * p["word"]) @ p["output"].T
        near = (p["near"] * p["word"]) @ p["output"].T + p["bias"]
        top_far, top_near = far.max(1, keepdims=True), near.max(1, keepdims=True)
        total = np.exp(far - top_far).astype(np.float64) @ np.exp(near - top_near).astype(np.float64).T
        return far, near, (np.log(np.maximum(total, 1e-300)) + top_far + top_near.T).astype(np.float32)


def train(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = 1, rate: float = 0.007,
          seed: int = 3) -> LogBilinear:
    """Fit the model to all texts of ``docs``."""
    noise = (vocabulary.output_counts + 1) / (vocabulary.output_counts + 1).sum()
    model = LogBilinear.new(noise, seed)
    context = docs.sparkSession.sparkContext
    words = context.broadcast(vocabulary)
    parts = max(1, math.isqrt(docs.rdd.getNumPartitions()))
    for turn in range(rounds):
        start = context.broadcast(model.flat)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local, seen, own = LogBilinear(start.value.copy()), 0, []
            for part in chain(slices(batches), [None]):
                for text in utf8(part, text_col) if part else ():
                    output = words.value.read(text)[1].astype(np.int64)
                    far, near = contexts(output)
                    own.append((far * OUTPUTS + near) * OUTPUTS + output)
                if own and (part is None or sum(map(len, own)) > FITTED_TOKENS):
                    triples, counts = np.unique(np.concatenate(own), return_counts=True)
                    local.fit(triples, counts, noise, np.random.default_rng([seed, turn, len(triples)]), rate / (1 + turn))
                    seen, own = seen + int(counts.sum()), []
            yield _weighted(seen, local.flat * float(seen))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, total = 0, np.zeros(len(start.value))
            for batch in batches:
                for n, flat in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    weight, total = weight + n, total + np.frombuffer(flat)
            yield _weighted(weight, total)

        schema = "weight bigint, total binary"
        sums = docs.select(text_col).mapInArrow(fit, schema).repartition(parts).mapInArrow(add, schema).collect()
        if weight := sum(r.weight for r in sums):
            model = LogBilinear(sum(np.frombuffer(r.total) for r in sums) / weight)
    return model


def _weighted(weight: int, total: np.ndarray) -> pa.RecordBatch:
    total = total.astype(np.float64).tobytes()
    return pa.RecordBatch.from_arrays([pa.array([weight], pa.int64()), pa.array([total], pa.binary())], ["weight", "total"])


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinear, text_col: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all but the text) with ``n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with one added to each count; ``n_known`` counts the tokens
    that training saw."""
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in (keep or docs.columns) if c not in [*added, text_col]]
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model.tables()))
    every = math.log10(vocabulary.total + vocabulary.distinct + 1)

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        words, (far_table, near_table, normaliser) = sent.value
        log_count, rows = np.log10(words.counts + 1), []
        for text in utf8(batch, text_col):
            place, output, rare = words.read(text)
            far, near = contexts(output)
            there = place[place >= 0]
            shared = output >= OUTPUTS - CLASSES
            likely = (far_table[far, output] + near_table[near, output] - normaliser[far, near]).sum(dtype=np.float64)
            likely = likely / math.log(10) + log_count[place[shared & (place >= 0)]].sum() - words.rest[output[shared]].sum()
            rows.append((len(output), len(there), log_count[there].sum() - len(output) * every, likely, rare))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]

    rows = annotate(docs, read, "n_tokens bigint, n_known bigint, base_score double, score double, __rare array<binary>",
                    keep=kept)
    rows = cut_lineage(rows.withColumn("__row", F.monotonically_increasing_id()))
    rare = rows.select("__row", F.explode("__rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("__row").agg(F.count(F.lit(1)).alias("__n"), F.sum(F.log10(F.col("n") + 1)).alias("__log"))
    more = F.coalesce("__log", F.lit(0.0))
    return rows.join(rare, "__row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("__n", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
