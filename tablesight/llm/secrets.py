"""Secret scanning: fixed patterns, and a character network for what they miss.

Three patterns find assigned passwords and tokens, access key ids and hex keys.
Every other long token is a candidate. A small convolutional network judges all
of them, findings of the patterns too, by their characters and those around. The network is trained in numpy on
all distinct labelled findings, by many tasks at once; its threshold is calibrated
on the fifth of them that is held back from training, as the highest score that
keeps the wanted recall; the precision that this leaves is kept with it. Findings
of the patterns always stay; the network only adds spans.

Defined results: a null or empty text has no spans; repeated rows are scanned
one by one; without labelled findings of both kinds the network adds nothing.
Input columns named like an added column are replaced.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, utf8
from tablesight.session import cut_lineage

#: The kind, its pattern, the group whose length counts, and the least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CONTEXT, LONGEST = 16, 48
SYMBOLS, FILTERS, REACH = 41, 24, 5
RECALL = 0.98
#: How many findings of the commoner label a task learns from at a time.
PART_FINDINGS = 3_000

Span = tuple[int, int, str]


def pattern_spans(text: str, key_only: bool = False) -> list[Span]:
    """``start, end, kind`` of the patterns' findings, by start and then kind as listed; ``key_only`` leaves out what a key is assigned to."""
    found = [(m.start(group if key_only else 0), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, PATTERNS[k][0]) for start, k, end in sorted(found)]


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long tokens that overlap no known span (``known`` by start)."""
    found, at, covered = [], 0, 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][0] < end:
            covered, at = max(covered, known[at][1]), at + 1
        if covered <= start:
            found.append((start, end))
    return found


def _symbols() -> np.ndarray:
    """A number for each ASCII character: letters by place in the alphabet, capitals and digits as a few groups, some marks."""
    out = np.zeros(128, np.uint8)
    for code in range(128):
        char = chr(code)
        if char.islower():
            out[code] = 10 + code - 97
        elif char.isupper():
            out[code] = 6 + code % 4
        elif char.isdigit():
            out[code] = 3 + code % 3
        else:
            out[code] = 36 + "=:\"' ".find(char) if char in "=:\"' " else 1 + (char in "+/_-")
    return out


_SYMBOLS = _symbols()


def windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each span within its context, and the span of each row; a long span takes several rows.

    Characters of the context have symbols of their own."""
    rows, owner = [], []
    for k, (start, end) in enumerate(spans):
        for at in range(start, end, LONGEST):
            stop = min(end, at + LONGEST)
            own = text[max(0, at - CONTEXT):stop + CONTEXT].encode("ascii", "replace")
            row = _SYMBOLS[np.frombuffer(own, np.uint8)]
            left = min(at, CONTEXT)
            row[:left] += SYMBOLS
            row[left + stop - at:] += SYMBOLS
            rows.append(np.pad(row, (CONTEXT - left, CONTEXT + LONGEST + left - len(row))))
            owner.append(k)
    return np.array(rows, np.uint8).reshape(-1, 2 * CONTEXT + LONGEST), np.array(owner, int)


@dataclass
class SecretNetwork:
    """Convolution filters over symbols, the output weights, the calibration and the threshold.

    ``precision`` is the share of secrets among the held-back findings that reach the threshold, both labels weighing the same."""

    filters: np.ndarray
    out: np.ndarray
    scale: np.ndarray
    threshold: float = 2.0
    precision: float | None = None

    @classmethod
    def new(cls, rng: np.random.Generator) -> SecretNetwork:
        return cls(rng.normal(0, 0.1, (REACH, 2 * SYMBOLS, FILTERS)).astype(np.float32),
                   rng.normal(0, 0.1, FILTERS + 1).astype(np.float32), np.array([1.0, 0.0]))

    @classmethod
    def of(cls, flat: np.ndarray) -> SecretNetwork:
        """The network with these weights in one row, as ``flat`` gives them; not calibrated."""
        filters, out = np.split(flat.astype(np.float32), [-FILTERS - 1])
        return cls(filters.reshape(REACH, 2 * SYMBOLS, FILTERS), out, np.array([1.0, 0.0]))

    def flat(self) -> np.ndarray:
        return np.append(self.filters, self.out)

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of every filter, and where it was."""
        steps = rows.shape[1] - REACH + 1
        answer = sum(self.filters[k][rows[:, k:k + steps]] for k in range(REACH))
        best = answer.argmax(1)
        return np.maximum(np.take_along_axis(answer, best[:, None], 1)[:, 0], 0), best

    def logit(self, rows: np.ndarray) -> np.ndarray:
        parts = [self.pool(rows[i:i + 512])[0] @ self.out[:-1] + self.out[-1] for i in range(0, len(rows), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale[0] * self.logit(rows) + self.scale[1])

    def fit(self, rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, rounds: int = 6, rate: float = 0.3) -> None:
        """Gradient steps with momentum; both labels weigh the same."""
        weight = _even(labels)
        speed = [np.zeros_like(self.filters), np.zeros_like(self.out)]
        for _ in range(rounds):
            for at in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 64)):
                top, best = self.pool(rows[at])
                error = ((_sigmoid(top @ self.out[:-1] + self.out[-1]) - labels[at]) * weight[at] / len(at)).astype(np.float32)
                back = error[:, None] * self.out[:-1] * (top > 0)
                filters = np.zeros_like(self.filters)
                for k in range(REACH):
                    symbol = np.take_along_axis(rows[at], best + k, 1)
                    np.add.at(filters[k], (symbol, np.arange(FILTERS)), back)
                for v, g, w in zip(speed, (filters, np.append(error @ top, error.sum())), (self.filters, self.out)):
                    v *= 0.9
                    v -= rate * 0.1 * g
                    w += v

    def calibrate(self, rows: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit the scores of held-back findings to their labels, which weigh the same, then set the threshold that keeps ``recall``."""
        self.calibrate_logits(self.logit(rows), labels, np.ones(len(rows)), recall)

    def calibrate_logits(self, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """As :meth:`calibrate`, for findings that are counted by logit and label."""
        weight = counts * _even(labels, counts)
        x = np.stack([logits, np.ones(len(logits))], 1)
        for _ in range(20):
            p = _sigmoid(x @ self.scale)
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            self.scale = self.scale - np.linalg.solve(curve, x.T @ (weight * (p - labels)) + 1e-2 * (self.scale - [1, 0]))
        scores = _sigmoid(x @ self.scale)
        order = np.argsort(scores)
        secrets = np.cumsum((counts * labels)[order])
        self.threshold = float(scores[order][np.searchsorted(secrets, math.floor((1 - recall) * (secrets[-1] - 1)), "right")])
        self.precision = float(np.average(labels[scores >= self.threshold], weights=weight[scores >= self.threshold]))


def _even(labels: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights by which both labels count the same."""
    share = np.average(labels, weights=counts)
    return np.where(labels, 0.5 / share, 0.5 / (1 - share))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def pattern_findings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Findings with a label: those of the patterns (``secret`` true) and all other candidates.

    ``symbols`` holds the finding as the network reads it."""
    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text in utf8(batch, text_col):
            text = text.decode()
            spans = [(a, b) for a, b, _ in pattern_spans(text, key_only=True)], candidates(text, pattern_spans(text))
            out.append([{"symbols": row.tobytes(), "secret": secret} for own, secret in zip(spans, (True, False))
                        for row in windows(text, own)[0]])
        return [pa.array(out, pa.list_(pa.struct([("symbols", pa.binary()), ("secret", pa.bool_())])))]

    found = annotate(docs.select(text_col), find, "finding array<struct<symbols: binary, secret: boolean>>", keep=[])
    return found.select(F.inline("finding"))


def _rows(symbols: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Findings as the network reads them, each also without its context, as a key may stand alone."""
    rows = np.frombuffer(b"".join(symbols.to_pylist()), np.uint8).reshape(len(symbols), -1)
    return np.concatenate([rows, np.minimum(rows, SYMBOLS)])


def train_network(findings: DataFrame, recall: float = RECALL, seed: int = 7, rounds: int = 6,
                  part_findings: int = PART_FINDINGS) -> SecretNetwork:
    """Fit and calibrate the network on all distinct findings (``symbols``, ``secret``).

    A fifth of them is held back and calibrates. The others are dealt into parts; each
    round, every part trains the network on its own, and the mean goes on to the next."""
    network = SecretNetwork.new(np.random.default_rng(seed))
    place = lambda n, salt: F.pmod(F.xxhash64("symbols", F.lit(salt)), F.lit(n))
    findings = cut_lineage(findings.distinct().withColumn("back", place(5, seed) == 0))
    sizes = {(r.secret, r.back): r["count"] for r in findings.groupBy("secret", "back").count().collect()}
    if len(sizes) < 4:
        return network
    parts = -(-max(sizes[True, False], sizes[False, False]) // part_findings)
    # Findings of the rarer label go to several parts, so that each part has about as many of both, or all there are.
    times = {secret: min(parts, part_findings * parts // sizes[secret, False]) for secret in (True, False)}
    copies = F.sequence(F.lit(0), F.when(F.col("secret"), times[True]).otherwise(times[False]) - 1)
    dealt = findings.where("not back").select(
        "symbols", "secret", F.explode(F.transform(copies, lambda i: (place(parts, seed + 1) + i) % parts)).alias("part"))
    for turn in range(rounds):
        start = network.flat()

        def fit(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
            part = part.sort_by("symbols")
            labels, own = np.tile(part["secret"].to_numpy().astype(float), 2), SecretNetwork.of(start)
            if 0 < labels.mean() < 1:
                own.fit(_rows(part["symbols"]), labels, np.random.default_rng([seed, turn, key[0].as_py()]), rounds=1)
            return _summed(key[0].as_py(), len(part), own.flat() * float(len(part)))

        def add(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
            part = part.sort_by("part")
            return _summed(key[0].as_py(), sum(part["size"].to_pylist()), sum(map(np.frombuffer, part["total"].to_pylist())))

        schema = "part bigint, size bigint, total binary"
        trained = dealt.groupBy("part").applyInArrow(fit, schema)
        sums = trained.groupBy(F.col("part") % math.isqrt(parts)).applyInArrow(add, schema).orderBy("part").collect()
        network = SecretNetwork.of(sum(np.frombuffer(r.total) for r in sums) / sum(r["size"] for r in sums))

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        # Rounded down, so that few different values stand for all findings and the threshold never loses any.
        logits = np.floor(np.clip(network.logit(_rows(batch.column("symbols"))), -100, 100) * 1000) / 1000
        return [pa.array(logits.reshape(2, -1).T.tolist(), pa.list_(pa.float64()))]

    judged = annotate(findings.where("back"), judge, "logit array<double>", keep=["secret"])
    table = judged.select("secret", F.explode("logit").alias("logit")).groupBy("logit", "secret").count().orderBy("logit", "secret").toPandas()
    network.calibrate_logits(table["logit"].to_numpy(), table["secret"].to_numpy(float), table["count"].to_numpy(float), recall)
    return network


def _summed(part: int, size: int, total: np.ndarray) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int64()), "size": pa.array([size], pa.int64()),
                     "total": pa.array([total.astype(np.float64).tobytes()], pa.binary())})


def find_secrets(docs: DataFrame, network: SecretNetwork, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) of ``docs`` with ``found``: ``kind, start, end, score`` of every secret, by start.

    Places count code points. The score is the network's, for findings of the patterns too."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [t.decode() for t in utf8(batch, text_col)]
        known = [pattern_spans(t) for t in texts]
        spans = [k + [(a, b, LEARNED) for a, b in candidates(t, k)] for t, k in zip(texts, known)]
        read = [windows(t, [(a, b) for a, b, _ in own]) for t, own in zip(texts, spans)]
        scores = network.probability(np.concatenate([rows for rows, _ in read])) if read else np.empty(0)
        out, at = [], 0
        for own, (rows, owner) in zip(spans, read):
            best = np.zeros(len(own))
            np.maximum.at(best, owner, scores[at:at + len(rows)])
            at += len(rows)
            found = [(a, b, k, s) for (a, b, k), s in zip(own, best.tolist()) if k != LEARNED or s >= network.threshold]
            out.append([{"kind": k, "start": a, "end": b, "score": s} for a, b, k, s in sorted(found, key=lambda f: f[0])])
        return [pa.array(out, pa.list_(kind))]

    return annotate(docs, find, "found array<struct<kind: string, start: bigint, end: bigint, score: double>>", keep)
