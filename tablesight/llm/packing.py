"""Packing of tokenised documents into fixed-length training sequences.

Pieces are packed in groups of some ten thousand, enough for tight packing and
small enough for one task. Within a group a best-fit pass makes a first packing
and a local search improves it: documents move, or are exchanged one for one,
two for one or one for two, from the emptiest sequence into gaps of fuller ones.
Every such step raises the sum of squared fills. Each sequence that is not full
is tried, unless the group already has as few as its tokens allow.

Defined results: a null or empty text is its end token alone; repeated rows are
packed as often as they occur; texts of any length are cut into full sequences,
of which only the first may be shorter. Input columns named like an added
column are replaced.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, utf8
from tablesight.session import cut_lineage

CAPACITY = 2048
GROUP_PIECES = 20_000
CACHED_WORDS = 200_000
END = "<|endoftext|>"
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A space that no word follows.
LOOSE_SPACE = re.compile(r" (?:\s|$)")


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    A space before a word always begins a token, so a text's ids are those of
    its words one after another. Each distinct word is encoded once, many in one
    call; texts with other spaces or with the end mark are encoded whole."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END: len(ranks)})
        self.after_space = np.zeros(len(ranks) + 1, bool)
        self.after_space[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the new words in one call and cut the result where a token begins with a space."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if not new:
            return
        ids = np.array(self.encoding.encode_ordinary("".join([" " + w for w in new])), "<u4")
        starts = np.flatnonzero(self.after_space[ids]).tolist()
        data = ids.tobytes()
        for word, start, end in zip(new, starts, [*starts[1:], len(ids)], strict=True):
            self.known[word] = data[4 * start:4 * end]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [None if LOOSE_SPACE.search(t) or END in t else t.split(" ") for t in texts]
        words = {w for s in split if s for w in s[1:]}
        self.learn(words)
        for text, own in zip(texts, split):
            yield self.whole(text) if own is None else self.whole(own[0]) + b"".join([self.known[w] for w in own[1:]])


_encoders: dict[str, Encoder] = {}


def encoder(folder: str) -> Encoder:
    """The encoder of this Python process."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]


def token_pieces(docs: DataFrame, tokenizer_dir: str, text_col: str = "text", id_col: str = "doc_id",
                 capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32`` and, if asked for, the token ``ids`` of every piece.

    A document's tokens end with id 0."""
    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = []
        for data in encoder(tokenizer_dir).encode([t.decode() for t in utf8(batch, text_col)]):
            data += bytes(4)
            total = len(data) // 4
            bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
            own = []
            for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                part = data[4 * start:4 * end]
                own.append({"piece": k, "start": start, "length": end - start, "ids_crc32": zlib.crc32(part)}
                           | ({"ids": np.frombuffer(part, "<i4")} if with_ids else {}))
            pieces.append(own)
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
                         + [("ids", pa.list_(pa.int32()))] * with_ids)
        return [pa.array(pieces, pa.list_(kind))]

    kind = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", ids: array<int>" * with_ids
    found = annotate(docs.select(id_col, text_col), cut, f"__pieces array<struct<{kind}>>", keep=[id_col])
    return found.select(id_col, F.inline("__pieces"))


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, into the fullest bin that has room."""
    bins, by_gap, gaps = [], [[] for _ in range(capacity + 1)], 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if room := gaps >> size:
            gap = size + (room & -room).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_gap[gap - size].append(at)
        gaps |= 1 << (gap - size)
    return bins


def _exchange(giver: list[int], taker: list[int], gap: int, sizes: list[int]) -> tuple[tuple, tuple] | None:
    """What ``giver`` hands over and gets back so that ``taker``'s gap shrinks most: a move, one for one, two for one or one for two.

    Items of one size are the same here, so each size (and pair of sizes) is looked at once."""
    own, other = ({sizes[i]: i for i in items} for items in (giver, taker))
    twice = lambda items, one: {sizes[i] + size: (i, j) for size, j in one.items() for i in items if i != j}
    out = {**twice(giver, own), **{size: (i,) for size, i in own.items()}}
    singles = {**{size: (i,) for size, i in other.items()}, 0: ()}
    best, choice = 0, None
    for given, back in ((out, singles), (own, twice(taker, other))):
        ordered = sorted(back)
        for size, items in given.items():
            at = bisect_left(ordered, size - gap)
            if at < len(ordered) and size - ordered[at] > best:
                best, choice = size - ordered[at], (items if isinstance(items, tuple) else (items,), back[ordered[at]])
    return choice


def local_search(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty the emptiest bins into the gaps of fuller ones, until every bin that is not full was tried or none can be spared.

    Bins with the same sizes are the same here: what failed with one is not tried with another until a bin has changed."""
    fill = [sum(sizes[i] for i in b) for b in bins]
    kind = lambda b: tuple(sorted(sizes[i] for i in bins[b]))
    least = math.ceil(sum(fill) / capacity)
    order = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=lambda b: (fill[b], b))
    kinds, alive, failed = {b: kind(b) for b in order}, len(bins), set()
    for k, giver in enumerate(order):
        if alive <= least:
            break
        for taker in order[:k:-1]:
            while bins[giver] and fill[giver] <= fill[taker] < capacity and (kinds[giver], kinds[taker]) not in failed:
                step = _exchange(bins[giver], bins[taker], capacity - fill[taker], sizes)
                if step is None:
                    failed.add((kinds[giver], kinds[taker]))
                    break
                given, returned = step
                bins[giver] = [i for i in bins[giver] if i not in given] + list(returned)
                bins[taker] = [i for i in bins[taker] if i not in returned] + list(given)
                for b in (giver, taker):
                    fill[b], kinds[b] = sum(sizes[i] for i in bins[b]), kind(b)
            if not bins[giver]:
                alive -= 1
                break
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with ``length``) and their ``sequence_id`` and ``offset`` in it."""
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    rows = pieces.withColumn("__group", F.monotonically_increasing_id() % groups)
    columns = [*pieces.columns, "sequence_id", "offset"]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].tolist()
        bins = local_search(best_fit(sizes, capacity), sizes, capacity)
        order = np.concatenate(bins)
        counts = np.array([len(b) for b in bins])
        ends = np.cumsum(rows["length"].to_numpy()[order])
        start = ends - rows["length"].to_numpy()[order]
        rows = rows.iloc[order].copy()
        rows["sequence_id"] = (int(rows["__group"].iloc[0]) << 32) + np.repeat(np.arange(len(bins)), counts)
        rows["offset"] = start - np.repeat(start[np.cumsum(counts) - counts], counts)
        return rows[columns]

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return rows.groupBy("__group").applyInPandas(fit, schema)
