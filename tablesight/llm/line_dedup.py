"""Removal of lines that many documents share.

A first pass enters every line's hash into two Bloom filters: one for hashes
seen once, one for hashes seen again. The filters of all tasks are merged, and
the second one goes back to the tasks; it has a fixed size, so it may be
broadcast whatever the corpus holds. A second pass shuffles only the lines that
the filter suspects, as digests; an exact count over these confirms the
repeats and chooses the document that keeps the line. A filter that is small
for the corpus suspects more lines and never loses one.

Defined results: a null or empty text is one empty line; a null id counts as
one document, smaller than any other; rows that share an id count as one
document. Input columns named like an added column are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, slices, utf8
from tablesight.session import cut_lineage

FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 15
PROBES = 3


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line stripped and in lower case (ASCII), or None if it is under ``min_chars`` code points."""
    key = line.strip().lower()
    return key if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars) else None


def _keys(text: bytes, min_chars: int) -> set[bytes]:
    return {k for line in text.split(b"\n") if (k := line_key(line, min_chars))}


def _places(keys: list[bytes], size: int) -> np.ndarray:
    """The filter bits of each key, one row a key."""
    h = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)[:, None]
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h + step * np.arange(PROBES, dtype=np.uint64)) % np.uint64(size)).astype(np.int64)


def repeat_filter(docs: DataFrame, text_col: str, min_chars: int, size: int = FILTER_BITS) -> bytes:
    """The merged Bloom filter of line hashes seen in more than one document (``size`` bits)."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, bool), np.zeros(size, bool)
        for part in slices(batches):
            keys = [k for text in utf8(part, text_col) for k in _keys(text, min_chars)]
            if not keys:
                continue
            own, counts = np.unique(_places(keys, size), axis=0, return_counts=True)
            twice[own[(counts > 1) | once[own].all(1)]] = True
            once[own] = True
        yield from _blocks(np.packbits(once).reshape(-1, BLOCK_BITS // 8), np.packbits(twice).reshape(-1, BLOCK_BITS // 8))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros((size // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
        twice = once.copy()
        for batch in batches:
            for block, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                twice[block] |= b | (once[block] & a)
                once[block] |= a
        yield from _blocks(once, twice)

    schema = "block int, once binary, twice binary"
    parts = docs.select(text_col).mapInArrow(fill, schema).repartition(16, "block").mapInArrow(merge, schema)
    merged = bytearray(size // 8)
    for row in parts.select("block", "twice").toLocalIterator():
        merged[row.block * BLOCK_BITS // 8:(row.block + 1) * BLOCK_BITS // 8] = row.twice
    return bytes(merged)


def _blocks(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The blocks of both filters that have a bit set."""
    used = np.flatnonzero(once.any(1))
    for part in np.split(used, range(256, len(used), 256)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array([x.tobytes() for x in once[part]], pa.binary()),
             pa.array([x.tobytes() for x in twice[part]], pa.binary())], ["block", "once", "twice"])


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_chars: int = 20,
                   min_docs: int = 3, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``id_col`` and ``drop``, the digests of the line keys that this document loses."""
    seen = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, text_col, min_chars, filter_bits))

    def suspects(batch: pa.RecordBatch) -> list[pa.Array]:
        bits, out = np.frombuffer(seen.value, np.uint8), []
        for text in utf8(batch, text_col):
            keys = list(_keys(text, min_chars))
            if keys:
                at = _places(keys, filter_bits)
                hit = ((bits[at >> 3] >> (7 - (at & 7))) & 1).all(1)
                keys = [_digest(keys[i]) for i in np.flatnonzero(hit)]
            out.append(keys)
        return [pa.array(out, pa.list_(pa.binary()))]

    lines = annotate(docs.select(id_col, text_col), suspects, "line array<binary>", keep=[id_col])
    lines = cut_lineage(lines.select(id_col, F.explode("line").alias("line")))
    holders = lines.groupBy("line").agg(F.count_distinct(F.struct(id_col)).alias("holders"), F.max(id_col).alias("keeper"))
    repeats = cut_lineage(holders.filter(F.col("holders") >= min_docs).drop("holders"))
    lost = lines.join(repeats, "line").filter(~F.col(id_col).eqNullSafe(F.col("keeper")))
    return lost.groupBy(id_col).agg(F.collect_set("line").alias("drop"))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_chars: int = 20,
                        min_docs: int = 3, filter_bits: int = FILTER_BITS, digest_only: bool = False) -> DataFrame:
    """``id_col``, ``n_lines``, ``n_dropped`` and the text that stays, or with ``digest_only`` its SHA-256 (``kept_sha256``).

    Lines whose key has ``min_chars`` code points or more and is found in
    ``min_docs`` documents or more stay only in the largest id that has them."""
    lost = repeated_lines(docs, text_col, id_col, min_chars, min_docs, filter_bits).withColumnRenamed(id_col, "__id")
    rows = docs.select(id_col, text_col).join(lost, F.col(id_col).eqNullSafe(F.col("__id")), "left").drop("__id")

    def clean(batch: pa.RecordBatch) -> list[pa.Array]:
        lines, dropped, texts = [], [], []
        for text, drop in zip(utf8(batch, text_col), batch.column(batch.schema.get_field_index("drop")).to_pylist()):
            own = text.split(b"\n")
            gone = set(drop or ())
            kept = [x for x in own if not ((k := line_key(x, min_chars)) and _digest(k) in gone)] if gone else own
            lines.append(len(own))
            dropped.append(len(own) - len(kept))
            texts.append(b"\n".join(kept))
        result = [hashlib.sha256(t).hexdigest() for t in texts] if digest_only else [t.decode() for t in texts]
        return [pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(result, pa.string())]

    name = "kept_sha256" if digest_only else text_col
    return annotate(rows, clean, f"n_lines bigint, n_dropped bigint, `{name}` string", keep=[id_col])
