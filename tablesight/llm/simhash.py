"""SimHash near-duplicates, searched with BK-trees.

A BK-tree keys the children of a node by their Hamming distance to it, so a
search within a radius follows only the edges whose key is within that radius
of the query's own distance to the node.

The fingerprints of a corpus do not fit one tree or one broadcast. They are cut
into eight bytes: two fingerprints that differ in at most two bits agree in at
least six of the bytes, so each is sent to the 28 shards named by its choices
of six bytes, and every pair within the radius meets in one of them. Only 16
bits vary within a shard, which bounds each tree at 65,536 fingerprints however
many near copies the corpus holds; equal fingerprints are one entry.

Each task searches its trees, joins what it finds into stars, and the stars of
all tasks are merged into components.

Defined results: null and empty texts have fingerprint zero and link like any
other. Each row belongs to the component of its own text, whether its id is
null or stands on other texts too; a component without any id has a null
``component_id``. Of each component exactly one row stays: one with the smallest
id, or a null id only if there is no other. Input columns named like an added
column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, utf8
from tablesight.llm.graph import connected_components
from tablesight.session import cut_lineage

SEED = 42
MAX_RADIUS = 2
SEARCH_PAIRS = 2_000_000


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of the ``words``-word shingles, repeats included, as a signed integer."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(s) for s in zip(*(tokens[i:] for i in range(words)))] or [b" ".join(tokens)]
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    counts = np.zeros(64, np.int64)
    for start in range(0, len(digests), 1 << 19):
        part = np.frombuffer(digests, np.uint8, min(1 << 19, len(digests) - start), start)
        counts += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str, keep: list[str], words: int = 3) -> DataFrame:
    """The ``keep`` columns and ``bits``, the fingerprint of the row's whole text."""
    def prints(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([fingerprint(t, words) for t in utf8(batch, text_col)], pa.int64())]

    return annotate(docs.select(*keep, text_col), prints, "bits bigint", keep=keep)


def bk_trees(tree: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one BK-tree for each run of equal ``tree`` numbers, all trees level by level.

    Returns every entry's root, and the edges as sorted keys (node * 65 +
    distance) with the child below each."""
    root = np.searchsorted(tree, tree)
    at, rest = root.copy(), np.flatnonzero(root != np.arange(len(tree)))
    keys, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(rest):
        edge = at[rest] * 65 + np.bitwise_count(bits[rest] ^ bits[at[rest]])
        key, first, group = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(key)
        children.append(rest[first])
        at[rest] = rest[first][group]
        rest = rest[at[rest] != rest]
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return root, keys[order], children[order]


def search(bits: np.ndarray, root: np.ndarray, keys: np.ndarray, children: np.ndarray, queries: np.ndarray,
           radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, entry) at most ``radius`` bits apart, each tree searched from its root."""
    found, node = [], root[queries]
    while len(queries):
        distance = np.bitwise_count(bits[queries] ^ bits[node]).astype(np.int64)
        near = (distance <= radius) & (queries != node)
        found.append((queries[near], node[near]))
        ahead = []
        for step in range(-radius, radius + 1):
            edge = node * 65 + distance + step
            at = np.minimum(np.searchsorted(keys, edge), max(len(keys) - 1, 0))
            hit = (keys[at] == edge) & (distance + step >= 0) if len(keys) else np.zeros(len(edge), bool)
            ahead.append((queries[hit], children[at[hit]]))
        queries, node = (np.concatenate(x) for x in zip(*ahead))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (queries, node)


def _stars(tree: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Every linked entry with the first entry of its component, over whole trees."""
    root, keys, children = bk_trees(tree, bits)
    label = np.arange(len(tree))
    sizes = np.searchsorted(tree, tree, "right") - root
    share = np.cumsum(sizes) // SEARCH_PAIRS
    for part in np.split(label, np.flatnonzero(np.diff(share)) + 1):
        a, b = search(bits, root, keys, children, part, radius)
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return linked, label[linked]


def near_links(prints: DataFrame, radius: int = MAX_RADIUS) -> DataFrame:
    """Links ``a, b`` between fingerprints (``bits``, distinct) that join all near pairs."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the shards find pairs of at most {MAX_RADIUS} differing bits")
    masks = [sum(255 << 8 * i for i in chosen) for chosen in combinations(range(8), 6)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    entries = prints.select(F.explode(F.array(*shards)).alias("shard"), "bits")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                left = np.hstack([left, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])])
            # The last shard may go on in the next batch.
            end = left.shape[1] if batch is None else int(np.searchsorted(left[0], left[0, -1])) if left.shape[1] else 0
            now, left = left[:, :end], left[:, end:]
            again = np.flatnonzero(np.diff(now[0]) == 0)
            now = now[:, np.union1d(again, again + 1)]
            if now.shape[1]:
                a, b = _stars(now[0], now[1], radius)
                yield pa.RecordBatch.from_arrays([pa.array(now[1][a]), pa.array(now[1][b])], ["a", "b"])

    return (entries.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(links, "a bigint, b bigint").distinct())


def _components(rows: DataFrame, first: Column, radius: int) -> DataFrame:
    """``bits`` of all rows, the ``component`` of each and the least ``first`` of the rows that have these bits."""
    prints = cut_lineage(rows.groupBy("bits").agg(F.min(first).alias("first")))
    components = connected_components(near_links(prints.select("bits"), radius))
    return prints.join(components, prints["bits"] == components["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 3,
                    radius: int = MAX_RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links reach."""
    rows = cut_lineage(fingerprints(docs, text_col, [id_col], words))
    prints = cut_lineage(_components(rows, F.col(id_col), radius))
    # Cut, so that the join can split a component of very many fingerprints.
    least = cut_lineage(prints.groupBy("component").agg(F.min("first").alias("component_id")))
    return rows.join(prints.join(least, "component").select("bits", "component_id"), "bits", "left").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", words: int = 3,
                         radius: int = MAX_RADIUS) -> DataFrame:
    """One row of each component, all columns."""
    # Rows with equal keys have the same text, and so the same component.
    key = F.concat(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    keyed = docs.withColumn("__key", key)
    rows = cut_lineage(fingerprints(keyed, text_col, [id_col, "__key"], words))
    first = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("__key").alias("key"))
    kept = _components(rows, first, radius).groupBy("component").agg(F.min("first")["key"].alias("__key"))
    one = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(kept.select("__key"), "__key", "left_semi").withColumn("__one", one).filter("__one = 1").select(docs.columns)
