"""The tree of shared beginnings of conversations, for reuse of what was computed for them.

Every distinct beginning of a conversation is a node; its children go on with
one more turn. How often a beginning is shared, and how many tokens a cache of
it saves, follows from the node's place in the tree.

Conversations become paths of turn digests and are sorted, so that those with a
common beginning lie side by side. The length of the common beginning of two
neighbours is an edge between them. Each task takes the edges of its stretch of
the order from the longest down and joins what they connect (union-find); each
join is a branching node. Only the beginnings that a stretch shares with its
neighbours stay open: the task hands on one line of sums for each, and equal
ones are added up across all stretches. So no task sees more than its stretch,
whatever many conversations have in common.

Defined results: a null role or text is empty; turns come in the order of their
number, null first, and equal numbers in a fixed order of their content;
repeated turns are turns; rows without a conversation id belong to none. An
empty table has no nodes. Further columns are ignored. The path of one
conversation, 20 bytes a turn, must fit a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.session import cut_lineage

#: A turn on a path: 16 bytes of its digest and 4 of its text's length.
STEP = 20
NODES_AT_ONCE = 50_000
PATHS = "path binary, low bigint, n bigint, ends string, part int"
NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def turn_step(role: Column, text: Column) -> Column:
    """A turn as hex digits: equal for equal turns only, and with the length of the text in UTF-8 bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str,
                       text_col: str) -> DataFrame:
    """``id`` and ``path`` of every conversation; those of ``ids`` without turns have an empty path."""
    step = F.struct(F.col(turn_col).alias("turn"), turn_step(F.col(role_col), F.col(text_col)).alias("step"))
    steps = (turns.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), step.alias("step"))
             .groupBy("id").agg(F.sort_array(F.collect_list("step"))["step"].alias("steps")))
    if ids is not None:
        every = ids.select(F.col(id_col).cast("bigint").alias("id")).filter("id is not null").distinct()
        steps = every.join(steps, "id", "full")
    return steps.select("id", F.unhex(F.coalesce(F.array_join("steps", ""), F.lit(""))).alias("path"))


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path of a sorted stretch once, with its smallest id, its count and the digest of all its ids."""
    part, now, digest, out = TaskContext.get().partitionId(), None, None, []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 5
        out.clear()
        kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "low", "n", "ends", "part"])

    for batch in batches:
        for path, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or path != now[0]:
                if now:
                    out.append((*now, digest.hexdigest(), part))
                now, digest = [path, conv, 1], hashlib.sha256(str(conv).encode())
            else:
                now[2] += 1
                digest.update(f",{conv}".encode())
        yield flush()
    if now:
        out.append((*now, digest.hexdigest(), part))
        yield flush()


def common_steps(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    size = min(len(a), len(b))
    differs = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return (int(differs.argmax()) if differs.any() else size) // STEP


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each stretch, the turns it has in common with the one before and the one after (-1: there is none).

    One row a stretch reaches the task that compares them, and two numbers the driver."""
    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            shared = []
            for first, last in zip(*(c.to_pylist() for c in batch.columns[1:])):
                shared.append(-1 if before is None else common_steps(before, first))
                before = last
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int64())], ["part", "shared"])

    rows = ends.coalesce(1).sortWithinPartitions("part").mapInArrow(compare, "part int, shared bigint").collect()
    after = [r.shared for r in rows[1:]] + [-1]
    return {r.part: (r.shared, right) for r, right in zip(rows, after)}


class Stretch:
    """The distinct paths of one stretch of the order, as numbers, and the nodes that they make."""

    def __init__(self, left: int, right: int):
        self.left, self.right = left, right
        self.depth, self.shared, self.low, self.n, self.ends = [], [], [], [], []
        self.sums, self.starts, self.size = [], [], 0
        self.first = self.last = b""

    def add(self, path: bytes, low: int, n: int, ends: str) -> None:
        shared = common_steps(self.last, path) if self.depth else self.left
        sums = np.concatenate([[0], np.frombuffer(path, np.uint8).reshape(-1, STEP)[:, 16:].copy().view(">u4")[:, 0]])
        # Text bytes up to each depth, from the depth where the path's own nodes begin.
        sums = np.cumsum(sums, dtype=np.int64)[shared if self.depth else 0:]
        self.first = self.first if self.depth else path
        self.starts.append(self.size - (shared if self.depth else 0))
        self.size += len(sums)
        for own, value in ((self.depth, len(path) // STEP), (self.shared, shared), (self.low, low), (self.n, n),
                           (self.ends, ends), (self.sums, sums)):
            own.append(value)
        self.last = path

    def segments(self) -> dict[str, np.ndarray]:
        """Runs of nodes that have the same conversations, by union-find over the edges from the longest down.

        A group of paths is named by its first. A run goes from depth ``top`` to just below ``bottom``; ``forks``
        counts the groups joined at its top, and ``up`` is the run above it."""
        count = len(self.depth)
        depth, shared, low, n = self.depth, self.shared, list(self.low), list(self.n)
        sums = np.concatenate(self.sums)
        at = lambda f, d: int(sums[self.starts[f] + d])
        text = [self.n[f] * at(f, depth[f]) for f in range(count)]
        distinct = [at(f, depth[f]) - at(f, max(shared[f], 0)) for f in range(count)]
        leaves = [int(after < own) for own, after in zip(depth, [*shared[1:], self.right])]
        end, top, forks, parent = list(range(count)), list(depth), [0] * count, list(range(count))
        runs, place, above = [], {}, []

        def find(f: int) -> int:
            while parent[f] != f:
                parent[f] = parent[parent[f]]
                f = parent[f]
            return f

        def close(f: int, bottom: int, group: int) -> None:
            place[f, top[f]] = len(runs)
            runs.append((f, top[f], bottom, low[f], n[f], leaves[f], text[f], distinct[f], forks[f], end[f]))
            above.append((group, bottom))

        for i in sorted(range(1, count), key=lambda i: -shared[i]):
            fork, group = shared[i], find(i - 1)
            close(i, fork, group)
            if top[group] > fork:
                close(group, fork, group)
                top[group], forks[group] = fork, 0
            low[group] = min(low[group], low[i])
            for total in (n, leaves, text, distinct, forks):
                total[group] += total[i] if total is not forks else 1
            end[group], parent[i] = end[i], group
        close(0, -1, 0)
        names = ("f", "top", "bottom", "low", "n", "leaves", "text", "distinct", "forks", "end")
        found = dict(zip(names, np.array(runs, np.int64).T))
        return found | {"up": np.array([place.get(a, -1) for a in above]), "sums": sums}

    def prefixes(self, path: bytes, depth: int) -> list[bytes]:
        """Names of the beginnings of ``path`` of 0 to ``depth`` turns."""
        digest, names = hashlib.blake2b(digest_size=16), []
        for d in range(depth + 1):
            names.append(digest.copy().digest())
            digest.update(path[d * STEP:(d + 1) * STEP])
        return names

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """A row for each node; open ones have a name and their share of the sums."""
        runs = self.segments()
        sums, starts = runs.pop("sums"), np.array(self.starts)
        depths, shared = np.array(self.depth), np.array(self.shared)
        names = self.prefixes(self.first, self.left) + self.prefixes(self.last, self.right)
        names = pa.array([*names, None], pa.binary())
        first, last = runs["f"] == 0, runs["end"] == len(depths) - 1

        def name(run: np.ndarray, depth: np.ndarray) -> pa.Array:
            """Of a node that the stretch before or after may share, else null."""
            place = np.where(last[run] & (depth <= self.right), self.left + 1 + depth, len(names) - 1)
            place = np.where(first[run] & (depth <= self.left), depth, place)
            return names.take(pa.array(np.where(depth < 0, len(names) - 1, place)))

        size = runs["top"] - runs["bottom"]
        for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(np.cumsum(size) // NODES_AT_ONCE)) + 1):
            run = np.repeat(part, size[part])
            step = np.arange(len(run)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
            r = {k: v[run] for k, v in runs.items()}
            depth, f = r["top"] - step, r["f"]
            up = np.where(depth - 1 == r["bottom"], r["up"], run)
            own = np.maximum(shared[f], 0)
            before = sums[starts[f] + np.maximum(depth - 1, np.where(f == 0, 0, own))]
            counted = sums[starts[f] + np.maximum(depth - 1, own)] - sums[starts[f] + own]
            saved = r["text"] - r["n"] * before - r["distinct"] + counted
            children = np.where(step == 0, r["forks"], 0) + ((depths[f] > depth) & (shared[f] <= depth))
            ends = [self.ends[i] if whole else None for i, whole in zip(f.tolist(), (depth == depths[f]).tolist())]
            root = depth == 0
            yield pa.RecordBatch.from_arrays(
                [name(run, depth), name(up, depth - 1), pa.array(r["low"]), pa.array(depth),
                 pa.array(runs["low"][up], mask=root), pa.array(r["n"]), pa.array(children), pa.array(r["leaves"]),
                 pa.array(saved), pa.array(ends, pa.string())],
                [c.split()[0] for c in NODES.split(", ")])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one of depth 0.

    ``conv_id`` is the smallest id that begins so and ``parent_conv_id`` that of the beginning one turn shorter;
    ``n_convs`` counts the conversations, ``n_children`` the ways to go on, ``n_leaves`` the ends of the branches.
    ``saved_tokens`` sums, over the node and all below it, the bytes of the last text for each conversation but one.
    ``ends_sha256`` is the digest of the ids, in order and joined by commas, that end right there.
    ``ids`` names conversations that may have no turns."""
    paths = conversation_paths(turns, ids, id_col, turn_col, role_col, text_col).select("path", "id")
    paths = cut_lineage(paths.repartitionByRange("path").sortWithinPartitions("path", "id").mapInArrow(_distinct_paths, PATHS))
    borders = _borders(paths)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = None
        for batch in batches:
            for path, low, n, ends, part in zip(*(c.to_pylist() for c in batch.columns)):
                stretch = stretch or Stretch(*borders[part])
                stretch.add(path, low, n, ends)
        if stretch:
            yield from stretch.nodes()

    nodes = cut_lineage(paths.mapInArrow(grow, NODES))
    total = lambda name: F.sum(name).alias(name)
    merged = cut_lineage(nodes.filter("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), total("n_convs"), total("n_children"), total("n_leaves"),
        total("saved_tokens"), F.max("ends_sha256").alias("ends_sha256")))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("__above"))
    return nodes.filter("node is null").unionByName(merged).join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("__above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
