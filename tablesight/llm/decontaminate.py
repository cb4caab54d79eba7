"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` words (a shorter item is one
window). A document holds a window only if it holds all of the window's
shingles, so the window's prefix in the order of rarity needs just one shingle:
its rarest. A first pass counts the items' shingles in all documents and
thereby orders them; the second looks only for the prefix shingles, skips
places where the window would not fit into the document (length and position),
and compares the whole window word by word.

The items are a stated query set. They are collected and sent to the tasks in
blocks of at most ``BLOCK_WORDS`` words, so the memory for them is bounded; each
further block reads the documents again.

Defined results: a null text has no words; an item without words matches
nothing; equal items are all reported; a null item id is left out of the list.
Input columns named like an added column are replaced.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.llm.batches import annotate, slices, utf8

WINDOW = 13
SHINGLE = 5
BLOCK_WORDS = 200_000
#: Digits, letters and everything beyond ASCII form words; capital letters become small.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

Window = tuple[bytes, ...]


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def shingles(tokens: list[bytes] | Window, size: int) -> Iterator[Window]:
    return zip(*(tokens[i:] for i in range(size)))


def item_windows(items: list[tuple[object, bytes]], window: int) -> dict[Window, set[str]]:
    """Every window with the ids (as text) of the items that have it."""
    found: dict[Window, set[str]] = defaultdict(set)
    for item, text in items:
        tokens = words(text)
        for one in shingles(tokens, min(window, len(tokens))) if tokens else ():
            found[one] |= {str(item)} if item is not None else set()
    return dict(found)


def count_shingles(docs: DataFrame, text_col: str, wanted: set[Window]) -> dict[Window, int]:
    """How often each wanted shingle occurs in all documents."""
    sizes = sorted({len(s) for s in wanted})
    order = sorted(wanted)
    index = docs.sparkSession.sparkContext.broadcast({s: i for i, s in enumerate(order)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for part in slices(batches):
            for text in utf8(part, text_col):
                tokens = words(text)
                for size in sizes:
                    counts.update([index.value[s] for s in shingles(tokens, size) if s in index.value])
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                         ["shingle", "n"])

    rows = docs.select(text_col).mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n"))
    return {order[i]: n for i, n in rows.collect()}


def prefix_index(windows: dict[Window, set[str]], counts: dict[Window, int],
                 shingle: int) -> dict[Window, list[tuple[int, Window]]]:
    """The rarest shingle of each window, with its place in the window; windows that cannot occur are left out."""
    index = defaultdict(list)
    for window in windows:
        parts = list(shingles(window, min(shingle, len(window))))
        rarity, _, at = min((counts.get(s, 0), s, i) for i, s in enumerate(parts))
        if rarity:
            index[parts[at]].append((at, window))
    return dict(index)


def find_windows(tokens: list[bytes], index: dict[Window, list[tuple[int, Window]]],
                 sizes: list[int]) -> Iterator[tuple[int, Window]]:
    """Every place where a window occurs, with the window."""
    for size in sizes:
        for i, shingle in enumerate(shingles(tokens, size)):
            if shingle in index:
                for at, window in index[shingle]:
                    start = i - at
                    if 0 <= start <= len(tokens) - len(window) and tuple(tokens[start:start + len(window)]) == window:
                        yield start, window


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, bytes]]]:
    block, size = [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        text = (row[1] or "").encode()
        if block and size + len(words(text)) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += len(words(text))
    yield block


def benchmark_overlap(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE,
                      keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) of ``docs`` with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window; ``items`` are
    the ids, as sorted text, of the items with an occurring window."""
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "n_hit", "items")]
    rows = docs.select(*dict.fromkeys([*kept, text_col])).withColumns(
        {"__spans": F.expr("cast(array() as array<int>)"), "items": F.expr("cast(array() as array<string>)")})
    for block in _blocks(items, item_id, item_text):
        rows = _add_block(docs, rows, item_windows(block, window), text_col, shingle)

    def total(batch: pa.RecordBatch) -> list[pa.Array]:
        n_words, n_hit, found = [], [], []
        get = lambda name: batch.column(batch.schema.get_field_index(name)).to_pylist()
        for text, spans, ids in zip(utf8(batch, text_col), get("__spans"), get("items")):
            n_words.append(len(words(text)))
            hit, end = 0, 0
            for start, stop in sorted(zip(spans[::2], spans[1::2])):
                hit += max(0, stop - max(start, end))
                end = max(end, stop)
            n_hit.append(hit)
            found.append(sorted(set(ids)))
        return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string()))]

    return annotate(rows, total, "n_words bigint, n_hit bigint, items array<string>", keep=kept)


def _add_block(docs: DataFrame, rows: DataFrame, windows: dict[Window, set[str]], text_col: str,
               shingle: int) -> DataFrame:
    """Add what the documents hold of one block of windows to ``__spans`` (start, end, ...) and ``items``."""
    wanted = {s for w in windows for s in shingles(w, min(shingle, len(w)))}
    index = prefix_index(windows, count_shingles(docs, text_col, wanted) if wanted else {}, shingle)
    sizes = sorted({len(s) for s in index})
    sent = docs.sparkSession.sparkContext.broadcast((index, {w: sorted(windows[w]) for ws in index.values() for _, w in ws}))

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        index, ids = sent.value
        all_spans, all_items = [], []
        get = lambda name: batch.column(batch.schema.get_field_index(name)).to_pylist()
        for text, spans, items in zip(utf8(batch, text_col), get("__spans"), get("items")):
            found = set(items)
            for start, window in find_windows(words(text), index, sizes):
                spans += [start, start + len(window)]
                found.update(ids[window])
            all_spans.append(spans)
            all_items.append(sorted(found))
        return [pa.array(all_spans, pa.list_(pa.int32())), pa.array(all_items, pa.list_(pa.string()))]

    return annotate(rows, find, "__spans array<int>, items array<string>")


def contaminated() -> Column:
    """A document is contaminated if passages of the benchmark make up a twentieth of its words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
