"""Exact copies, near copies and shared lines against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from tablesight.llm import exact_dedup, graph, line_dedup, simhash


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_exact_copies(made_up_docs):
    groups = defaultdict(list)
    for i, text in rows_of(made_up_docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    for support in (0.5, 0.01, 1e-4):
        found = exact_dedup.mark_copies(made_up_docs, support=support)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert {tuple(r) for r in found.collect()} == want
    kept = exact_dedup.drop_copies(made_up_docs)
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}
    assert kept.count() == len(groups)


def test_repeated_rows_and_null_ids_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")] + [(9, "c")] * 50,
                                 "doc_id bigint, text string")
    for support in (0.9, 0.01):
        kept = [(r.doc_id, r.text) for r in exact_dedup.drop_copies(docs, support=support).collect()]
        assert sorted(kept, key=str) == [(1, "a"), (9, "c"), (None, "b")]
        marked = exact_dedup.mark_copies(docs, support=support).collect()
        assert len(marked) == docs.count() and sum(r.kept for r in marked) == 3


def test_empty_tables(no_docs):
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(no_docs, filter_bits=1 << 16).count() == 0


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def smallest_reachable(prints):
    """Component of each id, comparing every pair."""
    ids, label = sorted(prints), {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[a] < label[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[b], changed = label[a], True
    return label


def test_near_duplicates(made_up_docs):
    prints = {i: slow_fingerprint(t) for i, t in rows_of(made_up_docs)}
    label = smallest_reachable(prints)
    found = simhash.near_duplicates(made_up_docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", label[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(made_up_docs)
    assert {r.doc_id for r in kept.collect()} == set(label.values()) and kept.columns == made_up_docs.columns


def test_bk_trees_find_every_near_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 6)
    bits = np.unique(np.concatenate([base, *[b ^ (1 << rng.integers(0, 16, 150)) ^ (1 << rng.integers(0, 16, 150)) for b in base]]))
    tree = np.sort(rng.integers(0, 3, len(bits)))
    root, keys, children = simhash.bk_trees(tree, bits)
    for radius in (0, 1, 2):
        a, b = simhash.search(bits, root, keys, children, np.arange(len(bits)), radius)
        want = {(i, j) for i in range(len(bits)) for j in range(len(bits))
                if i != j and tree[i] == tree[j] and int(bits[i] ^ bits[j]).bit_count() <= radius}
        assert set(zip(a.tolist(), b.tolist())) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(200, 260)] + [(7, 7), (259, 300)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 300: 5} | {x: 5 for x in range(200, 260)}


def slow_line_dedup(rows, min_docs=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    out = set()
    for i, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out.add((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_repeated_lines(made_up_docs):
    want = slow_line_dedup(rows_of(made_up_docs))
    assert sum(x[2] for x in want) > 100
    for bits in (1 << 15, 1 << 20):  # a filter that is too small suspects more lines and changes nothing
        found = line_dedup.drop_repeated_lines(made_up_docs, filter_bits=bits)
        assert {tuple(r) for r in found.collect()} == want
    digests = line_dedup.drop_repeated_lines(made_up_docs, filter_bits=1 << 20, digest_only=True)
    assert {(r.doc_id, r.kept_sha256) for r in digests.collect()} == {
        (i, hashlib.sha256(t.encode()).hexdigest()) for i, _, _, t in want}


def test_null_ids_count_as_one_document(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line + "\nb")], "doc_id bigint, text string")
    found = line_dedup.drop_repeated_lines(docs, filter_bits=1 << 16).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.text) for r in found) == [(0, 1, ""), (0, 1, ""), (1, 1, ""), (2, 0, line + "\nb")]


def test_near_copies_are_dropped_by_row(spark):
    # Texts that differ in case or spaces only have the same fingerprint.
    rows = [(1, "one two three four"), (2, "One two three four"), (2, "a clean text of its own"), (1, "one  two three four"),
            (None, "nobody knows this one"), (None, "Nobody knows this one"), (None, "ONE two three four"), (3, "x y z"), (3, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [(0, "nobody"), (1, "one"), (2, "a"), (3, "x")]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(1, 1), (2, 1), (2, 2), (None, None), (None, 1), (3, 3)}
