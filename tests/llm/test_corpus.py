"""Shards, benchmark overlap and packing against brute-force versions and round trips."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablesight.llm import decontaminate, packing, sharding


def test_shards_match_the_mixture(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' when id % 100 = 1 then null else concat('s', id % 7) end as source")
    found = sharding.interleave(docs, shards=24).toPandas()
    assert len(found) == 30_000 and found["doc_id"].is_unique
    sizes = found.groupby("shard").size()
    assert list(sizes.index) == list(range(24)) and sizes.max() - sizes.min() <= 1
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    counts = found.fillna("none").groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 2
    again = sharding.interleave(docs.repartition(3), shards=24).toPandas()
    assert set(map(tuple, again.astype(str).values)) == set(map(tuple, found.astype(str).values))


def test_shards_of_odd_tables(spark, made_up_docs, no_docs, tmp_path):
    assert sharding.interleave(no_docs).count() == 0
    found = sharding.interleave(made_up_docs.union(made_up_docs), shards=500)
    assert found.count() == 2 * made_up_docs.count() and found.columns.count("shard") == 1
    sharding.write_shards(made_up_docs, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.text) for r in back.collect()} == {(r.doc_id, r.text) for r in made_up_docs.collect()}


def test_very_many_small_sources_are_spread(spark):
    """24,000 sources of one row beside one of 24,000: every shard gets its part of both."""
    docs = spark.range(48_000).selectExpr("id as doc_id", "if(id < 24000, 'large', concat('s', id)) as source", "id as group_rows",
                                          "id as bucket_rows", "id as first_rank")
    found = sharding.interleave(docs, shards=24).toPandas()
    small = (found["source"] != "large").groupby(found["shard"]).sum()
    assert (small.size, small.min() > 850, small.max() < 1150) == (24, True, True)
    assert (found["group_rows"] == found["doc_id"]).all() and (found["first_rank"] == found["doc_id"]).all()


def slow_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_overlap(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        w = slow_words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    out = set()
    for i, text in docs:
        w, hit, found = slow_words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= ids
        out.add((i, len(w), len(hit), tuple(sorted(found))))
    return out


def test_benchmark_overlap(spark, made_up_docs, monkeypatch):
    texts = [(r.doc_id, r.text) for r in made_up_docs.collect()]
    long = [slow_words(t) for _, t in texts if t and 60 < len(t.split()) < 500]
    items = [(1, " ".join(long[0][5:40])), (2, "Absent words only here"), (3, None), (4, " ".join(long[1][:4])),
             (5, long[2][0]), (6, " ".join(long[3][3:16]).upper()), (7, " ".join(long[0][5:40])), (8, "..."), (10, " ".join(long[4]))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    want = slow_overlap(texts, items)
    assert len({x for x in want if x[2]}) > 5
    for block in (200_000, 30):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = decontaminate.benchmark_overlap(made_up_docs, table, keep=["doc_id"]).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found} == want


def test_benchmark_overlap_of_empty_tables(spark, made_up_docs, no_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.benchmark_overlap(no_docs, none).count() == 0
    assert decontaminate.benchmark_overlap(made_up_docs, none).agg({"n_hit": "sum"}).first()[0] == 0


def test_token_ids_equal_the_reference_tokenizer(made_up_texts):
    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [t or "" for t in made_up_texts]
    for text, ids in zip(texts, packing.Encoder(folder).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(made_up_docs, no_docs):
    folder, capacity = os.environ["TOKENIZER_DIR"], 64
    pieces = packing.token_pieces(made_up_docs, folder, capacity=capacity, with_ids=True)
    found = packing.pack(pieces, capacity, group_pieces=3_000).toPandas()
    texts = {r.doc_id: r.text or "" for r in made_up_docs.collect()}
    encoder = packing.Encoder(folder)
    for doc, own in found.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(own["ids"].tolist()).tolist() == [*np.frombuffer(next(encoder.encode([texts[doc]])), "<u4"), 0]
        assert own["piece"].tolist() == list(range(len(own))) and (own["length"][1:] == capacity).all()
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for ids, crc in zip(own["ids"], own["ids_crc32"]))
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= capacity and (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert set(found["doc_id"]) == set(texts)
    assert packing.pack(packing.token_pieces(no_docs, folder)).count() == 0


def test_local_search_empties_bins():
    sizes = [3, 5, 6, 2, 4]
    found = packing.local_search([[0, 1], [2, 3], [4]], sizes, 10)  # the 4 goes for the 2, which fills the first bin
    assert sorted(map(sorted, found)) == [[0, 1, 3], [2, 4]]
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 2049, 5_000).tolist()
    first = packing.best_fit(sizes, 2048)
    after = packing.local_search([list(b) for b in first], sizes, 2048)
    assert sorted(i for b in after for i in b) == list(range(5_000)) and len(after) <= len(first)
    assert max(sum(sizes[i] for i in b) for b in after) <= 2048


def test_local_search_of_many_equal_and_many_large_documents():
    """Groups as large as one task packs them; the search must end, with as few bins as the sizes allow."""
    sizes = [30] * 20_000
    assert len(packing.local_search(packing.best_fit(sizes, 2048), sizes, 2048)) == -(-20_000 // 68)
    sizes = np.random.default_rng(2).integers(1025, 1300, 6_000).tolist()
    assert len(packing.local_search(packing.best_fit(sizes, 2048), sizes, 2048)) == 6_000
