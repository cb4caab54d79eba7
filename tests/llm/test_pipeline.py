"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from tablesight.session import cut_lineage


def text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "on", "ran"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose and bad noise with labels, a copy, a near copy, a benchmark passage, and odd rows."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: text(rng, rng.randint(60, 200)) if i % 4 else " ".join(rng.choices("$#@!%&*", k=90)) + text(rng, 5) for i in range(400)}
    passage = text(rng, 40)
    texts |= {1001: texts[1].replace(" ", "\n"), 1002: f"{texts[2]} {passage} {texts[3]}", 1003: None, 1004: "", 1005: text(rng, 9_000)}
    rows = [(i, t, float(i), i, f"kept {i}", [str(i)], i) for i, t in texts.items()]
    schema = "doc_id bigint, text string, score double, n_words bigint, kept string, items array<string>, group_size bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, gone = {r.doc_id: r for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables))
        rows = {r.doc_id: r for r in docs.collect()}
        assert all(rows[i] == before[i] for i in rows) and docs.count() == len(rows)
        gone[name], before = before.keys() - rows.keys(), rows
    noise = {i for i in range(0, 400, 4)}
    assert len(noise & gone["quality"]) > 90 and len(gone["quality"] - noise - {1003, 1004}) < 10
    assert 1001 in gone["exact copies"] and gone["exact copies"] <= {1001, 1004} and gone["benchmark passages"] == {1002}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before.keys()


def test_no_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0
