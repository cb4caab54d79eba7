"""The toxicity models: probabilities that add up, and made-up insults found in texts not learned from."""

import random

import numpy as np
import pandas as pd
import pytest

from tablesight.llm import toxicity

#: Invented for the test: stems that stand for insults, and ordinary syllables.
STEMS, SYLLABLES = ["zork", "blimm"], ["ka", "lo", "mi", "ter", "on", "ran", "ze", "do"]


def test_probabilities_add_up_to_one():
    """After every context, over all letters, seen there or not."""
    rng = random.Random(1)
    grams: dict[str, int] = {}
    for _ in range(300):
        whole = toxicity.START + "".join(rng.choices("abc", k=rng.randint(1, 9))) + toxicity.END
        for end in range(2, len(whole) + 1):
            gram = whole[max(0, end - toxicity.ORDER):end]
            grams[gram] = grams.get(gram, 0) + 1
    table = pd.Series(sorted({g[:-1] + letter for g in grams for letter in "abc" + toxicity.END}))
    counts = table.map(lambda g: grams.get(g, 0)).to_numpy(float)
    shared = toxicity.backoff(table, counts)
    assert np.allclose(pd.Series(shared).groupby(table.str[:-1]).sum(), 1)
    half = np.where(np.arange(len(table)) % 2, counts, 0)
    assert np.allclose(pd.Series(toxicity.class_chances(table, half, shared)[0]).groupby(table.str[:-1]).sum(), 1)
    # A class that has seen nothing says what both classes together say.
    assert np.allclose(toxicity.class_chances(table, 0 * counts, shared)[0], shared)


def made_up_text(rng: random.Random, toxic: bool) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 400))]
    for i in range(0, len(words), 25) if toxic else rng.sample(range(len(words)), rng.random() < 0.2):
        words[i] = rng.choice(STEMS) + rng.choice(SYLLABLES)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, i % 6 == 0), int(i % 6 == 0), "s") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score string").repartition(4).cache()


def test_finds_insults_in_texts_not_learned_from(labelled):
    model = toxicity.train_toxicity(labelled, labelled.filter("doc_id % 5 <> 0"))
    rows = toxicity.score_toxicity(labelled.filter("doc_id % 5 = 0"), model).collect()
    caught = [r.score >= 0.5 for r in rows if r.toxic]
    left = [r.score < 0.5 for r in rows if not r.toxic]
    assert np.mean(caught) >= 0.9 and np.mean(left) >= 0.95


def test_odd_rows(spark, labelled, made_up_docs, no_docs):
    """Null, empty and very long texts get a score; repeated and unlabelled rows change nothing."""
    labels = labelled.select("doc_id", "toxic")
    odd = labels.unionByName(labels.limit(50)).unionByName(
        spark.createDataFrame([(None, 1), (3, None), (10**9, 1)], "doc_id bigint, toxic int"))
    model = toxicity.train_toxicity(labelled, labels)
    again = toxicity.train_toxicity(labelled.union(labelled), odd)
    assert again.ratios == model.ratios and np.allclose(again.scale, model.scale)
    scored = toxicity.score_toxicity(made_up_docs, model)
    assert scored.columns == [c for c in made_up_docs.columns if c != "score"] + ["score"]
    rows = scored.collect()
    assert len(rows) == made_up_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not (r.text or "").strip()}) == 1
    nothing = toxicity.train_toxicity(labelled, labels.filter("toxic = 1"))
    assert {r.score for r in toxicity.score_toxicity(labelled.limit(5), nothing).collect()} == {0.5}
    assert toxicity.score_toxicity(no_docs, toxicity.train_toxicity(no_docs, labels)).collect() == []
