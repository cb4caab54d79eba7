import random

import pytest

SPACES = " \t\n\r\x0b\x0c"


@pytest.fixture(scope="session")
def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: prose, copies, near copies, shared lines, odd and empty ones."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ter", "on", "é", "zu", "ß", "ran", "DO"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(rng.randint(4, 9)) for _ in range(12)]
    texts: list[str | None] = [None, "", " ", "\n", "\n\n", "a", "A  b", "a b", "a\tb", "é" * 30, "x" * 70_000,
                               "end <|endoftext|> mark", "a \n b", "tail ", "   x", "I'll  don't\n\n go"]
    for _ in range(150):
        lines = [rng.choice(shared) if rng.random() < 0.3 else line(rng.randint(1, 25)) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(lines))
    texts += rng.choices(texts[20:], k=30)
    for text in rng.choices([t for t in texts[20:] if len(t) > 900], k=15):
        texts.append(text.replace(rng.choice(text.split()), "changed", 1))
    texts.append(" ".join(word() for _ in range(30_000)))
    return texts


@pytest.fixture(scope="session")
def made_up_docs(spark, made_up_texts):
    """The texts as a table, with extra columns that have the names of results."""
    rows = [(i * 7 % 1009, t, ["s1", "s1", "s2", None][i % 4], i, "x", float(i)) for i, t in enumerate(made_up_texts)]
    schema = "doc_id bigint, text string, source string, shard int, kept string, score double"
    return spark.createDataFrame(rows, schema).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")
