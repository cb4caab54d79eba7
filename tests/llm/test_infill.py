"""Fill-in-the-middle examples against a plain version that works on whole texts."""

import hashlib
import re

import pytest

from tablesight.llm import infill, queries

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def by_hand(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def texts(made_up_texts):
    """The made-up texts and some that hold or nearly hold a mark."""
    return made_up_texts + ["a<P>b", "<S", "x <M", "<<P<S<M", "é<M>", "<", "日本 語<S >", "𝒳y" * 50] * 3


@pytest.mark.parametrize("frame_bytes", [1, 7, 64, infill.FRAME_BYTES])
def test_outputs_and_exact_return(spark, texts, frame_bytes):
    short = [(i, t, "kept") for i, t in enumerate(texts) if frame_bytes > 7 or len(t or "") < 500]
    docs = spark.createDataFrame(short, "doc_id bigint, text string, form string").repartition(4)
    stored = infill.store_frames(docs, frame_bytes=frame_bytes)
    found = {r.doc_id: r for r in infill.fill_in_middle(stored).collect()}
    assert len(found) == len(short)
    for i, text, _ in short:
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(i, text)
        data = r.output.encode()
        for size in (1, 5, 1 << 20) if len(data) < 2000 else (1 << 12,):
            pieces = [data[k:k + size] for k in range(0, len(data), size)]
            assert b"".join(infill.restore(pieces, r.form)).decode() == (text or "")


def test_digests_of_the_job(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = queries.fill_in_middle_documents(spark, str(tmp_path)).collect()
    expected = {(i, *by_hand(i, t)[:4], sha(by_hand(i, t)[4]), sha(t or "")) for i, t in enumerate(texts)}
    assert set(map(tuple, rows)) == expected and len(rows) == len(texts)


def test_no_rows_and_no_id(spark, no_docs):
    assert infill.fill_in_middle(infill.store_frames(no_docs)).collect() == []
    row = spark.createDataFrame([(None, "some words here")], "doc_id bigint, text string")
    assert infill.fill_in_middle(infill.store_frames(row)).first().n == 5
