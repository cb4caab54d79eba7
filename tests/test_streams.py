"""The URL monitor as a stream equals its batch form, across restarts and any
arrival order. Poll bodies here are small CSV snapshots made up for the test."""

import datetime as dt
import random
import tempfile


def poll(pid, url, seq, body, status=200):
    t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=seq)
    return (pid, url, seq, t, t, status, body)


def snapshot(*lines):
    return ("date,item,price,stock\n" + "\n".join(lines) + "\n").encode()


A = snapshot("2024-01-01,lamp,9.50,3", "2024-01-01,desk,120.00,1")
B = snapshot("2024-01-02,lamp,9.75,2", "", "2024-01-02,desk,,4")


class InMemory(dict):
    """Stands in for the map and value states of a stream; counts what is written."""

    written = 0

    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value
        self.written += 1

    def removeKey(self, key):
        del self[key]


class One:
    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_poll_after_a_long_gap_writes_little():
    """The first poll never came, 100,000 later ones did; one more writes two entries, and the first frees all."""
    from tablesight.streaming.poll_state import PollHistory

    settled, polls, pages = One(), InMemory(), InMemory()
    rng = random.Random(4)
    order = rng.sample(range(2, 100_002), 100_000)
    history, md5 = PollHistory(settled, polls, pages), {s: rng.choice("ab") for s in order}
    for seq in order:
        history.add(seq, seq, "", md5[seq])
    history.settle()
    assert polls.written == 100_000 and max(len(v[0]) for v in pages.values()) <= 256
    history, polls.written, pages.written = PollHistory(settled, polls, pages), 0, 0
    for seq in rng.sample(order, 300):
        assert history.changed(seq) == (seq == 2 or md5[seq] != md5[seq - 1])
    history.add(100_002, 0, "", "a")
    history.settle()
    assert polls.written == pages.written == 1
    md5[100_002] = "a"
    history = PollHistory(settled, polls, pages)
    history.add(1, 1, "", "a")
    history.settle()
    assert not polls and not pages and settled.value == (100_002, 100_002, "a", [])


def test_live_url_source_polls_every_round(spark):
    """Local files stand in for served snapshots (file:// URLs, no network)."""
    import pathlib
    import time

    from tablesight.streaming.url_source import poll_urls

    folder = pathlib.Path(tempfile.mkdtemp(prefix="served-"))
    (folder / "a.csv").write_bytes(A)
    (folder / "b.csv").write_bytes(B)
    url_list = [f"file://{folder}/a.csv", f"file://{folder}/b.csv", f"file://{folder}/missing.csv"]
    out, ckpt = tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="live-ckpt-")
    for _ in range(2):                          # the second run is a restart
        query = (poll_urls(spark, url_list, urls_per_task=2).writeStream.format("parquet")
                 .option("checkpointLocation", ckpt).trigger(processingTime="1 second").start(out))
        deadline = time.time() + 90
        while time.time() < deadline and len(query.recentProgress) < 3:
            time.sleep(1)
        query.stop()
    landed = spark.read.parquet(out).collect()
    rounds = {r.poll_seq for r in landed}
    assert len(rounds) >= 4 and rounds == set(range(1, max(rounds) + 1))
    assert len({(r.url, r.poll_seq) for r in landed}) == len(landed)
    for r in landed:
        if r.url.endswith("missing.csv"):
            assert r.content is None and r.error
        else:
            assert bytes(r.content) in (A, B)


def test_arrival_reports_stream_equals_batch(spark, sf001):
    from tablesight.plans import model_jobs

    def rows(df):
        return sorted((r.kind, r.arrival_id, tuple(r.kpis), tuple(r.alerts), r.summary) for r in df.collect())

    streamed = rows(model_jobs.analyze_arrivals(spark, sf001))
    assert streamed == rows(model_jobs.analyze_arrivals_batch(spark, sf001))
    assert {k for k, *_ in streamed} == {"url", "file"}
