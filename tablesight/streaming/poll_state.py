"""Which polls of a URL changed its content, kept as state that grows and is read poll by poll.

The polls up to the first gap in a URL's sequence are settled: of them only the
last content's MD5 is kept. Every later poll is an entry of its own, and the
numbers of those with content lie in pages, so that taking in a poll reads and
writes a few entries, however long ago the gap was.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

PAGE = 256
CHANGE_SCHEMA = ("url string, poll_seq bigint, poll_id bigint, polled_at timestamp_ntz, http_status int, "
                 "content_md5 string, changed boolean, content binary")
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, of which a micro-batch writes only what changed."""
    before = spark.conf.get(STORE_SETTING, None)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        yield
    finally:
        spark.conf.set(STORE_SETTING, before) if before else spark.conf.unset(STORE_SETTING)


class Entries:
    """A map state of which a batch reads and writes each entry once at most."""

    def __init__(self, state):
        self.state, self.read, self.now = state, {}, {}

    def get(self, key: int) -> tuple | None:
        if key not in self.now:
            self.now[key] = self.read[key] = self.state.getValue((key,))
        return self.now[key]

    def set(self, key: int, value: tuple | None) -> None:
        self.now[key] = value

    def write(self) -> None:
        for key, value in self.now.items():
            if value is not None and value is not self.read.get(key):
                self.state.updateValue((key,), value)
            elif value is None and self.read.get(key) is not None:
                self.state.removeKey((key,))


class PollHistory:
    """The later polls of one URL, over the map states of its entries and pages."""

    def __init__(self, settled, polls, pages):
        self.settled_state, self.polls, self.pages = settled, Entries(polls), Entries(pages)
        self.settled, self.last, self.md5, numbers = settled.get() or (0, 0, None, [])
        self.numbers = list(numbers)
        self.before = (self.settled, self.last, self.md5, tuple(self.numbers))

    def page(self, number: int) -> list[int]:
        found = self.pages.get(number) if number in self.numbers else None
        return list(found[0]) if found else []

    def known(self, seq: int) -> bool:
        return seq <= self.settled or (seq <= self.last and self.polls.get(seq) is not None)

    def neighbour(self, seq: int, step: int) -> int | None:
        """The next poll with content after (``step`` 1) or before (-1) ``seq``."""
        own = self.page(seq // PAGE)
        found = [s for s in own if s > seq] if step > 0 else [s for s in own if s < seq]
        if not found:
            at = bisect_left(self.numbers, seq // PAGE + (step > 0)) - (step < 0)
            found = self.page(self.numbers[at]) if 0 <= at < len(self.numbers) else []
        return found[0 if step > 0 else -1] if found else None

    def changed(self, seq: int) -> bool:
        """Whether the content of ``seq`` differs from that of the poll with content before it."""
        before = self.neighbour(seq, -1)
        return self.polls.get(seq)[2] != (self.md5 if before is None else self.polls.get(before)[2])

    def add(self, seq: int, poll_id: int, polled_at: str, md5: str | None) -> None:
        self.polls.set(seq, (poll_id, polled_at, md5))
        self.last = max(self.last, seq)
        if md5 is not None:
            own, number = self.page(seq // PAGE), seq // PAGE
            if not own:
                insort(self.numbers, number)
            insort(own, seq)
            self.pages.set(number, (own,))

    def settle(self) -> None:
        """Forget the polls up to the first gap, but for the last content, and write what changed."""
        gone = set()
        while self.settled < self.last and (poll := self.polls.get(self.settled + 1)) is not None:
            self.settled += 1
            self.polls.set(self.settled, None)
            if poll[2] is not None:
                self.md5 = poll[2]
                gone.add(self.settled)
        for number in sorted({s // PAGE for s in gone}):
            rest = [s for s in self.page(number) if s not in gone]
            self.pages.set(number, (rest,) if rest else None)
            if not rest:
                self.numbers.remove(number)
        self.polls.write()
        self.pages.write()
        if self.before != (self.settled, self.last, self.md5, tuple(self.numbers)):
            self.settled_state.update((self.settled, self.last, self.md5, self.numbers))


class ChangedPolls(StatefulProcessor):
    """Takes in one URL's new polls; gives failed ones (``changed`` null), and those that became changes or ceased to be."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.settled = handle.getValueState("settled", "seq long, last long, md5 string, pages array<long>")
        self.polls = handle.getMapState("polls", "seq long", "poll_id long, polled_at string, md5 string")
        self.pages = handle.getMapState("pages", "page long", "seqs array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        history, was, bodies, out = PollHistory(self.settled, self.polls, self.pages), {}, {}, []
        for pdf in rows:
            for poll in pdf.itertuples(index=False):
                seq = int(poll.poll_seq)
                if history.known(seq):
                    continue
                md5 = poll.content_md5 if poll.good else None
                if md5 is None:
                    out.append((key[0], seq, int(poll.poll_id), poll.polled_at, int(poll.http_status), poll.content_md5, None, None))
                else:
                    after = history.neighbour(seq, 1)
                    if after is not None and after not in was:
                        was[after] = history.changed(after)
                    was[seq] = False
                    bodies.setdefault(md5, poll.content)
                history.add(seq, int(poll.poll_id), pd.Timestamp(poll.polled_at).isoformat(), md5)
        for seq in sorted(was):
            if (now := history.changed(seq)) != was[seq]:
                poll_id, polled_at, md5 = history.polls.get(seq)
                out.append((key[0], seq, poll_id, pd.Timestamp(polled_at), 200, md5, now, bodies.get(md5)))
        history.settle()
        yield pd.DataFrame(out, columns=[c.split()[0] for c in CHANGE_SCHEMA.split(", ")])

    def close(self) -> None:
        pass
