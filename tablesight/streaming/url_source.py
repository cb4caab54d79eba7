"""A stream that polls URLs: each micro-batch is one polling round.

    polls = poll_urls(spark, ["https://a.example/x.csv", "https://b.example/y.csv"])
    urls.monitor(spark, polls, out_dir, checkpoint, trigger={"processingTime": "1 minute"})

Every trigger fetches every URL once. The URLs are spread over tasks, so many are
fetched in parallel; a failed fetch is a row (status and error), never a failed
batch. The round's number comes from Spark's micro-batch counter source, whose
offset is in the query's checkpoint, so a restart goes on with the next round.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.sources.remote import Fetcher, http_fetcher

POLL_SOURCE_SCHEMA = ("poll_id bigint, url string, poll_seq bigint, polled_at timestamp_ntz, "
                      "received_at timestamp_ntz, http_status int, content binary, error string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fetch_all(fetcher: Fetcher):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for poll in pdf.itertuples(index=False):
                polled, status, body, error = _now(), None, None, None
                try:
                    status, _, body = fetcher(poll.url)
                    error = None if status == 200 else f"HTTP {status}"
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                row = (poll.poll_id, poll.url, poll.poll_seq, polled, _now(), status, body, error)
                yield pd.DataFrame([row], columns=[c.split()[0] for c in POLL_SOURCE_SCHEMA.split(", ")])
    return run


def poll_urls(spark: SparkSession, urls: Sequence[str], urls_per_task: int = 50,
              fetcher: Fetcher | None = None) -> DataFrame:
    """A stream with one row per URL and round."""
    rounds = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
              .select((F.col("value") + 1).alias("poll_seq")))
    due = (rounds.select("poll_seq", F.explode(F.array(*[F.lit(url) for url in urls])).alias("url"))
           .select(F.xxhash64("url", "poll_seq").alias("poll_id"), "url", "poll_seq"))
    tasks = -(-len(urls) // urls_per_task)
    return due.repartition(tasks).mapInPandas(_fetch_all(fetcher or http_fetcher()), POLL_SOURCE_SCHEMA)
