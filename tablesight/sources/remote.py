"""Tables behind URLs: fetch a table of URLs on the executors, then parse each
response body as a table. HTTP errors and failed fetches become rows.

The fetcher is injected: any callable ``url -> (status, content_type, body)``
(it may raise). :func:`http_fetcher` is the default for live use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.session import cut_lineage
from tablesight.sources import parsers, uploads

Fetcher = Callable[[str], tuple[int, str | None, bytes | None]]
RESPONSE_SCHEMA = "url string, http_status int, content_type string, content binary, error string"


def http_fetcher(timeout: float = 30.0) -> Fetcher:
    def fetch(url: str):
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.headers.get_content_type(), resp.read()
        except urllib.error.HTTPError as exc:
            return exc.code, None, None
    return fetch


def fetch_urls(urls: DataFrame, fetcher: Fetcher, url_col: str = "url") -> DataFrame:
    """One response row per URL, fetched inside the tasks (URLs are spread
    across partitions, so fetching is parallel)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                try:
                    status, ctype, body = fetcher(url)
                    out.append((url, int(status), ctype, body, None if status == 200 else f"HTTP {status}"))
                except Exception as exc:
                    out.append((url, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "http_status", "content_type", "content", "error"])
    return urls.select(F.col(url_col).alias(url_col)).mapInPandas(run, RESPONSE_SCHEMA)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses (url, http_status, content_type, content, error) as tables:
    one row per cell of each parsed body (typed as the upload readers do), and
    one row with NULL cell fields for each URL whose fetch or parse failed."""
    keyed = responses.withColumn("file_id", F.xxhash64("url"))
    good = keyed.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    files = good.select("file_id", F.regexp_extract("url", r"([^/?#]*)(?:[?#].*)?$", 1).alias("file_name"),
                        "content_type", "content")
    parsed = cut_lineage(uploads.parse_uploads(files, parsers.format_of))
    cells = uploads.typed_cells(parsed).join(keyed.select("file_id", "url", "http_status"), "file_id")
    failed_parse = (parsed.where((F.col("kind") == "outcome") & (F.col("status") == "failed"))
                    .select("file_id", F.col("reason").alias("error")))
    failures = (keyed.where(~((F.col("http_status") == 200) & F.col("content").isNotNull()))
                .select("url", "http_status", F.coalesce("error", F.lit("no body")).alias("error"))
                .unionByName(failed_parse.join(keyed.select("file_id", "url", "http_status"), "file_id")
                             .select("url", "http_status", "error")))
    null_s = F.lit(None).cast("string")
    return (cells.select("url", "http_status", F.lit("ok").alias("status"), null_s.alias("error"), "format",
                         "row_no", "ordinal", "column_name", "column_type", "value")
            .unionByName(failures.select("url", "http_status", F.lit("failed").alias("status"), "error",
                                         null_s.alias("format"), F.lit(None).cast("bigint").alias("row_no"),
                                         F.lit(None).cast("int").alias("ordinal"), null_s.alias("column_name"),
                                         null_s.alias("column_type"), null_s.alias("value"))))


def read_urls(urls: DataFrame, fetcher: Fetcher, url_col: str = "url") -> DataFrame:
    return parse_responses(fetch_urls(urls.select(url_col).distinct(), fetcher, url_col))
