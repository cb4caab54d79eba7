"""The corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each takes (spark, tables_dir) and returns one row per document, page or piece,
with digests in place of texts, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm import (decontaminate, exact_dedup, infill, language_model, line_dedup, packing, quality, secrets,
                            sharding, simhash, toxicity, url_trust)
from tablesight.session import cut_lineage

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of all documents that is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, having learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, table(spark, tables_dir, "labels").filter(~held_out(5, 0)))
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def line_dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 20 characters or more that three documents share, except in the newest."""
    return line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"), digest_only=True)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards that match the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by two bits at most."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal text, white space aside, and mark the one that stays."""
    return exact_dedup.mark_copies(table(spark, tables_dir, "documents"))


def decontaminate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark documents of which benchmark passages make up a twentieth or more."""
    found = decontaminate.benchmark_overlap(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packing.pack(pieces)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the url rules, and by its host's standing where none fits."""
    return url_trust.judge_pages(table(spark, tables_dir, "pages"), URL_RULES)


def score_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    training = docs.filter(~F.coalesce(held_out(7, 2), F.lit(False)))
    counts = cut_lineage(language_model.count_words(training))
    vocabulary = language_model.Vocabulary.of(counts)
    model = language_model.train(training, vocabulary)
    return language_model.score(docs, counts, vocabulary, model, keep=["doc_id"]).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.total).alias("train_tokens"),
        "base_score", "score")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document, by pattern and by the network trained on the patterns' findings."""
    docs = table(spark, tables_dir, "documents")
    network = secrets.train_network(secrets.pattern_findings(docs))
    found = secrets.find_secrets(docs, network, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
    fixed = F.filter("found", lambda f: f["kind"] != secrets.LEARNED)
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count(secrets.LEARNED),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example, and prove by digests that it can be turned back."""
    stored = infill.store_frames(table(spark, tables_dir, "documents"), keep=["doc_id"])
    return infill.fill_in_middle(stored, digest_only=True)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, having learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, tables_dir, "labels").filter(~held_out(5, 0)))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"))
