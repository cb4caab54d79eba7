"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept: low quality goes, then exact copies, near copies and benchmark
passages; what stays is packed into token sequences. ``run`` writes the result
of every stage to the shared folder of the session and reads it back, so a lost
executor never repeats more than one stage.

Null and empty texts are documents like any other; rows that share an id are
judged one by one; an empty table gives no sequences. The filtering stages
return all columns of their input unchanged, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tablesight.llm import decontaminate, exact_dedup, packing, quality, simhash
from tablesight.llm.queries import MIN_QUALITY, held_out, table
from tablesight.session import scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def all_columns_kept(stage: Stage) -> Stage:
    """The stage with the input's other columns under names of their own, so that no result of an operator replaces them."""
    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        aside = {c: f"__input_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
        found = stage(spark, docs.withColumnsRenamed(aside), tables_dir)
        return found.withColumnsRenamed({new: c for c, new in aside.items()}).select(docs.columns)

    return kept


@all_columns_kept
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score as well as the queries ask for; labels of held-out documents are not learned from."""
    model = quality.train_quality(docs, table(spark, tables_dir, "labels").filter(~held_out(5, 0)))
    return quality.score_quality(docs, model).filter(f"score >= {MIN_QUALITY}").select(docs.columns)


@all_columns_kept
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


@all_columns_kept
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


@all_columns_kept
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = decontaminate.benchmark_overlap(docs, table(spark, tables_dir, "benchmark"))
    return found.filter(~decontaminate.contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    rows = table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, rows, tables_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
