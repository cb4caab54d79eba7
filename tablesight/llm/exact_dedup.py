"""Exact de-duplication with a heavy-hitter split.

Texts are compared by the SHA-256 of their normalised form. A Misra-Gries
summary (Spark's ``freqItems``) names every digest that holds more than a
``support`` share of the rows, and at most ``1 / support`` digests in all, so
this table has a proven bound and is broadcast. The exact winner of each such
digest is then known to every task: copies of very frequent texts are decided
where they are read, and only the remaining digests are shuffled.

Defined results: a null text counts as empty; of equal texts the smallest id
stays, a null id only if there is no other; of rows with equal text and equal
id exactly one stays. Input columns named like an added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.session import cut_lineage

SUPPORT = 1e-4


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with every run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(digests: DataFrame, id_col: str, support: float = SUPPORT) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of the digests that the summary names."""
    frequent = digests.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    return (digests.join(F.broadcast(frequent), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def _decide(rows: DataFrame, id_col: str) -> DataFrame:
    """Choose the row that stays among rows shuffled by digest."""
    group = Window.partitionBy("text_sha256")
    order = F.row_number().over(group.orderBy(F.col(id_col).asc_nulls_last()))
    return (rows.withColumn("kept", order == 1)
            .withColumn("keep_id", F.coalesce("keep_id", F.min(id_col).over(group)))
            .withColumn("group_size", F.coalesce("group_size", F.count(F.lit(1)).over(group))))


def _split(docs: DataFrame, text_col: str, id_col: str, support: float) -> tuple[DataFrame, Column]:
    """Rows with their digest and, for frequent digests, the winner; and which rows are surely copies."""
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    digests = cut_lineage(docs.select(id_col, text_digest(F.col(text_col)).alias("text_sha256")))
    winners = cut_lineage(frequent_winners(digests, id_col, support))
    rows = digests if set(docs.columns) <= {id_col, text_col} else docs.withColumn("text_sha256", text_digest(F.col(text_col)))
    copy = F.col("keep_id").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("keep_id"))
    return rows.join(F.broadcast(winners), "text_sha256", "left"), copy


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                support: float = SUPPORT) -> DataFrame:
    """Every row's id with ``text_sha256, keep_id, group_size, kept``."""
    rows, copy = _split(docs.select(id_col, text_col), text_col, id_col, support)
    columns = [id_col, "keep_id", "group_size", "kept", "text_sha256"]
    return (rows.filter(copy).withColumn("kept", F.lit(False)).select(columns)
            .unionByName(_decide(rows.filter(~copy), id_col).select(columns)))


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs``, all columns, without the copies of earlier texts."""
    marked, copy = _split(docs.withColumn("__row", F.lit(0)), text_col, id_col, support)
    return _decide(marked.filter(~copy), id_col).filter("kept").select(
        [c for c in docs.columns if c not in ("text_sha256", "keep_id", "group_size", "kept")])
