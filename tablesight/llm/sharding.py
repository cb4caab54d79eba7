"""Proportional stratified interleaving of documents into shards.

Within each source the rows are shuffled by a seeded hash and ranked; the rank,
plus a seeded part of one for the source, divided by the source's size places a
row on a common scale from 0 to 1. In the
order of that scale every stretch holds the sources in their overall
proportions, so cutting it into equal stretches gives shards that all match
the mixture and differ by one row at most.

No window sorts a whole source or the whole table: ranks are taken within
buckets of the sort key, and a small table of bucket sizes gives each bucket
its first rank. A source that holds most rows spans as many buckets as its
size asks for.

Defined results: a null source is a source of its own; repeated rows are
ordinary rows and get slots of their own; an empty table gives no rows. Input
columns named like an added column are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.session import cut_lineage

BUCKET_ROWS = 4_000


def _ranked(rows: DataFrame, groups: list[str], bucket: str, order: list[Column], name: str) -> DataFrame:
    """Add the 0-based rank ``name`` in ``order`` within ``groups``, and ``__group_rows``; ``bucket`` rises with the order."""
    keys = [*groups, bucket]
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__bucket_rows"))
    group = Window.partitionBy(*groups)
    first = F.sum("__bucket_rows").over(group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*keys, F.coalesce(first, F.lit(0)).alias("__first_rank"),
                         F.sum("__bucket_rows").over(group).alias("__group_rows"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn(name, rank).join(sizes, keys)
            .withColumn(name, F.col("__first_rank") + F.col(name) - 1).drop("__first_rank"))


def interleave(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", shards: int = 24,
               seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    The rows are shuffled with all their columns, so pass the keys and what is
    needed beside them; ``write_shards`` adds the texts.
    """
    rows = docs.drop("shard", "slot").withColumns({
        "__source": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "__draw": F.xxhash64(F.lit(seed), F.col(id_col))})
    rows = cut_lineage(rows)
    total = rows.count()
    bits = max(1, math.ceil(math.log2(max(2, total / BUCKET_ROWS))))
    ties = [F.col(c) for c in docs.columns if c in (id_col, "size", "text_crc32")]
    rows = rows.withColumn("__bucket", F.shiftright("__draw", 64 - bits))
    rows = _ranked(rows, ["__source"], "__bucket", [F.col("__draw"), *ties], "__rank")
    # Sources begin at places of their own, so that very many small ones do not all meet in the middle.
    begin = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = (F.col("__rank") + begin) / F.col("__group_rows")
    rows = cut_lineage(rows.withColumn("__place", place).drop("__group_rows", "__bucket", "__rank"))
    rows = rows.withColumns({"__all": F.lit(0), "__bucket": F.floor(F.col("__place") * 2**bits)})
    rows = _ranked(rows, ["__all"], "__bucket", [F.col("__place"), F.col("__draw"), *ties], "__rank")
    shard = F.expr(f"({shards} * __rank + {shards - 1}) div __group_rows")
    rows = rows.withColumn("shard", shard.cast("int"))
    rows = rows.withColumn("slot", F.expr(f"__rank - (shard * __group_rows) div {shards}"))
    return rows.select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


def write_shards(docs: DataFrame, path: str, source_col: str = "source", id_col: str = "doc_id",
                 shards: int = 24, seed: int = 17) -> None:
    """Write the documents to one folder per shard below ``path``, in slot order within each file.

    Ids must be unique and not null, as each row finds its shard by its id."""
    placed = interleave(docs.select(id_col, source_col), source_col, id_col, shards, seed).drop(source_col)
    (docs.drop("shard", "slot").join(placed, id_col)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
