"""Shards by weighted rendezvous hashing.

Every record key draws a number for each shard and goes to the shard with the
highest.  The draw depends on the key and the shard alone, so a new shard takes
over the records for which its own draw is highest and no other record moves.
A shard's share of the records follows its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root

#: Parts of each shard that are numbered on their own.
CELLS = 4096


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The higher, the likelier: -weight / ln(u) for an even u in (0, 1)."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((-F.lit(float(weight)) / F.log(even)).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: list[float]) -> Column:
    """Shard of a key, from 0 to len(weights) - 1.  Null is a key like others."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    draws = [_draw(key, s, w) for s, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], new_weight: float = 1.0) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard: doc_id, size
    (UTF-8 bytes of the text and 1), text_crc32, law, shard, slot (the row's
    place in its shard, without gaps) and grown_shard (the shard if one more of
    ``new_weight`` is added).  A null text counts as an empty one; rows that
    share a doc_id share a shard; other columns are ignored.

    Slots are counted in cells of each shard and put together with the cells'
    sizes, so no task orders a whole shard."""
    checkpoint_root(docs.sparkSession)
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), shard_of(key, weights).alias("shard"),
        shard_of(key, [*weights, new_weight]).alias("grown_shard")).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(CELLS))).checkpoint()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "cell")
                                .orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("place", place).join(F.broadcast(starts), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard"))
