"""Cut a document table into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import saved


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document, in doc_id order, into one of ``shards`` contiguous shards.

    A document weighs the UTF-8 bytes of its text plus one; a null text weighs
    one.  Rows are dealt into ranges of doc_id; the total of each range gives
    the sum of all before it, and with it every document's place among all
    bytes.  A document belongs to the shard its middle byte falls into, so a
    shard's size misses its target by less than one document at either end.

    Returns doc_id, size, text_crc32, shard and slot (position in the shard,
    from 0).  Rows without doc_id come first; rows that share a doc_id follow
    each other in the order of their checksums.
    """
    text = F.coalesce("text", F.lit(""))
    # The row number splits even a doc_id that very many rows share.
    narrow = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    order = ["doc_id", "text_crc32", "size", "row"]
    ranged = saved(narrow.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "shard-ranges")

    # One row per range: few enough for a single ordered window.
    by_range = Window.orderBy("range")
    totals = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", (F.sum("bytes").over(by_range) - F.col("bytes")).alias("bytes_before"),
                      (F.sum("rows").over(by_range) - F.col("rows")).alias("rows_before"),
                      F.sum("bytes").over(Window.partitionBy()).alias("all_bytes")))
    inside = Window.partitionBy("range").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(inside)) - F.col("size")
    placed = (ranged.join(totals, "range")
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle / (2 * F.col("all_bytes")) * shards)).cast("int"))
              .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1))
    placed = saved(placed.select("doc_id", "size", "text_crc32", "shard", "place"), "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
