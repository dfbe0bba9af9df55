"""Contiguous shards of nearly equal bytes, cut from a global prefix sum of sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.llm.frames import staged, table

ROW_OVERHEAD = 16


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, shard, slot: documents in doc_id order, cut into runs of nearly equal bytes.

    A size is the text's UTF-8 bytes plus 16. Only ids, sizes and checksums are sorted: in range
    partitions, whose totals give each partition its start. A document goes to the shard in which
    its middle byte falls, so a shard's size differs from the equal target by one document at most.
    A null text has no bytes and checksum 0; rows with a null id come first, and equal ids stand
    side by side. `slot` numbers a shard's documents from 0.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    order = ["doc_id", "size", "text_crc32"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    # Written, since the range cuts are sampled anew whenever the plan runs again.
    ledger = staged(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ledger.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))  # a row for each partition
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    # Whole numbers throughout: a rounded quotient would put a small last document beyond the last shard.
    shard = F.expr(f"CAST(middle AS DECIMAL(38,0)) * {int(shards)} div (2 * all_bytes)")
    placed = ledger.join(F.broadcast(starts), "part").select(
        *order,
        (F.col("rows_before") + F.count("*").over(within)).alias("place"),
        middle.alias("middle"),
        "all_bytes",
    ).select(*order, "place", shard.cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(*order, "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(table(spark, base, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
