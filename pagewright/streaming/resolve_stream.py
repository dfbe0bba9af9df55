"""Continuous request attribution and per-minute traffic counts.

The request log arrives in received_at order. Repeats are exact copies,
received at the same instant, so deduplicating by request_id within a
watermark on received_at keeps one copy without remembering every id ever
seen; rows are never dropped for being late in ts, since the watermark
runs on arrival time.

Each micro-batch of distinct requests is resolved with the batch job
against the static file listing (`foreachBatch`), and written to a folder
named after the batch id. A batch replayed after a failure overwrites its
own folder, so every batch lands exactly once. The same step writes the
batch's partial counts per (site_id, minute, match_kind); the current
counts are their sum, so late rows simply add to their own minute.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import routing

DEDUP_DELAY = "10 minutes"


def distinct_stream(stream: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    cols = ["request_id", "site_id", "ts", "path", "is_admin", "received_at"]
    return stream.select(*cols).withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["request_id"])


def _batch_writer(files: DataFrame, resolved_sink: str, counts_sink: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The requests are read twice, for their paths and for the result; without a copy they would be deduplicated twice.
        reqs = batch.select("request_id", "site_id", "ts", "path", "is_admin").persist()
        out = routing.attribute(reqs, files).select("request_id", "site_id", "ts", "status", "match_kind", "file")
        name = f"batch-{batch_id:010d}"
        out.write.mode("overwrite").parquet(posixpath.join(resolved_sink, name))
        reqs.unpersist()
        if counts_sink is not None:
            resolved = batch.sparkSession.read.parquet(posixpath.join(resolved_sink, name))
            partial = resolved.groupBy("site_id", F.date_trunc("minute", "ts").alias("minute"), "match_kind").agg(
                F.count(F.lit(1)).alias("n_requests"))
            partial.write.mode("overwrite").parquet(posixpath.join(counts_sink, name))

    return write


def start_resolve_stream(stream: DataFrame, files: DataFrame, resolved_sink: str, checkpoint: str,
                         counts_sink: str | None = None, available_now: bool = True):
    """Start attributing the request stream; returns the StreamingQuery."""
    writer = distinct_stream(stream).writeStream.foreachBatch(
        _batch_writer(files, resolved_sink, counts_sink)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_resolved(spark: SparkSession, resolved_sink: str) -> DataFrame:
    """Every resolved request written so far."""
    return spark.read.parquet(posixpath.join(resolved_sink, "batch-*"))


def current_counts(spark: SparkSession, counts_sink: str) -> DataFrame:
    """Per (site_id, minute, match_kind): distinct requests so far."""
    partials = spark.read.parquet(posixpath.join(counts_sink, "batch-*"))
    return partials.groupBy("site_id", "minute", "match_kind").agg(F.sum("n_requests").alias("n_requests"))
