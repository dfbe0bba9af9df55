"""Constraint-checked loads into a key-value table, and bulk lookups.

The table holds (key, value, updated_at): the key is unique, the value is
required, and updated_at defaults to the insert time. Batches are offered
in batch_id order and accepted or rejected as a whole; the checks, in
order, are null_key, null_value, duplicate_in_batch and key_exists.

The first three checks look at one batch alone. key_exists depends on
which earlier batches were accepted, so it is decided in rounds without
ever pairing batches: per key, the least accepted and the least
still-live batch id are aggregated; a batch is rejected when one of its
keys was taken by an earlier accepted batch, and accepted when it is the
least live batch of every key it holds. The least undecided batch is always
decided, so the rounds end; each round is checkpointed.

Plain Parquet has no transactions: the decisions are computed in full
before anything is written, so a rejected batch never reaches the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.session import checkpoint_dir

KV_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS")))


def ensure_table(spark: SparkSession, target: str) -> None:
    """Create the empty table if it does not exist; an existing one is kept as is."""
    if not _exists(spark, target):
        spark.createDataFrame([], KV_SCHEMA).write.mode("ignore").parquet(target)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(KV_SCHEMA).parquet(target)


def batch_checks(batches: DataFrame) -> DataFrame:
    """Per batch: n_rows and the first failing stateless check, if any."""
    per_key = batches.groupBy("batch_id", "key").agg(F.count(F.lit(1)).alias("n"))
    dup = per_key.where(F.col("key").isNotNull()).groupBy("batch_id").agg(
        F.max(F.col("n")).alias("max_per_key"))
    stats = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("key").isNull()).alias("n_null_key"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
    ).join(dup, "batch_id", "left")
    violation = (
        F.when(F.col("n_null_key") > 0, F.lit("null_key"))
        .when(F.col("n_null_value") > 0, F.lit("null_value"))
        .when(F.coalesce(F.col("max_per_key"), F.lit(0)) > 1, F.lit("duplicate_in_batch"))
    )
    return stats.select("batch_id", "n_rows", violation.alias("violation"))


def decide_batches(batches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """batch_id, n_rows, status, violation for every batch."""
    spark = batches.sparkSession
    checkpoint_dir(spark)
    checks = batch_checks(batches).checkpoint(eager=True)
    clean_ids = checks.where(F.col("violation").isNull()).select("batch_id")
    keys = batches.select("batch_id", "key").distinct().join(clean_ids, "batch_id", "left_semi").checkpoint(eager=True)
    taken = stored_keys.select("key").distinct().withColumn("pre", F.lit(True))
    keys = keys.join(taken, "key", "left")
    status = clean_ids.withColumn("status", F.lit(UNDECIDED)).checkpoint(eager=True)
    while True:
        live = keys.join(status, "batch_id", "inner")
        per_key = live.groupBy("key").agg(
            F.min(F.when(F.col("status") == ACCEPTED, F.col("batch_id"))).alias("acc_min"),
            F.min(F.when(F.col("status") != REJECTED, F.col("batch_id"))).alias("live_min"),
            F.max(F.coalesce(F.col("pre"), F.lit(False))).alias("pre"),
        )
        pending = live.where(F.col("status") == UNDECIDED).select("batch_id", "key").join(per_key, "key", "inner")
        verdict = pending.groupBy("batch_id").agg(
            F.max(F.col("pre") | F.coalesce(F.col("acc_min") < F.col("batch_id"), F.lit(False))).alias("blocked"),
            F.min(F.col("live_min") == F.col("batch_id")).alias("first"),
        )
        decided = verdict.select(
            "batch_id",
            F.when(F.col("blocked"), F.lit(REJECTED)).when(F.col("first"), F.lit(ACCEPTED)).alias("new_status"),
        )
        status = status.join(decided, "batch_id", "left").select(
            "batch_id", F.coalesce(F.col("new_status"), F.col("status")).alias("status")
        ).checkpoint(eager=True)
        if status.where(F.col("status") == UNDECIDED).isEmpty():
            break
    out = checks.join(status, "batch_id", "left")
    violation = F.when(F.col("violation").isNotNull(), F.col("violation")).when(
        F.col("status") == REJECTED, F.lit("key_exists"))
    return out.select(
        "batch_id", "n_rows",
        F.when(violation.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        violation.alias("violation"),
    )


def stored_rows(batches: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """Rows of accepted batches as stored: updated_at NULL becomes the insert time."""
    accepted = decisions.where(F.col("status") == ACCEPTED).select("batch_id")
    rows = batches.join(accepted, "batch_id", "left_semi")
    return rows.select("key", "value", F.coalesce(F.col("updated_at"), F.to_timestamp(F.lit(as_of))).alias(
        "updated_at"))


def kv_load(batches: DataFrame, target: str, as_of: str) -> DataFrame:
    """Offer every batch to the table at `target`; append the accepted ones.

    Returns batch_id, n_rows, status, violation. Keys already in the table
    count as stored by an earlier batch.
    """
    spark = batches.sparkSession
    ensure_table(spark, target)
    existing = read_table(spark, target)
    decisions = decide_batches(batches, existing).checkpoint(eager=True)
    rows = stored_rows(batches, decisions, as_of)
    rows.write.mode("append").parquet(target)
    return decisions


def kv_lookup(probes: DataFrame, table: DataFrame) -> DataFrame:
    """Probe rows enriched with value and updated_at of the exact key; NULL on a miss."""
    return probes.select("probe_id", "key").join(table.select("key", "value", "updated_at"), "key", "left").select(
        "probe_id", "key", "value", "updated_at")
