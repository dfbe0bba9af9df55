"""Declared schemas and readers for the raw input tables.

Every reader passes its schema to the Parquet reader, so nothing is inferred
and a file with drifted types fails loudly instead of changing a plan.
Column pruning and filters still reach the scan (ReadSchema / PushedFilters).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPO_FILES = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("modified_at", T.TimestampType()),
])

SITE_FILES = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_admin", T.BooleanType()),
    T.StructField("forwarded_for", T.StringType()),
    T.StructField("peer", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LOGINS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("forwarded_for", T.StringType()),
    T.StructField("peer", T.StringType()),
    T.StructField("password_ok", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

KV_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

KV_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("key", T.StringType()),
])

LIMITER_STATE = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("history", T.ArrayType(T.TimestampType())),
])

SCHEMAS = {
    "limiter_state": LIMITER_STATE,
    "next_logins": LOGINS,
    "repo_files": REPO_FILES,
    "site_files": SITE_FILES,
    "requests": REQUESTS,
    "logins": LOGINS,
    "kv_batches": KV_BATCHES,
    "kv_probes": KV_PROBES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` in a folder holding one `<name>.parquet` per table."""
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def repo_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repo_files")


def site_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_files")


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "requests")


def logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "logins")


def kv_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_batches")


def kv_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_probes")


def limiter_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "limiter_state")


def next_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "next_logins")
