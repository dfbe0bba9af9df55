"""Clean, deduplicated log tables partitioned by day.

Both logs hold exact repeats, so dropping repeats by id keeps any copy.
Writes replace the target as a whole, so a rerun on the same input leaves
the same table. Tasks write their own day folders directly; there is no
repartition by day, which would put a whole day into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.clients import client_key


def clean_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id, every column unchanged, plus the UTC day of ts."""
    return requests.dropDuplicates(["request_id"]).withColumn("day", F.to_date("ts"))


def clean_logins(logins: DataFrame) -> DataFrame:
    """One row per attempt_id plus the client key and UTC day. The log never
    carries a password, and no password column is ever written."""
    cols = ["attempt_id", "site_id", "ts", "forwarded_for", "peer", "password_ok", "received_at"]
    return (
        logins.select(*cols)
        .dropDuplicates(["attempt_id"])
        .withColumn("client", client_key("forwarded_for", "peer"))
        .withColumn("day", F.to_date("ts"))
    )


def write_by_day(df: DataFrame, target: str) -> None:
    df.write.mode("overwrite").partitionBy("day").parquet(target)


def read_back(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(target).select(*columns)


def request_log_ingest(spark: SparkSession, requests: DataFrame, target: str) -> DataFrame:
    clean = clean_requests(requests)
    write_by_day(clean, target)
    return read_back(spark, target, clean.columns)


def login_log_ingest(spark: SparkSession, logins: DataFrame, target: str) -> DataFrame:
    clean = clean_logins(logins)
    write_by_day(clean, target)
    return read_back(spark, target, clean.columns)


# Statements of the two clean log tables in DuckDB SQL, over views named after
# the input tables.
REQUEST_LOG_INGEST_SQL = """
SELECT DISTINCT request_id, site_id, ts, path, is_admin, forwarded_for, peer, received_at,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM requests
"""

_SQL_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
LOGIN_LOG_INGEST_SQL = rf"""
SELECT DISTINCT attempt_id, site_id, ts, forwarded_for, peer, password_ok, received_at,
       CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
            THEN regexp_replace(split_part(forwarded_for, ',', 1), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')
            WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END AS client,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM logins
"""
