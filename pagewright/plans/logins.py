"""Reports over the decided login log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.throttle import BLOCKED, LOGIN_THROTTLE_SQL, OK, WRONG, decided_attempts


def login_outcomes_daily(logins: DataFrame) -> DataFrame:
    """Per site and UTC day: accepted, wrong-password and blocked attempts, and distinct clients."""
    d = decided_attempts(logins).withColumn("day", F.to_date("ts"))
    return d.groupBy("site_id", "day").agg(
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("status") == WRONG).alias("n_wrong"),
        F.count_if(F.col("status") == BLOCKED).alias("n_blocked"),
        F.count_distinct("client").alias("n_clients"),
    )


def blocked_clients(logins: DataFrame) -> DataFrame:
    """Clients blocked at least once, with the extent of their blocking."""
    d = decided_attempts(logins)
    blocked_ts = F.when(F.col("status") == BLOCKED, F.col("ts"))
    per = d.groupBy("site_id", "client").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == BLOCKED).alias("n_blocked"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.min(blocked_ts).alias("first_blocked"),
        F.max(blocked_ts).alias("last_blocked"),
    )
    return per.where(F.col("n_blocked") > 0)


def cross_site_guessers(logins: DataFrame, min_sites: int = 3) -> DataFrame:
    """Clients whose failed or blocked attempts span at least `min_sites` sites."""
    d = decided_attempts(logins).where(F.col("status").isin(WRONG, BLOCKED))
    per = d.groupBy("client").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.count_if(F.col("status") == WRONG).alias("n_wrong"),
        F.count_if(F.col("status") == BLOCKED).alias("n_blocked"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per.where(F.col("n_sites") >= min_sites)


def login_abuse_model(logins: DataFrame) -> DataFrame:
    """A guessing score per (site_id, client), beyond the fixed rate limit.

    Features per client: attempts, share of wrong passwords, share blocked,
    sites touched fleet-wide, and the share of attempts in the same two-second
    slot as an earlier one (bursts). Shares count four harmless attempts more
    than there were, so that one mistyped password proves little. The score is
    a fixed logistic combination of them in [0, 1]; `suspect` marks scores of
    at least 0.5.
    """
    d = decided_attempts(logins)
    fleet = d.where(F.col("status") != OK).groupBy("client").agg(
        F.count_distinct("site_id").alias("fleet_sites"))
    per_second = d.withColumn("sec", F.floor(F.unix_micros("ts") / F.lit(2_000_000))).groupBy(
        "site_id", "client", "sec").agg(F.count(F.lit(1)).alias("n_in"))
    bursts = per_second.groupBy("site_id", "client").agg(
        F.sum(F.col("n_in") - 1).alias("n_burst"))
    per = d.groupBy("site_id", "client").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == WRONG).alias("n_wrong"),
        F.count_if(F.col("status") == BLOCKED).alias("n_blocked"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
    )
    feats = per.join(bursts, ["site_id", "client"], "left").join(fleet, "client", "left").fillna(
        {"n_burst": 0, "fleet_sites": 0})
    n = F.col("n_attempts").cast("double")
    z = (
        -3.0
        + 4.0 * (F.col("n_wrong") / (n + 4))
        + 3.0 * (F.col("n_blocked") / (n + 4))
        + 2.0 * (F.col("n_burst") / (n + 4))
        + 0.8 * F.log1p(F.col("fleet_sites").cast("double"))
        + 0.3 * F.log1p(n)
        - 2.0 * (F.col("n_ok") / (n + 4))
    )
    score = 1.0 / (1.0 + F.exp(-z))
    return feats.select(
        "site_id", "client", "n_attempts", "n_wrong", "n_blocked", "n_ok", "n_burst",
        F.col("fleet_sites").cast("bigint").alias("fleet_sites"),
        F.round(score, 6).alias("score"), (score >= 0.5).alias("suspect"),
    )


# Statements in DuckDB SQL, built on the throttle's recursive CTE (its
# `decided` step holds attempt_id, site_id, client, status and ts).
_DECIDED = LOGIN_THROTTLE_SQL[:LOGIN_THROTTLE_SQL.rindex("SELECT attempt_id, site_id, client, status FROM decided")]

LOGIN_OUTCOMES_DAILY_SQL = _DECIDED + """
SELECT site_id, CAST(timezone('UTC', ts) AS DATE) AS day,
       COUNT(*) FILTER (WHERE status = 200) AS n_ok, COUNT(*) FILTER (WHERE status = 401) AS n_wrong,
       COUNT(*) FILTER (WHERE status = 429) AS n_blocked, COUNT(DISTINCT client) AS n_clients
FROM decided GROUP BY 1, 2
"""

BLOCKED_CLIENTS_SQL = _DECIDED + """
SELECT site_id, client, COUNT(*) AS n_attempts, COUNT(*) FILTER (WHERE status = 429) AS n_blocked,
       COUNT(*) FILTER (WHERE status = 200) AS n_ok,
       MIN(ts) FILTER (WHERE status = 429) AS first_blocked, MAX(ts) FILTER (WHERE status = 429) AS last_blocked
FROM decided GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE status = 429) > 0
"""

CROSS_SITE_GUESSERS_SQL = _DECIDED + """
SELECT client, COUNT(DISTINCT site_id) AS n_sites, COUNT(*) FILTER (WHERE status = 401) AS n_wrong,
       COUNT(*) FILTER (WHERE status = 429) AS n_blocked, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM decided WHERE status IN (401, 429) GROUP BY 1 HAVING COUNT(DISTINCT site_id) >= 3
"""
