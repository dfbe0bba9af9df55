"""Fleet-wide views that combine the per-site outputs of every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators import docs as docs_ops
from pagewright.operators import publish as pub
from pagewright.operators.throttle import BLOCKED, decided_attempts
from pagewright.plans import traffic


def site_health_summary(repo_files: DataFrame, requests: DataFrame, site_files: DataFrame,
                        logins: DataFrame) -> DataFrame:
    """One row per site seen in any input: build and doc verdicts, traffic
    outcomes and blocked logins. Every part is a per-site aggregate, so the
    outer joins are between tables of one row per site."""
    build = pub.Build(repo_files).report().select(
        "site_id", F.col("ok").alias("build_ok"), F.col("errors").alias("build_errors"))
    docs = docs_ops.Audit(repo_files).health().select(
        "site_id", F.col("ok").alias("docs_ok"), F.col("n_issues").alias("doc_issues"))
    daily = traffic.site_traffic_daily(requests, site_files).groupBy("site_id").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_not_found").alias("n_not_found"),
        F.sum("n_redirect").alias("n_redirect"))
    logs = decided_attempts(logins).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_logins"), F.count_if(F.col("status") == BLOCKED).alias("n_blocked"))
    joined = build.join(docs, "site_id", "full_outer").join(daily, "site_id", "full_outer").join(
        logs, "site_id", "full_outer")
    z = F.lit(0).cast("long")
    return joined.select(
        "site_id", "build_ok", "build_errors", "docs_ok", "doc_issues",
        F.coalesce("n_requests", z).alias("n_requests"), F.coalesce("n_not_found", z).alias("n_not_found"),
        F.coalesce("n_redirect", z).alias("n_redirect"), F.coalesce("n_logins", z).alias("n_logins"),
        F.coalesce("n_blocked", z).alias("n_blocked"),
    )
