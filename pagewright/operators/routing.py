"""Request attribution: the gate and the file resolution of a request log.

A request path is resolved the way the site server answers it: the API and
admin gate first, then the home page, then the first existing candidate
among the direct file, `path.html`, `path/index.html` and the longest proper
segment prefix plus `.html`.

Resolution works on distinct (site_id, path) pairs, never per request. The
log is skewed (a home page or one large site may hold a large share of the
rows); deduplicating paths first collapses those hot keys before any
candidate is exploded, and each report pre-aggregates the log by path
before it meets the resolved table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.functions.paths import normalize_relative, outer_segments, strip_slashes

API = "api"
REDIRECT = "redirect"
PASS = "pass"

# match_kind labels in the order their rules are tried.
KIND_HOME = "home"
KIND_PLACEHOLDER = "placeholder"
KIND_DIRECT = "direct"
KIND_SLUG = "slug"
KIND_INDEX = "index"
KIND_PREFIX = "prefix"
KIND_NOT_FOUND = "not_found"

HOME_FILE = "home.html"


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request_id. Repeated rows are exact copies, so a distinct
    over the needed columns is the same as keeping any copy, and it lets the
    aggregation combine map-side."""
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    return requests.select(*cols).distinct()


def gate_decision(path: Column, is_admin: Column) -> Column:
    """'api', 'redirect' or 'pass' for a raw request path (case-sensitive).

    The test uses the path as logged, so `x/../admin/p` passes. This labels
    logs; it must not be used as access control.
    """
    segs = outer_segments(path)
    admin_area = (F.get(segs, 0) == "admin") & (
        (F.size(segs) < 2) | (F.get(segs, 1) != "login")
    )
    return (
        F.when(F.startswith(path, F.lit("api/")), F.lit(API))
        .when(admin_area & ~is_admin, F.lit(REDIRECT))
        .otherwise(F.lit(PASS))
    )


def gate_status(decision: Column) -> Column:
    return F.when(decision == API, F.lit(404)).when(decision == REDIRECT, F.lit(302)).cast("int")


def request_gate(requests: DataFrame) -> DataFrame:
    """request_id, site_id, decision, status (404 api, 302 redirect, NULL pass)."""
    reqs = distinct_requests(requests, "site_id", "path", "is_admin")
    decision = gate_decision(F.col("path"), F.col("is_admin"))
    return reqs.select("request_id", "site_id", decision.alias("decision")).withColumn(
        "status", gate_status(F.col("decision"))
    )


def _prefix_candidates(stripped: Column, top: Column) -> Column:
    """For k = top down to 1: the first k segments of `stripped` plus .html."""
    return F.when(top >= 1, F.transform(
        F.sequence(top, F.lit(1), F.lit(-1)),
        lambda k: F.concat(F.call_function("substring_index", stripped, F.lit("/"), k), F.lit(".html")),
    )).otherwise(F.array().cast(T.ArrayType(T.StringType())))


def _candidates(path: Column) -> Column:
    """Ordered candidate file paths for a non-API path; element 0 is rank 0.

    For the home path the only candidate is home.html. Otherwise: the path
    itself, path.html, path/index.html, then for k = segments-1 down to 1 the
    first k segments (outer slashes removed) plus .html.
    """
    regular = F.array(path, F.concat(path, F.lit(".html")), F.concat(path, F.lit("/index.html")))
    return F.when(path.isin("", "/"), F.array(F.lit(HOME_FILE))).otherwise(regular)


def _kind_of_rank(path: Column, rank: Column) -> Column:
    return (
        F.when(path.isin("", "/"), F.lit(KIND_HOME))
        .when(rank == 0, F.lit(KIND_DIRECT))
        .when(rank == 1, F.lit(KIND_SLUG))
        .when(rank == 2, F.lit(KIND_INDEX))
        .otherwise(F.lit(KIND_PREFIX))
    )


def resolve_paths(paths: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve distinct (site_id, path) pairs against a file listing.

    `paths` needs site_id and path; `files` needs site_id and path (normalized
    file paths). Returns one row per distinct input pair with `served_kind`
    and `served_file`: the matching rule and file for a path that reaches page
    serving, ignoring the gate (which depends on the request's cookie and is
    applied per request by `attribute`). API paths get NULLs.
    """
    stripped = F.col("stripped")
    segs = F.split(stripped, "/", -1)
    keys = paths.select("site_id", "path").distinct().withColumn("stripped", strip_slashes(F.col("path"))).withColumns({
        "n": F.size(segs), "plain": ~F.exists(segs, lambda seg: seg.isin("", ".", ".."))})
    # A path without empty, '.' or '..' segments has normalized prefixes, and one of k segments can
    # only match a file of k segments; so such paths stop at the site's deepest file.
    depth = files.groupBy("site_id").agg(F.max(F.size(F.split("path", "/", -1))).alias("depth"))
    top = F.when(F.col("plain"), F.least(F.col("n") - 1, F.coalesce("depth", F.lit(0)))).otherwise(F.col("n") - 1)
    home = F.col("path").isin("", "/")
    tried = F.when(home, _candidates(F.col("path"))).otherwise(
        F.concat(_candidates(F.col("path")), _prefix_candidates(stripped, F.col("top"))))
    # The outer explode keeps API paths, which have no candidates.
    cands = keys.join(depth, "site_id", "left").select("site_id", "path", "stripped", "plain", top.alias("top")).select(
        "site_id", "path", "plain",
        F.posexplode_outer(F.when(~F.startswith(F.col("path"), F.lit("api/")), tried)).alias("rank", "cand"),
    ).select("site_id", "path", "rank", F.when(F.col("plain") & (F.col("rank") > 2), F.col("cand")).otherwise(
        normalize_relative(F.col("cand"))).alias("file"))
    listing = files.where(F.col("path") != "").select("site_id", F.col("path").alias("file")).distinct().withColumn(
        "listed", F.lit(True))
    resolved = cands.join(listing, ["site_id", "file"], "left").groupBy("site_id", "path").agg(
        F.min(F.when(F.col("listed"), F.struct("rank", "file"))).alias("best"))
    kind = (
        F.when(F.startswith(F.col("path"), F.lit("api/")), F.lit(None).cast("string"))
        .when(F.col("best").isNotNull(), _kind_of_rank(F.col("path"), F.col("best.rank")))
        .when(F.col("path").isin("", "/"), F.lit(KIND_PLACEHOLDER))
        .otherwise(F.lit(KIND_NOT_FOUND))
    )
    return resolved.select(
        "site_id", "path", kind.alias("served_kind"), F.col("best.file").alias("served_file")
    )


def outcome_columns(decision: Column, served_kind: Column, served_file: Column) -> list[Column]:
    """status, match_kind and file of a request from its gate decision and resolution."""
    match_kind = (
        F.when(decision == API, F.lit(API))
        .when(decision == REDIRECT, F.lit(REDIRECT))
        .otherwise(served_kind)
    )
    status = (
        F.when(decision == API, F.lit(404))
        .when(decision == REDIRECT, F.lit(302))
        .when(served_kind == KIND_NOT_FOUND, F.lit(404))
        .otherwise(F.lit(200))
        .cast("int")
    )
    file = F.when(decision == PASS, served_file)
    return [status.alias("status"), match_kind.alias("match_kind"), file.alias("file")]


def attribute(table: DataFrame, files: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add status, match_kind and file to any table with site_id, path, is_admin.

    `paths` may name a table with the same paths that is cheaper to read.

    The table is typically already aggregated by (site_id, path, is_admin, ...)
    so the join to the resolved paths is between two small tables. Resolution
    happens once per distinct (site_id, path).
    """
    resolved = resolve_paths(table if paths is None else paths, files)
    joined = table.join(resolved, ["site_id", "path"], "inner")
    decision = gate_decision(F.col("path"), F.col("is_admin"))
    return joined.select(
        *[F.col(c) for c in table.columns],
        *outcome_columns(decision, F.col("served_kind"), F.col("served_file")),
    )


def url_resolve(requests: DataFrame, files: DataFrame) -> DataFrame:
    """One row per distinct request: request_id, site_id, status, match_kind, file."""
    reqs = distinct_requests(requests, "site_id", "path", "is_admin")
    return attribute(reqs, files, requests).select("request_id", "site_id", "status", "match_kind", "file")


# Reference statement of request_gate in DuckDB SQL, over a view named `requests`.
REQUEST_GATE_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, site_id, path, is_admin,
         string_split(regexp_replace(path, '^/+|/+$', '', 'g'), '/') AS segs
  FROM requests
)
SELECT request_id, site_id, decision,
       CAST(CASE decision WHEN 'api' THEN 404 WHEN 'redirect' THEN 302 END AS INTEGER) AS status
FROM (
  SELECT request_id, site_id,
         CASE WHEN starts_with(path, 'api/') THEN 'api'
              WHEN segs[1] = 'admin' AND (len(segs) < 2 OR segs[2] <> 'login') AND NOT is_admin THEN 'redirect'
              ELSE 'pass' END AS decision
  FROM r
)
"""
