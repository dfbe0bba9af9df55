"""Traffic reports over the request log.

Each report first collapses the log to one row per distinct request, then
pre-aggregates by the keys it needs (path, cookie, day, ...) before the rows
meet the resolved path table. The join is then between two aggregates, and a
hot page or a hot site only ever contributes one partial row per map task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.clients import client_key
from pagewright.functions.paths import normalize_relative, outer_segments
from pagewright.operators import routing

SESSION_GAP_US = 30 * 60 * 1_000_000


def _day(col: str = "ts"):
    return F.to_date(F.col(col)).alias("day")


def with_client(df: DataFrame) -> DataFrame:
    return df.withColumn("client", client_key("forwarded_for", "peer"))


def _path_counts(requests: DataFrame, *keys: str, extra=()) -> DataFrame:
    """Distinct requests counted by (site_id, path, is_admin, *keys)."""
    reqs = routing.distinct_requests(requests, "site_id", "path", "is_admin", "ts")
    if "day" in keys:
        reqs = reqs.withColumn("day", F.to_date("ts"))
    return reqs.groupBy("site_id", "path", "is_admin", *keys).agg(
        F.count(F.lit(1)).alias("n"), *extra
    )


def page_traffic_report(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests per (site_id, status, match_kind, file); the file NULL is its own group."""
    counts = routing.attribute(_path_counts(requests), files)
    return counts.groupBy("site_id", "status", "match_kind", "file").agg(
        F.sum("n").alias("n_requests")
    )


def site_traffic_daily(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Daily request volume per site split into served, redirected, API and not found."""
    counts = routing.attribute(_path_counts(requests, "day"), files)
    return counts.groupBy("site_id", "day").agg(
        F.sum("n").alias("n_requests"),
        F.sum(F.when(F.col("status") == 200, F.col("n")).otherwise(0)).alias("n_served"),
        F.sum(F.when(F.col("status") == 302, F.col("n")).otherwise(0)).alias("n_redirect"),
        F.sum(F.when(F.col("match_kind") == "api", F.col("n")).otherwise(0)).alias("n_api"),
        F.sum(F.when(F.col("match_kind") == "not_found", F.col("n")).otherwise(0)).alias("n_not_found"),
    )


def _top_n(df: DataFrame, n: int, order) -> DataFrame:
    w = Window.partitionBy("site_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_pages(requests: DataFrame, files: DataFrame, n: int = 10) -> DataFrame:
    """The n most requested deployed files per site (ties by file, binary order)."""
    counts = routing.attribute(_path_counts(requests), files).where(F.col("file").isNotNull())
    per_file = counts.groupBy("site_id", "file").agg(F.sum("n").alias("n_requests"))
    ranked = _top_n(per_file, n, [F.desc("n_requests"), F.asc("file")])
    return ranked.select("site_id", "rank", "file", "n_requests")


def top_not_found_paths(requests: DataFrame, files: DataFrame, n: int = 20) -> DataFrame:
    """The n most requested paths per site that end in not_found, as logged."""
    extra = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    counts = routing.attribute(_path_counts(requests, extra=extra), files)
    per_path = counts.where(F.col("match_kind") == routing.KIND_NOT_FOUND).groupBy("site_id", "path").agg(
        F.sum("n").alias("n_requests"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    ranked = _top_n(per_path, n, [F.desc("n_requests"), F.asc("path")])
    return ranked.select("site_id", "rank", "path", "n_requests", "first_ts", "last_ts")


def trailing_slash_misses(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Not-found paths ending in '/' whose slash-free form plus .html is a file."""
    counts = routing.attribute(_path_counts(requests), files)
    misses = (
        counts.where((F.col("match_kind") == routing.KIND_NOT_FOUND) & F.endswith(F.col("path"), F.lit("/")))
        .groupBy("site_id", "path").agg(F.sum("n").alias("n_requests"))
        .withColumn("suggested_file",
                    normalize_relative(F.concat(F.regexp_replace("path", "/+\\z", ""), F.lit(".html"))))
        .where(F.col("suggested_file").isNotNull())
    )
    listing = files.select("site_id", F.col("path").alias("suggested_file"))
    return misses.join(listing, ["site_id", "suggested_file"], "left_semi").select(
        "site_id", "path", "n_requests", "suggested_file"
    )


def prefix_fallback_report(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Files serving requests through the longest-prefix fallback, with distinct paths absorbed."""
    counts = routing.attribute(_path_counts(requests), files)
    return counts.where(F.col("match_kind") == routing.KIND_PREFIX).groupBy("site_id", "file").agg(
        F.sum("n").alias("n_requests"), F.count_distinct("path").alias("n_paths")
    )


def admin_exposure(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests without the admin cookie that were served an admin file."""
    reqs = routing.distinct_requests(requests, "site_id", "path", "is_admin").where(~F.col("is_admin"))
    paths = routing.attribute(reqs.select("site_id", "path", "is_admin").distinct(), files)
    exposed = paths.where(
        (F.col("status") == 200) & ((F.col("file") == "admin.html") | F.startswith(F.col("file"), F.lit("admin/")))
    ).select("site_id", "path", "match_kind", "file")
    return reqs.join(exposed, ["site_id", "path"], "inner").select(
        "request_id", "site_id", "path", "match_kind", "file"
    )


def unrequested_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Deployed files that no request in the log was served from."""
    served = routing.attribute(_path_counts(requests), files).where(F.col("file").isNotNull()).select(
        "site_id", F.col("file").alias("path")
    )
    return files.select("site_id", "path", "size_bytes", "modified_at").join(
        served, ["site_id", "path"], "left_anti"
    )


def admin_redirects_daily(requests: DataFrame) -> DataFrame:
    """Daily admin-area requests per site: all, login page, redirected, with cookie."""
    reqs = routing.distinct_requests(requests, "site_id", "path", "is_admin", "ts")
    segs = outer_segments(F.col("path"))
    admin = reqs.where(F.get(segs, 0) == "admin").select(
        "site_id", _day(), "is_admin",
        (F.get(segs, 1) == "login").alias("is_login"),
        (routing.gate_decision(F.col("path"), F.col("is_admin")) == routing.REDIRECT).alias("is_redirect"),
    )
    return admin.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_admin"),
        F.count_if(F.coalesce(F.col("is_login"), F.lit(False))).alias("n_login"),
        F.count_if(F.col("is_redirect")).alias("n_redirected"),
        F.count_if(F.col("is_admin")).alias("n_cookie"),
    )


def client_traffic(requests: DataFrame) -> DataFrame:
    """Per site and client: requests, redirects, API misses and active period."""
    reqs = with_client(routing.distinct_requests(
        requests, "site_id", "path", "is_admin", "ts", "forwarded_for", "peer"))
    decision = routing.gate_decision(F.col("path"), F.col("is_admin"))
    return reqs.withColumn("decision", decision).groupBy("site_id", "client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("decision") == routing.REDIRECT).alias("n_redirect"),
        F.count_if(F.col("decision") == routing.API).alias("n_api"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def traversal_attempts(requests: DataFrame) -> DataFrame:
    """Clients sending paths with a '..' segment, and how many escaped the root."""
    reqs = routing.distinct_requests(requests, "site_id", "path", "ts", "forwarded_for", "peer")
    trav = with_client(reqs.where(F.array_contains(F.split("path", "/", -1), "..")))
    return trav.groupBy("site_id", "client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(normalize_relative(F.col("path")).isNull()).alias("n_outside"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def request_sessions(requests: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Visits per (site_id, client): a new visit starts after more than `gap_us` of inactivity.

    Requests are bucketed into gap-wide time slices. Two requests in one
    slice are less than a gap apart, so a slice never splits; a visit can
    only start at the first request of a slice whose previous non-empty slice
    ended more than a gap earlier. The ordering window therefore runs over
    slices (bounded by the time span), not over requests, so a client with a
    huge share of the log is not sorted in one task.
    """
    reqs = with_client(routing.distinct_requests(
        requests, "site_id", "path", "ts", "forwarded_for", "peer"))
    us = F.unix_micros(F.col("ts"))
    per_path = reqs.withColumn("slice", F.floor(us / F.lit(gap_us))).groupBy(
        "site_id", "client", "slice", "path"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    slices = per_path.groupBy("site_id", "client", "slice").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    w = Window.partitionBy("site_id", "client").orderBy("slice")
    prev_hi = F.lag("hi").over(w)
    starts = slices.withColumn(
        "is_start", prev_hi.isNull() | ((F.unix_micros(F.col("lo")) - F.unix_micros(prev_hi)) > gap_us)
    ).withColumn(
        "session_start",
        F.last(F.when(F.col("is_start"), F.col("lo")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select("site_id", "client", "slice", "session_start")
    tagged = per_path.join(starts, ["site_id", "client", "slice"], "inner")
    return tagged.groupBy("site_id", "client", "session_start").agg(
        F.max("hi").alias("session_end"),
        F.sum("n").alias("n_requests"),
        F.count_distinct("path").alias("n_paths"),
    ).select("site_id", "client", "session_start", "session_end", "n_requests", "n_paths")


def approx_distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests and a HyperLogLog estimate of distinct clients per site and day.

    The sketch of a group with few clients is a short list, so many small sites need little memory.
    """
    reqs = with_client(routing.distinct_requests(requests, "site_id", "ts", "forwarded_for", "peer"))
    registers_log2 = math.ceil(2 * math.log2(1.04 / rsd))
    # Sketches skip empty strings, which are clients too; their hashes are not.
    return reqs.groupBy("site_id", _day()).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("client"), registers_log2)).alias("est_clients"),
    )


def approx_top_paths(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter paths per site: every path with at least `share` of the site's requests.

    Counts come from a combining hash aggregate per (site_id, path), so a hot
    path costs one partial row per map task, and the counts are exact, which
    is within any error bound a sketch would promise.
    """
    reqs = routing.distinct_requests(requests, "site_id", "path")
    per_path = reqs.groupBy("site_id", "path").agg(F.count(F.lit(1)).alias("est_count"))
    totals = reqs.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_site"))
    return per_path.join(totals, "site_id").where(
        F.col("est_count") >= F.lit(share) * F.col("n_site")
    ).select("site_id", "path", "est_count")


def arrival_lag_profile(requests: DataFrame, logins: DataFrame) -> DataFrame:
    """How late rows of both logs arrive, per log, site and day."""
    req = requests.select(F.col("request_id").alias("row_id"), "site_id", "ts", "received_at").distinct()
    att = logins.select(F.col("attempt_id").alias("row_id"), "site_id", "ts", "received_at").distinct()
    rows = req.withColumn("log", F.lit("requests")).unionByName(att.withColumn("log", F.lit("logins")))
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return rows.select("log", "site_id", _day(), lag.alias("lag")).groupBy("log", "site_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > 60_000_000).alias("n_over_1m"),
        F.count_if(F.col("lag") > 600_000_000).alias("n_over_10m"),
        F.count_if(F.col("lag") > 3_600_000_000).alias("n_over_1h"),
        F.max("lag").alias("max_lag_us"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
    )


def traffic_forecast(requests: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Request volume per site on the day after the log's last, from a weighted least-squares trend.

    Every full day since a site's first request counts, days without requests as zero; a day's weight
    halves every `half_life_days`. The log's last day is full only if the log reaches its last hour,
    and is left out otherwise. Also reports the weighted mean of all days and of the same weekday; the
    forecast is the trend clipped at zero. A site without a full day has no forecast: its figures are null.
    """
    reqs = routing.distinct_requests(requests, "site_id", "ts").where(F.col("ts").isNotNull())
    daily = reqs.groupBy("site_id", _day()).agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts"))
    sites = daily.groupBy("site_id").agg(F.min("day").alias("first_day")).withColumn(
        "end", daily.agg(F.max("last_ts")).scalar()
    ).select(
        "site_id", "first_day",
        F.date_add("end", 1).alias("forecast_day"),
        F.date_sub("end", F.when(F.hour("end") == 23, 0).otherwise(1)).alias("last_full_day"),
    )
    days = sites.select("site_id", "forecast_day", F.explode_outer(
        F.when(F.col("first_day") <= F.col("last_full_day"), F.sequence("first_day", "last_full_day"))).alias("day"))
    x = F.datediff("day", "forecast_day").cast("double")
    series = days.join(daily.select("site_id", "day", "n"), ["site_id", "day"], "left").withColumn("x", x).withColumn(
        "y", F.when(F.col("day").isNotNull(), F.coalesce("n", F.lit(0)))
    ).withColumn("w", F.pow(F.lit(2.0), (F.col("x") + 1) / half_life_days))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    same_weekday = F.datediff("forecast_day", "day") % 7 == 0
    sums = series.groupBy("site_id", "forecast_day").agg(
        F.count("day").alias("n_days"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
        (F.sum(F.when(same_weekday, w * y)) / F.sum(F.when(same_weekday, w))).alias("same_weekday_mean"),
    )
    sw, sx, sy = F.col("sw"), F.col("sx"), F.col("sy")
    slope = F.when(F.col("n_days") > 1, (sw * F.col("sxy") - sx * sy) / (sw * F.col("sxx") - sx * sx)).when(
        F.col("n_days") == 1, F.lit(0.0))
    trend = (sy - slope * sx) / sw  # at x = 0, the day of the forecast
    return sums.select(
        "site_id",
        "forecast_day",
        "n_days",
        F.round(sy / sw, 3).alias("recent_mean"),
        F.round("same_weekday_mean", 3).alias("same_weekday_mean"),
        F.round(slope, 4).alias("slope_per_day"),
        F.round(F.when(trend.isNotNull(), F.greatest(trend, F.lit(0.0))), 3).alias("forecast"),
    )


# Reference statements in DuckDB SQL, over views named after the input tables.

# Unicode whitespace as Python's str.strip() sees it, for RE2.
_SQL_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_SQL_CLIENT = (
    "CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' "
    f"THEN regexp_replace(split_part(forwarded_for, ',', 1), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') "
    "WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END"
)

ADMIN_REDIRECTS_DAILY_SQL = r"""
WITH r AS (
  SELECT DISTINCT request_id, site_id, ts, path, is_admin,
         string_split(regexp_replace(path, '^/+|/+$', '', 'g'), '/') AS segs
  FROM requests
)
SELECT site_id, CAST(timezone('UTC', ts) AS DATE) AS day,
       COUNT(*) AS n_admin,
       COUNT(*) FILTER (WHERE len(segs) >= 2 AND segs[2] = 'login') AS n_login,
       COUNT(*) FILTER (WHERE NOT starts_with(path, 'api/') AND (len(segs) < 2 OR segs[2] <> 'login')
                        AND NOT is_admin) AS n_redirected,
       COUNT(*) FILTER (WHERE is_admin) AS n_cookie
FROM r WHERE segs[1] = 'admin'
GROUP BY 1, 2
"""

ARRIVAL_LAG_PROFILE_SQL = r"""
WITH rows AS (
  SELECT DISTINCT 'requests' AS log, request_id AS row_id, site_id, ts, received_at FROM requests
  UNION ALL
  SELECT DISTINCT 'logins' AS log, attempt_id AS row_id, site_id, ts, received_at FROM logins
)
SELECT log, site_id, CAST(timezone('UTC', ts) AS DATE) AS day,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000) AS n_over_1m,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS n_over_10m,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_over_1h,
       MAX(epoch_us(received_at) - epoch_us(ts)) AS max_lag_us,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) < 0) AS n_negative
FROM rows GROUP BY 1, 2, 3
"""

CLIENT_TRAFFIC_SQL = f"""
WITH r AS (
  SELECT DISTINCT request_id, site_id, ts, path, is_admin, forwarded_for, peer,
         string_split(regexp_replace(path, '^/+|/+$', '', 'g'), '/') AS segs
  FROM requests
)
SELECT site_id, {_SQL_CLIENT} AS client,
       COUNT(*) AS n_requests,
       COUNT(*) FILTER (WHERE NOT starts_with(path, 'api/') AND segs[1] = 'admin'
                        AND (len(segs) < 2 OR segs[2] <> 'login') AND NOT is_admin) AS n_redirect,
       COUNT(*) FILTER (WHERE starts_with(path, 'api/')) AS n_api,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM r GROUP BY 1, 2
"""
