"""Reports on the admin area and the API: unexplained admin cookies, and the use of claimed API prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.clients import client_key
from pagewright.operators.throttle import OK, US, decided_attempts

COOKIE_DAYS = 30

# Top-level folders whose `api` folder claims no prefix of its own.
RESERVED_TOPS = ["core", "pages", "output", "tests", "scripts", "static", "__pycache__", "venv", "node_modules", "dist", "build"]


def _login_bounds(logins: DataFrame, life_us: int) -> DataFrame:
    """site_id, client, span, earliest, carried: what decides whether a request of that span has a login.

    Time is cut into spans as long as a cookie lives. A request is covered by a login of its own span if the
    earliest one lies before it, and by one of the span before if the latest one is recent enough.
    """
    done = decided_attempts(logins).where(F.col("status") == OK).withColumn("us", F.unix_micros("ts"))
    done = done.withColumn("span", F.floor(F.col("us") / F.lit(life_us)))
    spans = done.groupBy("site_id", "client", "span").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    none = F.lit(None).cast("bigint")
    own = spans.select("site_id", "client", "span", F.col("first").alias("earliest"), none.alias("carried"))
    later = spans.select("site_id", "client", F.col("span") + 1, none, F.col("last"))
    return own.union(later).groupBy("site_id", "client", "span").agg(F.min("earliest").alias("earliest"), F.max("carried").alias("carried"))


def admin_cookie_misuse(requests: DataFrame, logins: DataFrame, cookie_days: int = COOKIE_DAYS) -> DataFrame:
    """Clients whose requests carry a valid admin cookie without a login that could have given it.

    A login explains the requests that the same client makes to the same site from then on, for
    `cookie_days` (inclusive). Logins meet the requests as two times for each client and span, so no
    client's log is ever put in order, and a client with very many requests is spread over tasks.
    """
    life_us = cookie_days * 86_400 * US
    admin = requests.where("is_admin").select(
        "request_id", "site_id", client_key("forwarded_for", "peer").alias("client"), F.unix_micros("ts").alias("us")
    ).distinct().withColumn("span", F.floor(F.col("us") / F.lit(life_us)))
    known = admin.join(_login_bounds(logins, life_us), ["site_id", "client", "span"], "left")
    explained = F.coalesce(F.col("earliest") <= F.col("us"), F.lit(False)) | F.coalesce(
        F.col("carried") >= F.col("us") - life_us, F.lit(False))
    open_us = F.when(~explained, F.col("us"))
    per = known.groupBy("site_id", "client").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(open_us).alias("n_unexplained"),
        F.timestamp_micros(F.min(open_us)).alias("first_ts"), F.timestamp_micros(F.max(open_us)).alias("last_ts"),
    )
    return per.where(F.col("n_unexplained") > 0)


def api_prefixes(repo_files: DataFrame) -> DataFrame:
    """site_id, prefix, modules: the API prefixes that modules claim by where they lie in the repository."""
    path, name = F.col("path"), F.regexp_extract("path", r"(?s)([^/]*)\.py\z", 1)
    parts = F.split("path", "/")
    top = parts[0]
    public = (name != "") & ~F.startswith(name, F.lit("_"))
    prefix = (
        F.when((F.size(parts) == 3) & (top == "pages") & (parts[1] != "") & (parts[2] == "api.py"), F.concat(F.lit("api/"), parts[1]))
        .when((F.size(parts) == 3) & (parts[1] == "api") & public & (top == "core"), F.concat(F.lit("api/"), name))
        .when((F.size(parts) == 3) & (parts[1] == "api") & public & (top != "") & ~F.startswith(top, F.lit(".")) & ~top.isin(RESERVED_TOPS),
              F.concat(F.lit("api/"), top, F.lit("/"), name))
    )
    modules = repo_files.where(F.endswith(path, F.lit(".py"))).select("site_id", "path", prefix.alias("prefix"))
    return modules.where(F.col("prefix").isNotNull()).groupBy("site_id", "prefix").agg(F.array_sort(F.collect_set("path")).alias("modules"))


def api_endpoint_usage(repo_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Each claimed API prefix with its modules, its logged requests and the latest one.

    A request counts for every prefix that its path equals or goes on from with a slash. Prefixes have
    two or three segments, so the first two and three of a path are all it can fit, and equal keys find them.
    """
    calls = requests.where(F.startswith(F.col("path"), F.lit("api/"))).select("request_id", "site_id", "path", "ts").distinct()
    fits = F.array_distinct(F.array(F.substring_index("path", "/", 2), F.substring_index("path", "/", 3)))
    used = calls.select("site_id", "ts", F.explode(fits).alias("prefix")).groupBy("site_id", "prefix").agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("ts").alias("last_ts"))
    return api_prefixes(repo_files).join(used, ["site_id", "prefix"], "left").select(
        "site_id", "prefix", "modules", F.coalesce("n_requests", F.lit(0).cast("bigint")).alias("n_requests"), "last_ts")
