"""The path groups that carry a site's traffic: hierarchical heavy hitters over URL prefixes."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.functions.paths import strip_slashes
from pagewright.operators import routing
from pagewright.session import checkpoint_dir

LEVELS = 8  # depths looked at in one round


def _large_groups(paths: DataFrame, percent: int) -> DataFrame:
    """site_id, prefix, depth, n_requests, total: groups below the site itself with their share of all requests.

    No group is larger than the one around it. So each round goes some levels deeper, only with the
    paths whose group at the last level was large enough.
    """
    found, low = None, 1
    while True:
        high = low + LEVELS - 1
        depths = F.explode(F.sequence(F.lit(low), F.least(F.lit(high), F.col("n_segments"))))
        levels = paths.where(F.col("n_segments") >= low).select("site_id", "path", "n", "total", depths.alias("depth"))
        groups = levels.groupBy("site_id", F.call_function("substring_index", F.col("path"), F.lit("/"), F.col("depth")).alias("prefix"), "depth").agg(
            F.sum("n").alias("n_requests"), F.first("total").alias("total"))
        groups = groups.where(F.col("n_requests") * 100 >= F.col("total") * percent).checkpoint()
        found = groups if found is None else found.unionByName(groups)
        deepest = groups.where(F.col("depth") == high).select("site_id", "prefix")
        if deepest.isEmpty():
            return found
        paths = paths.withColumn("prefix", F.substring_index("path", "/", high)).join(
            deepest, ["site_id", "prefix"], "left_semi").drop("prefix").checkpoint()
        low = high + 1


def heavy_path_groups(requests: DataFrame, percent: int = 1) -> DataFrame:
    """site_id, prefix, depth, n_requests, n_own: path prefixes with at least `percent` of their site's
    requests beyond those of heavy groups inside them.

    Paths count without slashes at their ends; empty segments inside stay. The whole site is the group
    with an empty prefix. Repeated log rows count once.
    """
    checkpoint_dir(requests.sparkSession)
    path = strip_slashes(F.col("path"))
    counts = routing.distinct_requests(requests, "site_id", "path").groupBy("site_id", path.alias("path")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("site_id").agg(F.sum("n").alias("total"))
    segments = F.when(F.col("path") == "", 0).otherwise(F.size(F.split("path", "/", -1)))
    groups = _large_groups(counts.join(totals, "site_id").withColumn("n_segments", segments), percent)
    sites = totals.select("site_id", F.lit("").alias("prefix"), F.lit(0).alias("depth"), F.col("total").alias("n_requests"), "total")

    def settle(site: pd.DataFrame) -> pd.DataFrame:
        """From the deepest groups upwards. A site has at most 100 / percent of them at each depth."""
        inside, heavy = defaultdict(int), []  # inside: requests of each group that heavy groups in it have
        for row in site.sort_values("depth", ascending=False).itertuples():
            taken, own = inside[row.prefix], row.n_requests - inside[row.prefix]
            if own * 100 >= row.total * percent:
                heavy.append((row.site_id, row.prefix, row.depth, row.n_requests, own))
                taken = row.n_requests
            inside[row.prefix.rpartition("/")[0]] += taken
        return pd.DataFrame(heavy, columns=["site_id", "prefix", "depth", "n_requests", "n_own"])

    return groups.unionByName(sites).groupBy("site_id").applyInPandas(
        settle, "site_id string, prefix string, depth int, n_requests long, n_own long")
