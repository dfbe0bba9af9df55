"""Closest deployed page for paths that end in not_found, by edit distance.

Comparing every not-found path with every page of its site would emit all
pairs per site. Instead candidates come from an equi-join on the pigeonhole
principle: cut a page name of length L >= k+1 into k+1 fixed segments; if
the edit distance to a path q is at most k, one segment is untouched and
appears in q at its own offset shifted by at most k. So each name emits its
k+1 segments and each path emits, for every compatible length and segment,
its substrings at the few offsets where an untouched copy can start (at
most i from the segment's own offset and k - i from it moved by the length
difference, for segment i, as in PassJoin). Keys are many, so they travel as
hashes, with a hash for the path; only pairs that share a key meet the texts
again, and are verified with Spark's `levenshtein` with a threshold. Names shorter than
k+1 chars can be within k of any short path, so they are joined by length
alone, which only pairs short names with paths of at most 2k chars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewright.functions.paths import strip_slashes
from pagewright.operators import routing
from pagewright.session import checkpoint_dir

MAX_DISTANCE = 3


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """(0-based start, length) of segment i when `length` chars are cut into `parts`."""
    base = F.floor(length / parts).cast("int")
    extra = (length % parts).cast("int")
    first_long = F.lit(parts) - extra
    seg_len = base + F.when(F.lit(i) >= first_long, 1).otherwise(0)
    start = base * i + F.greatest(F.lit(0), F.lit(i) - first_long)
    return start, seg_len


def _key(L: Column, i: int, seg: Column) -> Column:
    return F.xxhash64("site_id", L, F.lit(i), seg)


def _name_keys(names: DataFrame, k: int) -> DataFrame:
    """key, site_id, name, file: one row for each segment of each name."""
    parts = k + 1
    L = F.length("name")
    keys = []
    for i in range(parts):
        start, seg_len = _segment(L, i, parts)
        keys.append(_key(L, i, F.substring(F.col("name"), start + 1, seg_len)))
    return names.where(L >= parts).select(F.explode(F.array(*keys)).alias("key"), "site_id", "name", "file")


def _query_keys(queries: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """key, id: join keys of the paths, only for name lengths that occur in the site."""
    parts = k + 1
    lengths = names.select("site_id", F.length("name").alias("L")).where(F.col("L") >= parts).distinct()
    lq = F.length("q")
    by_len = queries.select("site_id", "id", "q", lq.alias("lq"),
                            F.explode(F.sequence(lq - k, lq + k)).alias("L")).join(
        lengths, ["site_id", "L"], "left_semi")
    # Start offsets of segment i (0-based) that can hold an untouched copy: at
    # most i positions left or right of its own offset, and within k - i of
    # its offset moved by the length difference (multi-match-aware bounds).
    keys = []
    for i in range(parts):
        own, seg_len = _segment(F.col("L"), i, parts)
        for shift in range(-i, i + 1):
            start = own + shift
            fits = (F.abs(F.lit(shift) - (F.col("lq") - F.col("L"))) <= k - i) & (start >= 0) & (start + seg_len <= F.col("lq"))
            keys.append(F.when(fits, _key(F.col("L"), i, F.substring(F.col("q"), start + 1, seg_len))))
    return by_len.select(F.explode(F.array(*keys)).alias("key"), "id").where(F.col("key").isNotNull())


def suggest(queries: DataFrame, names: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """queries: (site_id, path, q); names: (site_id, name, file).

    Returns (site_id, path, suggestion, distance) for every query with a name
    within distance k: the least distance, ties broken by the least file.
    """
    queries = queries.withColumn("id", F.xxhash64("site_id", "path"))
    # Equal hashes of different keys or paths only add pairs that are too far apart, or that count anyway.
    met = _query_keys(queries, names, k).join(_name_keys(names, k), "key").select("id", "site_id", "name", "file").distinct()
    long_pairs = met.join(queries, ["id", "site_id"])
    short_names = names.where(F.length("name") <= k).select(
        "site_id", "name", "file", F.explode(F.sequence(F.lit(0), F.length("name") + k)).alias("lq"))
    short_pairs = queries.where(F.length("q") <= 2 * k).select("site_id", "path", "q", F.length("q").alias("lq")) \
        .join(short_names, ["site_id", "lq"], "inner")
    pairs = long_pairs.select("site_id", "path", "q", "name", "file").unionByName(
        short_pairs.select("site_id", "path", "q", "name", "file"))
    scored = pairs.withColumn("distance", F.levenshtein("q", "name", k)).where(F.col("distance") >= 0)
    best = scored.groupBy("site_id", "path").agg(
        F.min_by(F.struct("distance", "file"), F.struct("distance", "file")).alias("b"))
    return best.select("site_id", "path", F.col("b.file").alias("suggestion"),
                       F.col("b.distance").cast("int").alias("distance"))


def not_found_suggestions(requests: DataFrame, files: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """Closest deployed page (within k edits) of every distinct not-found path."""
    paths = routing.distinct_requests(requests, "site_id", "path", "is_admin").select(
        "site_id", "path", "is_admin").distinct()
    missing = routing.attribute(paths, files).where(F.col("match_kind") == routing.KIND_NOT_FOUND).select(
        "site_id", "path").distinct()
    # The search reads the paths several times; without a copy the log would be attributed each time.
    # Paths take long for their size, so they are spread over all tasks of a shuffle.
    spark = requests.sparkSession
    checkpoint_dir(spark)
    spread = missing.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "site_id", "path")
    queries = spread.select("site_id", "path", strip_slashes(F.col("path")).alias("q")).checkpoint(eager=True)
    names = files.where(F.endswith(F.col("path"), F.lit(".html"))).select(
        "site_id", F.expr("substring(path, 1, length(path) - 5)").alias("name"), F.col("path").alias("file"))
    return suggest(queries, names, k)
