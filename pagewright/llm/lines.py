"""Boilerplate lines: those that a large share of one site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.frames import bound, free_name, staged, table

def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column | str) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")


def _pairs(line: Column) -> Column:
    """Hashes of the line's pairs of neighbouring words, and of its last word."""
    return bound(F.split(F.trim(line), r"\s+"), lambda words: F.transform(words, lambda word, i: F.hash(word, F.get(words, i + 1))))


def _line_counts(contents: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """site, key, n: lines on more than max_ratio of a site's contents and on min_pages at least; rows of one `content` count once."""
    totals = contents.select("site", "content").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    carried = contents.select("site", "content", F.explode("keys").alias("key")).distinct()
    counts = carried.groupBy("site", "key").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    return counts.join(totals, "site").where(F.col("n") > max_ratio * F.col("pages")).select("site", "key", "n")


def _near_copies(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """content, copy_of: pages that hold little but `lines`, and what names the group of such pages.

    A page is judged by what it has besides these lines. Where a copy was changed, most of the changed line
    is still in the line it was made from; text of a page's own is not. So a page is a copy if at least
    half of its other word pairs are found in `lines` too, however much boilerplate it has. The rarest of
    `lines` on the page names its group: copies share it, and a menu that all pages have comes last.
    """
    by_site = lines.groupBy("site").agg(F.array_sort(F.collect_list(F.struct("n", "key")))["key"].alias("common"))
    carriers = pages.join(by_site, "site").where(F.arrays_overlap("keys", "common"))
    with_common = lambda keep: F.filter(_lines("text"), lambda line: F.array_contains("common", _key(line)) == keep)
    written = carriers.select("site", F.explode(with_common(True)).alias("line")).groupBy("site", _key(F.col("line"))).agg(F.min("line").alias("line"))
    known = written.select("site", F.explode(_pairs(F.col("line"))).alias("pair")).groupBy("site").agg(F.collect_set("pair").alias("known"))
    rest = F.array_distinct(F.flatten(F.transform(with_common(False), _pairs)))
    name = F.get(F.array_intersect("common", "keys"), F.lit(0)).alias("copy_of")
    judged = carriers.join(staged(known, "known-text"), "site").select("content", name, rest.alias("rest"), "known")
    copies = judged.where(2 * F.size(F.array_except("rest", "known")) <= F.size("rest"))
    return copies.groupBy("content").agg(F.min("copy_of").alias("copy_of"))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """site, keys: for each site the hashes of lines on more than max_ratio of its pages and on min_pages at least.

    Only pages that otherwise differ count: those with the same lines are one page, and so are near
    copies, or else each line of a much copied document would pass for boilerplate. A page counts once
    for a line, however often it has it. With m lines on the mean page, a site has fewer than
    m / max_ratio such lines, so `keys` stays short at any number of pages.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split(F.col(text), "\n"), lambda line: F.trim(line) != ""), _key))
    site = F.coalesce(F.col(host).cast("string"), F.lit(""))
    by_page = pages.select(site.alias("site"), F.col(text).alias("text"), lines.alias("keys")).withColumn("content", F.xxhash64("site", "keys"))
    contents = staged(by_page.select("site", "content", "keys").dropDuplicates(["content"]), "contents")
    repeated = staged(_line_counts(contents, max_ratio, min_pages), "repeated-lines")
    copies = _near_copies(by_page, repeated)
    groups = contents.join(copies, "content", "left").select("site", F.coalesce("copy_of", "content").alias("content"), "keys")
    return _line_counts(groups, max_ratio, min_pages).groupBy("site").agg(F.collect_set("key").alias("keys"))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """pages with boilerplate lines taken out of `text`, and columns `n_lines` and `n_dropped` (underscored if taken).

    Lines are compared without spaces at their ends; blank lines always stay. A null text stays
    null with both counts 0; a page of boilerplate only is left with an empty text. Copies and near
    copies of a page count as one page. A null host and an empty one are the same site. Every row
    stays, repeated rows too.
    """
    site, keys, kept = (free_name(pages, x) for x in ("boilerplate_site", "boilerplate_keys", "boilerplate_kept"))
    n_lines, n_dropped = free_name(pages, "n_lines"), free_name(pages, "n_dropped")
    common = staged(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate").toDF(site, keys)
    joined = pages.withColumn(site, F.coalesce(F.col(host).cast("string"), F.lit(""))).join(common, site, "left")

    def split(lines: Column) -> Column:
        stay = F.filter(lines, lambda line: ~F.array_contains(F.col(keys), _key(line)) | (F.trim(line) == ""))
        left = F.when(F.col(keys).isNull(), lines).otherwise(stay)
        return bound(left, lambda x: F.struct(F.array_join(x, "\n").alias("text"), F.size(lines).alias("had"), F.size(x).alias("has")))

    out = joined.withColumn(kept, F.when(F.col(text).isNotNull(), bound(F.split(F.col(text), "\n"), split)))
    columns = [F.col(kept)["text"].alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns]
    return out.select(
        *columns,
        F.coalesce(F.col(kept)["had"], F.lit(0)).cast("long").alias(n_lines),
        F.coalesce(F.col(kept)["had"] - F.col(kept)["has"], F.lit(0)).cast("long").alias(n_dropped),
    )


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on more than a twentieth of its pages."""
    return drop_boilerplate(table(spark, base, "documents")).select("doc_id", "source", "text", "n_lines", "n_dropped")
