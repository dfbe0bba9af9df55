"""A full-text index over the published pages of all sites, which one site searches alone.

The index is a table of (site_id, term, path) with counts. Its folders are shards of sites, and its files
are ordered by site and term. A search opens the files of one shard and reads the stretches of one
site's terms. A large site's terms spread over several files, so no task writes a whole site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 64
TERM = r"[\p{L}\p{M}\p{Nd}]+"
#: Markup that holds no words of a page, in the order in which it is taken out.
MARKUP = [r"(?is)<style.*?(?:</style>|\z)|<script.*?(?:</script>|\z)", r"<[^>]*>", r"&#?[A-Za-z0-9]+;"]
INDEX = "site_id string, term string, path string, n_title bigint, n_body bigint, shard int"


def plain_text(html: Column) -> Column:
    for markup in MARKUP:
        html = F.regexp_replace(html, markup, " ")
    return html


def terms(text: Column) -> Column:
    """Runs of letters, marks and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def build_index(pages: DataFrame) -> DataFrame:
    """site_id, term, path, n_title, n_body: how often each term is in a page's title and in its body.

    pages: site_id, path, title (plain text), text (HTML); one row for each path of a site.
    """
    # A page's terms take many times the room of its text, so pages are dealt to a fixed number of tasks, not by their size.
    # The path comes first as Spark would leave out a repetition of the order by site and path, which pages may have.
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = pages.repartition(n, "path", "site_id").select("site_id", "path", terms(F.col("title")).alias("title"), terms(plain_text(F.col("text"))).alias("body"))
    marked = F.concat(
        F.transform(F.coalesce("title", F.array()), lambda t: F.struct(t.alias("term"), F.lit(1).alias("title"))),
        F.transform(F.coalesce("body", F.array()), lambda t: F.struct(t.alias("term"), F.lit(0).alias("title"))))
    # Outer, so that the extraction isn't repeated in a filter on the scan.
    each = found.select("site_id", "path", F.explode_outer(marked).alias("t")).where(F.col("t").isNotNull())
    in_title = F.sum("t.title").cast("bigint")
    return each.groupBy("site_id", F.col("t.term").alias("term"), "path").agg(in_title.alias("n_title"), (F.count(F.lit(1)) - in_title).alias("n_body"))


def _shard(site_id: Column) -> Column:
    return F.pmod(F.xxhash64(site_id), F.lit(SHARDS)).cast("int")


def write_index(index: DataFrame, target: str) -> None:
    """Replaces the index at target."""
    order = ["shard", "site_id", "term"]
    ranged = index.withColumn("shard", _shard(F.col("site_id"))).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.mode("overwrite").partitionBy("shard").parquet(target)


def read_index(spark: SparkSession, target: str, site_id: str | None = None) -> DataFrame:
    """The whole index, or that of one site, for which no other shard is opened."""
    index = spark.read.schema(INDEX).parquet(target)
    if site_id is not None:
        index = index.where((F.col("shard") == _shard(F.lit(site_id))) & (F.col("site_id") == site_id))
    return index.drop("shard")


def search_site(spark: SparkSession, target: str, site_id: str, query: str) -> DataFrame:
    """path, n_title, n_body of the site's pages that hold every term of the query; those with most hits in the title first."""
    index = read_index(spark, target, site_id)
    wanted = [r[0] for r in spark.range(1).select(F.explode(F.array_distinct(terms(F.lit(query))))).collect()]
    hits = index.where(F.col("term").isin(wanted)).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("n_title").alias("n_title"), F.sum("n_body").alias("n_body"))
    return hits.where(F.col("n_terms") == len(wanted)).drop("n_terms").orderBy(F.desc("n_title"), F.desc("n_body"), "path")
