"""Build outputs and reports over the publishing jobs.

Reports that only need which file wins each path use `snapshot_keys`, an
overlay over path keys alone, so no page is rendered for them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.jsonparse import parse_object
from pagewright.functions.text import PY_WHITESPACE_CLASS
from pagewright.operators import graph, publish as pub, routing
from pagewright.operators.docs import with_matches

REGISTERED_MARKERS = ["badge", "toc"]

# A placeholder as the renderer matches it.
PLACEHOLDER_JAVA_RE = (
    "\\{\\{" + PY_WHITESPACE_CLASS + "*!?" + PY_WHITESPACE_CLASS + "*([A-Za-z_][A-Za-z0-9_]*)"
    + PY_WHITESPACE_CLASS + "*\\}\\}"
)

# An href attribute with a double-quoted value.
HREF_RE = 'href="([^"]*)"'


# --- build and publish ----------------------------------------------------------------

def site_build(spark: SparkSession, repo_files: DataFrame, target: str) -> DataFrame:
    """Build every site, write the snapshot (replacing the previous one), the
    per-site report and the quarantined folders and catalog entries, and
    return the snapshot as written."""
    build = pub.Build(repo_files)
    # Four outputs share the parsed folders: keep them instead of re-parsing.
    build.parsed.persist()
    snap_path = posixpath.join(target, "snapshot")
    build.snapshot().write.mode("overwrite").parquet(snap_path)
    build.report().write.mode("overwrite").parquet(posixpath.join(target, "report"))
    build.validated.where(F.col("error")).write.mode("overwrite").parquet(
        posixpath.join(target, "quarantine_pages"))
    build.gaps.where(F.col("status") != "ok").write.mode("overwrite").parquet(
        posixpath.join(target, "quarantine_entries"))
    build.parsed.unpersist()
    return spark.read.parquet(snap_path).select("site_id", "path", "kind", "body")


def site_publish(spark: SparkSession, repo_files: DataFrame, target: str) -> DataFrame:
    """Replace the whole snapshot at `target` with a new build and read it back."""
    pub.site_publish(pub.Build(repo_files).snapshot(), target)
    return spark.read.schema(pub.empty_snapshot_schema()).parquet(target)


def snapshot_keys(repo_files: DataFrame, prefix: str = pub.STUB_PREFIX) -> DataFrame:
    """(site_id, path, kind, source) of every overlay winner, without rendering."""
    pages = pub.accepted_pages(repo_files)
    gaps = pub.gaps_from(pub.manifest_scan(repo_files), pages, prefix).where(F.col("status") == "ok")
    page_rows = pages.select("site_id", "path", F.lit("page").alias("kind"), F.col("dir_name").alias("source"),
                             F.struct(F.lit(1).alias("layer"), F.col("dir_name").alias("name"),
                                      F.lit(None).cast("long").alias("pos")).alias("rank_key"))
    stub_rows = gaps.select("site_id", pub.output_path(F.col("page_slug")).alias("path"),
                            F.lit("stub").alias("kind"), F.col("pos").cast("string").alias("source"),
                            F.struct(F.lit(2).alias("layer"), F.lit(None).cast("string").alias("name"),
                                     F.col("pos").alias("pos")).alias("rank_key"))
    asset_rows = pub.assets(repo_files).select(
        "site_id", "path", F.lit("asset").alias("kind"), "source",
        F.struct(F.lit(3).alias("layer"), F.col("source").alias("name"),
                 F.lit(None).cast("long").alias("pos")).alias("rank_key"))
    cands = page_rows.unionByName(stub_rows).unionByName(asset_rows)
    best = cands.groupBy("site_id", "path").agg(F.max_by(F.struct("kind", "source"), F.col("rank_key")).alias("w"))
    return best.select("site_id", "path", "w.kind", "w.source")


# --- census reports ------------------------------------------------------------------------

def config_key_census(repo_files: DataFrame) -> DataFrame:
    """Per (site_id, key, value_type): page folders whose config has that key with that type."""
    sources = pub.page_source_scan(repo_files).where(F.col("config_json").isNotNull())
    parsed = sources.select("site_id", "dir_name", parse_object(F.col("config_json")).alias("p")).where(
        F.col("p.is_object"))
    entries = parsed.select("site_id", "dir_name", F.explode("p.entries").alias("e"))
    return entries.groupBy("site_id", F.col("e.key").alias("key"), F.col("e.type").alias("value_type")).agg(
        F.count(F.lit(1)).alias("n_pages"))


def manifest_duplicate_slugs(repo_files: DataFrame) -> DataFrame:
    """Catalog slugs held by several entries of one site, with the winning entry."""
    entries = pub.manifest_scan(repo_files).where(F.coalesce(F.col("slug"), F.lit("")) != "")
    per = entries.groupBy("site_id", "slug").agg(
        F.count(F.lit(1)).alias("n_entries"), F.min("pos").alias("first_pos"), F.max("pos").alias("winning_pos"))
    return per.where(F.col("n_entries") >= 2)


def marker_census(repo_files: DataFrame, namespace: str = pub.MARKER_NAMESPACE,
                  registered: list[str] = REGISTERED_MARKERS) -> DataFrame:
    """Markers per site and name over all page bodies, and whether a renderer exists."""
    bodies = pub.page_source_scan(repo_files).where(F.col("content").isNotNull())
    names = bodies.select("site_id", "dir_name", F.explode_outer(
        F.regexp_extract_all(F.col("content"), F.lit(pub.marker_regex(namespace)), 1)).alias("name")).where(
        F.col("name").isNotNull())
    return names.groupBy("site_id", "name").agg(
        F.count(F.lit(1)).alias("n_markers"), F.count_distinct("dir_name").alias("n_pages"),
    ).withColumn("registered", F.col("name").isin(*registered))


def rendered_outputs(repo_files: DataFrame) -> DataFrame:
    """(site_id, kind, source, path, html) of every rendered page and stub."""
    pages = pub.render_pages(repo_files).select(
        "site_id", F.lit("page").alias("kind"), F.col("dir_name").alias("source"), "path", "html")
    stubs = pub.stub_render(repo_files).select(
        "site_id", F.lit("stub").alias("kind"), F.col("pos").cast("string").alias("source"), "path", "html")
    return pages.unionByName(stubs)


def unresolved_placeholders(repo_files: DataFrame) -> DataFrame:
    """Placeholders still present in rendered output, per page or stub and name."""
    out = rendered_outputs(repo_files).where(F.contains(F.col("html"), F.lit("{{")))
    names = out.select("site_id", "kind", "source",
                       F.explode_outer(F.regexp_extract_all(F.col("html"), F.lit(PLACEHOLDER_JAVA_RE), 1)).alias(
                           "name")).where(F.col("name").isNotNull())
    return names.groupBy("site_id", "kind", "source", "name").agg(F.count(F.lit(1)).alias("n"))


def site_path_collisions(repo_files: DataFrame) -> DataFrame:
    """Paths written by at least two pages, stubs or assets, with the overlay winner."""
    build = pub.Build(repo_files)
    cands = build.candidates().drop("body")
    per = cands.groupBy("site_id", "path").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.max_by(F.struct("kind", "source"), F.col("rank_key")).alias("w"),
    )
    return per.where(F.col("n_candidates") >= 2).select(
        "site_id", "path", "n_candidates", "kinds", F.col("w.kind").alias("winner_kind"),
        F.col("w.source").alias("winner_source"))


def stub_coverage(repo_files: DataFrame, prefix: str = pub.STUB_PREFIX) -> DataFrame:
    """Per site: catalog entries split into blank, handled, stubbed and rejected."""
    pages = pub.accepted_pages(repo_files)
    classified = pub.classify_entries(pub.manifest_scan(repo_files), pub.handled_slugs(pages), prefix)
    return classified.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("fate") == "blank").alias("n_blank"),
        F.count_if(F.col("fate") == "handled").alias("n_handled"),
        F.count_if(F.col("fate") == "ok").alias("n_stub"),
        F.count_if(F.col("fate") == "unsafe_slug").alias("n_unsafe"),
    )


def site_snapshot_diff(repo_files: DataFrame, site_files: DataFrame) -> DataFrame:
    """What deploying today's build would add, remove and keep, per path."""
    new = pub.Build(repo_files).snapshot().select("site_id", "path", F.octet_length("body").cast("long").alias(
        "new_size"))
    old = site_files.select("site_id", "path", F.col("size_bytes").alias("old_size"), F.lit(True).alias("in_old"))
    both = new.withColumn("in_new", F.lit(True)).join(old, ["site_id", "path"], "full_outer")
    change = (F.when(F.col("in_new") & F.col("in_old"), F.lit("kept"))
              .when(F.col("in_new"), F.lit("added")).otherwise(F.lit("removed")))
    return both.select("site_id", "path", change.alias("change"),
                       F.when(F.col("in_new"), F.col("new_size")).alias("new_size"),
                       F.when(F.col("in_old"), F.col("old_size")).alias("old_size"))


def page_size_quantiles(repo_files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: rendered pages and stubs, and approximate p50, p90 and p99 byte sizes."""
    sizes = rendered_outputs(repo_files).select("site_id", F.octet_length("html").cast("long").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    per = sizes.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("site_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# --- links --------------------------------------------------------------------------------

def link_kind(href: Column) -> Column:
    return (F.when(F.contains(href, F.lit("://")) | F.startswith(href, F.lit("mailto:")), F.lit("external"))
            .when(F.startswith(href, F.lit("#")), F.lit("fragment"))
            .otherwise(F.lit("internal")))


def link_target(href: Column, page_path: Column) -> Column:
    """Request path an internal link asks for, relative to the site root."""
    cut = F.regexp_extract(href, "^([^?#]*)", 1)
    folder = F.regexp_extract(page_path, "^(.*)/[^/]*\\z", 1)
    return (F.when(F.startswith(cut, F.lit("/")), F.substring(cut, 2, 1 << 30))
            .when(folder == "", cut)
            .otherwise(F.concat(folder, F.lit("/"), cut)))


def page_link_extract(repo_files: DataFrame) -> DataFrame:
    """Links in the bodies of accepted pages, with each internal link's target."""
    pages = pub.accepted_pages(repo_files).where(F.contains(F.col("content"), F.lit('href="')))
    found = with_matches(pages.select("site_id", "dir_name", "path", "content"), "content", HREF_RE)
    links = found.select("site_id", "dir_name", "path", F.explode_outer("matches").alias("m")).where(
        F.col("m").isNotNull())
    kind = link_kind(F.col("m.value"))
    return links.select(
        "site_id", "dir_name", F.col("m.pos").alias("pos"), F.col("m.value").alias("href"), kind.alias("kind"),
        F.when(kind == "internal", link_target(F.col("m.value"), F.col("path"))).alias("target"),
    )


def resolved_links(repo_files: DataFrame) -> DataFrame:
    """Internal links resolved against today's build, as an anonymous request."""
    links = page_link_extract(repo_files).where(F.col("kind") == "internal")
    files = snapshot_keys(repo_files).select("site_id", "path")
    table = links.select("site_id", "dir_name", "pos", "href", "target", F.col("target").alias("path"),
                         F.lit(False).alias("is_admin"))
    return routing.attribute(table, files)


def broken_page_links(repo_files: DataFrame) -> DataFrame:
    """Internal links that today's build would answer with not found (or as an API miss)."""
    res = resolved_links(repo_files)
    return res.where(F.col("match_kind").isin(routing.KIND_NOT_FOUND, routing.API)).select(
        "site_id", "dir_name", "pos", "href", "target", "match_kind")


def orphan_pages(repo_files: DataFrame) -> DataFrame:
    """Published pages and stubs no chain of internal links reaches from home.html."""
    keys = snapshot_keys(repo_files).where(F.col("kind").isin("page", "stub"))
    nodes = keys.select("site_id", F.col("path").alias("node"))
    res = resolved_links(repo_files).where(F.col("file").isNotNull())
    winners = keys.where(F.col("kind") == "page").select("site_id", F.col("source").alias("dir_name"),
                                                          F.col("path").alias("src"))
    edges = res.join(winners, ["site_id", "dir_name"], "inner").select(
        "site_id", "src", F.col("file").alias("dst")).join(
        nodes.withColumnRenamed("node", "dst"), ["site_id", "dst"], "left_semi")
    starts = nodes.where(F.col("node") == routing.HOME_FILE)
    depths = graph.bfs_depths(nodes, edges, starts)
    return keys.join(depths.withColumnRenamed("node", "path"), ["site_id", "path"], "left").select(
        "site_id", "path", "kind", "depth", F.col("depth").isNull().alias("orphan"))


def build_and_resolve(repo_files: DataFrame, requests: DataFrame) -> DataFrame:
    """The request log resolved against today's build instead of the deployed files."""
    files = snapshot_keys(repo_files).select("site_id", "path")
    return routing.url_resolve(requests, files)
