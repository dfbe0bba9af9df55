"""Bulk publishing: validate, enrich and render page folders, fill catalog gaps
with stub pages, and merge pages, stubs and static assets into one snapshot.

All sites are built in one plan. The only shuffles are the pairing of a page
folder's two files, the anti-joins against handled slugs, and the overlay
that keeps one file per path. Templates are job parameters: they are parsed
once on the driver into literal pieces and placeholders, and each page is
rendered by one `concat` expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.functions.jsonparse import parse_catalog, parse_object
from pagewright.functions.paths import collapse_slashes, indices
from pagewright.functions.text import PY_WHITESPACE_CLASS, decode_utf8, html_escape, literal_regex

# --- parameters ---------------------------------------------------------------

SITE_NAME = "Demo Site"
STUB_PREFIX = "item"
MARKER_NAMESPACE = "slot"

# Default page shell: escaped, raw, boolean, numeric, list-valued and unknown keys.
DEFAULT_SHELL = (
    '<title>{{ title }} - {{site_name}}</title><body class="{{ body_class }}" data-nav="{{ nav }}">'
    "{{! content }}<p>{{ description }}</p><i>{{order}}{{ tags }}{{ nope }}</i></body>"
)

# Default stub body, filled field by field in the order slug, prefix, title, description.
DEFAULT_STUB_TEMPLATE = (
    '<section class="stub"><h1>{title}</h1><p>{description}</p><p>Entry {prefix}-{slug}</p></section>'
)

STUB_FIELD_ORDER = ["slug", "prefix", "title", "description"]

# Page folders whose name starts with this are skipped by the build.
HIDDEN_PREFIX = "_"

PAGE_STATUSES = ["hidden", "incomplete", "invalid_json", "unsafe_slug", "ok"]

# A safe slug: ASCII letters, digits, '_', '-' and '/', not starting with '-' or
# '/', not ending with '/'.
SAFE_SLUG_RE = "^[A-Za-z0-9_]([A-Za-z0-9_/-]*[A-Za-z0-9_-])?\\z"

# `{{ key }}` (escaped) or `{{! key }}` (raw), whitespace optional.
PLACEHOLDER_RE = re.compile(r"\{\{\s*(!?)\s*([a-zA-Z_][a-zA-Z0-9_]*)\s*\}\}")

SCALAR_TYPES = ["string", "integer", "float", "boolean"]

Renderer = Callable[[Column], Column]
PageFunction = Callable[[dict[str, str]], str | None]

def default_context(site_name: str = SITE_NAME) -> dict[str, str]:
    return {"title": "Untitled", "description": "", "body_class": "", "site_name": site_name}


def default_renderers() -> dict[str, Renderer]:
    """Built-in markers: `badge` shows the page title, `toc` is removed."""
    return {
        "badge": lambda ctx: F.concat(F.lit('<span class="badge">'), F.try_element_at(ctx, F.lit("title")),
                                      F.lit("</span>")),
        "toc": lambda ctx: F.lit(""),
    }


def marker_regex(namespace: str = MARKER_NAMESPACE) -> str:
    ws = PY_WHITESPACE_CLASS
    return f"<!--{ws}*{literal_regex(namespace + ':')}([a-zA-Z0-9_-]+){ws}*-->"


def is_safe_slug(col: Column) -> Column:
    return F.coalesce(col.rlike(SAFE_SLUG_RE), F.lit(False))


def output_path(slug: Column) -> Column:
    return collapse_slashes(F.concat(slug, F.lit(".html")))


# --- scans ----------------------------------------------------------------------

def page_source_scan(repo_files: DataFrame) -> DataFrame:
    """One row per page folder `pages/D/...`: its config and body text.

    NULL marks an absent file and '' an empty one; CRLF and lone CR become LF.
    Other files in the folder still make it exist.
    """
    parts = repo_files.where(F.startswith(F.col("path"), F.lit("pages/"))).select(
        "site_id",
        F.regexp_extract("path", "(?s)^pages/([^/]*)/(.+)\\z", 1).alias("dir_name"),
        F.regexp_extract("path", "(?s)^pages/([^/]*)/(.+)\\z", 2).alias("rest"),
        "body",
    ).where(F.col("rest") != "")
    paired = parts.groupBy("site_id", "dir_name").agg(
        F.max(F.when(F.col("rest") == "config.json", F.col("body"))).alias("config_bytes"),
        F.max(F.when(F.col("rest") == "content.html", F.col("body"))).alias("content_bytes"),
    )
    return paired.select(
        "site_id", "dir_name",
        decode_utf8(F.col("config_bytes")).alias("config_json"),
        decode_utf8(F.col("content_bytes")).alias("content"),
    )


def manifest_scan(repo_files: DataFrame, manifest_path: str = "data/manifest.json") -> DataFrame:
    """Catalog entries (site_id, pos, slug, title, description) of each site's manifest.

    A manifest that fails to parse, or is not an object, gives no rows.
    """
    files = repo_files.where(F.col("path") == manifest_path).select(
        "site_id", parse_catalog(decode_utf8(F.col("body"))).alias("parsed")
    )
    return files.select("site_id", F.explode("parsed.entries").alias("e")).select(
        "site_id", "e.pos", "e.slug", "e.title", "e.description"
    )


# --- validation and context -------------------------------------------------------

def _entry(entries: Column, key: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == key), 0)


def page_validate(pages: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Label every page folder; failed folders stay as a quarantine output.

    Status, first match wins: hidden, incomplete, invalid_json, unsafe_slug, ok.
    The slug is the config's `slug` value if the key is present (a non-string
    value is unsafe), else the folder name.
    """
    parsed = pages.withColumn("parsed", F.when(F.col("config_json").isNotNull(),
                                               parse_object(F.col("config_json"))))
    slug_entry = _entry(F.col("parsed.entries"), "slug")
    slug_value = F.when(slug_entry.isNull(), F.col("dir_name")).when(
        slug_entry["type"] == "string", slug_entry["text"])
    status = (
        F.when(F.startswith(F.col("dir_name"), F.lit(HIDDEN_PREFIX)), F.lit("hidden"))
        .when(F.col("config_json").isNull() | F.col("content").isNull(), F.lit("incomplete"))
        .when(~F.coalesce(F.col("parsed.is_object"), F.lit(False)), F.lit("invalid_json"))
        .when(~is_safe_slug(slug_value), F.lit("unsafe_slug"))
        .otherwise(F.lit("ok"))
    )
    out = parsed.withColumn("status", status).withColumn(
        "slug", F.when(F.col("status").isin("ok", "unsafe_slug"), slug_value)
    ).withColumn(
        "path", F.when(F.col("status") == "ok", output_path(F.col("slug")))
    ).withColumn("error", F.col("status").isin("invalid_json", "unsafe_slug"))
    cols = ["site_id", "dir_name", "slug", "path", "status", "error"]
    if keep_parsed:
        cols += ["config_json", "content", "parsed"]
    return out.select(*cols)


def context_entries(entries: Column, slug: Column, defaults: Mapping[str, str]) -> Column:
    """Render context as array<struct<key, value>> with unique keys.

    Defaults, overridden by every scalar config value, then `slug` set to the
    effective slug.
    """
    scalars = F.filter(entries, lambda e: e["type"].isin(*SCALAR_TYPES) & (e["key"] != "slug"))
    scalars = F.transform(scalars, lambda e: F.struct(e["key"].alias("key"), e["text"].alias("value")))
    base = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in defaults.items()
                     if k != "slug"])
    kept = F.filter(base, lambda d: ~F.exists(scalars, lambda s: s["key"] == d["key"]))
    return F.concat(kept, scalars, F.array(F.struct(F.lit("slug").alias("key"), slug.alias("value"))))


def accepted_pages(repo_files: DataFrame, site_name: str = SITE_NAME) -> DataFrame:
    """Accepted (status ok) pages with their context entries, body and path."""
    return accepted_from(page_validate(page_source_scan(repo_files), keep_parsed=True), site_name)


def accepted_from(parsed: DataFrame, site_name: str = SITE_NAME) -> DataFrame:
    """Accepted pages from `page_validate(..., keep_parsed=True)` output."""
    v = parsed.where(F.col("status") == "ok")
    ctx = context_entries(F.col("parsed.entries"), F.col("slug"), default_context(site_name))
    return v.select("site_id", "dir_name", "slug", "path", "content", ctx.alias("context"),
                    F.size(F.col("parsed.entries")).alias("n_config_keys"))


def page_context(repo_files: DataFrame, site_name: str = SITE_NAME) -> DataFrame:
    """(site_id, dir_name, key, value) of every accepted page's render context."""
    pages = accepted_pages(repo_files, site_name)
    return pages.select("site_id", "dir_name", F.inline("context")).select("site_id", "dir_name", "key", "value")


# --- markers ---------------------------------------------------------------------------

def _run_functions(functions: Mapping[str, PageFunction]) -> Callable[..., Column]:
    """UDF of (marker names, context keys, context values): for each name its function's text or error, NULL without one."""

    def outcome(function: PageFunction, context: dict[str, str]) -> dict[str, str | None]:
        try:
            text = function(context) or ""
            if not isinstance(text, str):
                raise TypeError(f"not text but {type(text).__name__}")
            text.encode()
            return {"text": text, "error": None}
        except (Exception, SystemExit) as e:
            return {"text": None, "error": f"{type(e).__name__}: {e}".encode(errors="replace").decode()}

    def run(names: pd.Series, keys: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for found, k, v in zip(names, keys, values):
            known = {name: outcome(functions[name], dict(zip(k, v))) for name in set(found) & functions.keys()}
            out.append([known.get(name) for name in found])
        return pd.Series(out)

    # Not deterministic, so that the optimizer neither repeats it nor moves it into a lambda.
    return F.pandas_udf(run, "array<struct<text: string, error: string>>").asNondeterministic()


def with_expanded(df: DataFrame, content: str, context: str, renderers: Mapping[str, Renderer],
                  namespace: str = MARKER_NAMESPACE, out: str = "expanded",
                  functions: Mapping[str, PageFunction] | None = None) -> DataFrame:
    """Add `out`: `content` with registered markers replaced in one left-to-right pass.

    The body is split around every marker; each marker is replaced by its
    renderer's output (NULL or '' deletes it) or kept verbatim when the name
    has no renderer. Inserted text is never rescanned. The split pieces are
    materialized as columns first, so the per-marker lambda only reads them.

    `functions` are renderers in Python, which take precedence. They also add
    `failures`: name and error of each marker that stays because its function failed.
    """
    if not renderers and not functions:
        return df.withColumn(out, F.col(content))
    regex = marker_regex(namespace)
    parts = (
        df.withColumn("_pieces", F.split(F.col(content), regex, -1))
        .withColumn("_markers", F.regexp_extract_all(F.col(content), F.lit(regex), 0))
        .withColumn("_names", F.regexp_extract_all(F.col(content), F.lit(regex), 1))
        .withColumn("_ctx", F.map_from_entries(F.col(context)))
    )
    values = {key: F.struct(F.lit(True).alias("ok"), render(F.col("_ctx")).alias("value"))
              for key, render in renderers.items() if key not in (functions or {})}
    parts = parts.withColumn("_rendered", F.struct(F.lit(0).alias("none"), *[v.alias(f"r{i}") for i, v in enumerate(values.values())]))
    if functions:
        run = _run_functions(functions)
        parts = parts.withColumn("_called", run("_names", F.col(context)["key"], F.col(context)["value"]))
        failed = F.filter(F.arrays_zip(F.col("_names").alias("name"), F.col("_called.error").alias("error")), lambda f: f["error"].isNotNull())
        parts = parts.withColumn("failures", failed)

    def replacement(i: Column) -> Column:
        name = F.get(F.col("_names"), i)
        marker = F.get(F.col("_markers"), i)
        expr = F.when(F.lit(False), marker)
        if functions:
            called = F.get(F.col("_called"), i)
            expr = expr.when(called.isNotNull(), F.coalesce(called["text"], marker))
        for j, key in enumerate(values):
            r = F.col("_rendered")[f"r{j}"]
            expr = expr.when(name == key, F.when(r["ok"], F.coalesce(r["value"], F.lit(""))).otherwise(marker))
        return expr.otherwise(marker)

    tail = F.transform(indices(F.size(F.col("_markers"))),
                       lambda i: F.concat(replacement(i), F.get(F.col("_pieces"), i + 1)))
    expanded = F.when(F.size(F.col("_markers")) == 0, F.col(content)).otherwise(
        F.concat(F.get(F.col("_pieces"), 0), F.array_join(tail, "")))
    return parts.withColumn(out, expanded).drop("_pieces", "_markers", "_names", "_ctx", "_rendered", "_called")


def marker_expand(repo_files: DataFrame, renderers: Mapping[str, Renderer] | None = None,
                  namespace: str = MARKER_NAMESPACE) -> DataFrame:
    rend = default_renderers() if renderers is None else renderers
    pages = with_expanded(accepted_pages(repo_files), "content", "context", rend, namespace)
    return pages.select("site_id", "dir_name", F.col("expanded").alias("content"))


def marker_functions(repo_files: DataFrame, functions: Iterable[tuple[str, PageFunction]],
                     namespace: str = MARKER_NAMESPACE) -> DataFrame:
    """Accepted page bodies expanded by (name, function) pairs, of which the last for a name counts.

    A function gets its own copy of the page's context and returns text, or nothing to delete the
    marker. It is called once for a page, however often the page has its marker. If it fails, its
    markers stay as written; `failures` names each of them with the error.
    """
    pages = with_expanded(accepted_pages(repo_files), "content", "context", {}, namespace, functions=dict(functions))
    return pages.select("site_id", "dir_name", F.col("expanded").alias("content"), "failures")


def marker_failures(expanded: DataFrame) -> DataFrame:
    """site_id, dir_name, name, error, n_markers: what failed in the output of marker_functions."""
    failed = expanded.select("site_id", "dir_name", F.inline("failures"))
    return failed.groupBy("site_id", "dir_name", "name", "error").agg(F.count(F.lit(1)).alias("n_markers"))


# --- rendering ---------------------------------------------------------------------------

def compile_template(template: str) -> list[tuple[str, str | None, bool, str]]:
    """Split a shell into (literal, key, raw, placeholder text) pieces; the last piece has key None."""
    pieces = []
    pos = 0
    for m in PLACEHOLDER_RE.finditer(template):
        pieces.append((template[pos:m.start()], m.group(2), m.group(1) == "!", m.group(0)))
        pos = m.end()
    pieces.append((template[pos:], None, False, ""))
    return pieces


def render_shell(template: str, values: Column) -> Column:
    """One pass over the shell: each placeholder becomes its escaped (or raw)
    value, or stays as written when the key has no value. Only the shell is
    scanned, so placeholders inside values stay literal."""
    parts = []
    for literal, key, raw, original in compile_template(template):
        if literal:
            parts.append(F.lit(literal))
        if key is not None:
            value = F.try_element_at(values, F.lit(key))
            shown = value if raw else html_escape(value)
            parts.append(F.coalesce(shown, F.lit(original)))
    return F.concat(*parts) if parts else F.lit("")


def with_content(context: Column, content: Column) -> Column:
    """Context map with `content` set (overriding a config key of that name)."""
    kept = F.filter(context, lambda e: e["key"] != "content")
    return F.map_from_entries(F.concat(kept, F.array(F.struct(F.lit("content").alias("key"),
                                                              content.alias("value")))))


def render_pages(repo_files: DataFrame, shell: str = DEFAULT_SHELL,
                 renderers: Mapping[str, Renderer] | None = None,
                 namespace: str = MARKER_NAMESPACE, site_name: str = SITE_NAME) -> DataFrame:
    """Accepted pages rendered through the shell: site_id, dir_name, slug, path, html."""
    return render_accepted(accepted_pages(repo_files, site_name), shell, renderers, namespace)


def render_accepted(accepted: DataFrame, shell: str = DEFAULT_SHELL,
                    renderers: Mapping[str, Renderer] | None = None,
                    namespace: str = MARKER_NAMESPACE, functions: Mapping[str, PageFunction] | None = None) -> DataFrame:
    return render_expanded(expand_accepted(accepted, renderers, namespace, functions), shell)


def expand_accepted(accepted: DataFrame, renderers: Mapping[str, Renderer] | None = None, namespace: str = MARKER_NAMESPACE,
                    functions: Mapping[str, PageFunction] | None = None) -> DataFrame:
    """Accepted pages with `expanded`, their body with its markers replaced."""
    rend = default_renderers() if renderers is None else renderers
    return with_expanded(accepted, "content", "context", rend, namespace, functions=functions)


def render_expanded(pages: DataFrame, shell: str = DEFAULT_SHELL) -> DataFrame:
    html = render_shell(shell, with_content(F.col("context"), F.col("expanded")))
    return pages.select("site_id", "dir_name", "slug", "path", html.alias("html"), "n_config_keys")


def page_render(repo_files: DataFrame, shell: str = DEFAULT_SHELL,
                renderers: Mapping[str, Renderer] | None = None) -> DataFrame:
    return render_pages(repo_files, shell, renderers).select("site_id", "dir_name", "path", "html")


# --- catalog gaps and stubs -----------------------------------------------------------------

def handled_slugs(pages: DataFrame) -> DataFrame:
    """Slugs of accepted pages whose config has at least one key."""
    return pages.where(F.col("n_config_keys") > 0).select("site_id", F.col("slug").alias("handled")).distinct()


def classify_entries(manifest: DataFrame, handled: DataFrame, prefix: str = STUB_PREFIX) -> DataFrame:
    """Every catalog entry with its fate: blank, handled, ok or unsafe_slug."""
    page_slug = F.concat(F.lit(prefix + "-"), F.col("slug"))
    entries = manifest.withColumn("page_slug", F.when(F.coalesce(F.col("slug"), F.lit("")) != "", page_slug))
    by_prefixed = handled.select("site_id", F.col("handled").alias("page_slug"), F.lit(True).alias("h1"))
    by_bare = handled.select("site_id", F.col("handled").alias("slug"), F.lit(True).alias("h2"))
    marked = entries.join(by_prefixed, ["site_id", "page_slug"], "left").join(by_bare, ["site_id", "slug"], "left")
    fate = (
        F.when(F.col("page_slug").isNull(), F.lit("blank"))
        .when(F.col("h1").isNotNull() | F.col("h2").isNotNull(), F.lit("handled"))
        .when(is_safe_slug(F.col("page_slug")), F.lit("ok"))
        .otherwise(F.lit("unsafe_slug"))
    )
    return marked.withColumn("fate", fate).drop("h1", "h2")


def _check_prefix(prefix: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_]([A-Za-z0-9_/-]*[A-Za-z0-9_-])?", prefix):
        raise ValueError(f"unsafe stub prefix {prefix!r}")


def gaps_from(manifest: DataFrame, pages: DataFrame, prefix: str = STUB_PREFIX) -> DataFrame:
    _check_prefix(prefix)
    classified = classify_entries(manifest, handled_slugs(pages), prefix)
    return classified.where(F.col("fate").isin("ok", "unsafe_slug")).select(
        "site_id", "pos", "slug", "page_slug", F.col("fate").alias("status"), "title", "description"
    )


def manifest_gaps(repo_files: DataFrame, prefix: str = STUB_PREFIX) -> DataFrame:
    """Catalog entries no hand-written page covers: site_id, pos, slug, page_slug, status."""
    gaps = gaps_from(manifest_scan(repo_files), render_inputs_pages(repo_files), prefix)
    return gaps.select("site_id", "pos", "slug", "page_slug", "status")


def render_inputs_pages(repo_files: DataFrame) -> DataFrame:
    """Accepted pages reduced to what the catalog gap check needs."""
    return accepted_pages(repo_files).select("site_id", "slug", "n_config_keys")


def fill_stub(template: str, fields: Mapping[str, Column]) -> Column:
    """Fill `{slug}`, `{prefix}`, `{title}`, `{description}` in that order, each
    step working on the previous result, with escaped values."""
    out = F.lit(template)
    for name in STUB_FIELD_ORDER:
        out = F.replace(out, F.lit("{" + name + "}"), html_escape(fields[name]))
    return out


def stub_texts(template: str = DEFAULT_STUB_TEMPLATE, prefix: str = STUB_PREFIX) -> tuple[Column, Column, Column]:
    """Title, description and filled template of a gap row."""
    title, description = F.coalesce(F.col("title"), F.col("slug")), F.coalesce(F.col("description"), F.lit(""))
    fields = {"slug": F.col("slug"), "prefix": F.lit(prefix), "title": title, "description": description}
    return title, description, fill_stub(template, fields)


def render_stubs(gaps: DataFrame, shell: str = DEFAULT_SHELL, template: str = DEFAULT_STUB_TEMPLATE,
                 prefix: str = STUB_PREFIX, site_name: str = SITE_NAME) -> DataFrame:
    """Stub pages for gap rows with status ok: site_id, pos, path, html."""
    ok = gaps.where(F.col("status") == "ok")
    title, description, body = stub_texts(template, prefix)
    values = dict(default_context(site_name))
    ctx = F.create_map(
        *[x for k, v in values.items() if k not in ("title", "description", "body_class")
          for x in (F.lit(k), F.lit(v))],
        F.lit("title"), title,
        F.lit("description"), description,
        F.lit("slug"), F.col("page_slug"),
        F.lit("body_class"), F.lit("is-stub"),
        F.lit("content"), body,
    )
    return ok.select("site_id", "pos", output_path(F.col("page_slug")).alias("path"),
                     render_shell(shell, ctx).alias("html"))


def stub_render(repo_files: DataFrame, shell: str = DEFAULT_SHELL, template: str = DEFAULT_STUB_TEMPLATE,
                prefix: str = STUB_PREFIX) -> DataFrame:
    gaps = gaps_from(manifest_scan(repo_files), render_inputs_pages(repo_files), prefix)
    return render_stubs(gaps, shell, template, prefix)


# --- assets, overlay and build -----------------------------------------------------------------

ASSET_ROOT = "core/static/"
LAYER = {"page": 1, "stub": 2, "asset": 3}


def assets(repo_files: DataFrame, root: str = ASSET_ROOT) -> DataFrame:
    """Static files copied to the output root: site_id, path, source, body."""
    return repo_files.where(F.startswith(F.col("path"), F.lit(root))).select(
        "site_id", F.substring(F.col("path"), len(root) + 1, 1 << 30).alias("path"),
        F.col("path").alias("source"), "body",
    )


def overlay_candidates(pages: DataFrame, stubs: DataFrame, static: DataFrame, html: Column | None = None,
                       asset: Column | None = None) -> DataFrame:
    """Every write of the build: site_id, path, kind, source, rank key and body.

    html and asset: what stands as the body of pages and stubs, and of assets; by default their bytes.
    """
    html = F.encode(F.col("html"), "UTF-8") if html is None else html
    page_rows = pages.select(
        "site_id", "path", F.lit("page").alias("kind"), F.col("dir_name").alias("source"),
        F.struct(F.lit(LAYER["page"]).alias("layer"), F.col("dir_name").alias("name"),
                 F.lit(None).cast("long").alias("pos")).alias("rank_key"),
        html.alias("body"),
    )
    stub_rows = stubs.select(
        "site_id", "path", F.lit("stub").alias("kind"), F.col("pos").cast("string").alias("source"),
        F.struct(F.lit(LAYER["stub"]).alias("layer"), F.lit(None).cast("string").alias("name"),
                 F.col("pos").alias("pos")).alias("rank_key"),
        html.alias("body"),
    )
    asset_rows = static.select(
        "site_id", "path", F.lit("asset").alias("kind"), "source",
        F.struct(F.lit(LAYER["asset"]).alias("layer"), F.col("source").alias("name"),
                 F.lit(None).cast("long").alias("pos")).alias("rank_key"),
        (F.col("body") if asset is None else asset).alias("body"),
    )
    return page_rows.unionByName(stub_rows).unionByName(asset_rows)


def overlay(candidates: DataFrame) -> DataFrame:
    """One row per (site_id, path): asset beats stub beats page; within pages the
    greatest folder name wins, within stubs the greatest catalog position."""
    best = candidates.groupBy("site_id", "path").agg(
        F.max_by(F.struct("kind", "source", "body"), F.col("rank_key")).alias("w"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select("site_id", "path", "w.kind", "w.source", "w.body", "n_candidates")


class Build:
    """The lazily planned pieces of one build of every site in `repo_files`."""

    def __init__(self, repo_files: DataFrame, shell: str = DEFAULT_SHELL,
                 stub_template: str = DEFAULT_STUB_TEMPLATE, prefix: str = STUB_PREFIX,
                 renderers: Mapping[str, Renderer] | None = None, namespace: str = MARKER_NAMESPACE,
                 site_name: str = SITE_NAME, functions: Mapping[str, PageFunction] | None = None):
        _check_prefix(prefix)
        self.repo_files = repo_files
        self.sources = page_source_scan(repo_files)
        # Folders are paired and parsed once; every output derives from this.
        self.parsed = page_validate(self.sources, keep_parsed=True)
        self.validated = self.parsed.select("site_id", "dir_name", "slug", "path", "status", "error")
        self.accepted = accepted_from(self.parsed, site_name)
        self.expanded = expand_accepted(self.accepted, renderers, namespace, functions)
        self.pages = render_expanded(self.expanded, shell)
        self.manifest = manifest_scan(repo_files)
        self.gaps = gaps_from(self.manifest, self.pages, prefix)
        self.stubs = render_stubs(self.gaps, shell, stub_template, prefix, site_name)
        self.static = assets(repo_files)
        self._stub_texts = stub_texts(stub_template, prefix)

    def candidates(self) -> DataFrame:
        return overlay_candidates(self.pages, self.stubs, self.static)

    def overlay(self) -> DataFrame:
        return overlay(self.candidates())

    def texts(self) -> DataFrame:
        """site_id, path, title, text of each published page and stub: the title, and the body without the shell."""
        title, _, body = self._stub_texts
        page_title = F.try_element_at(F.map_from_entries("context"), F.lit("title"))
        text = lambda title, text: F.struct(title.alias("title"), text.alias("text"))
        pages = self.expanded.select("site_id", "path", "dir_name", text(page_title, F.col("expanded")).alias("words"))
        stubs = self.gaps.where(F.col("status") == "ok").select(
            "site_id", "pos", output_path(F.col("page_slug")).alias("path"), text(title, body).alias("words"))
        none = F.lit(None).cast("struct<title: string, text: string>")
        files = overlay(overlay_candidates(pages, stubs, self.static, F.col("words"), none))
        return files.where(F.col("kind") != "asset").select("site_id", "path", "body.title", "body.text")

    def snapshot(self) -> DataFrame:
        return self.overlay().select("site_id", "path", "kind", "body")

    def report(self) -> DataFrame:
        return build_report(self.repo_files, self.validated, self.gaps, self.static)


def build_report(repo_files: DataFrame, validated: DataFrame, gaps: DataFrame, static: DataFrame) -> DataFrame:
    """Per site: pages built, stubs, assets, errors and whether the build succeeded.
    Counts are of writes before overlay."""
    sites = repo_files.select("site_id").distinct()
    page_counts = validated.groupBy("site_id").agg(
        F.count_if(F.col("status") == "ok").alias("built"),
        F.count_if(F.col("error")).alias("page_errors"),
    )
    gap_counts = gaps.groupBy("site_id").agg(
        F.count_if(F.col("status") == "ok").alias("stubs"),
        F.count_if(F.col("status") == "unsafe_slug").alias("stub_errors"),
    )
    asset_counts = static.groupBy("site_id").agg(F.count(F.lit(1)).alias("assets"))
    joined = sites.join(page_counts, "site_id", "left").join(gap_counts, "site_id", "left").join(
        asset_counts, "site_id", "left")
    z = F.lit(0).cast("long")
    errors = F.coalesce(F.col("page_errors"), z) + F.coalesce(F.col("stub_errors"), z)
    return joined.select(
        "site_id",
        F.coalesce(F.col("built"), z).alias("built"),
        F.coalesce(F.col("stubs"), z).alias("stubs"),
        F.coalesce(F.col("assets"), z).alias("assets"),
        errors.alias("errors"),
        (errors == 0).alias("ok"),
    )


def site_publish(snapshot: DataFrame, target: str) -> None:
    """Replace the whole target with the new snapshot (static overwrite), so
    pages and sites that are no longer built vanish. Creates the target."""
    snapshot.write.mode("overwrite").parquet(target)


def empty_snapshot_schema() -> T.StructType:
    return T.StructType([
        T.StructField("site_id", T.StringType()), T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("body", T.BinaryType()),
    ])


# Statement of page_source_scan in DuckDB SQL over a view named `repo_files`.
PAGE_SOURCE_SCAN_SQL = """
WITH parts AS (
  SELECT site_id, regexp_extract(path, '^pages/([^/]*)/(.+)$', 1) AS dir_name,
         regexp_extract(path, '^pages/([^/]*)/(.+)$', 2) AS rest, body
  FROM repo_files WHERE starts_with(path, 'pages/')
), paired AS (
  SELECT site_id, dir_name,
         max(body) FILTER (WHERE rest = 'config.json') AS config_bytes,
         max(body) FILTER (WHERE rest = 'content.html') AS content_bytes
  FROM parts WHERE rest <> '' GROUP BY 1, 2
)
SELECT site_id, dir_name,
       replace(replace(decode(config_bytes), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS config_json,
       replace(replace(decode(content_bytes), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
FROM paired
"""
