"""The build over whole tables: every folder, catalog entry and path is accounted for once."""

from collections import Counter

import pytest

from conftest import data_dir
from pagewright.operators import publish as P
from pagewright.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def build(request, spark):
    return P.Build(tables.repo_files(spark, data_dir(request.param)))


def test_each_accepted_folder_is_rendered_once(build):
    validated = {(r.site_id, r.dir_name): r for r in build.validated.collect()}
    folders = [(r.site_id, r.dir_name) for r in build.sources.collect()]
    assert sorted(folders) == sorted(validated)
    pages = [(r.site_id, r.dir_name) for r in build.pages.collect()]
    assert sorted(pages) == sorted(k for k, r in validated.items() if r.status == "ok")
    assert all(r.dir_name.startswith("_") == (r.status == "hidden") for r in validated.values())


def test_one_file_per_path_and_counts_add_up(build):
    written = Counter((r.site_id, r.path) for r in build.candidates().collect())
    files = build.overlay().collect()
    assert {(r.site_id, r.path): r.n_candidates for r in files} == written and len(files) == len(written)
    assert sum(r.built + r.stubs + r.assets for r in build.report().collect()) == sum(written.values())


def test_a_failing_page_function_leaves_only_its_markers(spark):
    def ends(page):
        raise SystemExit(page["slug"])

    def spoils(page):
        page.clear()
        return "<!-- slot:fine -->$1"

    functions = [("fine", lambda page: "old"), ("fine", lambda page: page["title"]), ("none", lambda page: None), ("ends", ends), ("spoils", spoils),
                 ("number", lambda page: 7), ("half", lambda page: "\ud800"), ("order", lambda page: "Part " + page["order"])]
    body = "a<!-- slot:spoils --><!--slot:fine-->b<!-- slot:none --><!-- slot:ends -->é<!-- slot:other --><!-- slot:number --><!-- slot:half --><!-- slot:ends -->"
    rows = [("s", "pages/a/config.json", b'{"title": "<T>"}'), ("s", "pages/a/content.html", body.encode()),
            ("t", "pages/b/config.json", b'{"order": 2}'), ("t", "pages/b/content.html", b"<!-- slot:order -->"),
            ("t", "pages/c/config.json", b"{}"), ("t", "pages/c/content.html", b"<!-- slot:order -->, plain")]
    repo = spark.createDataFrame(rows, "site_id string, path string, body binary")
    out = P.marker_functions(repo, functions)
    assert {r.dir_name: r.content for r in out.collect()} == {
        "a": "a<!-- slot:fine -->$1<T>b<!-- slot:ends -->é<!-- slot:other --><!-- slot:number --><!-- slot:half --><!-- slot:ends -->",
        "b": "Part 2", "c": "<!-- slot:order -->, plain"}
    failed = {tuple(r) for r in P.marker_failures(out).collect()}
    assert {(r[0], r[1], r[2], r[4]) for r in failed} == {("s", "a", "ends", 2), ("s", "a", "number", 1), ("s", "a", "half", 1), ("t", "c", "order", 1)}
    assert ("s", "a", "ends", "SystemExit: a", 2) in failed and ("t", "c", "order", "KeyError: 'order'", 1) in failed
    pages = {r.dir_name: r.html for r in P.Build(repo, functions=dict(functions)).pages.collect()}
    assert "Part 2" in pages["b"] and "&lt;T&gt;" in pages["a"]
