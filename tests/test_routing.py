import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pagewright.operators import routing
from pagewright.sources import tables

REQ_SCHEMA = "request_id long, site_id string, path string, is_admin boolean"
FILE_SCHEMA = "site_id string, path string"


def _resolve_rows(spark, reqs, files):
    r = spark.createDataFrame(reqs, REQ_SCHEMA)
    f = spark.createDataFrame(files, FILE_SCHEMA)
    out = routing.url_resolve(r, f).collect()
    return {row.request_id: (row.status, row.match_kind, row.file) for row in out}


def test_prefix_fallback_and_traversal(spark):
    files = [("s", "report.html"), ("s", "hello.html"), ("s", "a.html"), ("s", "a/b.html"),
             ("s", "admin.html"), ("s", "only/index.html")]
    reqs = [
        (1, "s", "report", False), (2, "s", "report/some-slug", False), (3, "s", "report/a/b", False),
        (4, "s", "../report", False), (5, "s", "hello/", False), (6, "s", "a/b/c", False),
        (7, "s", "a/b/", False), (8, "s", "only/x", False), (9, "s", "admin/login", False),
        (10, "s", "", False), (11, "s", "nope", False), (12, "s", "api/x", True),
        (13, "s", "admin", False), (14, "s", "admin/dashboard", False), (15, "s", "x/../admin/p", False),
        (16, "s", "admin", True), (17, "s", "only", False), (18, "s", "../x/../report", False),
    ]
    got = _resolve_rows(spark, reqs, files)
    assert got[1] == (200, "slug", "report.html")
    assert got[2] == (200, "prefix", "report.html")
    assert got[3] == (200, "prefix", "report.html")
    assert got[4] == (404, "not_found", None)
    assert got[5] == (404, "not_found", None)
    assert got[6] == (200, "prefix", "a/b.html")
    assert got[7] == (200, "prefix", "a.html")
    assert got[8] == (404, "not_found", None)
    assert got[9] == (200, "prefix", "admin.html")
    assert got[10] == (200, "placeholder", None)
    assert got[11] == (404, "not_found", None)
    assert got[12] == (404, "api", None)
    assert got[13] == (302, "redirect", None)
    assert got[14] == (302, "redirect", None)
    assert got[15] == (200, "prefix", "admin.html")
    assert got[16] == (200, "slug", "admin.html")
    assert got[17] == (200, "index", "only/index.html")
    assert got[18] == (404, "not_found", None)


def test_home_page(spark):
    got = _resolve_rows(spark, [(1, "s", "", False), (2, "s", "/", False)], [("s", "home.html")])
    assert got == {1: (200, "home", "home.html"), 2: (200, "home", "home.html")}


def test_repeated_rows_give_one_row(spark):
    reqs = [(1, "s", "x", False), (1, "s", "x", False)]
    got = _resolve_rows(spark, reqs, [("s", "x.html")])
    assert got == {1: (200, "slug", "x.html")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_request_gets_one_outcome(spark, scale):
    d = data_dir(scale)
    req, files = tables.requests(spark, d), tables.site_files(spark, d)
    rows = routing.url_resolve(req, files).collect()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in req.select("request_id").distinct().collect())
    listed = {(r.site_id, r.path) for r in files.collect()}
    assert all(r.file is None or (r.site_id, r.file) in listed for r in rows)


def test_unusual_paths(spark):
    files = [("s", "a/b.html"), ("s", "a.html"), ("s", "é.html"), ("t", "b.html"), ("s", "x"), ("s", "x.html"), ("s", "x/index.html")]
    want = {"a//b": ("slug", "a/b.html"), "a/./b/c": ("prefix", "a/b.html"), "a/b/" + "c/" * 300: ("prefix", "a/b.html"),
            "é/x": ("prefix", "é.html"), "b": ("not_found", None), "x": ("direct", "x"), "x/": ("direct", "x"),
            " a": ("not_found", None), "A": ("not_found", None), "a/../x.html": ("direct", "x.html")}
    got = _resolve_rows(spark, [(i, "s", p, False) for i, p in enumerate(want)], files)
    assert {p: got[i][1:] for i, p in enumerate(want)} == want


def test_request_gate(spark):
    reqs = [(1, "s", "api/x", False), (2, "s", "api", False), (3, "s", " api/x", False),
            (4, "s", "admin//login", False), (5, "s", "/admin/", False), (6, "s", "admin/login/x", False),
            (7, "s", "Admin", False), (8, "s", "admin/p", True)]
    r = spark.createDataFrame(reqs, REQ_SCHEMA)
    got = {row.request_id: (row.decision, row.status) for row in routing.request_gate(r).collect()}
    assert got == {1: ("api", 404), 2: ("pass", None), 3: ("pass", None), 4: ("redirect", 302),
                   5: ("redirect", 302), 6: ("pass", None), 7: ("pass", None), 8: ("pass", None)}


def test_plan_has_no_cartesian_product(spark, small_dir):
    df = routing.url_resolve(tables.requests(spark, small_dir), tables.site_files(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert F is not None


def test_log_is_read_twice_at_most(spark, small_dir):
    df = routing.url_resolve(tables.requests(spark, small_dir), tables.site_files(spark, small_dir))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("requests.parquet") <= 2
