"""Reports over the request and login logs, checked against plain Python."""

import datetime
from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from pagewright.operators import routing
from pagewright.plans import traffic as TR
from pagewright.sources import tables


def _us(t):
    return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(request, spark):
    d = data_dir(request.param)
    req, files, lg = tables.requests(spark, d), tables.site_files(spark, d), tables.logins(spark, d)
    by_site = defaultdict(set)
    for r in files.collect():
        by_site[r.site_id].add(r.path)
    rows = {}
    for r in req.collect():
        rows[r.request_id] = r
    # The reports sum up what single requests and logins give; those have cases of their own.
    resolved = {r.request_id: (r.status, r.match_kind, r.file) for r in routing.url_resolve(req, files).collect()}
    return {"req": req, "files": files, "logins": lg, "rows": rows, "resolved": resolved, "by_site": by_site}


def test_page_traffic_and_daily(logs):
    got = {(r.site_id, r.status, r.match_kind, r.file): r.n_requests
           for r in TR.page_traffic_report(logs["req"], logs["files"]).collect()}
    want = Counter((r.site_id, *logs["resolved"][i]) for i, r in logs["rows"].items())
    assert got == dict(want)
    got = {(r.site_id, r.day): (r.n_requests, r.n_served, r.n_redirect, r.n_api, r.n_not_found)
           for r in TR.site_traffic_daily(logs["req"], logs["files"]).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for i, r in logs["rows"].items():
        st, kind, _ = logs["resolved"][i]
        w = want[(r.site_id, r.ts.date())]
        w[0] += 1
        w[1] += st == 200
        w[2] += st == 302
        w[3] += kind == "api"
        w[4] += kind == "not_found"
    assert got == {k: tuple(v) for k, v in want.items()}


def test_top_lists(logs):
    per_file = Counter()
    per_path = defaultdict(list)
    for i, r in logs["rows"].items():
        st, kind, f = logs["resolved"][i]
        if f is not None:
            per_file[(r.site_id, f)] += 1
        if kind == "not_found":
            per_path[(r.site_id, r.path)].append(r.ts)
    got = {(r.site_id, r.rank): (r.file, r.n_requests) for r in TR.top_pages(logs["req"], logs["files"]).collect()}
    want = {}
    for site in {s for s, _ in per_file}:
        ranked = sorted(((-n, f.encode()), f, n) for (s, f), n in per_file.items() if s == site)
        for k, (_, f, n) in enumerate(ranked[:10], 1):
            want[(site, k)] = (f, n)
    assert got == want
    got = {(r.site_id, r.rank): (r.path, r.n_requests, r.first_ts, r.last_ts)
           for r in TR.top_not_found_paths(logs["req"], logs["files"]).collect()}
    want = {}
    for site in {s for s, _ in per_path}:
        ranked = sorted(((-len(ts), p.encode()), p, ts) for (s, p), ts in per_path.items() if s == site)
        for k, (_, p, ts) in enumerate(ranked[:20], 1):
            want[(site, k)] = (p, len(ts), min(ts), max(ts))
    assert got == want


def test_client_sketches_take_room_only_for_the_clients_they_hold(spark, logs):
    plan = TR.approx_distinct_clients(logs["req"])._jdf.queryExecution().sparkPlan()
    while "partial_hll" not in plan.simpleString(10_000) or "merge_hll" in plan.simpleString(10_000):
        plan = plan.children().head()
    assert plan.output().size() < 10
