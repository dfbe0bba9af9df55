"""Single cases of the publishing, throttle and doc rules, on rows built here."""

import datetime
import html
from pagewright.operators import publish as P
from pagewright.operators import throttle as TH
from pagewright.plans import traffic

REPO = "site_id string, path string, body binary, modified_at timestamp"
T0 = datetime.datetime(2026, 3, 1)


def repo(spark, files, site="s"):
    return spark.createDataFrame([(site, p, b.encode() if isinstance(b, str) else b, T0) for p, b in files], REPO)


def page(d, cfg, content="<p>x</p>"):
    out = []
    if cfg is not None:
        out.append((f"pages/{d}/config.json", cfg))
    if content is not None:
        out.append((f"pages/{d}/content.html", content))
    return out


def validated(spark, files):
    return {r.dir_name: (r.slug, r.path, r.status) for r in P.page_validate(P.page_source_scan(repo(spark, files))).collect()}


def test_slug_rules(spark):
    slugs = {"a": "a", "u": "_", "h": "a-", "dbl": "a//b", "adm": "admin/foo", "m": "-a", "t": "a/", "dot": "a.b",
             "e": "é", "empty": "", "nl": "a\n"}
    files = [f for d, s in slugs.items() for f in page(d, '{"slug": %s}' % __import__("json").dumps(s))]
    files += page("n", '{"slug": null}') + page("seven", '{"slug": 7}') + page("esc", '{"slug": "../escape"}')
    got = validated(spark, files)
    assert got["a"] == ("a", "a.html", "ok") and got["u"][2] == "ok" and got["h"][2] == "ok"
    assert got["dbl"] == ("a//b", "a/b.html", "ok") and got["adm"] == ("admin/foo", "admin/foo.html", "ok")
    for d in ("m", "t", "dot", "e", "empty", "nl", "esc"):
        assert got[d][2] == "unsafe_slug" and got[d][1] is None
    assert got["n"] == (None, None, "unsafe_slug") and got["seven"] == (None, None, "unsafe_slug")


def test_statuses_in_order(spark):
    files = page("_h", "not json") + page("inc", '{"a": 1}', None) + page("bad", "[1, 2]") \
        + page("trail", '{"a": 1} x') + page("nan", '{"a": NaN}') + page("dup", '{"slug": "../x", "slug": "ok"}') \
        + [("pages/only/api.py", "x"), ("pages/top.html", "x")]
    got = validated(spark, files)
    assert got["_h"][2] == "hidden" and got["inc"][2] == "incomplete" and got["only"][2] == "incomplete"
    assert got["bad"][2] == "invalid_json" and got["trail"][2] == "invalid_json"
    assert got["nan"][2] == "ok" and got["dup"] == ("ok", "ok.html", "ok")
    assert "top.html" not in got


def test_context_values_print_like_python(spark):
    files = page("p", '{"title": null, "nav": true, "x": 1.0, "y": 1e16, "z": -0.0, "n": 10, "t": [1], '
                      '"body_class": "wide", "o": {"a": 1}, "inf": Infinity}')
    got = {r.key: r.value for r in P.page_context(repo(spark, files)).collect()}
    assert got == {"title": "Untitled", "description": "", "body_class": "wide", "site_name": "Demo Site",
                   "nav": "True", "x": "1.0", "y": "1e+16", "z": "-0.0", "n": "10", "inf": "inf", "slug": "p"}


def test_markers_and_render(spark):
    body = ("<p>a</p><!-- slot:badge --><p>b</p><!--slot:nope--><!--\tslot:toc  --><!-- other:badge -->"
            "<!-- slot:Badge -->$1 \\1 {{ title }}")
    files = page("p", '{"title": "<script>x</script> $1", "description": "say \\"hi\\" & \'bye\'", "nav": false}',
                 body)
    expanded = P.marker_expand(repo(spark, files)).collect()[0].content
    assert expanded == ('<p>a</p><span class="badge"><script>x</script> $1</span><p>b</p><!--slot:nope-->'
                        "<!-- other:badge --><!-- slot:Badge -->$1 \\1 {{ title }}")
    out = P.page_render(repo(spark, files)).collect()[0].html
    assert "<title>&lt;script&gt;x&lt;/script&gt; $1 - Demo Site</title>" in out
    assert "<p>say &quot;hi&quot; &amp; &#x27;bye&#x27;</p>" in out
    assert 'data-nav="False"' in out and "{{order}}{{ tags }}{{ nope }}" in out
    assert expanded in out


def test_stub_fill_order_and_gaps(spark):
    manifest = '{"items": [{"slug": "alpha", "title": "{description}{slug} {0}", "description": "D {amount}"}, ' \
               '{"slug": "beta"}, {"slug": "x"}, {"slug": ""}, {"slug": 5}, {"title": "no slug"}, 3]}'
    files = [("data/manifest.json", manifest)] + page("item-x", '{"title": "hand"}') + page("empty", "{}")
    rf = repo(spark, files)
    gaps = {r.pos: (r.slug, r.page_slug, r.status) for r in P.manifest_gaps(rf).collect()}
    assert gaps == {0: ("alpha", "item-alpha", "ok"), 1: ("beta", "item-beta", "ok"), 4: ("5", "item-5", "ok")}
    stubs = {r.pos: r.html for r in P.stub_render(rf).collect()}
    assert "<h1>D {amount}{slug} {0}</h1>" in stubs[0] and 'class="is-stub"' in stubs[0]
    assert "<h1>beta</h1>" in stubs[1]
    assert [r.pos for r in P.manifest_scan(repo(spark, [("data/manifest.json", '{"items": [], "entries": [{"slug": "e"}]}')])).collect()] == [0]


def test_overlay_layers(spark):
    files = page("a", '{"slug": "same"}') + page("b", '{"slug": "same"}') + page("item-x", "{}") \
        + [("data/manifest.json", '{"items": [{"slug": "x"}, {"slug": "y"}, {"slug": "y"}]}'),
           ("core/static/item-y.html", "asset")]
    build = P.Build(repo(spark, files))
    got = {r.path: (r.kind, r.source) for r in build.overlay().collect()}
    assert got["same.html"] == ("page", "b")
    assert got["item-x.html"] == ("stub", "0")
    assert got["item-y.html"] == ("asset", "core/static/item-y.html")
    report = build.report().collect()[0]
    assert (report.built, report.stubs, report.assets, report.errors, report.ok) == (3, 3, 1, 0, True)


def test_throttle_sequences(spark):
    def run(seq):
        rows = [(i, "s", T0 + datetime.timedelta(seconds=t), None, "c", ok) for i, (t, ok) in enumerate(seq)]
        df = spark.createDataFrame(rows, "attempt_id long, site_id string, ts timestamp, forwarded_for string, "
                                         "peer string, password_ok boolean")
        return [r.status for r in TH.login_throttle(df).orderBy("attempt_id").collect()]

    assert run([(i, False) for i in range(6)] + [(6, True)]) == [401] * 5 + [429, 429]
    assert run([(i, False) for i in range(4)] + [(4, True)] + [(5 + i, False) for i in range(5)]) == \
        [401] * 4 + [200] + [401] * 5
    assert run([(0, False), (1, False), (2, False), (3, False), (4, False), (60, False), (60.000001, False)]) == \
        [401] * 5 + [429, 401]
    assert run([(0, False)] * 3 + [(61, False)] * 3) == [401] * 6


def test_results_survive_repartitioning(spark, small_dir):
    from pagewright.operators import routing
    from pagewright.sources import tables

    req, files = tables.requests(spark, small_dir), tables.site_files(spark, small_dir)
    a = sorted(map(tuple, routing.url_resolve(req, files).collect()))
    b = sorted(map(tuple, routing.url_resolve(req.repartition(13, "request_id"), files.repartition(3)).collect()))
    assert a == b


def _attempts(spark, rows):
    """rows: (seconds, password right) of one made-up client, in order."""
    return spark.createDataFrame(
        [(i, "s", datetime.datetime(2026, 3, 2) + datetime.timedelta(seconds=sec), None, "10.0.0.9", ok, None)
         for i, (sec, ok) in enumerate(rows)],
        "attempt_id long, site_id string, ts timestamp, forwarded_for string, peer string, password_ok boolean, received_at timestamp")


def test_throttle_decisions_worked_by_hand(spark):
    # Five failures fill the history. A right password within 60 s of the first is blocked too, and a
    # failure exactly 60 s old still counts; then one slot frees up, and a success clears them all.
    rows = [(0, False), (10, False), (20, False), (30, False), (40, False), (50, True), (60, False), (61, False), (62, True),
            (70.5, True), (71, False)]
    want = [401, 401, 401, 401, 401, 429, 429, 401, 429, 200, 401]
    log = _attempts(spark, rows)
    assert [r.status for r in TH.login_throttle(log).orderBy("attempt_id").collect()] == want
    state = TH.throttle_final_state(log).collect()[0]
    assert [h.second for h in state.history] == [11] and state.n_attempts == 11 and state.last_status == 401
    grid = {(r.limit, r.window_s): (r.n_ok, r.n_wrong, r.n_blocked) for r in TH.throttle_what_if(log, (5, 20), (60,)).collect()}
    assert grid == {(5, 60): (1, 7, 3), (20, 60): (3, 8, 0)}


def test_steady_guesser_is_one_pass(spark):
    # One wrong password a second: 5 are taken, then the next 56 are blocked, until the first is 61 s old.
    # From then on, each failure that expires lets one attempt in: 5 in every 61.
    log = _attempts(spark, [(i, False) for i in range(6100)])
    got = [r.status for r in TH.login_throttle(log).orderBy("attempt_id").collect()]
    assert got == ([401] * 5 + [429] * 56) * 100


def test_lone_surrogate_does_not_stop_other_sites(spark):
    # Made-up configs: the first title is half of a character.
    files = spark.createDataFrame(
        [(s, f"pages/p/{name}", bytearray(body)) for s, title in (("a", b"\\ud83d"), ("b", b"Fine"))
         for name, body in (("config.json", b'{"title": "' + title + b'", "slug": "p"}'), ("content.html", b"x"))]
        + [("c", "pages/q/a\nb.txt", bytearray(b"x"))], "site_id string, path string, body binary")
    scanned = P.page_source_scan(files)
    assert sorted(r.site_id for r in scanned.collect()) == ["a", "b", "c"]
    status = {r.site_id: r.status for r in P.page_validate(scanned).collect()}
    assert status == {"a": "ok", "b": "ok", "c": "incomplete"}


def test_one_typo_is_no_abuse_but_steady_guessing_is(spark):
    from pagewright.plans.logins import login_abuse_model

    # Made-up clients: one mistyped password, then none; and sixty guesses in a minute.
    assert [r.suspect for r in login_abuse_model(_attempts(spark, [(0, False)])).collect()] == [False]
    assert [r.suspect for r in login_abuse_model(_attempts(spark, [(i, False) for i in range(60)])).collect()] == [True]


def test_forecast_counts_every_full_day(spark):
    """Made-up series over 30 full days and a morning: steady, growing, three busy days only, and new that morning."""
    per_day = {"steady": lambda d: 4, "growing": lambda d: d + 1, "rare": lambda d: 20 * (d in (0, 20, 27)), "new": lambda d: 0}
    rows = [(f"{s}-{d}-{i}", s, T0 + datetime.timedelta(days=d, minutes=i)) for s, n in per_day.items() for d in range(30) for i in range(n(d))]
    rows += [(f"{s}-last", s, T0 + datetime.timedelta(days=30, hours=9)) for s in per_day]
    log = spark.createDataFrame(rows, "request_id string, site_id string, ts timestamp")
    got = {r.site_id: r for r in traffic.traffic_forecast(log).collect()}
    assert {r.forecast_day for r in got.values()} == {datetime.date(2026, 4, 1)}
    assert {s: r.n_days for s, r in got.items()} == {"steady": 30, "growing": 30, "rare": 30, "new": 0}
    assert (got["steady"].recent_mean, got["steady"].same_weekday_mean, got["steady"].forecast) == (4, 4, 4)
    assert (got["growing"].slope_per_day, got["growing"].forecast) == (1, 32)
    weights = [2 ** (d / 7) for d in range(30)]
    assert got["rare"].recent_mean == round(20 * sum(weights[d] for d in (0, 20, 27)) / sum(weights), 3)
    assert got["new"].recent_mean is None and got["new"].forecast is None
    late = log.union(spark.createDataFrame([("late", "steady", T0 + datetime.timedelta(days=30, hours=23, minutes=5))], log.schema))
    assert {r.n_days for r in traffic.traffic_forecast(late).where("site_id <> 'new'").collect()} == {31}
