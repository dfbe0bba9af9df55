"""The search index, on small made-up pages."""

import re

from pagewright.operators import publish, search

PAGES = [
    ("a", "home.html", "Home of Tea", "<STYLE>x{}</style><p class='hid'>HOME&nbsp;tea</p>caf&eacute;<script>never()"),
    ("a", "tea.html", "Tea", "É́tude 12½ naïve &amp; tea <b"), ("b", "home.html", None, None), ("b", "x.html", "home", ""),
]


def _index(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "site_id string, path string, title string, text string")
    search.write_index(search.build_index(pages), f"{tmp_path}/index")
    return f"{tmp_path}/index"


def test_terms_are_counted_in_title_and_text(spark, tmp_path):
    got = {tuple(r) for r in search.read_index(spark, _index(spark, tmp_path)).collect()}
    assert got == {
        ("a", "home", "home.html", 1, 1), ("a", "of", "home.html", 1, 0), ("a", "tea", "home.html", 1, 1), ("a", "caf", "home.html", 0, 1),
        ("a", "tea", "tea.html", 1, 1), ("a", "é́tude", "tea.html", 0, 1), ("a", "12", "tea.html", 0, 1), ("a", "naïve", "tea.html", 0, 1),
        ("a", "b", "tea.html", 0, 1), ("b", "home", "x.html", 1, 0),
    }


def test_a_site_is_searched_alone(spark, tmp_path):
    target = _index(spark, tmp_path)
    assert [tuple(r) for r in search.search_site(spark, target, "a", "TEA").collect()] == [("home.html", 1, 1), ("tea.html", 1, 1)]
    assert [r.path for r in search.search_site(spark, target, "a", "tea, Home!").collect()] == ["home.html"]
    assert search.search_site(spark, target, "a", "tea x").count() == 0
    one = search.read_index(spark, target, "b")
    assert len(one.inputFiles()) > len(set(one.select("_metadata.file_path").toPandas()["file_path"])) == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*shard#\d+ = \d+", plan) and "EqualTo(site_id,b)" in plan


def test_only_published_pages_are_indexed(spark):
    rows = [("s", "pages/a/config.json", '{"title": "First", "slug": "x"}'), ("s", "pages/a/content.html", "lost"),
            ("s", "pages/b/config.json", '{"slug": "x"}'), ("s", "pages/b/content.html", "kept <!-- slot:badge -->"),
            ("s", "data/manifest.json", '{"items": [{"slug": "n", "title": "<T>"}, {"slug": "m"}]}'), ("s", "core/static/item-m.html", "asset")]
    repo = spark.createDataFrame([(s, p, b.encode()) for s, p, b in rows], "site_id string, path string, body binary")
    got = {r.path: (r.title, r.text) for r in publish.Build(repo).texts().collect()}
    assert got["x.html"] == ("Untitled", 'kept <span class="badge">Untitled</span>')
    assert got["item-n.html"][0] == "<T>" and "<h1>&lt;T&gt;</h1>" in got["item-n.html"][1] and len(got) == 2


def test_pages_are_dealt_to_all_tasks(spark):
    pages = spark.createDataFrame([("s", f"{i}.html", "t", "x") for i in range(50)], "site_id string, path string, title string, text string")
    assert search.build_index(pages).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
