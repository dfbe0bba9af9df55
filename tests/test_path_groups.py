"""Heavy path groups against a plain walk over all prefixes, on made-up requests."""

import random
from collections import Counter

import pytest

from pagewright.plans import path_groups
from pagewright.sources import tables


def _plain(requests, percent):
    """Every prefix of every path, settled from the deepest level upwards."""
    out = set()
    for site in {s for _, s, _ in requests}:
        paths = [p.strip("/") for _, s, p in requests if s == site]
        segments = [tuple(p.split("/")) if p else () for p in paths]
        free = Counter(segments)  # requests in no heavy group so far, by path
        groups = {s[:k] for s in segments for k in range(len(s) + 1)}
        for group in sorted(groups, key=len, reverse=True):
            inside = [s for s in free if s[: len(group)] == group]
            own = sum(free[s] for s in inside)
            if own * 100 >= len(paths) * percent:
                out.add((site, "/".join(group), len(group), sum(s[: len(group)] == group for s in segments), own))
                free = Counter({s: n for s, n in free.items() if s not in inside})
    return out


@pytest.mark.parametrize("percent", [1, 7])
def test_groups_equal_a_plain_walk(spark, percent):
    rng = random.Random(4)
    deep = "/".join(["d"] * 30)
    paths = ["", "/", "a", "/a/", "a//b", "a//b/c", "A", deep, deep + "/x", deep + "/y/z", *["/".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(60)]]
    rows = [(i, rng.choice(["s", "s", "t"]), rng.choice(paths)) for i in range(700)] + [(1000, "small", "only/one")]
    log = spark.createDataFrame(rows + rows[:50], "request_id long, site_id string, path string")
    got = [tuple(r) for r in path_groups.heavy_path_groups(log, percent).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, percent)
    assert path_groups.heavy_path_groups(log.limit(0)).count() == 0


def test_own_requests_add_up(spark, tiny_dir):
    log = tables.requests(spark, tiny_dir)
    total = dict(log.select("request_id", "site_id").distinct().groupBy("site_id").count().collect())
    own = Counter()
    for r in path_groups.heavy_path_groups(log).collect():
        own[r.site_id] += r.n_own
    assert all(own[site] * 100 > 99 * n for site, n in total.items())
