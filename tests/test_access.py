"""Resumed login decisions, admin cookies without a login, and API prefixes, on small made-up logs."""

import datetime
import random

from pagewright.operators import throttle
from pagewright.plans import access

T0 = datetime.datetime(2026, 3, 16)
LOG = "attempt_id long, site_id string, ts timestamp, forwarded_for string, peer string, password_ok boolean"
STATE = "site_id string, client string, history array<timestamp>"


def _at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


def _attempts(spark, rows):
    return spark.createDataFrame([(i, "s", _at(t), None, c, ok) for i, (t, c, ok) in enumerate(rows)], LOG)


def _status(df):
    return {r.attempt_id: r.status for r in df.collect()}


def test_saved_failures_count_until_they_expire(spark):
    # a: five failures, the oldest exactly 60 s before the first attempt. b: an unordered history with a
    # null and equal times. c: all long expired. d: six remembered failures. e: no state.
    state = spark.createDataFrame([
        ("s", "a", [_at(t) for t in (-60, -4, -3, -2, -1)]), ("s", "b", [_at(-1), None, _at(-30), _at(-1), _at(-1), _at(-1)]),
        ("s", "c", [_at(-7200 + t) for t in range(5)]), ("s", "d", [_at(t) for t in range(-6, 0)]), ("s", "idle", [_at(-9)]), ("t", "e", [_at(-1)] * 5),
    ], STATE)
    log = _attempts(spark, [(0, "a", True), (0.5, "a", False), (1, "a", False), (29, "b", True), (31, "b", True), (0, "c", True),
                            (54.5, "d", True), (55.5, "d", True), (0, "e", True), (56, "a", True)])
    assert _status(throttle.resumed_throttle(log, state)) == {0: 429, 1: 401, 2: 429, 3: 429, 4: 200, 5: 200, 6: 429, 7: 200, 8: 200, 9: 429}
    after = {(r.site_id, r.client): sorted(r.history) for r in throttle.next_state(log, state).collect()}
    assert after["s", "idle"] == [_at(-9)] and after["t", "e"] == [_at(-1)] * 5 and after["s", "b"] == []
    assert after["s", "a"] == [_at(t) for t in (-4, -3, -2, -1, 0.5)] and len(after) == 7


def test_a_log_cut_anywhere_is_decided_as_one(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for _ in range(1500):
        t += rng.choice([0, 1, 1, 2, 5, 30, 61])
        rows.append((t, rng.choice("aaab"), rng.random() < 0.1))
    log = _attempts(spark, rows)
    whole = _status(throttle.login_throttle(log))
    assert 429 in whole.values()
    state, found, edges = spark.createDataFrame([], STATE), {}, [0, *sorted(rng.sample(range(1, 1500), 3)), 1500]
    for a, b in zip(edges, edges[1:]):
        part = log.where(f"attempt_id >= {a} AND attempt_id < {b}")
        found |= _status(throttle.resumed_throttle(part, state))
        state = spark.createDataFrame(throttle.next_state(part, state).collect(), STATE)
    assert found == whole


def test_admin_cookies_need_a_login_within_their_life(spark):
    day = 86_400
    logins = _attempts(spark, [(0, "a", True), (10, "b", False), (40 * day, "a", True)])
    seen = [(-1, "a"), (0, "a"), (30 * day, "a"), (30 * day + 1, "a"), (40 * day - 1, "a"), (69 * day, "a"), (20, "b"), (5, ""), (99 * day, "a")]
    schema = "request_id long, site_id string, ts timestamp, path string, is_admin boolean, forwarded_for string, peer string"
    rows = [(i, "s", _at(t), "x", True, None, c) for i, (t, c) in enumerate(seen)]
    rows += rows[:4] + [(90, "s", _at(7), "admin", False, None, "z"), (91, "s", _at(7), "x", True, " a , b", "z"), (92, "t", _at(7), "x", True, None, "a")]
    got = {(r.site_id, r.client): tuple(r)[2:] for r in access.admin_cookie_misuse(spark.createDataFrame(rows, schema), logins).collect()}
    assert got == {
        ("s", "a"): (8, 4, _at(-1), _at(99 * day)), ("s", "b"): (1, 1, _at(20), _at(20)), ("s", ""): (1, 1, _at(5), _at(5)), ("t", "a"): (1, 1, _at(7), _at(7)),
    }


def test_requests_count_for_every_prefix_they_fit(spark):
    paths = ["core/api/shop.py", "pages/shop/api.py", "shop/api/cart.py", "core/api/_own.py", "tests/api/x.py", ".git/api/x.py", "pages/A b/api.py",
             "core/api/deep/x.py", "core/api/x.txt", "shop/api/_x.py", "core/api/free.py", "a/b/api/x.py"]
    repo = spark.createDataFrame([("s", p) for p in paths] + [("t", "core/api/shop.py")], "site_id string, path string")
    calls = ["api/shop", "api/shop/", "api/shop/cart", "api/shop/cart/1", "api/shopping", "api/Shop", "/api/shop", "api/A b/x", "api"]
    log = [(i, "s", p, _at(i)) for i, p in enumerate(calls)]
    requests = spark.createDataFrame(log + log[:3], "request_id long, site_id string, path string, ts timestamp")
    assert {(r.site_id, r.prefix): tuple(r)[2:] for r in access.api_endpoint_usage(repo, requests).collect()} == {
        ("s", "api/shop"): (["core/api/shop.py", "pages/shop/api.py"], 4, _at(3)), ("s", "api/shop/cart"): (["shop/api/cart.py"], 2, _at(3)),
        ("s", "api/A b"): (["pages/A b/api.py"], 1, _at(7)), ("s", "api/free"): (["core/api/free.py"], 0, None), ("t", "api/shop"): (["core/api/shop.py"], 0, None),
    }
