"""Jobs that write tables: ingestion, snapshot publishing."""

import os
import tempfile

from pyspark.sql import functions as F

from pagewright.operators import publish as P
from pagewright.plans import build_reports as B
from pagewright.plans import ingest
from pagewright.sources import tables


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="write-test-"), name)


def test_request_ingest_dedups_partitions_and_reruns(spark, small_dir):
    req = tables.requests(spark, small_dir)
    target = _fresh("requests")
    first = ingest.request_log_ingest(spark, req, target).collect()
    assert len(first) == req.select("request_id").distinct().count()
    assert all(r.day == r.ts.date() for r in first)
    assert any(name.startswith("day=") for name in os.listdir(target))
    again = ingest.request_log_ingest(spark, req, target).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_login_ingest_has_client_and_no_password(spark, small_dir):
    lg = tables.logins(spark, small_dir)
    out = ingest.login_log_ingest(spark, lg, _fresh("logins"))
    assert "password" not in out.columns
    assert out.count() == lg.select("attempt_id").distinct().count()
    assert out.where(F.col("client").isNull()).count() == 0


def test_publish_replaces_earlier_snapshot(spark, tiny_dir):
    target = _fresh("site")
    stale = spark.createDataFrame([("gone-site", "a.html", "page", b"x"), ("gone-site", "b/c.html", "page", b"y"),
                                   ("gone-site", "b/d/e.html", "page", b"z")], P.empty_snapshot_schema())
    stale.write.parquet(target)
    rf = tables.repo_files(spark, tiny_dir)
    out = B.site_publish(spark, rf, target)
    got = sorted((r.site_id, r.path, r.kind, bytes(r.body)) for r in out.collect())
    want = sorted((r.site_id, r.path, r.kind, bytes(r.body)) for r in P.Build(rf).snapshot().collect())
    assert got == want and not any(s == "gone-site" for s, *_ in got)


def test_site_build_writes_report_and_quarantine(spark, tiny_dir):
    target = _fresh("build")
    rf = tables.repo_files(spark, tiny_dir)
    snap = B.site_build(spark, rf, target)
    assert snap.count() == P.Build(rf).snapshot().count()
    for part in ("snapshot", "report", "quarantine_pages", "quarantine_entries"):
        assert os.path.isdir(os.path.join(target, part))
    quarantined = spark.read.parquet(os.path.join(target, "quarantine_pages"))
    assert quarantined.where(~F.col("error")).count() == 0
