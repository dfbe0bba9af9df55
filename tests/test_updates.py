"""Runs that build only changed sites must end in what one full build gives."""

import os

from pagewright.operators import publish
from pagewright.plans import updates

SCHEMA = "site_id string, path string, body binary, modified_at timestamp"


def _site(site, title, *extra):
    """A made-up repository with one page."""
    files = [("pages/a/config.json", f'{{"title": "{title}"}}'), ("pages/a/content.html", "<p>text</p>"), *extra]
    return [(site, path, body.encode(), None) for path, body in files]


def _stored(target):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(target) for f in names}


def _rows(df):
    return sorted((r.site_id, r.path, r.kind, bytes(r.body)) for r in df.collect())


def test_updates_end_in_a_full_build(spark, tmp_path):
    target, css = str(tmp_path / "snapshot"), ("core/static/x.css", "x")
    first = _site("same", "S") + _site("edited", "Old") + _site("fewer", "F", css) + _site("gone", "G")
    second = _site("same", "S") + _site("edited", "New") + _site("fewer", "F") + _site("new", "N", css)
    runs = [
        (first, {}, {"same": "built", "edited": "built", "fewer": "built", "gone": "built"}),
        (second, {}, {"same": "kept", "edited": "built", "fewer": "built", "gone": "removed", "new": "built"}),
        (second, {}, {"same": "kept", "edited": "kept", "fewer": "kept", "new": "kept"}),
        (first, {}, {"same": "kept", "edited": "built", "fewer": "built", "gone": "built", "new": "removed"}),
        (first, {"site_name": "Other"}, {"same": "built", "edited": "built", "fewer": "built", "gone": "built"}),
        ([], {"site_name": "Other"}, {"same": "removed", "edited": "removed", "fewer": "removed", "gone": "removed"}),
    ]
    before = {}
    for files, settings, want in runs:
        repo = spark.createDataFrame(files, SCHEMA)
        assert {r.site_id: r.status for r in updates.update_sites(repo, target, settings).collect()} == want
        got = updates.snapshot(spark, target)
        assert _rows(got) == _rows(publish.Build(repo, **settings).snapshot())
        assert {r.site_id for r in got.where("rebuilt").collect()} == {s for s, status in want.items() if status == "built"}
        after = _stored(target)
        assert before.items() <= after.items()
        before = after
