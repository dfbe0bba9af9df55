import datetime
import os
import tempfile

import pytest
from pagewright.operators import kv

AS_OF = "2026-03-16 00:00:00"
AS_OF_TS = datetime.datetime(2026, 3, 16)
SCHEMA = "batch_id long, key string, value string, updated_at timestamp"


def _target():
    return os.path.join(tempfile.mkdtemp(prefix="kv-test-"), "kv")


def test_rejected_batch_changes_nothing_and_create_is_idempotent(spark):
    target = _target()
    kv.ensure_table(spark, target)
    kv.ensure_table(spark, target)
    first = spark.createDataFrame([(1, "a", "x", None)], SCHEMA)
    assert [r.status for r in kv.kv_load(first, target, AS_OF).collect()] == ["accepted"]
    bad = spark.createDataFrame([(2, "b", "y", None), (2, "a", "z", None), (3, "c", None, None),
                                 (4, "d", "1", None), (4, "d", "2", None), (5, None, "v", None)], SCHEMA)
    got = {r.batch_id: r.violation for r in kv.kv_load(bad, target, AS_OF).collect()}
    assert got == {2: "key_exists", 3: "null_value", 4: "duplicate_in_batch", 5: "null_key"}
    assert [(r.key, r.value) for r in kv.read_table(spark, target).collect()] == [("a", "x")]


def test_chain_of_shared_keys(spark):
    # batch 1 takes k1; 2 shares k1 (rejected); 3 shares k2 with 2 only (accepted since 2 was rejected)
    rows = [(1, "k1", "v", None), (2, "k1", "v", None), (2, "k2", "v", None), (3, "k2", "v", None),
            (4, "k3", "", None), (5, "K3", "v", None)]
    got = {r.batch_id: r.status for r in kv.kv_load(spark.createDataFrame(rows, SCHEMA), _target(), AS_OF).collect()}
    assert got == {1: "accepted", 2: "rejected", 3: "accepted", 4: "accepted", 5: "accepted"}
