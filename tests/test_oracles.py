import datetime
import os

import duckdb
import pytest

from conftest import data_dir
from pagewright import queries as Q
from pagewright.oracles import ORACLE_SQL

TABLES = ["requests", "logins", "site_files", "repo_files", "kv_batches", "kv_probes"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _duck(d, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, scale, name):
    d = data_dir(scale)
    df = getattr(Q, name)(spark, d)
    cols, want = _duck(d, ORACLE_SQL[name])
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
