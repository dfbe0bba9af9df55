"""The state function of the login stream, called as Spark calls it, for many clients at once."""

import datetime

import pandas as pd

from pagewright.operators.throttle import BLOCKED, US
from pagewright.session import setting
from pagewright.sources import tables
from pagewright.streaming import throttle_stream as ts


class State:
    """Holds one group's state between calls."""

    def __init__(self):
        self.get, self.watermark, self.timeout = None, 0, None

    exists = property(lambda self: self.get is not None)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def _attempts(clients, seconds, first_id=0):
    """Made-up wrong passwords of each client at these seconds."""
    rows = [("s", c, first_id + i * len(seconds) + j, s * US, False) for i, c in enumerate(clients) for j, s in enumerate(seconds)]
    return pd.DataFrame(rows, columns=ts.ATTEMPT)


def _run(emit, calls):
    state, found = State(), []
    fn = ts._state_fn(5, 60, 600, emit)
    for watermark_s, frames in calls:
        state.watermark = watermark_s * 1000
        found += [row for out in fn((0,), iter(frames), state) for row in out.itertuples(index=False, name=None)]
    return state, found


def test_one_call_decides_many_clients():
    clients = [f"c{i}" for i in range(300)]
    calls = [(0, [_attempts(clients, range(1000, 1004))]), (1601, [_attempts(clients, range(1004, 1008), 10_000)]), (9000, [])]
    state, found = _run("decisions", calls)
    assert not state.exists and len(found) == len({r[0] for r in found}) == 300 * 8
    blocked = [r[2] for r in found if r[3] == BLOCKED]
    assert sorted(blocked) == sorted(clients * 3)


def test_an_open_episode_of_each_client_goes_on_in_the_next_call():
    calls = [(0, [_attempts("ab", range(1000, 1007))]), (1606, [_attempts("ab", range(1010, 1013), 100)]), (9000, [])]
    state, found = _run("alerts", calls)
    assert not state.exists
    assert sorted(found) == [(5, "s", "a", 1005 * US, 5), (12, "s", "b", 1005 * US, 5)]


def test_the_stream_keeps_few_state_stores(spark, tmp_path):
    at = datetime.datetime(2026, 3, 2)
    spark.createDataFrame([(1, "s", at, None, "a", False, at)], tables.LOGINS).write.parquet(f"{tmp_path}/in")
    with setting(spark, "spark.sql.shuffle.partitions", "40"):
        query = ts.run_to_parquet(ts.throttle_stream(spark.readStream.schema(tables.LOGINS).parquet(f"{tmp_path}/in")), f"{tmp_path}/out", f"{tmp_path}/state")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress if p["stateOperators"]} == {ts.STATE_PARTITIONS}
