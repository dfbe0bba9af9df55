"""Login rate-limit decisions over a login log.

Per (site_id, client), attempts are taken in (ts, attempt_id) order with a
history of failure times. For an attempt at ts: forget failures older than
ts - window (one exactly a window old stays); with at least `limit` left the
attempt is blocked (429) and nothing is recorded; otherwise a wrong password
records ts (401) and a right one clears the history (200).

This is a fold, not a window count: blocked attempts are not recorded and a
success resets the history, so each decision depends on the earlier ones.

Splitting the fold. When two consecutive attempts of a client are more than
a window apart the history is empty at the second one, whatever happened
before. So each client's attempts fall into independent *segments*. They
are found without ordering the client's whole log in one task: attempts are
bucketed into window-wide time slices (two attempts in one slice are less
than a window apart, so a segment can only start at the first attempt of a
slice), and the ordering window function runs over the slices of a client,
which are bounded by the time span rather than by the number of attempts.
The fold then runs per (site_id, client, segment), so a client hammering one
site is spread over many tasks instead of one. A client that never pauses for
a whole window is one segment, however long. It streams through its task in
batches, and blocked stretches, which are nearly all of it, are skipped by a
binary search each.

The same fold drives the streaming version.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.functions.clients import client_key

LIMIT = 5
WINDOW_S = 60
OK, WRONG, BLOCKED = 200, 401, 429
US = 1_000_000


class Limiter:
    """Decides one client's attempts in blocks; keeps the latest failures, `limit` at most, in between."""

    def __init__(self, limit: int, window_us: int, failures: Sequence[int] = ()):
        self.limit = limit
        self.window_us = window_us
        self.failures = list(failures)
        self.latest = 0

    def decide(self, ts: np.ndarray, password_ok: np.ndarray) -> np.ndarray:
        """Statuses of attempts in time order."""
        status = np.full(len(ts), BLOCKED, np.int32)
        at = 0
        while at < len(ts):
            if len(self.failures) >= self.limit:
                # Everything is blocked until the first of these failures is more than a window old.
                free = int(np.searchsorted(ts, self.failures[-self.limit] + self.window_us, side="right"))
                if free > at:
                    at = free
                    continue
            if password_ok[at]:
                status[at] = OK
                self.failures = []
            else:
                status[at] = WRONG
                self.failures = [*self.failures, int(ts[at])][-self.limit:]
            at += 1
        if len(ts):
            self.latest = int(ts[-1])
        return status

    def history(self) -> list[int]:
        """Failures still within the window at the latest attempt."""
        return [t for t in self.failures if t >= self.latest - self.window_us]


def distinct_attempts(logins: DataFrame) -> DataFrame:
    """One row per attempt_id with its client key and ts in microseconds."""
    att = logins.select("attempt_id", "site_id", "ts", "forwarded_for", "peer", "password_ok").distinct()
    return att.select(
        "attempt_id", "site_id", "ts", "password_ok",
        client_key("forwarded_for", "peer").alias("client"),
        F.unix_micros("ts").alias("ts_us"),
    )


def with_segments(att: DataFrame, window_us: int, state: DataFrame | None = None) -> DataFrame:
    """Add `segment` and `history`: attempts more than `window_us` after the previous one of
    the same client start a new segment, in which the history starts empty.

    With a saved limiter state, a client's first segment also lasts until all its remembered failures
    have expired, and `history` holds them on the segment's first attempts; elsewhere it is NULL."""
    att = att.withColumn("slice", F.floor(F.col("ts_us") / F.lit(window_us)))
    slices = att.groupBy("site_id", "client", "slice").agg(F.min("ts_us").alias("lo"), F.max("ts_us").alias("hi"))
    if state is None:
        slices = slices.withColumn("saved", F.lit(None).cast("array<bigint>"))
    else:
        failures = F.array_sort(F.transform(F.array_compact("history"), lambda t: F.unix_micros(t)))
        slices = slices.join(state.select("site_id", "client", failures.alias("saved")), ["site_id", "client"], "left")
    w = Window.partitionBy("site_id", "client").orderBy("slice")
    prev_hi = F.lag("hi").over(w)
    busy_until = F.greatest(prev_hi, F.try_element_at("saved", F.lit(-1))) if state is not None else prev_hi
    starts = slices.withColumn("is_first", prev_hi.isNull()).withColumn(
        "is_start", F.col("is_first") | ((F.col("lo") - busy_until) > window_us)
    ).withColumn(
        "segment",
        F.last(F.when(F.col("is_start"), F.col("slice")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select("site_id", "client", "slice", "segment", F.when(F.col("is_first"), F.col("saved")).alias("history"))
    return att.join(starts, ["site_id", "client", "slice"], "inner").drop("slice")


def _ordered(att: DataFrame) -> DataFrame:
    keys = ["site_id", "client", "segment"]
    return att.repartition(*keys).sortWithinPartitions(*keys, "ts_us", "attempt_id")


STATUS_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("param", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
])

FINAL_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("segment", T.LongType()),
    T.StructField("history", T.ArrayType(T.LongType())),
    T.StructField("last_ts_us", T.LongType()),
    T.StructField("last_status", T.IntegerType()),
    T.StructField("n_attempts", T.LongType()),
])


class Decided(NamedTuple):
    """A batch of attempts with a row of statuses for each parameter pair.

    starts: where each segment begins in the batch. folds: the limiters of those segments that were folded.
    """

    rows: pd.DataFrame
    statuses: np.ndarray
    starts: np.ndarray
    folds: dict[int, list[Limiter]]


def _decided(batches: Iterator[pd.DataFrame], params: Sequence[tuple[int, int]], fold_all: bool = False) -> Iterator[Decided]:
    """Decides rows that come ordered by segment and time; a segment may go on in the next batch.

    Nothing is blocked before `limit` failures, so short segments without saved failures need no fold.
    """
    current, limiters = None, []
    least = min(limit for limit, _ in params)
    for rows in batches:
        if rows.empty:
            continue
        keys = [rows[c].to_numpy() for c in ("site_id", "client", "segment")]
        changed = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
        starts = np.flatnonzero(changed)
        ends = np.append(starts[1:], len(rows))
        ts, password_ok = rows["ts_us"].to_numpy(), rows["password_ok"].to_numpy(bool)
        history = rows["history"].to_numpy()
        statuses = np.tile(np.where(password_ok, OK, WRONG).astype(np.int32), (len(params), 1))
        fold = (ends - starts > least) | np.array([h is not None for h in history[starts]]) | fold_all
        fold[[0, -1]] = True  # these may have begun before the batch, or go on after it
        folds = {}
        for a, b in zip(starts[fold].tolist(), ends[fold].tolist()):
            key = tuple(k[a] for k in keys)
            if key != current:
                saved = [] if history[a] is None else history[a].tolist()
                current, limiters = key, [Limiter(*p, saved) for p in params]
            for status, limiter in zip(statuses, limiters):
                status[a:b] = limiter.decide(ts[a:b], password_ok[a:b])
            folds[a] = limiters
        yield Decided(rows, statuses, starts, folds)


def _fold_statuses(params: Sequence[tuple[int, int]]):
    """mapInPandas function: statuses of every attempt under every (limit, window_us)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _decided(batches, params):
            rows = found.rows[["attempt_id", "site_id", "client", "ts_us"]]
            for j, status in enumerate(found.statuses):
                yield rows.assign(param=j, status=status)

    return run


COUNT_SCHEMA = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("param", T.IntegerType()),
    T.StructField("n_ok", T.LongType()),
    T.StructField("n_wrong", T.LongType()),
    T.StructField("n_blocked", T.LongType()),
])


def _fold_counts(params: Sequence[tuple[int, int]]):
    """mapInPandas function: status counts per (site_id, param) of the task's
    attempts, so only a handful of rows per task leave it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for found in _decided(batches, params):
            sites, site = np.unique(found.rows["site_id"].to_numpy(str), return_inverse=True)
            for j, status in enumerate(found.statuses):
                for value in (OK, WRONG, BLOCKED):
                    counts.update({(s, j, value): n for s, n in zip(sites, np.bincount(site[status == value], minlength=len(sites)).tolist())})
        groups = dict.fromkeys((site, j) for site, j, _ in counts)
        yield pd.DataFrame([(s, j, *(counts[s, j, v] for v in (OK, WRONG, BLOCKED))) for s, j in groups],
                           columns=COUNT_SCHEMA.fieldNames())

    return run


def _fold_final(limit: int, window_us: int):
    """mapInPandas function: the history left at the end of every segment."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for found in _decided(batches, [(limit, window_us)], fold_all=True):
            ended = []
            for a, b in zip(found.starts.tolist(), [*found.starts[1:].tolist(), len(found.rows)]):
                key, seen = tuple(found.rows[c].iat[a] for c in ("site_id", "client", "segment")), b - a
                if last and last[:3] == key:
                    seen += last[-1]
                elif last:
                    ended.append(last)
                limiter = found.folds[a][0]
                last = (*key, limiter.history(), int(found.rows["ts_us"].iat[b - 1]), int(found.statuses[0, b - 1]), seen)
            yield pd.DataFrame(ended, columns=FINAL_SCHEMA.fieldNames())
        yield pd.DataFrame([last] if last else [], columns=FINAL_SCHEMA.fieldNames())

    return run


def throttle_statuses(att: DataFrame, params: Sequence[tuple[int, int]], state: DataFrame | None = None) -> DataFrame:
    """Per attempt and parameter index: status under (limit, window seconds) params[i]."""
    params_us = [(int(lim), int(win) * US) for lim, win in params]
    seg_window = max(w for _, w in params_us)
    ordered = _ordered(with_segments(att, seg_window, state))
    return ordered.mapInPandas(_fold_statuses(params_us), STATUS_SCHEMA)


def decide(att: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """attempt_id, site_id, client, ts_us, status of distinct attempts."""
    return throttle_statuses(att, [(limit, window_s)]).select("attempt_id", "site_id", "client", "ts_us", "status")


def login_throttle(logins: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """Status of every distinct attempt: attempt_id, site_id, client, status."""
    return decide(distinct_attempts(logins), limit, window_s).select("attempt_id", "site_id", "client", "status")


def decided_attempts(logins: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """Distinct attempts with site_id, client, ts and status, for the reports."""
    st = decide(distinct_attempts(logins), limit, window_s)
    return st.select("attempt_id", "site_id", "client", F.timestamp_micros("ts_us").alias("ts"), "status")


def resumed_throttle(logins: DataFrame, state: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """login_throttle of a log whose clients start with the failures remembered in `state`.

    state: site_id, client, history (failure times in any order; NULL ones don't count).
    """
    statuses = throttle_statuses(distinct_attempts(logins), [(limit, window_s)], state)
    return statuses.select("attempt_id", "site_id", "client", "status")


def next_state(logins: DataFrame, state: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S) -> DataFrame:
    """The state after the log, in the form of `state`, from which the next log can be decided.

    Clients without new attempts keep what was remembered of them.
    """
    seen = throttle_final_state(logins, limit, window_s, state).select("site_id", "client", "history")
    idle = state.select("site_id", "client", "history").join(seen, ["site_id", "client"], "left_anti")
    return seen.unionByName(idle)


def throttle_final_state(logins: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S, state: DataFrame | None = None) -> DataFrame:
    """Each client's history after its last attempt, so a live limiter can resume; `state` as in resumed_throttle."""
    window_us = window_s * US
    ordered = _ordered(with_segments(distinct_attempts(logins), window_us, state))
    seg = ordered.mapInPandas(_fold_final(limit, window_us), FINAL_SCHEMA)
    per_client = seg.groupBy("site_id", "client").agg(
        F.max_by(F.struct("history", "last_ts_us", "last_status"), F.col("segment")).alias("last"),
        F.sum("n_attempts").alias("n_attempts"),
    )
    return per_client.select(
        "site_id", "client",
        F.transform("last.history", lambda t: F.timestamp_micros(t)).alias("history"),
        F.timestamp_micros(F.col("last.last_ts_us")).alias("last_ts"),
        F.col("last.last_status").alias("last_status"),
        "n_attempts",
    )


WHAT_IF_LIMITS = (3, 5, 10)
WHAT_IF_WINDOWS = (30, 60, 300)


def throttle_what_if(logins: DataFrame, limits: Sequence[int] = WHAT_IF_LIMITS,
                     windows_s: Sequence[int] = WHAT_IF_WINDOWS) -> DataFrame:
    """Status counts per site under every (limit, window) combination, from one
    pass over each client's ordered attempts."""
    params = [(lim, win) for lim in limits for win in windows_s]
    params_us = [(int(lim), int(win) * US) for lim, win in params]
    ordered = _ordered(with_segments(distinct_attempts(logins), max(w for _, w in params_us)))
    counts = ordered.mapInPandas(_fold_counts(params_us), COUNT_SCHEMA).groupBy("site_id", "param").agg(
        F.sum("n_ok").alias("n_ok"), F.sum("n_wrong").alias("n_wrong"), F.sum("n_blocked").alias("n_blocked"))
    table = logins.sparkSession.createDataFrame([(i, lim, win) for i, (lim, win) in enumerate(params)],
                                                "param int, limit int, window_s int")
    return counts.join(F.broadcast(table), "param").select(
        "site_id", "limit", "window_s", "n_ok", "n_wrong", "n_blocked")


# Statement of login_throttle in DuckDB SQL over a view named `logins`: a
# recursive CTE that numbers each client's attempts and carries the list of
# failure times from one attempt to the next.
_SQL_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
LOGIN_THROTTLE_SQL = rf"""
WITH RECURSIVE att AS (
  SELECT DISTINCT attempt_id, site_id, ts, forwarded_for, peer, password_ok FROM logins
), a AS (
  SELECT attempt_id, site_id, epoch_us(ts) AS t, password_ok,
         CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
              THEN regexp_replace(split_part(forwarded_for, ',', 1), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')
              WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END AS client
  FROM att
), n AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, client ORDER BY t, attempt_id) AS rn FROM a
), r AS (
  SELECT site_id, client, rn, attempt_id,
         CAST(CASE WHEN password_ok THEN 200 ELSE 401 END AS INTEGER) AS status,
         CASE WHEN password_ok THEN CAST([] AS BIGINT[]) ELSE [t] END AS hist
  FROM n WHERE rn = 1
  UNION ALL
  SELECT n.site_id, n.client, n.rn, n.attempt_id,
         CAST(CASE WHEN len(list_filter(r.hist, lambda x: x >= n.t - 60000000)) >= 5 THEN 429
                   WHEN NOT n.password_ok THEN 401 ELSE 200 END AS INTEGER),
         CASE WHEN len(list_filter(r.hist, lambda x: x >= n.t - 60000000)) >= 5
                   THEN list_filter(r.hist, lambda x: x >= n.t - 60000000)
              WHEN NOT n.password_ok THEN list_append(list_filter(r.hist, lambda x: x >= n.t - 60000000), n.t)
              ELSE CAST([] AS BIGINT[]) END
  FROM r JOIN n ON n.site_id = r.site_id AND n.client = r.client AND n.rn = r.rn + 1
), decided AS (
  SELECT r.attempt_id, r.site_id, r.client, r.status, att.ts FROM r JOIN att USING (attempt_id)
)
SELECT attempt_id, site_id, client, status FROM decided
"""
