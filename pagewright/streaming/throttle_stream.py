"""Continuous login throttle decisions with per-client state.

The login log arrives in received_at order. An attempt is late when it
arrives more than `delay` after its ts; late attempts are dropped before
they reach any state. Every other attempt arrives by ts + delay, so once
the log has reached received time R, no attempt with ts < R - delay can
still come. The watermark runs on received_at; the state buffers attempts
and decides those of a client in (ts, attempt_id) order only when they fall
below that bound, with the same `Limiter` as the batch job. Decisions therefore equal the batch fold over the non-late
attempts, however the log is cut into micro-batches.

Clients are dealt to BUCKETS groups by hash, and each group has one state: the
undecided attempts, and of clients with a failure that still matters the
failure history (at most `limit` times) and the open block episode. So a
micro-batch costs one call a group, not one a client, and most attempts are
decided together. Event-time timeouts decide buffered attempts when the
watermark passes them and drop idle clients once their history can no longer
matter. The state store and the source offsets live in the checkpoint, so a
restart resumes without repeating or losing decisions; the Parquet sink
commits each batch exactly once.

Rows whose attempt_id is NULL are heartbeats: they advance received time
(and so the watermark) and are otherwise ignored. A replay of a finished
log ends with one, far in the future, so every buffered attempt is decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pagewright.functions.clients import client_key
from pagewright.operators.throttle import BLOCKED, LIMIT, OK, US, WINDOW_S, WRONG, Limiter
from pagewright.session import setting

DELAY_S = 600
# Slack of the received_at watermark, so rows arriving in order are never
# treated as behind it.
WATERMARK_SLACK_MS = 1000
BUCKETS = 1024
# Every partition keeps a state store that each micro-batch opens and commits, however few attempts it has.
STATE_PARTITIONS = 24

ATTEMPT = ["site_id", "client", "attempt_id", "ts_us", "password_ok"]

# Columns of the undecided attempts, then of the remembered clients.
STATE_SCHEMA = T.StructType([
    T.StructField("buf_site", T.ArrayType(T.StringType())),
    T.StructField("buf_client", T.ArrayType(T.StringType())),
    T.StructField("buf_id", T.ArrayType(T.LongType())),
    T.StructField("buf_ts", T.ArrayType(T.LongType())),
    T.StructField("buf_ok", T.ArrayType(T.BooleanType())),
    T.StructField("site_id", T.ArrayType(T.StringType())),
    T.StructField("client", T.ArrayType(T.StringType())),
    T.StructField("history", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("episode", T.ArrayType(T.ArrayType(T.LongType()))),
])

DECISION_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("start_ts_us", T.LongType()),
    T.StructField("n_blocked", T.LongType()),
])


def prepared_attempts(stream: DataFrame, delay_s: int = DELAY_S) -> DataFrame:
    """Non-late attempts and heartbeats with the client key and times in microseconds."""
    lag = F.unix_micros("received_at") - F.unix_micros("ts")
    kept = stream.where(F.col("attempt_id").isNull() | (lag <= F.lit(delay_s * US)))
    return kept.select(
        "attempt_id", "site_id", "password_ok", "received_at",
        client_key("forwarded_for", "peer").alias("client"),
        F.unix_micros("ts").alias("ts_us"),
    ).withWatermark("received_at", f"{WATERMARK_SLACK_MS} milliseconds")


def _episodes(ids: np.ndarray, ts: np.ndarray, blocked: np.ndarray, episode: list[int] | None) -> tuple[list[list[int]], list[int] | None]:
    """Closed block episodes (first attempt, its time, length) of one client, and the one still open, if any."""
    closed = []
    edges = [0, *(np.flatnonzero(np.diff(blocked)) + 1).tolist(), len(blocked)]
    for a, b in zip(edges, edges[1:]):
        if blocked[a]:
            first, at, n = episode or (int(ids[a]), int(ts[a]), 0)
            episode = [first, at, n + b - a]
        elif episode:
            closed.append(episode)
            episode = None
    return closed, episode


def _state_fn(limit: int, window_s: int, delay_s: int, emit: str):
    window_us = window_s * US
    delay_us = delay_s * US
    slack_us = WATERMARK_SLACK_MS * 1000

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts, clients = [], {}
        if state.exists:
            saved = state.get
            if saved[0]:
                parts.append(pd.DataFrame(dict(zip(ATTEMPT, saved))))
            clients = {(site, client): (history, episode) for site, client, history, episode in zip(*saved[len(ATTEMPT):])}
        parts += [pdf.loc[pdf["attempt_id"].notna(), ATTEMPT] for pdf in pdfs]
        rows = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=ATTEMPT)
        rows = rows.drop_duplicates(["site_id", "client", "attempt_id"])
        wm = state.getCurrentWatermarkMs()
        bound = (wm * 1000 + slack_us - delay_us) if wm > 0 else None
        is_ready = rows["ts_us"].to_numpy(np.int64) < (np.iinfo(np.int64).min if bound is None else bound)
        ready, rows = rows[is_ready], rows[~is_ready]
        alerts = []
        if len(ready):
            who = ready.groupby(["site_id", "client"], dropna=False, sort=False).ngroup().to_numpy()
            order = np.lexsort((ready["attempt_id"].to_numpy(), ready["ts_us"].to_numpy(), who))
            ready, who = ready.iloc[order], who[order]
            ids, ts, passed = ready["attempt_id"].to_numpy(), ready["ts_us"].to_numpy(), ready["password_ok"].to_numpy(bool)
            status = np.where(passed, OK, WRONG).astype(np.int32)
            starts = np.flatnonzero(np.diff(who, prepend=-1))
            ends = np.append(starts[1:], len(who))
            keys = list(zip(ready["site_id"].iloc[starts], ready["client"].iloc[starts]))
            # Nothing is blocked before `limit` failures, and no later attempt sees failures a window before the bound.
            fold = (ends - starts > limit) | (ts[ends - 1] >= bound - window_us) | np.array([k in clients for k in keys])
            for g in np.flatnonzero(fold).tolist():
                a, b = starts[g], ends[g]
                history, episode = clients.get(keys[g], ((), None))
                limiter = Limiter(limit, window_us, history)
                status[a:b] = limiter.decide(ts[a:b], passed[a:b])
                closed, episode = _episodes(ids[a:b], ts[a:b], status[a:b] == BLOCKED, episode)
                alerts += [(e[0], *keys[g], *e[1:]) for e in closed]
                clients[keys[g]] = limiter.history(), episode
        for k, (history, episode) in list(clients.items()):
            if not history or max(history) < bound - window_us:
                # No future attempt can see this history: close the episode, forget the client.
                del clients[k]
                if episode:
                    alerts.append((episode[0], *k, *episode[1:]))
        # Come back when the watermark passes the earliest buffered attempt, or a client can be forgotten.
        due = [*rows["ts_us"].tolist(), *(max(history) + window_us for history, _ in clients.values())]
        if due:
            state.update((*(rows[c].tolist() for c in ATTEMPT), [k[0] for k in clients], [k[1] for k in clients],
                          [list(history) for history, _ in clients.values()], [episode for _, episode in clients.values()]))
            state.setTimeoutTimestamp(max((min(due) + delay_us - slack_us) // 1000, wm + 1))
        elif state.exists:
            state.remove()
        if emit == "decisions" and len(ready):
            yield ready[["attempt_id", "site_id", "client"]].assign(status=status)
        elif emit == "alerts" and alerts:
            yield pd.DataFrame(alerts, columns=ALERT_SCHEMA.fieldNames())

    return fn


def throttle_stream(stream: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_S, delay_s: int = DELAY_S,
                    emit: str = "decisions") -> DataFrame:
    """Streaming decisions (attempt_id, site_id, client, status), or with
    emit='alerts' one row per closed block episode."""
    schema = DECISION_SCHEMA if emit == "decisions" else ALERT_SCHEMA
    # Heartbeats have a group of their own, so that the attempts' ids stay whole numbers.
    bucket = F.when(F.col("attempt_id").isNotNull(), F.pmod(F.xxhash64("site_id", "client"), F.lit(BUCKETS))).otherwise(F.lit(-1))
    return prepared_attempts(stream, delay_s).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _state_fn(limit, window_s, delay_s, emit), schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout,
    )


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the stream into a Parquet sink; returns the StreamingQuery.

    A new stream has STATE_PARTITIONS partitions, or the session's number if that is less; a restarted one keeps its own.
    """
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    partitions = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with setting(stream.sparkSession, "spark.sql.shuffle.partitions", str(min(partitions, STATE_PARTITIONS))):
        return writer.start()
