"""Removes passages that an earlier document already has, by sorting suffixes.

Two equal passages of 50 bytes have the same piece with the least hash, their anchor. So only suffixes
at anchors that several texts share can repeat; they travel as short stretches of text to where all
stretches with that anchor meet. There the suffixes are put in order by their first 50 bytes, equal ones
lie side by side, and all go but those of the first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.llm.frames import scratch, staged, table

LENGTH = 50
#: Of the pieces of 20 bytes in a passage, the leftmost one with the least hash is its anchor.
PIECE = 20
PIECES = LENGTH - PIECE + 1
#: Anchors are told apart by so many bits. Where two collide, a few more suffixes are compared.
ANCHOR_BITS = 40


def _packed(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number, in the order of the bytes."""
    out = data.astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's passages, and the first and the last start of the passages that each one stands for."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    eight, n = _packed(data), len(data) - PIECE + 1
    code = np.zeros(n, np.uint64)
    for at in (0, 8, PIECE - 8):
        code = (code ^ eight[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(31)
    low = np.uint64((1 << 32) - 1)
    least = (code & ~low) | np.arange(n, dtype=np.uint64)  # equal hashes: the leftmost piece
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[: 16 - PIECES], least[PIECES - 16 :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchor = (code[(least[first] & low).astype(np.int64)] & np.uint64((1 << ANCHOR_BITS) - 1)).view(np.int64)
    # Where one piece follows itself, as in a row of dashes, its passages go together, up to 31 of them.
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    first, anchor = first[new], anchor[new]
    stop = np.concatenate([first[1:], [len(least)]])
    parts = -(-(stop - first) // PIECES)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + PIECES * part
    return np.repeat(anchor, parts), first, np.minimum(first + PIECES, np.repeat(stop, parts)) - 1


def _text_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(_anchors(np.frombuffer(t.encode(), np.uint8))[0]) for t in batch["text"]]
        yield pd.DataFrame({"anchor": np.concatenate([np.empty(0, np.int64), *found]), "h": np.repeat(batch["h"].to_numpy(), [len(x) for x in found])})


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each shared anchor of a text, the bytes of all passages that it stands for."""
    for batch in batches:
        anchors, starts, stretches = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        for text, shared in zip(batch["text"], batch["shared"], strict=True):
            data = text.encode()
            anchor, first, last = _anchors(np.frombuffer(data, np.uint8))
            keep = np.isin(anchor, shared)
            anchors.append(anchor[keep])
            starts.append(first[keep])
            stretches += [data[a : b + LENGTH] for a, b in zip(first[keep].tolist(), last[keep].tolist(), strict=True)]
        times = [len(x) for x in starts[1:]]
        yield pd.DataFrame({"anchor": np.concatenate(anchors), "id": np.repeat(batch["id"].to_numpy(), times), "h": np.repeat(batch["h"].to_numpy(), times),
                            "start": np.concatenate(starts), "bytes": pd.Series(stretches, dtype=object)})


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """id, h, mark of the stretches with passages that a smaller id has too: their start, and above it a bit for each such passage."""
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    count = rows["bytes"].str.len().to_numpy() - (LENGTH - 1)
    row = np.repeat(np.arange(len(rows)), count)
    suffix = np.arange(len(row)) + (LENGTH - 1) * row
    eight, ids = _packed(data), rows["id"].to_numpy()[row]
    words = [eight[suffix + k] for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(words[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([w[order[1:]] != w[order[:-1]] for w in words], axis=0)
    owner = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    again = np.empty(len(order), np.int64)
    again[order] = owner < ids[order]
    begin = np.cumsum(count) - count
    bits = np.add.reduceat(again << (np.arange(len(row)) - begin[row]), begin)
    return pd.DataFrame({"id": rows["id"], "h": rows["h"], "mark": (bits << 32) | rows["start"].to_numpy()})[bits > 0]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the stretches, which come in order of their anchors, as soon as an anchor is complete."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        whole = int(np.searchsorted(batch["anchor"].to_numpy(), batch["anchor"].iloc[-1])) if len(batch) else 0
        if whole or (waiting and len(batch) and waiting[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[0]):
            yield _repeated(pd.concat([*waiting, batch[:whole]], ignore_index=True))
            waiting = []
        if len(batch):
            waiting.append(batch[whole:])
    if waiting:
        yield _repeated(pd.concat(waiting, ignore_index=True))


def _starts(marks: np.ndarray) -> np.ndarray:
    """The starts of repeated passages that marks stand for."""
    k = np.arange(PIECES)
    return ((marks & 0xFFFFFFFF)[:, None] + k)[(marks[:, None] >> (32 + k)) & 1 > 0]


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """h, shared: the anchors of each text that another text has too."""
    anchors = docs.select("h", "text").mapInPandas(_text_anchors, "anchor long, h long")
    same = Window.partitionBy("anchor")
    shared = anchors.select("*", F.min("h").over(same).alias("low"), F.max("h").over(same).alias("high")).where("low < high")
    return shared.groupBy("h").agg(F.collect_set("anchor").alias("shared"))


def repeated_passages(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """id, h, marks: where 50-byte strings start that also start in a document with a smaller id; see _starts().

    docs: id, h, text. shared: id, h and the shared anchors of the texts to compare.
    """
    texts = docs.join(shared, ["id", "h"]).dropDuplicates(["id", "h"]).select("id", "h", "text", "shared")
    stretches = texts.mapInPandas(_stretches, "anchor long, id long, h long, start long, bytes binary")
    marks = stretches.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compared, "id long, h long, mark long")
    return marks.groupBy("id", "h").agg(F.collect_list("mark").alias("marks"))


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes that passages from starts cover."""
    starts = np.sort(starts)
    new = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.concatenate([[0], new + 1])].tolist(), (starts[np.concatenate([new, [len(starts) - 1]])] + LENGTH).tolist(), strict=True))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept: every row without the bytes of 50-byte strings
    that also start in a document with a smaller id.

    Works on UTF-8 bytes; `kept` are the bytes left. All strings are judged on the input. Copies of a
    whole text are found first, so that only its first document enters the suffix order. A null
    text counts as an empty one. Rows with the same id never remove each other's text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("h", F.xxhash64("text"))  # id and h tell rows apart
    with scratch(docs.sparkSession) as write:
        hashes = write(docs.select("id", "h", F.unhex(F.sha2("text", 256)).alias("sha")).distinct(), "hashes")
        copies = hashes.groupBy("sha").agg(F.min("id").alias("first_id"))
        texts = write(hashes.join(copies, "sha").drop("sha"), "texts")
        shared = write(_shared_anchors(docs), "anchors")
        marks = repeated_passages(docs, texts.where("id = first_id").select("id", "h").join(shared, "h"))
        verdicts = staged(texts.join(marks, ["id", "h"], "left"), "repeats")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, t, first, marks in zip(batch["id"], batch["text"], batch["first_id"], batch["marks"], strict=True):
                data = t.encode()
                whole = first < i and len(data) >= LENGTH if pd.notna(first) and pd.notna(i) else False
                runs = [(0, len(data))] if whole else [] if marks is None else _runs(_starts(np.asarray(marks)))
                edges = [0, *[e for run in runs for e in run], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((i, len(data), len(data) - len(kept), len(runs), sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})

    judged = docs.join(verdicts, ["id", "h"], "left").select("id", "text", "first_id", "marks")
    return judged.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return drop_repeats(table(spark, base, "documents")).drop("kept")
