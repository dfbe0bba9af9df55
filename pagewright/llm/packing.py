"""Packs documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.frames import staged, table
from pagewright.llm.tokens import WordCachingEncoder, default_ranks, read_ranks


class Capacity(NamedTuple):
    """What one sequence may hold: tokens, documents, and attention cost (the sum of squared lengths)."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


#: How much room left of each kind counts when a sequence is chosen.
WEIGHTS = (1.0, 0.01, 0.01)
END_OF_TEXT = 0
GROUP_PIECES = 16_384
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, ranks_path: str, max_tokens: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: each text's ids and a closing 0, cut into max_tokens at most.

    Only longer documents are cut: all pieces but the first are full. A null text counts as an empty
    one and is a single 0. Repeated rows yield repeated pieces.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # one vocabulary, whatever the input

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordCachingEncoder(ranks.value)
        for batch in batches:
            rows = []
            for i, ids in zip(batch["doc_id"], encoder.encode([t or "" for t in batch["text"]]), strict=True):
                ids += END_OF_TEXT.to_bytes(4, "little")
                n = len(ids) // 4
                edges = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item, long items first.

    An item goes where the weighted norm of what stays free is least, among the bins that have room
    for it in every dimension; without one it opens a bin.
    """
    limits = np.array(capacity, float)
    weights = np.array(WEIGHTS) / limits
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, ids, used, opened = np.empty((3, len(lengths) + 1)), np.empty(len(lengths) + 1, np.int64), 0, 0
    smallest = lengths.min(initial=capacity.tokens)
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = free[:, :used] - need[:, None]
        score = np.where((left >= 0).all(axis=0), ((left * weights[:, None]) ** 2).sum(axis=0), np.inf)
        at = int(score.argmin()) if used else 0
        if not used or score[at] == np.inf:
            at, used, opened = used, used + 1, opened + 1
            free[:, at], ids[at] = limits, opened - 1
        bins[i], offsets[i] = ids[at], capacity.tokens - free[0, at]
        free[:, at] -= need
        if free[0, at] < smallest or free[1, at] < 1:  # closed: the last open bin takes its place
            used -= 1
            free[:, at], ids[at] = free[:, used], ids[used]
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """pieces with `sequence_id` and `offset`: as few sequences as best fit finds under every capacity.

    Full pieces are sequences of their own. The others are dealt at random into groups of about
    16,384, each packed by one task, so a group's last sequences are all that more groups cost.
    Needs a column `length` of capacity.tokens at most; a piece that breaks a capacity on its own
    raises an error.
    """
    pieces = staged(pieces, "pieces")
    rows = pieces.where(F.col("length") < capacity.tokens).count()
    groups = max(1, ceil(rows / GROUP_PIECES))
    columns = pieces.columns

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["length"].to_numpy(), capacity)
        return group[columns].assign(sequence_id=2 * (key[0] + groups * bins), offset=offsets)

    whole = capacity.attention >= capacity.tokens**2
    if not whole and pieces.where(F.col("length") * F.col("length") > capacity.attention).limit(1).count():
        raise ValueError("a piece's attention cost is over the capacity; cut the documents into shorter pieces")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    spread = F.pmod(F.xxhash64(*columns, F.rand(7)), F.lit(groups)).cast("long")
    packed = pieces.where(F.col("length") < capacity.tokens).groupBy(spread.alias("pack_group")).applyInPandas(place, schema)
    full = pieces.where(F.col("length") == capacity.tokens)
    # Odd numbers for these; even ones are taken above.
    return packed.unionByName(full.select("*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packed_documents(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens. ranks_path: by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    capacity = Capacity()
    ranks_path = ranks_path or default_ranks()
    return pack(token_pieces(table(spark, base, "documents"), ranks_path, capacity.tokens), capacity)
