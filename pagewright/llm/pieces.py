"""Subword segmentation of whole texts with the n best alternatives, and exact decoding."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.frames import Found, table

SPACE = "▁"
#: Spaces only begin a piece, and line ends are pieces of their own, so every path over a text's lattice passes all starts of such parts.
PART = re.compile(r" *[^ \n]+|\n| +")
#: Parts are small and many; ranked lists take far more memory each, and few parts need one.
CACHED_PARTS, CACHED_LISTS = 400_000, 25_000
Piece = tuple[int, float, tuple[int, ...]]  # length in characters, score, ids
SEGMENTED = """doc_id long, ids array<int>, score double, round_trip boolean,
    alternatives array<struct<score: double, changes: array<struct<at: int, replaced: int, ids: array<int>>>>>"""


class Segmentation(NamedTuple):
    score: float
    ids: tuple[int, ...]


class Part(NamedTuple):
    """A stretch of text: its best score, what its second best loses, and the best ids as 32-bit integers."""

    score: float
    loss: float
    ids: bytes


class Change(NamedTuple):
    at: int
    replaced: int
    ids: tuple[int, ...]


class PieceModel:
    """The pieces of a SentencePiece model with scores that add up along a text.

    A BPE model holds merge ranks, not probabilities; they are read by Zipf's law, as minus the
    logarithm of the rank. Characters without a piece fall back to the pieces of their bytes.
    """

    def __init__(self, model: bytes, best: int) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.best, self.plain, self.byte_ids, self.text = best, {}, [0] * 256, [b""] * len(source)
        order = sorted((i for i in range(len(source)) if not source.is_control(i) and not source.is_unknown(i)), key=lambda i: (-source.get_score(i), i))
        for rank, i in enumerate(order):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)], self.text[i] = i, bytes([int(piece[3:5], 16)])
            else:
                piece = piece.replace(SPACE, " ")
                if " " in piece.lstrip(" ") or "\n" in piece[:-1] + piece[1:]:
                    raise ValueError(f"a piece with a space or line end inside: {piece!r}")
                self.plain[piece], self.text[i] = ((i,), -float(np.log(rank + 2))), piece.encode()
        self._automaton = ahocorasick.Automaton()
        for piece, (ids, score) in self.plain.items():
            self._automaton.add_word(piece, (len(piece), score, ids))
        self._automaton.make_automaton()
        self.fallback = -float(np.log(len(order) + 2)) - 10
        self._single = {piece for piece in self.plain if len(piece) == 1}
        self._parts, self._ranked = Found(self.forward), Found(self.segment)

    def _lattice(self, part: str) -> list[list[Piece]]:
        """The pieces that end at each character. One without a piece of its own has its bytes."""
        ending: list[list[Piece]] = [[] for _ in part]
        for end, piece in self._automaton.iter(part):
            ending[end].append(piece)
        for end, pieces in enumerate(ending):
            if not pieces or pieces[-1][0] > 1:  # the shortest comes last
                raw = part[end].encode()
                pieces.append((1, self.fallback * len(raw), tuple(self.byte_ids[x] for x in raw)))
        return ending

    def forward(self, part: str) -> Part:
        """Viterbi over the lattice, keeping the score of the second best path beside the best one."""
        first, second, back = [0.0], [-np.inf], []
        pieces = self._automaton.iter(part)
        if not self._single.issuperset(part):
            pieces = [(end, piece) for end, ending in enumerate(self._lattice(part)) for piece in ending]
        best = next_best = -np.inf
        for end, piece in pieces:
            length, gain, _ = piece
            before = end + 1 - length
            score = first[before] + gain
            if score > best:
                next_best, best, step = best, score, piece
            elif score > next_best:
                next_best = score
            score = second[before] + gain
            if score > next_best:
                next_best = score
            if length == 1:  # the last piece that ends here
                first.append(best)
                second.append(next_best)
                back.append(step)
                best = next_best = -np.inf
        ids, at = [], len(part)
        while at:
            length, _, piece = back[at - 1]
            ids.extend(reversed(piece))
            at -= length
        return Part(first[-1], first[-1] - second[-1], array("i", reversed(ids)).tobytes())

    def segment(self, part: str) -> list[Segmentation]:
        """The best segmentations, best first: backward A* search, with forward Viterbi scores as exact heuristics."""
        ahead, lattice = [0.0], self._lattice(part)
        for end, pieces in enumerate(lattice, 1):
            ahead.append(max(ahead[end - length] + gain for length, gain, _ in pieces))
        order, out = count(), []
        heap = [(-ahead[-1], next(order), len(part), 0.0, None)]
        while heap and len(out) < self.best:
            cost, _, at, behind, path = heapq.heappop(heap)
            if not at:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                out.append(Segmentation(-cost, tuple(ids)))
                continue
            for length, gain, ids in lattice[at - 1]:
                heapq.heappush(heap, (-(ahead[at - length] + gain + behind), next(order), at - length, gain + behind, (ids, path)))
        return out

    def encode(self, text: str) -> tuple[np.ndarray, list[tuple[float, list[Change]]]]:
        """Ids of the best segmentation; for each of the n best its score and its changes to those ids."""
        self._parts, self._ranked = self._parts.renewed(CACHED_PARTS), self._ranked.renewed(CACHED_LISTS)
        names = PART.findall(" " + text)
        parts = list(map(self._parts.__getitem__, names))
        # Only the parts whose second best costs least can change in the n best.
        losses = np.fromiter([p.loss for p in parts], float, len(parts))
        at = np.cumsum([0, *[len(p.ids) // 4 for p in parts]]).tolist()
        total, combined = sum([p.score for p in parts]), [(0.0, [])]
        for i in np.argsort(losses, kind="stable")[: self.best - 1].tolist():
            options = self._ranked[names[i]]
            change = lambda k, i=i, options=options: Change(at[i], at[i + 1] - at[i], options[k].ids)
            more = [(lost + options[0].score - s.score, [*taken, change(k)] if k else taken) for lost, taken in combined for k, s in enumerate(options)]
            combined = heapq.nsmallest(self.best, more, key=lambda x: x[0])
        return np.frombuffer(b"".join([p.ids for p in parts]), np.int32), [(total - lost, sorted(taken)) for lost, taken in combined]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def piece_model(model: bytes, best: int) -> PieceModel:
    """Made once in a Python worker, so that later tasks find the parts of earlier ones."""
    return PieceModel(model, best)


def segment_texts(docs: DataFrame, model_path: str, best: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids, score, round_trip, alternatives for every row of docs.

    `ids` are the pieces of the best segmentation by the scores of PieceModel, for a text with one space put
    before it. For a BPE model they can differ from SentencePiece's own ids, which come from merges; `round_trip`
    tells that they decode to the text exactly. `alternatives` are the next best ones, as changes to
    `ids`: from index `at`, `replaced` ids give way to others. A null text counts as an empty one.
    Equal scores keep the order in which the search meets them, the same on every run.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model, best)
        for batch in batches:
            rows = []
            for i, value in zip(batch["doc_id"], batch["text"], strict=True):
                ids, ranked = pieces.encode(value or "")
                others = [{"score": score, "changes": [c._asdict() | {"ids": list(c.ids)} for c in changes]} for score, changes in ranked[1:]]
                rows.append((i, ids, ranked[0][0], pieces.decode(ids.tolist()) == (value or ""), others))
            yield pd.DataFrame(rows, columns=["doc_id", "ids", "score", "round_trip", "alternatives"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(encode, SEGMENTED)


def segmented_documents(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """The three best segmentations of every document. model_path: by default piece_bpe_32k.model in TOKENIZER_DIR."""
    return segment_texts(table(spark, base, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
