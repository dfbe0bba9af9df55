"""Ranked lexical search: the best documents for each of many items, by exact integer scores.

Documents are dealt into blocks. Within a block each term has a list of its documents, the highest
score first, and all lists of an item are read in step, without looking up single documents. What has
been read bounds every document's score from below and, with the next unread scores, from above; reading
ends when all documents that can still be among the best have their final scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewright.llm.frames import staged, table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b | 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
#: Documents whose lists a task reads at once.
BLOCK = 8192
#: Places of each list that the first step reads; every further step reads as much as all before it.
FIRST_READ = 256
#: Bytes of the items that one pass over the documents looks for. More items take more passes.
PASS_BYTES = 16 << 20
HITS = "item long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n, terms, counts: each document's number of terms, and which of `numbers` it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = terms(text)
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                rows.append((i, len(found), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"]).astype({"doc_id": "Int64"})

    return docs.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _best(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents, of `size`, whose summed scores are among the k highest and at least floor, with ties; and their scores.

    lists: for each term its documents and their scores, highest first. A score of 0 is no hit.
    """
    lower, seen, at, to = np.zeros(size), np.zeros((len(lists), size)), 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists))
        for t, (docs, scores) in enumerate(lists):
            lower[docs[at:to]] += scores[at:to]
            seen[t, docs[at:to]] = 1
            if to < len(docs):
                ahead[t] = scores[to]
        upper = lower + ahead.sum() - ahead @ seen
        least = max(floor, 1, np.partition(lower, -k)[-k] if size >= k else 0)
        left = np.flatnonzero(upper >= least)
        if (upper[left] == lower[left]).all():
            return left, lower[left].astype(np.int64)
        at, to = to, 2 * to


class Index:
    """The documents of one task, block by block, and the best of them for each item so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int) -> None:
        self.items, self.weights, self.documents, self.length, self.k = items, weights, documents, length, k
        self.hits: list[list[tuple[int, int]]] = [[] for _ in items]  # (-score, doc_id), the best first

    def add(self, block: pd.DataFrame) -> None:
        held = block["terms"].map(len).to_numpy()
        doc = np.repeat(np.arange(len(block)), held)
        term, tf = (np.concatenate([np.asarray(x, np.int64) for x in block[c]]) for c in ("terms", "counts"))
        m = np.array([10 + 90 * n * self.documents // self.length for n in block["n"].tolist()], np.int64)
        score = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        order = np.lexsort((-score, term))
        doc, score = doc[order], score[order]
        edges = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        ids = block["doc_id"].tolist()
        for item, wanted in enumerate(self.items):
            lists = [(doc[a:b], score[a:b]) for a, b in zip(edges[wanted], edges[wanted + 1], strict=True) if a < b]
            if lists:
                before = self.hits[item]
                found, scores = _best(lists, len(block), self.k, -before[-1][0] if len(before) == self.k else 0)
                more = [(-s, ids[d]) for d, s in zip(found.tolist(), scores.tolist(), strict=True)]
                self.hits[item] = sorted(before + more, key=lambda x: (x[0], pd.isna(x[1]), x[1]))[: self.k]


def _search(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    """item, doc_id, score: the k best documents of each task for each of the items, by place in items."""
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for _, found in items for t in found))}
    postings = staged(_postings(docs, numbers), "postings")
    documents, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the items only
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    wanted = [np.array([numbers[t] for t in found], np.int64) for _, found in items]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, block, size = Index(wanted, weights, documents, length, k), [], 0
        for batch in batches:
            block.append(batch)
            size += len(batch)
            if size >= BLOCK:
                index.add(pd.concat(block))
                block, size = [], 0
        if size:
            index.add(pd.concat(block))
        rows = [(item, i, -s) for item, hits in enumerate(index.hits) for s, i in hits]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return postings.where(F.size("terms") > 0).mapInPandas(search, HITS)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """item_id, rank, doc_id, score: for each item the k documents with the highest scores above 0.

    A term's weight falls with the documents that hold it; its share in a document rises with its
    repeats there and falls with the document's length. Equal scores rank by doc_id. Null texts
    have no terms. Rows of items with the same item_id are one item with all their terms; an item
    that no document matches gives no rows. Rows of docs with the same doc_id rank separately.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for batch in _passes(items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))):
        hits = _search(docs, batch, k)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(batch)], "item int, item_id long")
        named = hits.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
        found = named if found is None else found.union(named)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _passes(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Items with their distinct terms, in lists of about PASS_BYTES."""
    batch, size = [], 0
    for row in items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")).toLocalIterator():
        found = list(dict.fromkeys(terms(row["text"])))
        if found:
            batch.append((row["item_id"], found))
            size += sum(map(len, found))
        if size > PASS_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def benchmark_passages_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to review what a corpus has of a benchmark."""
    return search_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))
