"""Nearest neighbours by inner product, through partitions learned from a neighbour graph.

A sample's neighbour graph is cut into balanced parts that keep neighbours together. A small classifier
learns the parts, files every vector under its most probable one, and sends each query to as many
parts as its own doubt asks for. There all vectors are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType, IntegerType

from pagewright.llm.frames import staged, table

#: The index is learned from this many vectors at most; every vector is then filed and searched.
SAMPLE = 8192
#: Parts at most, and sampled vectors that each needs, lest the classifier learns them by heart.
PARTS, PART_SAMPLE = 32, 256
#: A query visits its most probable parts until their probabilities sum to this.
MASS = 0.985
#: Vectors that one task scores against the queries of their part.
BLOCK = 16_384


def neighbour_graph(x: np.ndarray, k: int = 16) -> np.ndarray:
    """The k nearest rows of each row, in blocks."""
    k = min(k, len(x) - 1)
    found = []
    for a in range(0, len(x), 1024):
        scores = x[a : a + 1024] @ x.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.empty((len(scores), 0), int))
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each node: again and again, each moves to where most neighbours are, less if it is full."""
    n = len(graph)
    part = np.random.default_rng(0).permutation(n) % parts
    size, room = np.bincount(part, minlength=parts).astype(float), 1.1 * n / parts
    back: list[list[int]] = [[] for _ in range(n)]
    for node, near in enumerate(graph.tolist()):
        for other in near:
            back[other].append(node)
    around = [np.array([*near, *back[node]], int) for node, near in enumerate(graph.tolist())]
    for _ in range(rounds):
        for node in range(n):
            size[part[node]] -= 1
            part[node] = np.argmax((np.bincount(part[around[node]], minlength=parts) + 0.01) * (1 - size / room))
            size[part[node]] += 1
    return part


def train_router(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax regression from vector to part, the last row being the bias."""
    inputs = np.column_stack([x, np.ones(len(x))])
    truth = np.eye(parts)[part]
    weights, mean, square = np.zeros((inputs.shape[1], parts)), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = inputs.T @ (_probable(inputs @ weights) - truth) / len(x) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _probable(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _router(weights: np.ndarray, mass: float):
    """UDF: the fewest most probable parts of a vector that hold more than mass; with mass 0, the best one."""

    @pandas_udf(ArrayType(IntegerType()))
    def route(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_list()).astype(float)
        chance = _probable(np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))]) @ weights)
        order = np.argsort(-chance, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        visits = 1 + (before < mass).sum(axis=1)
        return pd.Series([row[:n].astype(np.int32) for row, n in zip(order, visits, strict=True)])

    return route


def nearest(vectors: DataFrame, is_query, k: int = 20, mass: float = MASS, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: for each row where is_query holds, the k best other vectors found.

    Equal scores go to the smaller id. Vectors that are null, empty, zero, or hold a null or a
    non-finite component take no part, nor do those of another length than most. Repeated rows count
    once. Equal vectors are searched as one, and only the k + 1 smallest ids of each are kept, as no
    result can hold more. With no valid vector the result is empty.
    """
    fine = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast(ArrayType(FloatType())).alias("v"), is_query.alias("is_query")).where(fine)
    widths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == widths["n"]).withColumn("key", F.sha2(F.array_join(F.transform("v", lambda x: x.cast("string")), ","), 256))
    rows = staged(rows.dropDuplicates(["key", "id"]), "vectors")
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("n") <= k + 1)
    asked = rows.where("is_query").select("key").distinct().withColumn("asked", F.lit(True))
    distinct = first.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("v").alias("v")).join(asked, "key", "left")

    sample = np.array([r["v"] for r in distinct.orderBy("key").limit(SAMPLE).select("v").collect()], float)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    parts = max(1, min(PARTS, len(sample) // PART_SAMPLE))
    weights = train_router(sample, balanced_parts(neighbour_graph(sample), parts), parts)
    filed = staged(distinct.withColumn("part", _router(weights, 0.0)("v")[0]), "filed")
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # a row for each part
    stored = filed.join(F.broadcast(blocks), "part").select("part", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"), "ids", "v")
    queries = filed.where("asked").select("key", "v", F.explode(_router(weights, mass)("v")).alias("part"))
    queries = queries.join(F.broadcast(blocks), "part").select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "key", "v")
    queries, stored = queries.toDF("part", "block", "key", "v"), stored.toDF("part", "block", "ids", "v")  # columns of their own

    def search(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ask) and len(have):
            x, ids = np.stack(have["v"].to_list()).astype(float), have["ids"].to_list()
            for a in range(0, len(ask), 512):
                scores = np.stack(ask["v"].iloc[a : a + 512].to_list()).astype(float) @ x.T
                for key, row in zip(ask["key"].iloc[a : a + 512], scores, strict=True):
                    # All that tie with the last place stay, for their ids decide.
                    least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else -np.inf
                    best = sorted((-row[i], int(j)) for i in np.flatnonzero(row >= least) for j in ids[i])[: k + 1]
                    found += [(key, j, -score) for score, j in best]
        return pd.DataFrame(found, columns=["key", "id", "score"])

    hits = queries.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInPandas(search, "key string, id long, score double")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    best = hits.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    best = best.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("best"))
    answers = rows.where("is_query").select("key", F.col("id").alias("query_id")).join(best, "key")
    others = F.slice(F.filter("best", lambda hit: hit["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
