"""Exact k-means over integer vectors, with the inner products of vectors and centroids kept between rounds.

After a round most components of most centroids have moved little or not at all. Each vector keeps its
inner products with all centroids, and a round adds what the moved components change in them. All
numbers are integers, so the products stay exact however many rounds they go through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.frames import scratch, staged, table

#: Components are multiples of one part in SCALE, rounded down.
SCALE = 256
#: Larger components could give distances beyond 64 bits.
LARGEST = 1 << 19
PRODUCTS = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def _vectors(embeddings: DataFrame, dims: int, vec_id: str, embedding: str) -> DataFrame:
    """vec_id, vector: integer vectors of all usable rows."""
    usable = (F.size("x") == dims) & F.forall("x", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c))
    rows = embeddings.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"))
    return rows.where(usable).select("vec_id", F.transform("x", lambda c: F.floor(c * SCALE).cast("int")).alias("vector"))


def _seeds(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _assigned(vectors: DataFrame, moved: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """vectors with their inner products after the centroids moved by `moved`, their nearest centroid and its squared distance."""
    squares = (centroids * centroids).sum(1)
    changes = [(c, np.flatnonzero(row), row[np.flatnonzero(row)]) for c, row in enumerate(moved) if row.any()]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.int64)
                products = np.stack(batch["products"]) if "products" in batch else np.zeros((len(x), len(centroids)), np.int64)
                for c, at, by in changes:
                    products[:, c] += x[:, at] @ by
                gap = squares - 2 * products
                cluster = gap.argmin(1)  # the first of equal ones
                distance = (x * x).sum(1) + gap[np.arange(len(x)), cluster]
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "vector": list(x), "products": list(products), "cluster": cluster, "distance": distance})

    return vectors.mapInPandas(assign, PRODUCTS)


def _sums(assigned: DataFrame, dims: int) -> dict[int, tuple[int, list[int]]]:
    """For each cluster the number of its vectors and the sums of their components: a row for each centroid."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                clusters, at = np.unique(batch["cluster"], return_inverse=True)
                total = np.zeros((len(clusters), dims), np.int64)
                np.add.at(total, at, np.stack(batch["vector"]))
                yield pd.DataFrame({"cluster": clusters, "n": np.bincount(at), "total": list(total)})

    parts = assigned.select("cluster", "vector").mapInPandas(add, "cluster int, n long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(dims)])
    return {r["cluster"]: (r["n"], [int(x) for x in r["total"]]) for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect()}


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: str = "2", vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id, vector, cluster, distance, cluster_inertia, inertia, centroid: every usable row with its cluster.

    The k vectors whose ids have the smallest digests are the first centroids; rows with one id rank by
    their vectors. A round assigns all vectors to their nearest centroid, of equally near ones the
    first, and moves each centroid with vectors to their mean, rounded down. After the last round vectors
    are assigned once more. `distance` is squared; `cluster_inertia` and `inertia` are its sums over the
    cluster and over all. Rows take no part if their vector is null, has not `dims` components, or
    holds one that is null, not finite or beyond LARGEST. With fewer than k vectors each is a centroid.
    """
    spark = embeddings.sparkSession
    with scratch(spark) as write:
        vectors = write(_vectors(embeddings, dims, vec_id, embedding), "vectors")
        centroids = _seeds(vectors, k, seed).reshape(-1, dims)
        assigned = write(_assigned(vectors, centroids, centroids), "products")
        for _ in range(rounds):
            before, centroids = centroids, centroids.copy()
            for c, (n, total) in _sums(assigned, dims).items():
                centroids[c] = [x // n for x in total]
            if (before == centroids).all():
                break
            assigned = write(_assigned(assigned, centroids - before, centroids), "products")
        final = staged(assigned.drop("products"), "clusters")
    inertia = {r["cluster"]: r["s"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}  # a row for each centroid
    rows = [(c, s, sum(inertia.values()), centroids[c].tolist()) for c, s in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(clusters), "cluster").select("vec_id", "vector", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's cluster of 40, with distances and the digest of its centroid."""
    found = cluster_vectors(table(spark, base, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
