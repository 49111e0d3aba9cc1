"""Exact k-means over embeddings that skips most distances.

A vector keeps an upper bound on the distance to its own centroid and a lower bound on the
distance to every other one. Both hold for the centroids of the round in which its distances
were last computed. All earlier centroids are retained, so a later round loosens the bounds by
how far a centroid has come from there in a straight line. Adding up its moves round by round
would loosen them more. Where the bounds still part, the vector stays; elsewhere all distances
are computed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.common import stored, table

#: Components are limited to this after scaling, so that squared distances fit 64 bits.
LIMIT = 1 << 27

#: Bounds must part by more than the rounding error of a distance.
MARGIN = 1e-9

STATE = "vec_id long, vector array<int>, cluster int, near double, far double, since int, scans int"


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, exact in 64-bit integers."""
    norms = [np.einsum("ij,ij->i", x, x) for x in (vectors, centroids)]
    return norms[0][:, None] - 2 * (vectors @ centroids.T) + norms[1]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each past round and centroid: how far it has come since, and the greatest such
    distance of any other centroid."""
    moved = np.sqrt(np.array([((history[-1] - old) ** 2).sum(axis=1) for old in history], dtype=np.float64))
    others = np.zeros_like(moved)
    for j in range(moved.shape[1]):
        others[:, j] = np.delete(moved, j, axis=1).max(axis=1, initial=0)
    return moved, others


def assigner(history: list[np.ndarray]) -> Callable:
    """Assigns batches of ``STATE`` rows to the newest centroids of ``history``."""
    now, size = len(history) - 1, history[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved, others = displacements(history)
        for batch in batches:
            vectors = matrix(batch["vector"], size)
            cluster, near, far, since, scans = (
                batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "near", "far", "since", "scans"))
            known = since >= 0
            upper, lower = near + moved[since, cluster], far - others[since, cluster]
            again = np.flatnonzero(~(known & (upper * (1 + MARGIN) < lower * (1 - MARGIN))))
            found = distances(vectors[again], history[-1])
            cluster[again] = best = found.argmin(axis=1)
            root = np.sqrt(found.astype(np.float64))
            near[again] = root[np.arange(len(again)), best]
            root[np.arange(len(again)), best] = np.inf
            far[again], since[again] = root.min(axis=1), now
            scans[again] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], *map(pa.array, (cluster, near, far, since, scans))], schema=batch.schema)

    return run


def summer(k: int, size: int) -> Callable:
    """The sum and number of the vectors in each cluster, one row a cluster from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch["vector"], size), batch["cluster"].to_numpy()
            for j in np.unique(cluster):
                sums[j] += vectors[cluster == j].sum(axis=0)
            count += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(k), pa.int32()), "sums": list(sums), "n": count})

    return run


def moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    k, size = centroids.shape
    parts = assigned.select("cluster", "vector").mapInArrow(summer(k, size), "cluster int, sums array<long>, n long")
    sums = parts.where("n > 0").select("cluster", "n", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in sums.collect():  # one number for each component of a centroid
        moved[r["cluster"], r["at"]] = r["sum"] // r["n"]
    return moved


def own_distance(centroids: np.ndarray) -> Callable:
    """The exact squared distance of each vector to its own centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch["vector"], centroids.shape[1]) - centroids[batch["cluster"].to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["cluster"], batch["scans"], pa.array(np.einsum("ij,ij->i", apart, apart))],
                names=["vec_id", "cluster", "scans", "distance"])

    return run


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256, scans) for the rows
    of ``vectors`` (vec_id, embedding) with exactly ``size`` finite components.

    Each component x becomes the integer floor(scale * x). The first centroids are the ``k``
    vectors with the smallest SHA-256 of "seed:vec_id". In each round every vector joins the
    nearest centroid, the one with the smaller number in a tie, and centroids move to the floor
    of their mean; after the last round vectors are assigned once more. ``distance`` is squared,
    ``scans`` tells how often all distances of a vector were computed.

    Rows with a NULL or another number of components, and those with NULL, NaN or infinite ones,
    are left out. Repeated rows count each. Fewer than ``k`` vectors make fewer clusters, and
    none give an empty result. Scaled components beyond 2^27 are taken as 2^27.
    """
    whole = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    state = vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"), F.lit(0).alias("cluster"), F.lit(0.0).alias("near"),
        F.lit(0.0).alias("far"), F.lit(-1).alias("since"), F.lit(0).alias("scans"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = state.select("vector", name.alias("name")).orderBy("name", "vector").limit(k).collect()
    history = [np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, size)]
    if not first:
        history = [np.zeros((1, size), dtype=np.int64)]
    for at in range(rounds + 1):
        state = stored(state.mapInArrow(assigner(history), STATE), f"clusters-{at}")
        if at < rounds:
            history.append(moved_centroids(state, history[-1]))
    found = stored(state.mapInArrow(own_distance(history[-1]), "vec_id long, cluster int, scans int, distance long"), "distances")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    clusters = found.sparkSession.createDataFrame(
        [(j, inertia.get(j, 0), sum(inertia.values()), n) for j, n in enumerate(names)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "scans")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return clustered(table(spark, root, "embeddings"))
