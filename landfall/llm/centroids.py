"""Lloyd's clustering with vectors and centroids split by dimension, in exact whole numbers.

Vectors are stored in chunks of rows, each cut into blocks of a few dimensions, its shards. A task
holds blocks and only the matching slices of the centroids. It computes each vector's exact partial
distances to all centroids; summing a chunk's partial distances over its shards gives the distances,
and their smallest the vector's cluster. The clusters go back to the shards, which each average their
own slice of the centroids. Blocks are shuffled once and stay where they are for all rounds.
What goes through the driver is the centroids alone.
"""

from __future__ import annotations

import hashlib
import operator
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import settled

#: Vectors of a chunk, and dimensions of a shard.
CHUNK = 4096
WIDTH = 32

_EXACT_FLOAT = 2**53


def whole(values: np.ndarray) -> np.ndarray:
    """Whole doubles as integers of the smallest fitting type, beyond 64 bits as Python's own."""
    most = np.abs(values).max(initial=0)
    if most >= 2**62:
        return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)
    return values.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    most = max(int(np.abs(vectors.astype(object) if vectors.dtype == object else vectors.astype(np.int64)).max(initial=0)),
               int(np.abs(centroids).max(initial=0)))
    if 4 * most**2 * vectors.shape[1] >= _EXACT_FLOAT:
        both = vectors.astype(object), centroids.astype(object)
        return np.stack([((both[0] - c) ** 2).sum(axis=1) for c in both[1]], axis=1)
    x, c = vectors.astype(np.float64), centroids.astype(np.float64)
    return ((x**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * (x @ c.T)).astype(np.int64)


def sums(vectors: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Exact sums of the vectors of each cluster, as Python integers."""
    if vectors.dtype == object or int(np.abs(vectors.astype(np.int64)).max(initial=0)) * len(vectors) >= _EXACT_FLOAT:
        out = np.full((k, vectors.shape[1]), 0, object)
        np.add.at(out, cluster, vectors.astype(object))
        return out
    return np.stack([np.bincount(cluster, column, k) for column in vectors.T], axis=1).astype(np.int64).astype(object)


def _blocks(scale: int, width: int):
    """Chunks of vectors, cut into shards; shard -1 holds their keys."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for t in tables:
            for i in range(0, len(t), CHUNK):
                part = t.slice(i, CHUNK)
                values = whole(np.floor(np.stack(part["v"].to_numpy(zero_copy_only=False)) * scale))
                shards = [part["id"].to_pylist(), *(values[:, j : j + width].copy() for j in range(0, values.shape[1], width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(shards), pa.int64()), pa.array(range(-1, len(shards) - 1), pa.int32()),
                     pa.array([pickle.dumps(s) for s in shards], pa.binary())], ["chunk", "shard", "block"])
                number += 1
    return run


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cluster, the smallest of equally near ones, and its distance."""
    cluster = distances.argmin(axis=1)
    return cluster.astype(np.int32), distances[np.arange(len(cluster)), cluster]


def _rows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in tables:
        for chunk in t["found"].to_pylist():
            keys, cluster, distance = pickle.loads(chunk)
            distance = [int(d) if d < 2**63 else None for d in distance]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(cluster), pa.array(distance, pa.int64())],
                                             ["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, dims: int = 64, salt: str = "2:",
                    key: str = "vec_id", vector: str = "embedding", width: int = WIDTH) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    Components x become floor(scale * x). Only vectors with exactly dims components, none null or
    non-finite, take part. The first centroids are the k vectors whose keys have the smallest SHA-256
    behind the salt, null keys last; fewer vectors give fewer centroids. In each round every vector
    joins its nearest centroid (squared distance, ties to the smaller number), then centroids with
    vectors become their componentwise floored mean. Keys are integers; rows that repeat one count
    each. Distances and sums beyond 64 bits are null. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    order = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    schema = f"{key} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = whole(np.floor(np.array([r.v for r in first]) * scale)).astype(object)
    k = len(centroids)

    stored = settled(rows.mapInArrow(_blocks(scale, width), "chunk long, shard int, block binary"))
    parts = max(spark.sparkContext.defaultParallelism, stored.count() // 64)
    pairs = stored.rdd.map(lambda r: ((r.chunk, r.shard), pickle.loads(r.block)))
    blocks = pairs.filter(lambda b: b[0][1] >= 0).partitionBy(parts)
    shards = range((dims + width - 1) // width)

    def assigned(slices: list[np.ndarray]):
        """(chunk, (clusters, distances)) from the partial distances of its shards."""
        partial = blocks.map(lambda b: (b[0][0], squared_distances(b[1], slices[b[0][1]])))
        return partial.reduceByKey(operator.add, parts).mapValues(_nearest)

    slices = [centroids[:, s * width : (s + 1) * width] for s in shards]
    for _ in range(rounds):
        back = assigned(slices).flatMap(lambda c: [((c[0], s), c[1][0]) for s in shards]).partitionBy(parts)
        added = blocks.join(back, parts).map(lambda b: (b[0][1], (sums(*b[1], k), np.bincount(b[1][1], minlength=k))))
        totals = added.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), len(shards))

        def mean(total, old):
            full = total[1] > 0
            return np.where(full[:, None], total[0] // np.where(full, total[1], 1).astype(object)[:, None], old)

        old = slices
        slices = [s for _, s in sorted(totals.map(lambda t: (t[0], mean(t[1], old[t[0]]))).collect(), key=lambda s: s[0])]

    names = pairs.filter(lambda b: b[0][1] < 0).map(lambda b: (b[0][0], b[1])).partitionBy(parts)
    found = names.join(assigned(slices), parts).map(lambda c: (bytearray(pickle.dumps((c[1][0], *c[1][1]))),))
    found = settled(spark.createDataFrame(found, "found binary").mapInArrow(_rows, "id long, cluster int, distance long"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in np.concatenate(slices, axis=1)]
    # One row a cluster, so at most k; a sum is null if one of its distances is.
    whole_sum = F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)")))
    own = {r.cluster: r.own for r in found.groupBy("cluster").agg(whole_sum.alias("own")).collect()}
    fits = lambda parts: int(sum(parts)) if None not in parts and sum(parts) < 2**63 else None
    inertia = [(c, fits([own[c]]), fits(list(own.values())), digests[c]) for c in own]
    inertia = spark.createDataFrame(inertia, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
