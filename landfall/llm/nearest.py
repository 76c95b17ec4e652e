"""Exact search for the vectors with the largest inner products, by distances to pivots.

Vectors get one more component that brings them all to one length; a larger inner product with a
query is then a smaller distance. Every vector belongs to its nearest pivot, and a pivot's vectors
lie sorted by distance in chunks, its annuli. A query first looks at the innermost annulus of
its own pivot. Its k-th score so far bounds how far a better vector can be, and by the
triangle inequality only annuli within that bound of the query's distance to their pivot can hold
one. Those are searched in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.frames import settled

#: Pivots, drawn by a hash of the keys; every vector is indexed whatever their number.
PIVOTS = 48
#: Vectors of an annulus chunk, and queries that are answered at one time.
CHUNK = 1024
QUERIES = 256

_CHUNK = "cell int, low double, high double, ids binary, vectors binary"


class _Space:
    """The pivots and the length that all vectors are brought to."""

    def __init__(self, pivots: np.ndarray, square: float):
        self.pivots, self.square = pivots, square
        self.squares = (pivots**2).sum(axis=1)
        self.rest = np.sqrt(np.maximum(square - self.squares, 0))

    def distances(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """To each pivot; stored vectors are lengthened, queries aren't."""
        squares = (vectors**2).sum(axis=1)
        rest = np.sqrt(np.maximum(self.square - squares, 0)) if stored else np.zeros(len(vectors))
        both = squares + rest**2
        cross = vectors @ self.pivots.T + rest[:, None] * self.rest
        return np.sqrt(np.maximum(both[:, None] + self.squares + self.rest**2 - 2 * cross, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _placed(space: _Space, stored: bool):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            if len(t):
                far = space.distances(_matrix(t["v"]), stored)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*t.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(far)), cell])],
                                                 [*t.schema.names, "cell", "far"])
    return run


def _packed(size: int, extra: tuple[str, ...] = ()):
    """Chunks of consecutive rows of one cell, at most size each."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            cells = t["cell"].to_numpy()
            for part in np.split(np.arange(len(t)), np.flatnonzero(np.diff(cells)) + 1):
                for i in range(0, len(part), size):
                    own = t.slice(part[i], min(size, len(part) - i))
                    far = own["far"].to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [own["cell"].slice(0, 1), pa.array([far.min()]), pa.array([far.max()]), pa.array([own["id"].to_numpy().tobytes()]),
                         pa.array([_matrix(own["v"]).tobytes()]), *(pa.array([own[c].to_numpy(zero_copy_only=False).astype(np.float64).tobytes()]) for c in extra)],
                        ["cell", "low", "high", "ids", "vectors", *extra])
    return run


def _reach(space: _Space, dims: int):
    """For each chunk of queries and each pivot, the distances at which better vectors may lie."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for r in range(len(t)):
                vectors = np.frombuffer(t["vectors"][r].as_py()).reshape(-1, dims)
                least = np.frombuffer(t["least"][r].as_py())
                far = space.distances(vectors, stored=False)
                # |q - x|^2 = |q|^2 + square - 2 q.x; a query without k finds yet has no bound.
                # Rounding can move a distance by a small share of the common length.
                slack = 1e-6 * (1 + np.sqrt(space.square))
                bound = np.sqrt(np.maximum((vectors**2).sum(axis=1) + space.square - 2 * np.where(np.isnan(least), -np.inf, least), 0)) + slack
                n = far.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n, dtype=np.int32)), pa.array((far - bound[:, None]).min(axis=0)), pa.array((far + bound[:, None]).max(axis=0)),
                     pa.array([t["ids"][r].as_py()] * n), pa.array([t["vectors"][r].as_py()] * n)], ["cell", "from", "to", "q_ids", "q_vectors"])
    return run


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where they hold them, else in Python's integers, and those beyond
    64 bits as the largest such number of their sign."""
    if np.sqrt((queries**2).sum(axis=1).max() * (vectors**2).sum(axis=1).max()) < 2**53:
        return queries @ vectors.T
    whole = lambda m: np.array([int(x) for x in m.ravel()], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -(2**63) + 1, 2**63 - 1)


def _best(k: int, dims: int):
    """The k best vectors of a chunk for each query beside it."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for q_ids, queries, ids, vectors in zip(*(t[c].to_pylist() for c in ("q_ids", "q_vectors", "ids", "vectors"))):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                scores = _products(np.frombuffer(queries).reshape(-1, dims), np.frombuffer(vectors).reshape(-1, dims)).astype(np.int64)
                # A query's own vector comes last, below every score.
                scores[q_ids[:, None] == ids] = np.iinfo(np.int64).min
                order = np.lexsort((np.broadcast_to(ids, scores.shape), ~scores), axis=1)[:, :k]
                found = np.take_along_axis(scores, order, axis=1)
                row, column = np.nonzero(found > np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[row]), pa.array(ids[order[row, column]]), pa.array(found[row, column])],
                    ["query_id", "id", "score"])
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): for each query the k other vectors with the largest inner
    products of components floor(scale * x), ties to smaller keys.

    Keys are integers. Rows with a null key, a null vector or a null or non-finite component take
    no part, neither as query nor as find; shorter vectors count as filled up with zeros. A query
    with fewer others gets them all; repeated keys are never found for each other. Scores beyond 64 bits
    are given as the largest such number of their sign.
    """
    usable = F.col(vector).isNotNull() & F.col(key).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("q"), F.transform(
        vector, lambda x: F.when(F.abs(x.cast("double")) * scale < 2**53, F.floor(x.cast("double") * scale).cast("double"))
        .otherwise(x.cast("double") * scale)).alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.agg(F.max(F.size("v")).alias("dims"), F.max(square).alias("square")).first()
    schema = f"query_id long, rank int, {key} long, score long"
    if not size.dims:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size.dims) - F.size("v"))))
    pivots = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    space = _Space(np.array([r.v for r in pivots]), size.square)

    def chunks(df: DataFrame, most: int, extra: tuple[str, ...] = ()) -> DataFrame:
        # The key is in the order, so that many equal vectors are spread over tasks too.
        placed = df.repartitionByRange("cell", "far", "id").sortWithinPartitions("cell", "far", "id")
        return placed.mapInArrow(_packed(most, extra), _CHUNK + "".join(f", {c} binary" for c in extra))

    found = "query_id long, id long, score long"
    index = settled(chunks(rows.drop("q").mapInArrow(_placed(space, True), "id long, v array<double>, cell int, far double"), CHUNK))
    queries = settled(rows.where("q").drop("q").mapInArrow(_placed(space, False), "id long, v array<double>, cell int, far double"))
    near = chunks(queries, QUERIES).select("cell", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # One annulus per pivot gives a first bound: stored vectors and queries lie at different
    # distances, so the innermost one is as good as any.
    inner = index.groupBy("cell").agg(F.min_by(F.struct("ids", "vectors"), "low").alias("c"))
    first = _ranked(near.join(inner, "cell").select("q_ids", "q_vectors", "c.ids", "c.vectors")
                    .mapInArrow(_best(k, size.dims), found), k)
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
    asked = queries.join(bounds, queries["id"] == bounds["query_id"], "left").drop("query_id")
    reach = chunks(asked, QUERIES, ("least",)).mapInArrow(
        _reach(space, size.dims), "cell int, `from` double, `to` double, q_ids binary, q_vectors binary")
    pairs = reach.join(index, (reach["cell"] == index["cell"]) & (index["high"] >= reach["from"]) & (index["low"] <= reach["to"]))
    best = _ranked(pairs.select("q_ids", "q_vectors", "ids", "vectors").mapInArrow(_best(k, size.dims), found), k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
