"""Clustering in whole numbers equals a plain version on small rows."""

import hashlib
import random

from landfall.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, inertia string"


def plain(rows, k, rounds, scale=256):
    """Every vector against every centroid, in Python's integers."""
    whole = [(i, [int(x * scale // 1) for x in v]) for i, v in rows]
    digest = lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (r[0] is None, r[0] is not None and digest(r[0]), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for _, v in whole]
        for c in set(own):
            members = [v for (_, v), o in zip(whole, own) if o == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, nearest(v), far(v, centroids[nearest(v)])) for i, v in whole]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, sum(e for _, o, e in found if o == c), sum(e for *_, e in found), sha[c]) for i, c, d in found), key=str)


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4, 0.3) for _ in range(7)]) for i in range(150)]
    # Repeated rows and ids, equal vectors, a null id, and components whose squares exceed doubles.
    rows += [rows[0], (1, rows[9][1]), (900, rows[5][1]), (None, rows[7][1]), (901, [3e7] * 7), (902, [-2e6] * 7)]
    unfit = [(950, None), (951, []), (952, [1.0] * 6), (953, [1.0] * 6 + [None]), (954, [float("nan")] * 7), (955, [float("inf")] * 7)]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + unfit], SCHEMA).repartition(5)
    got = cluster_vectors(frame, k=6, rounds=3, dims=7, width=3).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 6, 3)


def test_fewer_vectors_than_clusters_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25], "", ""), (2, [0.0, 1.0], "", "")], SCHEMA)
    assert {(r.vec_id, r.distance) for r in cluster_vectors(frame, dims=2).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(frame, dims=3).count() == 0


def test_distances_beyond_a_long_are_null(spark):
    frame = spark.createDataFrame([(1, [1e30], "", ""), (2, [-1e30], "", "")], SCHEMA)
    got = cluster_vectors(frame, k=1, rounds=1, dims=1).collect()
    assert [(r.distance, r.inertia) for r in got] == [(None, None)] * 2
