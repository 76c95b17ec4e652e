"""The quality model finds planted faults in held-out texts, and odd rows have their defined score."""

import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import quality

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rit", "va", "pel", "dos", "m", "gu")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + "."


def sample(n, seed):
    """Made-up texts: good prose, shouted prose and prose littered with symbols."""
    rng = random.Random(seed)
    kinds = [(1, lambda t: t), (1, lambda t: t.capitalize()), (0, str.upper), (0, lambda t: t.replace(" ", " #$ "))]
    return [(i, kind(prose(rng.randrange(5, 200), seed + i)), label) for i, (label, kind) in enumerate(rng.choice(kinds) for _ in range(n))]


def test_held_out_texts_are_told_apart(spark):
    rows, other = sample(400, 1), sample(200, 50_000)
    frame = lambda r: spark.createDataFrame(r, "doc_id long, text string, quality int")
    model = quality.train(frame(rows).drop("quality"), frame(rows).drop("text"))
    scored = quality.score_quality(frame(other).withColumnRenamed("quality", "label"), model).collect()
    assert np.mean([(r.quality >= 0.5) == r.label for r in scored]) > 0.97


def test_an_interaction_is_learned():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality.fit(features[:2000], labels[:2000], rounds=60, pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.9


def test_odd_rows(spark):
    texts = [None, "", " \n", "word", "word", prose(50_000, 1)]
    frame = spark.createDataFrame([(None, t, "x", "y") for t in texts], "doc_id long, text string, quality string, label string")
    one_kind = quality.train(frame.withColumn("doc_id", F.lit(1)), spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    scores = [r.quality for r in quality.score_quality(frame, one_kind).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[3] == scores[4]
    assert quality.score_quality(frame.limit(0), one_kind).count() == 0
    unlabelled = quality.train(frame, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality for r in quality.score_quality(frame, unlabelled).collect()} == {0.5}
