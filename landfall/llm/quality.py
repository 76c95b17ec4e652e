"""Quality of documents by a generalised additive model with pairwise interactions.

A document is described by some shares and lengths of its characters, words and lines. Each feature
has a lookup table over its bins, learned by boosted shallow trees that take the features in turn,
round after round. Then pairs of features whose joint bins still explain errors get tables of their
own in the same way. A score is the sum of a document's table entries, so every part of it can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import widened
from landfall.llm.hashing import hash_runs, runs

#: Labelled documents that the model is fitted to, at most; every document is scored.
SAMPLE = 50_000
#: Bins of a feature alone and in a pair, pairs, rounds, and how much of a tree's answer is taken.
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 6, 300, 0.1

FEATURES = ("log_bytes", "upper", "digits", "marks", "symbols", "doubled", "spaces", "beyond_ascii", "word_bytes", "word_spread",
            "longest_word", "letterless_words", "distinct_words", "distinct_pairs", "line_bytes", "distinct_lines", "end_marks", "capitals")

#: Kinds of bytes: 0 control, 1 lower case, 2 upper case, 3 digit, 4 punctuation of prose, 5 symbol, 6 space, 7 beyond ASCII.
_KIND = np.array([7 if b > 127 else 6 if b in b" \t\n\v\f\r" else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
                  else 4 if b in b".,;:'\"?!()-" else 5 if b > 32 else 0 for b in range(256)], np.uint8)


def describe(text: bytes) -> np.ndarray:
    """The features of one whole text in UTF-8."""
    out = np.zeros(len(FEATURES))
    data = np.frombuffer(text, np.uint8)
    kind = _KIND[data]
    solid = np.append(kind != 6, False)
    starts, stops = runs(solid)
    if not len(starts):
        return out
    share = np.bincount(kind, minlength=8) / len(data)
    letters = share[1] + share[2] + 1e-9
    lengths = stops - starts
    words = hash_runs(data, starts, stops)
    plain = np.append(0, np.cumsum((kind == 1) | (kind == 2) | (kind == 7)))
    line_starts, line_stops = runs(np.append(data != 10, False))
    lines = hash_runs(data, line_starts, line_stops)
    mark = (kind == 4) | (kind == 5)
    pairs = words[1:] * np.uint64(31) + words[:-1]
    out[:] = (np.log(len(data)), share[2] / letters, share[3], share[4], share[5], (mark[1:] & mark[:-1]).mean() if len(data) > 1 else 0,
              share[6], share[7], lengths.mean(), lengths.std(), lengths.max(), (plain[stops] == plain[starts]).mean(),
              len(np.unique(words)) / len(words), len(np.unique(pairs)) / max(len(pairs), 1), np.log((line_stops - line_starts).mean()),
              len(np.unique(lines)) / len(lines), mark[stops - 1].mean(), (kind[starts] == 2).mean())
    return out


@dataclass
class QualityModel:
    """Bin edges and one table of log-odds for each feature and for some pairs of features."""

    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        if self.edges:
            total += sum(t[np.searchsorted(e, x, "right")] for t, e, x in zip(self.tables, self.edges, features.T))
            coarse = [np.searchsorted(e, x, "right") for e, x in zip(self.pair_edges, features.T)]
            total += sum((t[coarse[i], coarse[j]] for (i, j), t in self.pairs.items()), np.zeros(len(features)))
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _steps(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree of up to two cuts over ordered bins: its answer per bin, and its gain."""
    answer, gain = np.zeros(len(slope)), 0.0
    parts = [(0, len(slope))]
    for _ in range(2):
        best = None
        for a, b in parts:
            s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            if b - a < 2:
                continue
            left, right = s[:-1] ** 2 / (w[:-1] + 1), (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
            more = left + right - s[-1] ** 2 / (w[-1] + 1)
            cut = int(more.argmax())
            if more[cut] > 1e-9 and (best is None or more[cut] > best[0]):
                best = more[cut], a, a + cut + 1, b
        if best is None:
            break
        gain += best[0]
        parts.remove((best[1], best[3]))
        parts += [(best[1], best[2]), (best[2], best[3])]
    for a, b in parts:
        answer[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1)
    return answer, float(gain)


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree of one cut in either direction of a table: its answer per cell, and its gain."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = lambda t: np.stack([t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
                                  t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1]])
    if min(slope.shape) < 2:
        return np.zeros(slope.shape), 0.0
    s, w = corners(s), corners(w)
    gain = (s**2 / (w + 1)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = s[:, i, j] / (w[:, i, j] + 1)
    answer = np.empty(slope.shape)
    answer[: i + 1, : j + 1], answer[: i + 1, j + 1 :], answer[i + 1 :, : j + 1], answer[i + 1 :, j + 1 :] = value
    return answer, float(gain[i, j])


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> QualityModel:
    """Fits the tables to 0/1 labels. With labels of one kind only, every text gets their share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    model.edges = [_edges(x, BINS) for x in features.T]
    model.pair_edges = [_edges(x, PAIR_BINS) for x in features.T]
    fine = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, features.T)]
    coarse = [np.searchsorted(e, x, "right") for e, x in zip(model.pair_edges, features.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.bias)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for own, table in zip(fine, model.tables):
            slope, weight = errors()
            answer, _ = _steps(np.bincount(own, slope, len(table)), np.bincount(own, weight, len(table)))
            table += RATE * answer
            total += RATE * answer[own]

    cells = {(i, j): coarse[i] * (len(model.pair_edges[j]) + 1) + coarse[j] for i, j in combinations(range(len(fine)), 2)}
    shape = {(i, j): (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1) for i, j in cells}

    def tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        size = shape[pair][0] * shape[pair][1]
        return _quarters(*(np.bincount(cells[pair], e, size).reshape(shape[pair]) for e in errors()))

    for pair in sorted(cells, key=lambda c: -tree(c)[1])[:pairs]:
        model.pairs[pair] = np.zeros(shape[pair])
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            answer, _ = tree(pair)
            table += RATE * answer
            total += RATE * answer.ravel()[cells[pair]]
    return model


def _described(place: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            found = [describe(x or b"").tolist() for x in t.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([t["_y"], pa.array(found, pa.list_(pa.float64()))], ["label", "features"])
    return run


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> QualityModel:
    """Fits a model to at most sample labelled documents, chosen by a hash of their key. Only their
    features leave the executors, never the texts."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_k")).agg(F.max(label).alias("_y"))
    drawn = known.orderBy(F.xxhash64(F.col("_k").cast("string")), "_k").limit(sample)
    rows = documents.select(F.col(key).alias("_k"), F.col(text).cast("binary").alias("_t")).join(F.broadcast(drawn), "_k").select("_t", "_y")
    rows = rows.withColumn("_y", F.col("_y").cast("int")).mapInArrow(_described(0), "label int, features array<double>").toPandas()
    if not len(rows):
        return QualityModel(0.0)
    # A fixed order makes sums, and so the model, the same in every run.
    rows = np.column_stack([rows["label"], np.stack(rows["features"])])
    rows = rows[np.lexsort(rows.T)]
    return fit(rows[:, 1:], rows[:, 0])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Every document with quality, the chance of label 1 (0 to 1); a column of that name is replaced.

    A null text counts as an empty one, and an empty one is scored like any other. Repeated rows score
    alike; an empty table gives an empty one.
    """
    rows = documents.drop("quality")
    place, shared = rows.columns.index(text), documents.sparkSession.sparkContext.broadcast(model)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            if len(t):
                found = np.stack([describe((x or "").encode("utf-8", "surrogatepass")) for x in t.column(place).to_pylist()])
                yield pa.RecordBatch.from_arrays([*t.columns, pa.array(shared.value.score(found))], [*t.schema.names, "quality"])

    return rows.mapInArrow(run, widened(rows, "quality double"))
