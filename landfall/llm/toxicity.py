"""Toxicity of documents by multiple-instance learning.

Only whole documents have labels. Each sentence has a score of its own, a logistic one over its
words and their beginnings; a document is toxic if any sentence is (noisy-or). Fitting the document
scores to the labels teaches the sentence scores, which then tell where a text offends. Sentences
without a telling word have no part in this, and weakly telling ones only where there are more of them
than in clean texts, so that a long harmless text doesn't add up to a toxic one.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import widened

#: Labelled documents that the model is fitted to, at most; every document is scored.
SAMPLE = 4000
STEPS = 1000
#: Beginnings of words that count as features, in letters.
BEGINNINGS = (4, 5, 6, 7)

#: Words of a sentence at most: a text without sentence ends is cut into pieces of this length.
LONGEST = 80

_ENDS = ".!?\\n\u3002\uff01\uff1f\u2026\u0964\u061f\u06d4"
_PIECES = re.compile(rf"[^\W\d_]+|[{_ENDS}]")
_SENTENCE = re.compile(rf"[^{_ENDS}]+[{_ENDS}]?")
_STOPS = frozenset(_ENDS.replace("\\n", "\n"))


def features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _numbered(ends: np.ndarray) -> np.ndarray:
    """Each word's sentence, given which pieces are sentence ends."""
    place = np.arange(len(ends))
    since = place - np.maximum.accumulate(np.where(ends, place, -1)) - 1
    return np.cumsum(ends | ((since > 0) & (since % LONGEST == 0)))


class ToxicityModel:
    """Weights of words and beginnings of words; a sentence's logit is their sum and a bias. A
    sentence in which no word has a weight is harmless for certain. The background is what a word of a
    clean text adds to the document on average, in log chances."""

    def __init__(self, weights: dict[str, float], bias: float, background: float = 0.0):
        self.weights, self.bias, self.background, self._words = weights, bias, background, {}

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "background": self.background, "_words": {}}

    def _weight(self, word: str) -> float:
        known = self._words.get(word)
        if known is None:
            if len(self._words) > 300_000:
                self._words.clear()
            known = np.nan if word in _STOPS else sum(self.weights.get(f, 0.0) for f in features(word))
            self._words[word] = known
        return known

    def sentences(self, text: str) -> tuple[np.ndarray, int]:
        """The chances of the sentences that hold a telling word, and the number of all words. A
        word counts once in its sentence."""
        words = _PIECES.findall(text.lower())
        known = self._words
        values = np.array([known[w] if w in known else self._weight(w) for w in words])
        telling = np.flatnonzero(np.nan_to_num(values))
        ends = np.isnan(values)
        count = len(ends) - int(ends.sum())
        if not len(telling):
            return np.zeros(0), count
        once = {(p, words[i]): i for p, i in zip(_numbered(ends)[telling].tolist(), telling.tolist())}
        number = np.unique([p for p, _ in once], return_inverse=True)[1]
        return 1 / (1 + np.exp(-np.bincount(number, values[list(once.values())]) - self.bias)), count

    def score(self, text: str) -> float:
        """Noisy-or over the offending sentences, and over the others as far as they add up to more
        than those of a clean text as long."""
        chance, count = self.sentences(text)
        offending = chance >= 0.5
        rest = max(0.0, -np.log1p(-chance[~offending]).sum() - 2 * self.background * count)
        return float(1 - np.prod(1 - chance[offending]) * np.exp(-rest))

    def offending(self, text: str, least: float = 0.5) -> list[tuple[int, int]]:
        """Where the sentences lie whose own score is least or more."""
        return [m.span() for m in _SENTENCE.finditer(text) if self.score(m[0]) >= least]


def _telling(texts: list[str], labels: list[int]) -> set[str]:
    """Features that toxic texts hold more often than chance explains: the likelihood ratio of the
    two shares outweighs the number of features tried. Otherwise the many rare words of a toxic
    text would take the blame of the few that offend."""
    toxic, clean = Counter(), Counter()
    of = lambda text: {f for w in set(_PIECES.findall(text.lower())) for f in features(w)}
    for text, label in zip(texts, labels):
        if label:
            toxic.update(of(text))
    for text, label in zip(texts, labels):
        if not label:
            clean.update(of(text) & toxic.keys())
    names, base = list(toxic), sum(labels) / len(labels)
    hits = np.array([toxic[f] for f in names], float)
    misses = np.array([clean[f] for f in names], float)
    share = hits / (hits + misses)
    ratio = hits * np.log(share / base) + misses * np.log(np.maximum(1 - share, 1e-12) / (1 - base))
    return {f for f, s, r in zip(names, share, ratio) if s > base and r > math.log(len(names))}


def fit(texts: list[str], labels: list[int], steps: int = STEPS, penalty: float = 1e-5) -> ToxicityModel:
    """Fits sentence scores to document labels, by the features that tell toxic texts from others."""
    if len(set(labels)) < 2:
        return ToxicityModel({}, -20.0)
    names = {f: i for i, f in enumerate(sorted(_telling(texts, labels)))}
    feature, sentence, owner, known = array("i"), array("i"), array("i"), {}
    for d, text in enumerate(texts):
        words = _PIECES.findall(text.lower())
        part, last = _numbered(np.array([w in _STOPS for w in words], bool)).tolist(), None
        for p, w in dict.fromkeys(zip(part, words)):
            if w not in known:
                known[w] = [] if w in _STOPS else [names[f] for f in features(w) if f in names]
            if known[w]:
                if p != last:
                    owner.append(d)
                    last = p
                feature.extend(known[w])
                sentence.extend([len(owner) - 1] * len(known[w]))
    feature, sentence, owner = (np.array(x, np.int64) for x in (feature, sentence, owner))
    labels = np.array(labels, float)

    theta, bias = np.zeros(len(names)), -5.0
    mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(sentence, theta[feature], len(owner)) + bias
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels))
        chance = np.clip(1 - np.exp(clean), 1e-9, 1)
        # d loss / d logit of a sentence: p for a clean text, -p (1 - P) / P for a toxic one.
        pull = np.where(labels == 1, -(1 - chance) / chance, 1.0) / len(labels)
        slope = p * pull[owner]
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)) + penalty * theta, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta, bias = theta - move[:-1], bias - move[-1]
    model = ToxicityModel({f: float(theta[i]) for f, i in names.items()}, float(bias))
    clean = [model.sentences(text) for text, label in zip(texts, labels) if not label]
    model.background = float(sum(-np.log1p(-c[c < 0.5]).sum() for c, _ in clean) / max(1, sum(n for _, n in clean)))
    return model


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> ToxicityModel:
    """Fits a model to at most sample labelled documents, chosen by a hash of their key."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_k")).agg(F.max(label).alias("_y"))
    keys = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("_k")).distinct().join(known, "_k")
    # The sample is drawn from keys alone: a sort that carried the texts would gather too many.
    drawn = keys.orderBy(F.xxhash64(F.col("_k").cast("string")), "_k").limit(sample)
    rows = (documents.where(F.col(text).isNotNull()).select(F.col(key).alias("_k"), F.col(text).alias("_t"))
            .join(F.broadcast(drawn), "_k").select("_k", "_t", "_y").toLocalIterator())
    rows = sorted(rows)
    return fit([r["_t"] for r in rows], [int(r["_y"]) for r in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every document with toxicity (0 to 1) and toxic_spans, where its offending sentences lie
    (start, end; only searched if toxicity is 0.5 or more). Columns of these names are replaced.

    Null and empty texts have no sentence and score 0. Repeated rows score alike; an empty table
    gives an empty one.
    """
    rows = documents.drop("toxicity", "toxic_spans")
    place, shared = rows.columns.index(text), documents.sparkSession.sparkContext.broadcast(model)

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for t in tables:
            texts = t.column(place).to_pylist()
            scores = [own.score(x) if x else 0.0 for x in texts]
            spans = [[{"start": a, "end": b} for a, b in own.offending(x)] if s >= 0.5 else [] for x, s in zip(texts, scores)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*t.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             [*t.schema.names, "toxicity", "toxic_spans"])

    return rows.mapInArrow(run, widened(rows, "toxicity double, toxic_spans array<struct<start:int,end:int>>"))
