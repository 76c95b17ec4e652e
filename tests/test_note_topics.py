"""Keywords, rising words, phrases and the word index, against plain Python over the same notes."""

import math
from collections import Counter, defaultdict

import pytest

from landfall.functions.timeparts import utc_date
from landfall.functions.wordforms import fold_word
from landfall.jobs import note_topics
from landfall.plans.records import note_lines
from landfall.sources.landing import landing
from tests.compare import canon


@pytest.fixture(scope="module")
def notes(spark, data_dir):
    """(file, batch, day, line number, words) of every note line."""
    rows = note_lines(landing(spark, f"{data_dir}/sf0.001")).select("file_id", "batch_id", utc_date("processing_at").alias("day"), "line_no", "value")
    return [(*r[:4], [w for t in r[4].split(" ") if (w := fold_word(t))]) for r in rows.collect()]


def _same(got, want):
    assert want
    assert sorted(tuple(map(canon, r)) for r in got.collect()) == sorted(tuple(map(canon, r)) for r in want)


def test_keywords(spark, data_dir, notes):
    files, held = defaultdict(Counter), Counter()
    for file, _, _, _, words in notes:
        files[file].update(words)
    files = {f: c for f, c in files.items() if c}
    for c in files.values():
        held.update(c.keys())
    want = []
    for f, c in files.items():
        scored = sorted((-round(n * math.log(len(files) / held[w]), 9), w) for w, n in c.items())
        want += [(f, i, w, c[w], held[w], c[w] * math.log(len(files) / held[w])) for i, (_, w) in enumerate(scored[:10], 1)]
    _same(note_topics.note_keywords(spark, f"{data_dir}/sf0.001"), want)


def test_rising_words(spark, data_dir, notes):
    days, before, want = defaultdict(Counter), Counter(), []
    for _, _, day, _, words in notes:
        days[day].update(words)
    for day in sorted(d for d in days if days[d]):
        now = days[day]
        best = sorted((-n / (before[w] + 1), -n, w) for w, n in now.items() if n >= 5)[:20] if before else []
        want += [(day, i, w, now[w], before[w], (now[w] / now.total()) / ((before[w] + 1) / before.total())) for i, (_, _, w) in enumerate(best, 1)]
        before.update(now)
    _same(note_topics.trending_words(spark, f"{data_dir}/sf0.001"), want)


def test_phrases(spark, data_dir, notes):
    pairs = Counter(p for *_, words in notes for p in zip(words, words[1:]))
    first, second, n = Counter(), Counter(), pairs.total()
    for (a, b), c in pairs.items():
        first[a] += c
        second[b] += c
    want = [(a, b, c, first[a], second[b], c * n / (first[a] * second[b])) for (a, b), c in pairs.items()
            if c >= 2 and c * n >= 3 * first[a] * second[b]]
    _same(note_topics.phrases(note_lines(landing(spark, f"{data_dir}/sf0.001")), least=2, lift=3), want)


def test_word_index(spark, data_dir, notes):
    lines, times = defaultdict(set), Counter()
    for file, batch, _, line, words in notes:
        for w in words:
            lines[w, file, batch].add(line)
            times[w, file, batch] += 1
    want = [(*k, times[k], sorted(v)) for k, v in lines.items()]
    _same(note_topics.note_word_index(spark, f"{data_dir}/sf0.001"), want)


def test_word_index_takes_a_batch_twice(spark, tmp_path):
    index = note_topics.WordIndex(spark, str(tmp_path))
    schema = "file_id long, line_no int, value string"
    index.apply(spark.createDataFrame([(1, 1, "Fox, fox"), (1, 2, "  "), (1, 3, "a fox\r")], schema), 0)
    for _ in range(2):
        index.apply(spark.createDataFrame([(2, 1, "the fox")], schema), 1)
    found = index.find("fox").select("file_id", "batch_id", "occurrences", "line_nos")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 3, [1, 3]), (2, 1, 1, [1])]
    assert "PartitionFilters: [isnotnull(shelf" in found._jdf.queryExecution().toString()
