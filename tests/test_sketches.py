"""Approximate jobs against exact answers computed by brute force on the same tables."""

import pytest

from landfall.jobs import note_words, order_time
from landfall.operators.sketches import count_min_sketch, estimate_counts, sketch_shape
from tests.compare import duck

WORDS_SQL = note_words.WORD_COUNT_SQL
LATE_SQL = order_time.LATE_ORDER_RECORDS_SQL


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def exact_words(root):
    return dict(duck(root).execute(WORDS_SQL).fetchall())


def test_distinct_words_within_two_percent(spark, root, exact_words):
    est = note_words.approx_distinct_words(spark, root).first().distinct_words
    assert abs(est - len(exact_words)) <= 0.02 * len(exact_words)
    assert note_words.approx_distinct_words(spark, root).first().distinct_words == est


def test_word_counts_never_under_and_rarely_over(spark, root, exact_words):
    got = {r.word: r.est_count for r in note_words.approx_word_counts(spark, root).collect()}
    n = sum(exact_words.values())
    assert set(got) == set(exact_words)
    assert all(got[w] >= c for w, c in exact_words.items())
    close = sum(1 for w, c in exact_words.items() if got[w] <= c + 0.0002 * n)
    assert close >= 0.99 * len(exact_words)


def test_heavy_hitters(spark, root, exact_words):
    got = {r.word: r.est_count for r in note_words.approx_top_words(spark, root).collect()}
    n = sum(exact_words.values())
    assert {w for w, c in exact_words.items() if c >= 0.001 * n} <= set(got)
    assert all(exact_words[w] >= 0.0005 * n for w in got)
    assert all(abs(got[w] - exact_words[w]) <= 0.0005 * n for w in got)


def test_count_min_sketch_on_skewed_input(spark):
    # A third of the tokens are one hot word; the sketch still never under-counts.
    toks = [("hot",)] * 300 + [(f"w{i % 50}",) for i in range(600)] + [("",)] * 5
    df = spark.createDataFrame(toks, "word string")
    width, depth = sketch_shape(0.01, 0.01)
    sketch = count_min_sketch(df, "word", width, depth)
    assert sketch.count() <= width * depth
    est = {r.word: r.est_count for r in
           estimate_counts(df.select("word").distinct(), "word", sketch, width, depth).collect()}
    assert est["hot"] >= 300 and est[""] >= 5
    assert all(est[f"w{i}"] >= 12 for i in range(50))


def test_lateness_quantiles_within_one_percent_of_rank(spark, root):
    late = duck(root).execute(order_time.LANDING_SQL + """
        SELECT order_status, (make_timestamp(pus)::DATE - order_date)::INTEGER AS d
        FROM recs WHERE order_date IS NOT NULL""").fetchall()
    by = {}
    for s, d in late:
        by.setdefault(s, []).append(d)
    for r in order_time.approx_order_lateness_quantiles(spark, root).collect():
        vals = sorted(by[r.order_status])
        n = len(vals)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
