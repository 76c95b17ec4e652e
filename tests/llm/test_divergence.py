"""Divergence of sources equals a plain version that prices every word of every pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import divergence

WORDS = [a + b for a in ("ka", "Lo", "mi", "ru", "tÉ", "sö") for b in ("n", "rit", "va", "pel", "dos", "m", "gu")]


def plain(rows, least, top):
    word, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    uses, holders, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        own = [w.translate(lower) for w in word.findall(text)]
        sources[lang].add(source)
        holders[lang].update(set(own))
        uses[lang, source].update(own)
    for lang, groups in sources.items():
        known = [w for w, n in holders[lang].items() if n >= least]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[x] for x in known) + len(known)) for w in known}
        p = {g: share(uses[lang, g]) for g in groups}
        q = share(sum((uses[lang, g] for g in groups), Counter()))
        for g in groups:
            pairs = [(h, sum((p[g][w] - p[h][w]) ** 2 // p[h][w] for w in known)) for h in groups - {g}]
            terms = [(w, (p[g][w] - q[w]) ** 2 // q[w]) for w in known if uses[lang, g][w] and p[g][w] > q[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, g, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    prose = lambda: rng.choice([" ", "-", "7"]).join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=rng.randrange(40)))
    rows = [(prose(), rng.choice(["en", "de", None]), rng.choice("abcde")) for _ in range(120)]
    # Null and empty values, repeated rows, a group without words and a language without known ones.
    return rows + rows[:3] + [(None, "en", None), ("", "en", "none"), ("once", "xx", "a"), ("42 %", "xx", "b"), ("kan " * 5000, "de", "a")]


@pytest.mark.parametrize("words, block", [(4096, 128), (4, 2)])
def test_divergences_equal_a_plain_version(spark, rows, monkeypatch, words, block):
    monkeypatch.setattr(divergence, "WORDS", words)
    monkeypatch.setattr(divergence, "BLOCK", block)
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, source string, term string, total string")
    got = [tuple(r) for r in divergence.audit_sources(frame, least_documents=3, top=5).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 3, 5)
    assert divergence.audit_sources(frame.limit(0)).count() == 0


def test_equal_pairs_of_leaves_are_priced_once():
    counts = np.zeros((3, 1000), np.int64)
    counts[0, :10], counts[1, :500] = 2, 2
    who, a, b, times = divergence.SegmentTrees(counts).leaf_pairs(0, np.array([1, 2]))
    assert len(times) <= 4 * 2 and times.sum() == 2 * 1024
