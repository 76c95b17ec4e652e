"""How far the word use of each source lies from that of every other source in its language.

A group's word counts form the leaves of a binary segment tree. Trees are hash-consed: equal subtrees
of any two groups are one node, such as long runs of words that neither uses. Two trees are then
compared by walking them together. Wherever the same pair of nodes comes up again, it is only counted,
so every pair of leaves is priced once, times its occurrences.

The words of a language are dealt over segments by a hash. A task takes one segment of all groups,
and sums over segments give the divergences, so no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.frames import settled

#: Shares of words are whole numbers of this unit.
UNIT = 1_000_000_000
#: Words of a segment at most, counts that a task holds at most, groups whose pairs a task prices.
WORDS, CELLS, BLOCK = 4096, 2**20, 128
#: Distinct words that a task counts before it passes them on.
HELD = 500_000

#: Letters in lower case; every other ASCII byte becomes a space. Bytes beyond ASCII are letters.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def _counts(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and word, its occurrences and the documents that hold it."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, holders) in counts.items():
            words = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()), words,
                 pa.array(uses.values(), pa.int64()), pa.array([holders[w] for w in uses], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for t in tables:
        for lang, source, text in zip(*(t[c].to_pylist() for c in ("lang", "source", "text"))):
            uses, holders = counts.setdefault((lang, source), (Counter(), Counter()))
            words = text.translate(_LETTERS).split()
            uses.update(words)
            holders.update(set(words))
        if sum(len(uses) for uses, _ in counts.values()) > HELD:
            yield from flush()
    yield from flush()


def shares(counts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Smoothed shares of words with these counts in a group of size words in all."""
    if not len(counts):
        return np.zeros(0, np.int64)
    exact = counts.astype(object) if int(counts.max()) >= 2**63 // UNIT - 1 else counts
    return (1 + UNIT * (exact + 1) // (size + words)).astype(np.int64)


class SegmentTrees:
    """Hash-consed segment trees over the rows of a matrix of counts."""

    def __init__(self, counts: np.ndarray):
        depth = max(counts.shape[1] - 1, 0).bit_length()
        # Leaves beyond the last word are marked and have no price.
        padded = np.full((len(counts), 2**depth), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(depth):
            below = int(nodes.max()) + 1
            pairs, merged = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
            self.children.append((pairs // below, pairs % below))
            nodes = merged.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(place in others, leaf of one, leaf of the other, occurrences), each pair once."""
        who, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in reversed(self.children):
            who, times = np.tile(who, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            wide_a, wide_b = int(a.max()) + 1, int(b.max()) + 1
            seen, place = np.unique((who * wide_a + a) * wide_b + b, return_inverse=True)
            total = np.zeros(len(seen), np.int64)
            np.add.at(total, place, times)
            who, a, b, times = seen // wide_b // wide_a, seen // wide_b % wide_a, seen % wide_b, total
        return who, a, b, times


def _priced(counts: np.ndarray, sizes: np.ndarray, words: int, block: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each group of a block, the divergences from and to all groups behind it."""
    trees = SegmentTrees(counts)
    share = np.stack([shares(np.maximum(trees.values, 0), int(n), words) if words else np.ones(len(trees.values), np.int64) for n in sizes])
    used = trees.values >= 0
    for one in block:
        others = np.arange(one + 1, len(sizes))
        who, a, b, times = trees.leaf_pairs(one, others)
        p, q = share[one, a], share[others[who], b]
        square, times = (p - q) ** 2, times * used[a]
        there, back = np.zeros(len(others), np.int64), np.zeros(len(others), np.int64)
        np.add.at(there, who, square // q * times)
        np.add.at(back, who, square // p * times)
        yield one, there, back


def _pairs(words: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergences of one segment's words for a block of groups."""
    lang, sizes, known, first, end = (groups[c][0].as_py() for c in ("lang", "sizes", "words", "first", "end"))
    counts = np.zeros((len(sizes), len(words)), np.int64)
    if len(words):
        # Rare words last, so that many groups share the nodes above them.
        words = words.take(np.argsort(-words["total"].to_numpy(), kind="stable"))
        owners = words["owners"].combine_chunks()
        place = np.repeat(np.arange(len(words)), owners.value_lengths().to_numpy())
        counts[owners.flatten().to_numpy(), place] = words["uses"].combine_chunks().flatten().to_numpy()
    rows = [(np.zeros(0, np.int64),) * 3]
    for one, there, back in _priced(counts, np.array(sizes, object), known, range(first, end)):
        own, others = np.full(len(there), one), np.arange(one + 1, len(sizes))
        rows += [(own, others, there), (others, own, back)]
    one, other, value = (np.concatenate(c) for c in zip(*rows))
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "one": pa.array(one, pa.int32()),
                     "other": pa.array(other, pa.int32()), "value": pa.array(value, pa.int64())})


def _share(count: str, size: str) -> Column:
    """The same smoothed share as a column; decimals keep the product exact."""
    return F.expr(f"1 + (cast({UNIT} as decimal(38,0)) * ({count} + 1)) div ({size} + words)")


def audit_sources(documents: DataFrame, least_documents: int = 3, top: int = 200, text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): where and how far sources diverge.

    Words are runs of letters, A-Z in lower case; those in fewer than least_documents documents of a
    language are left out. A word with count c of a group's n words, v known ones in the language, has
    the share p = 1 + floor(UNIT (c + 1) / (n + v)), and diverges from share q by floor((p - q)^2 / q).
    Part pair holds every other source of the language with the sum over all known words. Part term
    holds the source's own words that are more frequent in it than in its language, the top ones.
    Ranks fall with the value, ties by item.

    A null text, language or source counts as an empty one. A source without words still has its pairs;
    in a language without known words all values are 0. Repeated rows count each. An empty table gives
    an empty one.
    """
    bare = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = documents.select(bare(lang).alias("lang"), bare(source).alias("source"), bare(text).cast("binary").alias("text"))
    by_lang = Window.partitionBy("lang").orderBy("source")
    # One row a group: sources are few next to the words.
    groups = settled(rows.select("lang", "source").distinct().withColumn("g", F.row_number().over(by_lang) - 1))

    counts = rows.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    known = settled(counts.join(groups, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("g", "n")).alias("uses"))
        .where(F.col("docs") >= least_documents).drop("docs"))

    uses = known.select("lang", "term", "total", F.inline("uses"))
    sizes = uses.groupBy("lang", "g").agg(F.sum("n").alias("size"))
    langs = known.groupBy("lang").agg(F.count("*").alias("words"), F.sum("total").alias("all"))
    groups = settled(groups.join(sizes, ["lang", "g"], "left").join(langs, "lang", "left").na.fill(0, ["size", "words", "all"]))

    top_terms = (uses.join(groups, ["lang", "g"]).withColumn("p", _share("n", "size")).withColumn("q", _share("total", "`all`"))
                 .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                        F.expr("((p - q) * (p - q)) div q").alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top_terms = top_terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    # Each task holds one segment of a language's words for all its groups.
    width = F.least(F.lit(WORDS), F.greatest(F.lit(1), (F.lit(CELLS) / F.size("sizes")).cast("int")))
    parts = (groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("g", "size"))), lambda x: x["size"]).alias("sizes"),
                                        F.first("words").alias("words"))
             .withColumn("segments", F.greatest(F.lit(1), F.ceil(F.col("words") / width)))
             .withColumn("first", F.explode(F.expr(f"sequence(0, size(sizes) - 1, {BLOCK})")))
             .withColumn("end", F.least(F.col("first") + BLOCK, F.size("sizes") - 1)))
    headers = parts.withColumn("segment", F.explode(F.expr("sequence(0, segments - 1)")))
    dealt = (known.join(parts.select("lang", "segments", "first"), "lang")
             .select("lang", F.expr("pmod(xxhash64(term), segments)").alias("segment"), "first", "total",
                     F.col("uses.g").alias("owners"), F.col("uses.n").alias("uses")))
    keys = ["lang", "segment", "first"]
    # New names for columns that both sides derive from one frame.
    headers = headers.select(*(F.col(c).alias(c) for c in (*keys, "end", "sizes", "words")))
    pairs = (dealt.groupBy(*keys).cogroup(headers.groupBy(*keys))
             .applyInArrow(_pairs, "lang string, one int, other int, value long")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    name = lambda column, alias: groups.select("lang", F.col("g").alias(column), F.col("source").alias(alias))
    pairs = (pairs.join(name("one", "source"), ["lang", "one"]).join(name("other", "item"), ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(top_terms)
