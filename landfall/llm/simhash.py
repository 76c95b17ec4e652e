"""Near-duplicate groups by SimHash.

A document's 64-bit fingerprint has a bit set where more than half of its shingle hashes have it.
Two fingerprints are linked when at most max_bits bits differ. They are split into BLOCKS blocks,
of which a linked pair agrees in all but max_bits, so it meets under at least one choice of
BLOCKS - max_bits equal blocks. Candidates of a crowded choice are not compared with each other:
every fingerprint instead visits the values one bit away, where two that differ in at most two
bits meet, so work stays in proportion to the fingerprints even if thousands are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.frames import settled, text_bytes

BLOCKS = 5
#: Candidates under one choice of equal blocks that are still compared pair by pair.
CROWD = 24

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles (A-Z in lower case, repeats counted). Fewer words than a
    shingle count as one; a text without words gives 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends.tolist()
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for k in range(0, n, 100_000):
        pieces = zip(starts[k : min(n, k + 100_000)], ends[min(k + shingle, len(words)) - 1 :])
        hashes = np.array([digest(line[a:b], seed) for a, b in pieces], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            found = np.array([fingerprint(x.as_py(), shingle) for x in t["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([t["key"], pa.array(found.view(np.int64))], ["key", "print"])
    return run


def _near(a: str, b: str, max_bits: int):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join every pair of at most max_bits (2 or
    fewer) differing bits, directly or through a value between the two."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cuts = np.linspace(0, 64, BLOCKS + 1).astype(int)
    masks = []
    for own in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum(((1 << int(cuts[i + 1])) - (1 << int(cuts[i]))) for i in own)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("print", F.posexplode(F.array([F.lit(m) for m in masks])).alias("choice", "mask"))
    keyed = keyed.select("print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("equal"))
    size = keyed.groupBy("choice", "equal").agg(F.count("*").alias("n"), F.min("print").alias("first"))
    small = (keyed.join(size.where((F.col("n") > 1) & (F.col("n") <= CROWD)).drop("n", "first"), ["choice", "equal"])
             .groupBy("choice", "equal").agg(F.array_sort(F.collect_list("print")).alias("members")))
    pairs = (small.select(F.explode("members").alias("a"), "members")
             .select("a", F.explode(F.filter("members", lambda b: b > F.col("a"))).alias("b"))
             .where(_near("a", "b", max_bits)))
    crowded = keyed.join(size.where(F.col("n") > CROWD).select("choice", "equal"), ["choice", "equal"]).select("print").distinct()
    flips = F.array([F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    visits = crowded.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("between"))
    # At most 65 fingerprints can visit one value, so this list is short.
    met = visits.groupBy("between").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1)
    if max_bits == 2:
        met = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    else:
        met = met.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    return pairs.unionByName(met.where((F.col("a") != F.col("b")) & _near("a", "b", max_bits))).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and component_id, the smallest key of
    all documents it is linked to, directly or through others.

    Texts without words (null, empty, white space) have fingerprint 0 and are linked like others.
    Repeated rows come back as often as they are given. Null keys never are a component_id unless
    a whole group has no other. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    marked = settled(rows.mapInArrow(_fingerprints(shingle), f"key {kind}, print long"))
    prints = settled(marked.groupBy("print").agg(F.min("key").alias("least")))
    groups = components(links(prints.select("print"), max_bits))
    named = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    root = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(root, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
