"""Fixed-size summaries of a token stream.

The count-min sketch is built as a Spark aggregation: each token adds one to one cell in each
of ``depth`` rows, at a column chosen by an independent hash. Grouping by (row, column) has at
most ``depth * width`` groups whatever the data size, and Spark combines partial counts on the
map side, so the summary never grows with the vocabulary or the input. The estimate of a word
is the least of its cells: never below the true count, and above it by more than ``e / width``
of all tokens with probability at most ``exp(-depth)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """Width and depth for over-count at most ``eps`` of the total with probability 1 - delta."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _cells(word: Column, width: int, depth: int) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("row"),
                              F.pmod(F.xxhash64(F.lit(i), word), F.lit(width)).alias("col"))
                     for i in range(depth)])


def count_min_sketch(tokens: DataFrame, word: str, width: int, depth: int) -> DataFrame:
    """The sketch as a table (row, col, cnt) of at most width * depth rows."""
    cells = tokens.select(F.inline(_cells(F.col(word), width, depth)))
    return cells.groupBy("row", "col").agg(F.count(F.lit(1)).alias("cnt"))


def estimate_counts(words: DataFrame, word: str, sketch: DataFrame, width: int,
                    depth: int) -> DataFrame:
    """Estimated count of each word of ``words`` (distinct words) from the sketch.

    The sketch has a fixed size bound (width * depth cells), so it is broadcast.
    """
    probes = words.select(word, F.inline(_cells(F.col(word), width, depth)))
    return (probes.join(F.broadcast(sketch), ["row", "col"])
            .groupBy(word).agg(F.min("cnt").alias("est_count")))


def hll_distinct(col: Column, lg_config_k: int = 16) -> Column:
    """Distinct-count estimate from a DataSketches HLL sketch of 2^k buckets.

    Values are prefixed with a fixed character first: the sketch ignores empty strings, and
    the prefix keeps distinct values distinct. Relative standard error is about 1.04 / 2^(k/2).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("w"), col), lg_config_k))
