"""Mixes sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the line of words is cut into blocks
of equal size. The mix is a row of slots of one block each. Slot n belongs to the source into whose
stretch of the cumulative weights the golden-ratio point frac(n * phi) falls, so that every run of
slots holds the sources in nearly their shares. A source's r-th slot takes its r-th block, starting
over when all are used. Rare sources get more slots than their share and smaller blocks: a source's
blocks have the size with which its slots add up to its target.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.frames import WORD, settled

#: Slots dealt out by target: at least SLOTS, and SLOTS_PER_SOURCE for each source.
SLOTS = 1 << 17
SLOTS_PER_SOURCE = 4096
#: Slots of a source with a target, at least.
LEAST_SLOTS = 1024
MOST_REPEATS = 2.0
#: Each source's documents are laid out in 2^SHARD_BITS parts, which are put end to end afterwards.
SHARD_BITS = 16

_GOLDEN = (math.sqrt(5) - 1) / 2


def targets(sizes: list[int], weights: list[float], share: float, most: float = MOST_REPEATS) -> list[float]:
    """Words each source gives to a mix of share times all words. A source stops at most times its
    size; what it can't give is dealt out again by weight, until none is above."""
    target, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, share * sum(sizes)
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if each * weights[i] > most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else each * weights[i]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """Every document with mix_size (its words), mix_source_size, mix_target (words its source is
    to give), mix_taken (words of this document that the mix takes, repeats counted) and mix_slot
    (the first slot it fills; null if none). Columns of these names in the input are replaced.

    Sources ordered by code point, a null source last, have the weights in turn. Reruns on the same
    rows agree. Repeated rows are laid on the line one after the other, each counted on its own;
    documents without words take part with size 0; an empty table gives an empty one.
    """
    named = documents.drop("mix_size", "mix_source_size", "mix_target", "mix_taken", "mix_slot")
    sized = named.withColumn("mix_size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
    order = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    # A hash stands for the text in the order of rows, so that the text itself only moves if it is asked for.
    sized = (sized.withColumn("_shard", F.shiftrightunsigned(order, 64 - SHARD_BITS).cast("int")).withColumn("_order", order)
             .withColumn("_content", F.xxhash64(F.col(text), F.col(key))))
    # The shards' sums stay on the cluster's side of a join; only one row per source is gathered.
    per_shard = settled(sized.groupBy(source, "_shard").agg(F.sum("mix_size").alias("_words")))
    sources = per_shard.groupBy(source).agg(F.sum("_words").alias("n")).collect()
    sources = sorted(sources, key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes, names = [r["n"] for r in sources], [r[0] for r in sources]
    share_of = [weights[i % len(weights)] for i in range(len(sources))]
    target = targets(sizes, share_of, share)
    by_target = max(SLOTS, SLOTS_PER_SOURCE * len(sources)) / max(sum(target), 1e-9)
    wanted = [max(LEAST_SLOTS, t * by_target) if t > 0 else 0 for t in target]
    slots = math.ceil(sum(wanted))

    spark = documents.sparkSession
    kind = documents.schema[source].dataType.simpleString()
    edges = np.cumsum(wanted) / max(sum(wanted), 1e-9)
    point = F.col("slot") * F.lit(_GOLDEN) % 1.0
    bounds = F.array(*[F.lit(float(e)) for e in edges[:-1]], F.lit(2.0))
    schedule = (spark.range(slots).withColumnRenamed("id", "slot")
                .select("slot", F.array_size(F.filter(bounds, lambda e: e <= point)).alias("_source"))
                if len(edges) <= 64 else _wide_schedule(spark, slots, edges))
    dealt = dict(schedule.groupBy("_source").count().collect())
    known = spark.createDataFrame(
        [(n, i, s, t, dealt.get(i, 0), t / dealt[i] if t > 0 else 1.0) for i, (n, s, t) in enumerate(zip(names, sizes, target))],
        f"_name {kind}, _source int, mix_source_size long, mix_target double, _slots long, _size double")
    ranked = schedule.withColumn("_rank", F.row_number().over(Window.partitionBy("_source").orderBy("slot")) - 1)
    blocks = F.ceil(F.col("mix_source_size") / F.col("_size")).cast("long")
    ranked = (ranked.join(F.broadcast(known), "_source")
              .where(F.col("_rank") < MOST_REPEATS * blocks)
              .groupBy("_source", (F.col("_rank") % blocks).alias("_block"))
              .agg(F.count("*").alias("_times"), F.min("slot").alias("mix_slot")))

    # Parts are summed up in two steps of at most 2^(SHARD_BITS / 2) rows a source.
    sums = per_shard.select(F.col(source).alias("_s"), F.col("_shard").alias("_h"), F.shiftright("_shard", SHARD_BITS // 2).alias("_g"), "_words")
    before = lambda by, *keys: F.coalesce(F.sum("_words").over(
        Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = (sums.groupBy("_s", "_g").agg(F.sum("_words").alias("_words"))
              .select(F.col("_s").alias("_s1"), F.col("_g").alias("_g1"), before("_g", "_s").alias("_skip")))
    offsets = (sums.withColumn("_within", before("_h", "_s", "_g")).join(groups, F.col("_s").eqNullSafe(F.col("_s1")) & (F.col("_g") == F.col("_g1")))
               .select("_s", "_h", (F.col("_skip") + F.col("_within")).alias("_offset")))
    inside = (Window.partitionBy(source, "_shard").orderBy("_order", key, "_content")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (sized.withColumn("_end", F.sum("mix_size").over(inside))
            .join(offsets, F.col(source).eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))
            .join(F.broadcast(known), F.col(source).eqNullSafe(F.col("_name")))
            .withColumn("_end", F.col("_end") + F.col("_offset"))
            .withColumn("_start", F.col("_end") - F.col("mix_size")))

    cut = lambda k: F.ceil(k * F.col("_size")).cast("long")
    first = F.greatest(F.floor(F.col("_start") / F.col("_size")) - 1, F.lit(0))
    # Blocks beyond the number of a source's slots are never taken.
    last = F.least(F.floor((F.col("_end") - 1) / F.col("_size")) + 1, F.col("_slots") - 1)
    pieces = (laid.where((F.col("mix_size") > 0) & (first <= last))
              .select("_source", "_start", "_end", "_size", F.explode(F.sequence(first, last)).alias("_block"))
              .withColumn("_words", F.least("_end", cut(F.col("_block") + 1)) - F.greatest("_start", cut(F.col("_block"))))
              .where("_words > 0"))
    taken = (pieces.join(ranked, ["_source", "_block"])
             .groupBy(F.col("_source").alias("_s2"), F.col("_start").alias("_b2"))
             .agg(F.sum(F.col("_words") * F.col("_times")).alias("mix_taken"), F.min("mix_slot").alias("mix_slot")))
    mixed = laid.join(taken, (F.col("_source") == F.col("_s2")) & (F.col("_start") == F.col("_b2")) & (F.col("mix_size") > 0), "left")
    return mixed.select(*named.columns, "mix_size", "mix_source_size", "mix_target",
                        F.coalesce("mix_taken", F.lit(0)).cast("long").alias("mix_taken"), "mix_slot")


def _wide_schedule(spark, slots: int, edges: np.ndarray) -> DataFrame:
    """The schedule for many sources, whose edges are searched instead of compared one by one."""
    def run(frames):
        for f in frames:
            f["_source"] = np.searchsorted(edges[:-1], f["id"].to_numpy() * _GOLDEN % 1.0, "right").astype("int32")
            yield f.rename(columns={"id": "slot"})
    return spark.range(slots).mapInPandas(run, "slot long, _source int")
