"""Scores texts by a byte-level language model trained on the same corpus.

The model is context-tree weighting (see context_tree). Training and scoring are joins on packed
lists, since neither the grams of a corpus nor its words fit one machine for good:

1. every task counts the grams and words of its training texts, and of the others with count 0;
2. the counts are merged per shard (grams by their last two context bytes, words by hash), in
   steps of FAN_IN lists so that no task holds more than a bounded number of them;
3. the finished values are dealt anew over as many lookup shards as there are blocks, now by a hash,
   so that a common context burdens none of them;
4. documents lie in blocks of about BLOCK_BYTES; a block asks each lookup shard for the values of its
   distinct grams and words, and sums the answers up for its documents.

All blocks together ask a lookup shard for about as much as one block holds, so a single copy of the
model serves them. Only past LOOKUPS blocks, about a terabyte of text, is there one more copy for each
further LOOKUPS blocks.

Only the upper tree, at most 2^24 nodes whatever the corpus, passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import context_tree as ct
from landfall.llm.frames import parts_for, settled, text_bytes

BLOCK_BYTES = 16_000_000
FAN_IN = 64
LOOKUPS = 1 << 16
#: Texts that are sorted at one time; their numbers fill the free byte of a gram.
BATCH = 256
BATCH_BYTES = 2_000_000

_LISTS = "shard int, part int, keys binary, numbers binary"


def _batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows (..., text) in lists of at most BATCH rows and, but for one long text, BATCH_BYTES."""
    held, size = [], 0
    for row in rows:
        if held and (len(held) == BATCH or size + len(row[-1]) > BATCH_BYTES):
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[-1])
    if held:
        yield held


def _shard(keys: np.ndarray, words: bool, shards: int) -> np.ndarray:
    """Words go by hash, grams by their last two context bytes."""
    if words:
        return shards + ((keys >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
    spread = (keys >> np.uint64(48)) * np.uint64(2654435761) >> np.uint64(12)
    return (spread % np.uint64(shards)).astype(np.int32)


def _lookup(keys: np.ndarray, words: bool, shards: int) -> np.ndarray:
    """Where a finished value is looked up: words as in _shard, grams by their last four context bytes."""
    if words:
        return _shard(keys, True, shards)
    spread = (keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (spread % np.uint64(shards)).astype(np.int32)


def _by_shard(keys: np.ndarray, words: bool, shards: int, deal=_shard) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that holds some of the sorted keys, with their places."""
    shard = deal(keys, words, shards)
    order = np.argsort(shard, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(places):
            yield int(shard[places[0]]), places


class _Counts:
    """Distinct keys with their counts, gathered from many batches."""

    def __init__(self):
        self.keys, self.counts, self.waiting = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if len(self.keys) > 1 and self.waiting > 2 * len(self.keys[0]) + 4_000_000:
            self.all()

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = ct.merged(self.keys, self.counts)
        self.keys, self.counts, self.waiting = [keys], [counts], 0
        return keys, counts


def _tokens(texts: ct.Texts, n: int) -> np.ndarray:
    return np.concatenate([texts.word_hashes(), np.full(n, ct.END_TOKEN)])


def _count(shards: int):
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Counts(), _Counts()
        rows = (r for t in tables for r in zip(t["learn"].to_pylist(), t["text"].to_pylist()))
        for batch in _batches(rows):
            for learn in (True, False):
                if own := [text for flag, text in batch if flag == learn]:
                    texts = ct.Texts(own)
                    for into, values in ((grams, texts.grams()), (words, _tokens(texts, len(own)))):
                        keys, counts = ct.counted(values)
                        into.add(keys, counts if learn else np.zeros_like(counts))
        for kind, found in enumerate((grams, words)):
            keys, counts = found.all()
            for shard, at in _by_shard(keys, bool(kind), shards):
                yield _row(shard, 0, ct.pack(keys[at], True), ct.pack(counts[at]))
    return run


def _row(shard: int, part: int, keys: bytes, numbers: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([part], pa.int32()), pa.array([keys], pa.binary()),
         pa.array([numbers], pa.binary())], ["shard", "part", "keys", "numbers"])


def _merge(table: pa.Table) -> pa.Table:
    counts = _Counts()
    for keys, numbers in zip(table["keys"].to_pylist(), table["numbers"].to_pylist()):
        counts.add(ct.unpack(keys, "u8", True), ct.unpack(numbers, "i8"))
    keys, numbers = counts.all()
    return pa.Table.from_batches([_row(table["shard"][0].as_py(), 0, ct.pack(keys, True), ct.pack(numbers))])


def _merged(lists: DataFrame, tasks: int) -> DataFrame:
    """One list per shard, from those of many tasks in steps of FAN_IN."""
    lists = lists.withColumn("part", F.spark_partition_id())
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        lists = (lists.withColumn("part", F.pmod("part", F.lit(tasks)).cast("int"))
                 .groupBy("shard", "part").applyInArrow(_merge_part, _LISTS))
    return lists


def _merge_part(table: pa.Table) -> pa.Table:
    return _merge(table).set_column(1, "part", table["part"].slice(0, 1))


def _evidence(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in tables:
        for keys, numbers in zip(t["keys"].to_pylist(), t["numbers"].to_pylist()):
            ids, values = ct.Tree(ct.unpack(keys, "u8", True), ct.unpack(numbers, "i8")).evidence()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())], ["ids", "nodes"])


def _values(shards: int, lookups: int, top: ct.Top):
    """What scoring looks up, by lookup shard: log10 of a gram's probability; a word's count."""
    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            for shard, keys, numbers in zip(*(t[c].to_pylist() for c in ("shard", "keys", "numbers"))):
                keys, values = ct.unpack(keys, "u8", True), ct.unpack(numbers, "i8")
                if shard < shards:
                    values = ct.Tree(keys, values).log10(top).astype(np.float32)
                for lookup, at in _by_shard(keys, shard >= shards, lookups, _lookup):
                    yield _row(lookup, 0, ct.pack(keys[at], True), ct.pack(values[at]))
    return run


def _totals(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for t in tables:
        counts = [ct.unpack(x, "i8") for x in t["numbers"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([int(c.sum()) for c in counts], pa.int64()),
                                          pa.array([int((c > 0).sum()) for c in counts], pa.int64())], ["n", "v"])


def _block_keys(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    grams, words = _Counts(), _Counts()
    for batch in _batches(iter(rows)):
        texts = ct.Texts([r[-1] for r in batch])
        grams.add(*ct.counted(texts.grams()))
        words.add(*ct.counted(_tokens(texts, len(batch))))
    return grams.all()[0], words.all()[0]


def _ask(shards: int):
    def run(table: pa.Table) -> pa.Table:
        block, out = table["part"][0].as_py(), []
        for kind, keys in enumerate(_block_keys([(x,) for x in table["text"].to_pylist()])):
            out += [_row(shard, block, ct.pack(keys[at], True), b"") for shard, at in _by_shard(keys, bool(kind), shards, _lookup)]
        return pa.Table.from_batches(out)
    return run


def _answer(shards: int):
    def run(asked: pa.Table, model: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.Table.from_batches([_row(0, 0, b"", b"")]).slice(0, 0)
        shard, kind = asked["shard"][0].as_py(), "f4" if asked["shard"][0].as_py() < shards else "i8"
        known = np.concatenate([ct.unpack(x, "u8", True) for x in model["keys"].to_pylist()])
        order = np.argsort(known, kind="stable")
        known, values = known[order], np.concatenate([ct.unpack(x, kind) for x in model["numbers"].to_pylist()])[order]
        return pa.Table.from_batches([
            _row(shard, block, b"", ct.pack(values[np.searchsorted(known, ct.unpack(keys, "u8", True))]))
            for block, keys in zip(asked["part"].to_pylist(), asked["keys"].to_pylist())])
    return run


def _score(shards: int):
    def run(documents: pa.Table, answers: pa.Table) -> pa.Table:
        rows = list(zip(documents["row"].to_pylist(), documents["text"].to_pylist()))
        given = dict(zip(answers["shard"].to_pylist(), answers["numbers"].to_pylist()))
        keys, values = _block_keys(rows), []
        for kind, own in enumerate(keys):
            values.append(np.zeros(len(own)))
            for shard, at in _by_shard(own, bool(kind), shards, _lookup):
                values[kind][at] = ct.unpack(given[shard], "i8" if kind else "f4")
        out = []
        for batch in _batches(iter(rows)):
            texts, n = ct.Texts([r[-1] for r in batch]), len(batch)
            tagged, times = ct.counted(texts.grams(tag=True))
            at = np.searchsorted(keys[0], tagged & ~np.uint64(255))
            score = np.bincount((tagged & np.uint64(255)).astype(np.int64), values[0][at] * times, n)
            count = values[1][np.searchsorted(keys[1], _tokens(texts, n))]
            owner = np.concatenate([texts.word_owner, np.arange(n)])
            out.append(pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in batch], documents.schema.field("row").type),
                pa.array(texts.n_words + 1, pa.int64()),
                pa.array(np.bincount(owner, count > 0, n).astype(np.int64)),
                pa.array(np.bincount(owner, np.log10(count + 1), n)), pa.array(score)],
                ["row", "n_tokens", "n_known", "known_log", "score"]))
        return pa.Table.from_batches(out)
    return run


def score_texts(documents: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model of the texts for which learn is true.

    Tokens are words (runs of characters other than ASCII white space, A-Z in lower case) and one
    end per text. Returns key, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (log10 probability under word frequencies with add-one smoothing) and score
    (log10 probability under the byte model). One row comes back for every row given, repeated
    keys and null keys included; a null text counts as an empty one, which is just its end; an
    empty table gives an empty one. Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"),
                            text_bytes(text).alias("text"))
    blocks = parts_for(documents, text, BLOCK_BYTES)
    shards, lookups = min(max(16, blocks), 4096), min(max(16, blocks), LOOKUPS)

    counts = rows.select("learn", "text").mapInArrow(_count(shards), _LISTS)
    model = settled(_merged(counts, max(2, counts.rdd.getNumPartitions())))
    is_gram = F.col("shard") < shards
    nodes = model.where(is_gram).mapInArrow(_evidence, "ids binary, nodes binary").toLocalIterator()
    ids, values = [np.zeros(0, np.uint64)], [np.zeros((3, 0))]
    for r in nodes:
        ids.append(np.frombuffer(r.ids, np.uint64))
        values.append(np.frombuffer(r.nodes, np.float64).reshape(3, -1))
    top = ct.Top(np.concatenate(ids), np.concatenate(values, axis=1))
    total = (model.where(~is_gram).mapInArrow(_totals, "n long, v long")
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("v"), F.lit(0)).alias("v")).first())

    block = F.pmod(F.xxhash64("row", F.octet_length("text"), F.crc32("text")), F.lit(blocks)).cast("int")
    in_blocks = rows.select(block.alias("part"), "row", "text")
    asked = in_blocks.groupBy("part").applyInArrow(_ask(lookups), _LISTS)
    copies = -(-blocks // lookups)
    model = (model.mapInArrow(_values(shards, lookups, top), _LISTS)
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    answers = (asked.withColumn("salt", F.pmod("part", F.lit(copies)))
               .groupBy("shard", "salt").cogroup(model.groupBy("shard", "salt")).applyInArrow(_answer(lookups), _LISTS))
    kind = documents.schema[key].dataType.simpleString()
    scored = in_blocks.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _score(lookups), f"row {kind}, n_tokens long, n_known long, known_log double, score double")
    return scored.select(
        F.col("row").alias(key), "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * F.log10(F.lit(float(total.n + total.v + 1)))).alias("base_score"),
        "score")
