"""Finds benchmark items in documents by edit distance, under edits of their words.

Texts are read as words (letters and digits in lower case), so case, punctuation and spacing don't
matter. In scripts that are written without spaces, each character is a word. From every word of a document starts a window as long as an item. A random walk after
Chakraborty, Goldenberg and Koucky turns a window into a longer string: each step copies the
current word and then either stays or moves on, as a random function of step and word says. Two
windows at a small edit distance soon walk in step, so their strings agree in most places. Samples
of a few places therefore meet for similar windows (bit-sampling LSH), and REPEATS walks find an
item with the recall that repeats() gives. Each find is confirmed by its exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from landfall.llm.frames import text_bytes
from landfall.llm.hashing import hash_runs, runs

#: Words that may differ, as a share of an item's words.
MOST_EDITS = 0.2
#: Places of the walked string in one sample.
PLACES = 3
RECALL = 0.99
#: Characters of benchmark items that are searched for in one pass over the documents.
ITEM_CHARACTERS = 2_000_000
#: Characters of documents that are searched at one time.
CHUNK = 4_000_000

#: An item of fewer words than this proves nothing inside a text; it must be all the text has.
LEAST_WORDS = 8

#: Bytes of words: letters, digits and whatever is beyond ASCII.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def repeats(most_edits: float = MOST_EDITS, places: int = PLACES, recall: float = RECALL) -> int:
    """Walks needed until an item and a window with this share of edited words meet with the wanted
    probability. The share of places in which their strings agree is a fit to measured recall."""
    agree = (1 - most_edits) ** 3.25
    return math.ceil(math.log(1 - recall) / math.log(max(1 - agree**places, 1e-9)))


#: Code points that separate words, and those of scripts without spaces between words.
_SEPARATORS = ((0x80, 0xBF), (0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x303F), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _within(code: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(code >= a) & (code <= b) for a, b in ranges], axis=0)


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of UTF-8 bytes that end in a space."""
    inside = _WORD_BYTE[data]
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return runs(inside)
    # Bytes of the characters beyond ASCII, and their code points.
    length = np.where(data[lead] >= 0xF0, 4, np.where(data[lead] >= 0xE0, 3, 2))
    code = data[lead].astype(np.int32) & (0xFF >> (length + 1))
    for k in (1, 2, 3):
        more = length > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    apart = _within(code, _SEPARATORS)
    for k in range(4):
        inside[lead[apart & (length > k)] + k] = False
    alone = _within(code, _UNSPACED)
    cut = np.zeros(len(data), bool)
    cut[lead[alone]] = cut[lead[alone] + length[alone]] = True
    before = np.append(False, inside[:-1])
    return np.flatnonzero(inside & (~before | cut)), np.flatnonzero(before & (~inside | cut))


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the text that each belongs to."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" ".join([*data, b""]), np.uint8)
    starts, stops = word_edges(joined)
    owner = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, "right")
    return hash_runs(joined, starts, stops), owner


def edit_distances(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a, the least edit distance between the item b and a beginning of the row,
    and that beginning's length. Distances above most may come out larger than they are."""
    wide = np.full((len(a), a.shape[1] + 1), 0) + np.arange(a.shape[1] + 1)
    for i, word in enumerate(b, 1):
        low, high = max(1, i - most), min(a.shape[1], i + most)
        row = np.full_like(wide, most + i + 1)
        row[:, 0] = i
        step = np.minimum(wide[:, low - 1 : high] + (a[:, low - 1 : high] != word), wide[:, low : high + 1] + 1)
        # Insertions along the row: a running minimum of value minus place.
        places = np.arange(low, high + 1)
        first = np.minimum(step[:, :1], row[:, low - 1 : low] + 1)
        step = np.concatenate([first, step[:, 1:]], axis=1)
        row[:, low : high + 1] = np.minimum.accumulate(step - places, axis=1) + places
        wide = row
    best = wide.argmin(axis=1)
    return wide[np.arange(len(a)), best], best


class ItemIndex:
    """Samples of the walked strings of benchmark items, to look windows of documents up in."""

    def __init__(self, items: list[tuple[object, str]], most_edits: float = MOST_EDITS, seed: int = 11):
        hashes, owner = words_of([text for _, text in items])
        self.known, codes = np.unique(hashes, return_inverse=True)
        words = [codes[owner == i].astype(np.int32) + 1 for i in range(len(items))]
        self.items = [key for (key, _), own in zip(items, words) if len(own)]
        self.words = [own for own in words if len(own)]
        self.most_edits = most_edits
        rng = np.random.default_rng(seed)
        self.samples = []
        # Items of similar length share their samples, which must lie within the shortest one.
        classes: dict[int, list[int]] = {}
        for i, words in enumerate(self.words):
            classes.setdefault(int(math.log(len(words), 1.6)), []).append(i)
        for _ in range(repeats(most_edits)):
            moves = rng.random((2 * max(map(len, self.words), default=1), len(self.known) + 1)) < 0.5
            moves = moves.astype(np.int32)
            for members in classes.values():
                shortest = min(len(self.words[i]) for i in members)
                # One place from each stretch; the early one spares most windows a long walk.
                cuts = [max(k, int(c * 1.6 * shortest)) for k, c in enumerate(np.linspace(0, 1, PLACES + 1) ** 1.6)]
                places = np.array([rng.integers(a, b) for a, b in zip(cuts, cuts[1:])])
                text = np.concatenate([np.append(self.words[i], np.zeros(2 * places[-1] + 2, np.int32)) for i in members])
                starts = np.cumsum([0] + [len(self.words[i]) + 2 * places[-1] + 2 for i in members])[:-1]
                table: dict[tuple, list[int]] = {}
                known: list[np.ndarray] = []
                at, step, seen = starts.copy(), 0, []
                for place in places:
                    while step < place:
                        at = at + moves[step, text[at]]
                        step += 1
                    seen.append(text[at])
                for i, sample in zip(members, zip(*seen)):
                    table.setdefault(tuple(map(int, sample)), []).append(i)
                for k in range(PLACES):
                    known.append(np.unique(self._code([s[: k + 1] for s in table])))
                # Words that no item holds cost an edit each, so a match can start with few of them.
                most = int(most_edits * max(len(self.words[i]) for i in members))
                self.samples.append((moves[: places[-1] + 1], places, known, table, (shortest - int(most_edits * shortest), most)))

    def _code(self, samples) -> np.ndarray:
        code = np.zeros(len(samples), np.int64)
        for column in np.array(samples, np.int64).T:
            code = code * (len(self.known) + 1) + column
        return code

    def candidates(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pairs (start, item) whose samples meet in some walk, without repeats."""
        found, likely = [], {}
        unknown = np.concatenate([[0], np.cumsum(text == 0, dtype=np.int32)]).astype(np.int32)
        for moves, places, known, table, rule in self.samples:
            if rule not in likely:
                few = unknown[rule[0] :] - unknown[: len(unknown) - rule[0]] <= rule[1]
                likely[rule] = starts[few[starts]]
            own = at = likely[rule]
            first = np.zeros(len(self.known) + 1, bool)
            first[known[0]] = True
            step, code = 0, None
            for k, place in enumerate(places):
                while step < place:
                    at = at + moves[step].take(text.take(at))
                    step += 1
                if k == 0:
                    code = text[at]
                    meets = first[code]
                else:
                    code = code.astype(np.int64) * (len(self.known) + 1) + text[at]
                    spot = np.minimum(np.searchsorted(known[k], code), len(known[k]) - 1)
                    meets = known[k][spot] == code
                own, at, code = own[meets], at[meets], code[meets]
            if len(own):
                size = len(self.known) + 1
                for start, c in zip(own.tolist(), code.tolist()):
                    found += [(start, i) for i in table[(c // size // size, c // size % size, c % size)]]
        return np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Finds (text, item, first word, words, edit distance); of finds of one item that overlap,
        the closest and then first one."""
        longest = max(map(len, self.words), default=0)
        if not longest or not texts:
            return []
        hashes, owner = words_of(texts)
        spot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        # Texts lie apart, so that no window reaches into the next one.
        gap = 2 * longest + 2
        text = np.zeros(len(hashes) + gap * len(texts), np.int32)
        text[np.arange(len(hashes)) + gap * owner] = np.where(self.known[spot] == hashes, spot + 1, 0)
        n_words = np.bincount(owner, minlength=len(texts))
        bounds = np.searchsorted(owner, np.arange(len(texts))) + gap * np.arange(len(texts))
        starts = np.flatnonzero(text).astype(np.int32)
        pairs = self.candidates(text, starts)
        out = []
        for i in np.unique(pairs[:, 1]):
            item, own = self.words[i], pairs[pairs[:, 1] == i, 0]
            most = int(self.most_edits * len(item))
            for part in np.array_split(own, len(own) // 20_000 + 1):
                windows = text[part[:, None] + np.arange(len(item) + most)]
                # An item within reach shares all but most of its words with the window.
                likely = np.isin(windows, item).sum(axis=1) >= len(item) - most
                part, windows = part[likely], windows[likely]
                if not len(part):
                    continue
                distance, length = edit_distances(windows, item, most)
                owner = np.searchsorted(bounds, part, "right") - 1
                out += [(int(o), int(i), int(p - bounds[o]), int(n), int(d))
                        for o, p, n, d in zip(owner, part, length, distance)
                        if d <= most and (len(item) >= LEAST_WORDS or n == n_words[o])]
        best, kept = {}, []
        for o, i, p, n, d in sorted(out, key=lambda f: (f[0], f[1], f[4], f[2])):
            if all(p >= q + m or q >= p + n for q, m in best.get((o, i), [])):
                best.setdefault((o, i), []).append((p, n))
                kept.append((o, i, p, n, d))
        return kept


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", most_edits: float = MOST_EDITS) -> DataFrame:
    """Finds (key, item, first_word, n_words, edits): where a document holds a benchmark item with
    at most most_edits of its words inserted, deleted or replaced. Documents without a find are
    not listed. Items of fewer than LEAST_WORDS words are only found in documents that hold nothing else.

    Benchmark items are read in passes of about ITEM_CHARACTERS, each one pass over the
    documents, so neither side has to fit one machine. Null and empty texts or items hold nothing;
    repeated documents or items are each reported; an empty table gives no finds.
    """
    rows = documents.select(F.col(key).alias("key"), text_bytes(text).alias("text"))
    kinds = documents.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, first_word int, n_words int, edits int"
    kind = to_arrow_type(benchmark.schema[item].dataType)
    found, held, size = None, [], 0
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("i"), F.col(item_text).alias("t"))
    for r in items.toLocalIterator():
        held.append((r["i"], r["t"]))
        size += len(r["t"])
        if size >= ITEM_CHARACTERS:
            found, held, size = _joined(found, rows.mapInArrow(_search(documents, held, most_edits, kind), schema)), [], 0
    found = _joined(found, rows.mapInArrow(_search(documents, held, most_edits, kind), schema))
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "first_word", "n_words", "edits")


def _joined(a: DataFrame | None, b: DataFrame) -> DataFrame:
    return b if a is None else a.unionByName(b)


def _search(documents: DataFrame, items: list, most_edits: float, kind: pa.DataType):
    shared = documents.sparkSession.sparkContext.broadcast((items, most_edits))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*shared.value)
        for t in tables:
            keys, texts, size = [], [], 0
            for key, text in zip(t["key"], t["text"]):
                keys.append(key.as_py())
                texts.append(text.as_py().decode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= CHUNK:
                    yield _found(t, keys, index, texts)
                    keys, texts, size = [], [], 0
            yield _found(t, keys, index, texts)

    def _found(t, keys, index, texts):
        finds = index.search(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[f[0]] for f in finds], t.schema.field("key").type), pa.array([index.items[f[1]] for f in finds], kind), *(pa.array([f[k] for f in finds], pa.int32()) for k in (2, 3, 4))],
            ["key", "item", "first_word", "n_words", "edits"])
    return run
