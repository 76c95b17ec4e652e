"""Context-tree weighting over bytes: the arithmetic on packed arrays.

A text is read as words joined by single spaces and closed by one end byte. Every byte is
predicted from the bytes before it. Its eight bits are decided one after the other, and each
decision has a context tree of its own: a node stands for the last d bytes (d = 0 to DEPTH) and
holds how often either bit followed. A node's Krichevsky-Trofimov estimate is mixed with those
of the longer contexts below it, with weights that follow from how well each explains the
training bytes. A context that training saw n times keeps n / (n + DOUBT) of its share and passes
the rest to the next shorter one, so a context never seen has no say.

A gram is a byte with its context in one unsigned 64-bit integer: the latest context byte is
the most significant one, the predicted byte is the second lowest and the lowest byte is free.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from landfall.llm.hashing import hash_runs, runs

DEPTH = 6
END = 10
#: Contexts of this length and longer lie together in one shard; the tree above is small.
TOP = 2
DOUBT = 1.0

U = np.uint64
_SPACE, _LOWER = np.zeros(256, bool), np.arange(256, dtype=np.uint8)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER[65:91] += 32
_LOWER[_SPACE] = 32
END_TOKEN = U(1)


class Texts:
    """Several texts as one run of normalised bytes, with the places to predict."""

    def __init__(self, texts: list[bytes]):
        gap = bytes([END]) * (DEPTH + 1)
        raw = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
        lengths = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(lengths + len(gap)) - lengths
        ends = begin + lengths
        mark = np.zeros(len(raw), bool)
        mark[: len(gap)] = True
        for k in range(len(gap)):
            mark[ends + k] = True
        word = ~_SPACE[raw] & ~mark
        starts, stops = runs(word)
        owner = np.searchsorted(begin, starts, "right") - 1
        later = np.concatenate([[False], owner[1:] == owner[:-1]]) if len(starts) else np.zeros(0, bool)
        keep = word | mark
        keep[starts[later] - 1] = True
        lower = _LOWER[raw]
        self.n_words = np.bincount(owner, minlength=len(texts))
        self.word_owner = owner
        self._words = lower, starts, stops
        lower = np.where(mark, np.uint8(END), lower)
        place = np.cumsum(keep) - 1
        self.bytes = np.ascontiguousarray(lower[keep])
        self.target_from, self.target_to = place[begin - 1] + 1, place[ends] + 1

    def word_hashes(self) -> np.ndarray:
        lower, starts, stops = self._words
        return hash_runs(lower, starts, stops) | U(2)

    def grams(self, tag: bool = False) -> np.ndarray:
        """A gram for each place to predict. With tag, the lowest byte is the text's number."""
        windows = np.ndarray((len(self.bytes) - 7,), "<u8", self.bytes.tobytes(), strides=(1,))
        lengths = self.target_to - self.target_from
        at = np.arange(lengths.sum()) + np.repeat(self.target_from - 7 - (np.cumsum(lengths) - lengths), lengths)
        got = windows[at]
        got = ((got << U(8)) & ~U(0xFFFF)) | (got >> U(56) << U(8))
        return got | np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths) if tag else got


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[new], np.diff(np.append(new, len(values)))


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of distinct keys with their summed counts."""
    if len(keys) == 1:
        return keys[0], counts[0]
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts[order], new) if len(keys) else counts


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Compressed bytes of an array; rising: sorted keys are kept as their differences."""
    if rising:
        values = np.diff(values, prepend=U(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind, rising: bool = False) -> np.ndarray:
    size, kind = int.from_bytes(data[:8], "little"), np.dtype(kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64) if rising else values


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    stirling = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3)
    return stirling - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability, and the weight of its own estimate in it."""
    both = np.logaddexp(own, below) - np.log(2)
    return both, 0.5 * np.exp(own - both)


class Tree:
    """The part of the trees at depth TOP and below, over the grams of one shard."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, count = grams, counts.astype(np.float64)
        self.levels = {DEPTH: (grams, count, None)}
        for d in range(DEPTH - 1, TOP - 1, -1):
            below = self.levels[d + 1][0]
            shift = U(64 - 8 * d)
            at, back = np.unique((below >> shift << shift) | (below & U(0xFF00)), return_inverse=True)
            count = np.bincount(back, count, len(at))
            self.levels[d] = at, count, back

    def _nodes(self, bit: int) -> dict:
        """For one of the eight decisions, the nodes by depth: each gram's node, the counts, the
        weight of the node's own estimate and its weighted log probability."""
        out, low = {}, None
        for d in range(DEPTH, TOP - 1, -1):
            at, count, _ = self.levels[d]
            path = at >> U(16 - bit)
            new = np.concatenate([[True], path[1:] != path[:-1]])
            starts, node = np.flatnonzero(new), np.cumsum(new) - 1
            total = np.add.reduceat(count, starts)
            ones = np.add.reduceat(count * ((at >> U(15 - bit)) & U(1)), starts)
            value, weight = _estimate(total - ones, ones), np.ones(len(starts))
            if low is not None:
                parent = np.empty(len(low[1]), np.int64)
                parent[low[0]] = node[self.levels[d][2]]
                value, weight = _mixed(value, np.bincount(parent, low[1], len(starts)))
            low = node, value
            out[d] = node, total, ones, weight, value, at[starts]
        return out

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Of the nodes at depth TOP: the two context bytes and the path of bits decided so far
        (with a leading one) as a number, and zeros, ones and weighted log probability."""
        ids, values = [], []
        for bit in range(8):
            _, total, ones, _, value, at = self._nodes(bit)[TOP]
            path = ((at >> U(8)) & U(255)) >> U(8 - bit)
            ids.append((at >> U(48) << U(8)) | (path + U(1 << bit)))
            values.append(np.stack([total - ones, ones, value]))
        return np.concatenate(ids), np.concatenate(values, axis=1)

    def log10(self, top: "Top") -> np.ndarray:
        """Log10 of each gram's predicted probability."""
        out = np.zeros(len(self.grams))
        for bit in range(8):
            nodes, at = self._nodes(bit), np.arange(len(self.grams))
            one = ((self.grams >> U(15 - bit)) & U(1)).astype(bool)
            chance, trust = 0.5, 0.0
            for d in range(DEPTH, TOP - 1, -1):
                if d < DEPTH:
                    at = self.levels[d][2][at]
                node, total, ones, weight, _, _ = nodes[d]
                n = node[at]
                below = (1 - weight[n]) * trust
                chance = (1 - below) * ((ones + 0.5) / (total + 1))[n] + below * chance
                trust = (total / (total + DOUBT))[n]
            path = (((self.grams >> U(8)) & U(255)) >> U(8 - bit)).astype(np.int64) + (1 << bit)
            chance = top.chance((self.grams >> U(56)).astype(np.int64), path, chance, trust)
            out += np.log10(np.where(one, chance, 1 - chance))
        return out


class Top:
    """The nodes above depth TOP: at most 256 contexts of one byte, and the empty one."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        last, path = (ids >> U(16)).astype(np.int64), (ids & U(0xFF)).astype(np.int64)
        size = 256 * 256
        zeros, ones, below = (np.bincount(last * 256 + path, v, size) for v in values)
        both, self.weight_1 = _mixed(_estimate(zeros, ones), below)
        self.one_1, self.trust_1 = (ones + 0.5) / (zeros + ones + 1), (zeros + ones) / (zeros + ones + DOUBT)
        up = lambda v: v.reshape(256, 256).sum(axis=0)
        zeros, ones = up(zeros), up(ones)
        _, self.weight_0 = _mixed(_estimate(zeros, ones), up(np.where(self.trust_1 > 0, both, 0)))
        self.one_0 = (ones + 0.5) / (zeros + ones + 1)

    def chance(self, last, path, chance, trust):
        n = last * 256 + path
        below = (1 - self.weight_1[n]) * trust
        chance = (1 - below) * self.one_1[n] + below * chance
        below = (1 - self.weight_0[path]) * self.trust_1[n]
        return (1 - below) * self.one_0[path] + below * chance
