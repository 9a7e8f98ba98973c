"""Context-tree weighting over bytes: mix predictions from contexts of every length.

Each byte is eight binary decisions.  For a decision, every context (the last 0 to ``DEPTH``
bytes) that was seen in training has counts of zeros and ones, and the
Krichevsky-Trofimov estimate from them.  Whether to trust a context's own estimate or
those of the longer contexts is weighted by how well either would have coded the training text.

Contexts that end in the same ``SHARED`` bytes are a family.  A family's part of the tree can be
built and read without any other; only the few shortest contexts above are common to all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 4
SHARED = 2
SLOTS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving ``x`` up by eight."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum(np.log(x + i) for i in range(8))


def text_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts, each after a blank context and with an end byte, and where its coded bytes begin and end."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    gap = bytes(DEPTH)
    data = np.frombuffer(gap + gap.join(parts) + gap, dtype=np.uint8)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    begin = np.cumsum([DEPTH] + [len(p) + DEPTH for p in parts])[:-1]
    return data, begin, begin + [len(p) + 1 for p in parts]


def grams(data: np.ndarray) -> np.ndarray:
    """For each byte from place ``DEPTH`` on, the byte with the ``DEPTH`` bytes before it, as a number."""
    wide = data.astype(np.uint64)
    out = wide[: len(wide) - DEPTH].copy()
    for i in range(1, DEPTH + 1):
        out <<= np.uint64(8)
        out |= wide[i : len(wide) - DEPTH + i]
    return out


class Level(NamedTuple):
    """The decisions taken after contexts of one length, sorted by ``node``: the context, then the byte's leading bits after a marking one."""

    node: np.ndarray
    ones: np.ndarray
    total: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray


def weigh(node: np.ndarray, ones: np.ndarray, total: np.ndarray, longer: np.ndarray | None) -> Level:
    """A level from its counts and the summed weighted log probabilities of the ``longer`` contexts, if there are any."""
    zeros = total - ones
    own = log_gamma(ones + 0.5) + log_gamma(zeros + 0.5) - log_gamma(total + 1.0) - np.log(np.pi)
    if longer is None:
        return Level(node, ones, total, own, np.ones(len(node)))
    both = np.logaddexp(own, longer) - np.log(2)
    return Level(node, ones, total, both, np.exp(own - np.log(2) - both))


def longest(keys: np.ndarray, n: np.ndarray) -> Level:
    """The level of the longest contexts, from sorted numbers of context and byte and how often each was seen."""
    context, byte = keys & ~np.uint64(255), keys & np.uint64(255)
    nodes, ones, totals = [], [], []
    for bits in range(8):
        node = context | (np.uint64(1 << bits) | (byte >> np.uint64(8 - bits)))
        first = np.flatnonzero(np.concatenate((node[:1] == node[:1], node[1:] != node[:-1])))
        bit = (byte >> np.uint64(7 - bits)) & np.uint64(1)
        nodes.append(node[first])
        ones.append(np.add.reduceat(n * bit, first) if len(first) else np.zeros(0))
        totals.append(np.add.reduceat(n, first) if len(first) else np.zeros(0))
    node = np.concatenate(nodes)
    order = np.argsort(node)
    return weigh(node[order], np.concatenate(ones)[order].astype(float), np.concatenate(totals)[order].astype(float), None)


def shorter(level: Level, depth: int) -> Level:
    """The level of contexts of ``depth`` bytes, from that of contexts one byte longer."""
    node, at = np.unique(level.node & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
    add = lambda values: np.bincount(at, values, len(node))
    return weigh(node, add(level.ones), add(level.total), add(level.weighted))


def levels(level: Level, depth: int, until: int) -> list[Level]:
    """``level``, of contexts of ``depth`` bytes, and all shorter ones down to ``until`` bytes; the shortest first."""
    out = [level]
    while depth > until:
        depth -= 1
        out.insert(0, shorter(out[0], depth))
    return out


def costs(tree: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after its context, decision by decision; ``tree`` has a level for every length."""
    out = np.zeros(len(keys))
    byte = keys & np.uint64(255)
    for bits in range(8):
        bit = (byte >> np.uint64(7 - bits)) & np.uint64(1)
        one, trust = np.zeros(len(keys)), np.ones(len(keys))
        last = np.full(len(keys), 0.5)
        for depth, level in enumerate(tree):
            if not len(level.node):
                continue
            context = keys & np.uint64((1 << 8 * (depth + 1)) - 1) & ~np.uint64(255)
            want = context | (np.uint64(1 << bits) | (byte >> np.uint64(8 - bits)))
            at = np.minimum(np.searchsorted(level.node, want), len(level.node) - 1)
            seen = level.node[at] == want
            p = (level.ones[at] + 0.5) / (level.total[at] + 1.0)
            # Where a context was not seen, the next shorter one has the last word.
            last = np.where(seen, p, last)
            one += np.where(seen, trust * level.stop[at] * p, 0)
            trust = np.where(seen, trust * (1 - level.stop[at]), trust)
        one += trust * last
        out += np.log10(np.clip(np.where(bit == 1, one, 1 - one), 1e-12, 1))
    return out


class Prices:
    """The costs of many bytes in context, by sorted ``keys``, laid out for looking up whole texts."""

    def __init__(self, keys: np.ndarray, cost: np.ndarray):
        self.keys, self.cost = keys, cost
        self.slots = np.full(1 << SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.slot_cost = np.zeros(1 << SLOTS)
        slot, first = np.unique(self._slot(keys), return_index=True)
        self.slots[slot], self.slot_cost[slot] = keys[first], cost[first]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> np.uint64(64 - SLOTS)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each of ``keys``, 0 where it is not known, and the places of those."""
        slot = self._slot(keys)
        hit = self.slots[slot] == keys
        cost = np.where(hit, self.slot_cost[slot], 0.0)
        missed = np.flatnonzero(~hit)
        if not len(self.keys):
            return cost, missed
        at = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        known = self.keys[at] == keys[missed]
        cost[missed[known]] = self.cost[at[known]]
        return cost, missed[~known]
