"""Find passages of a text that repeat themselves word by word, and collapse them.

A run is a stretch of words with a smallest period q, at least two periods long, that no
neighbouring word extends.  All runs of a text are found by their Lyndon roots: for one of two
opposite orders of the words, the longest Lyndon word that starts somewhere in a run's first period
is as long as its period.  So each position gives two candidate periods, and each candidate is extended to both
sides as far as the words agree.  How far two places of a text agree is the depth of the lowest common
ancestor of two leaves in the text's suffix tree, or in that of the reversed text for the words before them.

Only parts of a text that hold a repeated group of words can lie in a run, so trees are built of these alone.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WORD

SHORTEST = 12
FOUND = "start array<long>, length array<long>, period array<long>, collapsed string"


class SuffixTree:
    """The suffix tree of a list of numbers above 0, built from left to right by Ukkonen's method.

    ``order`` lists the suffixes as the leaves come in a tour of the tree, that is, sorted, and ``rank`` is each
    suffix's place there.
    """

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]
        self.width = max(self.symbols) + 1
        self._grow()
        self._tour()

    def _grow(self) -> None:
        text, width = self.symbols, self.width
        # A child hangs at the number of its parent times the width, plus the first symbol of its edge.
        child, start, end, link, suffix = {}, [0], [0], [0], [-1]
        # A new inner node waits for its link until the next place is found; the root's link is a dummy for when none waits.
        never, node, edge, length, open_ = len(text), 0, 0, 0, 0
        for i, symbol in enumerate(text):
            open_ += 1
            unlinked = 0
            while open_:
                if not length:
                    edge = i
                place = node * width + text[edge]
                below = child.get(place)
                if below is None:
                    child[place] = len(start)
                    start.append(i), end.append(never), link.append(0), suffix.append(i - open_ + 1)
                    link[unlinked], unlinked = node, 0
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        link[unlinked] = node
                        break
                    middle = child[place] = len(start)
                    start.append(first), end.append(first + length), link.append(0), suffix.append(-1)
                    child[middle * width + symbol] = middle + 1
                    start.append(i), end.append(never), link.append(0), suffix.append(i - open_ + 1)
                    start[below] = first + length
                    child[middle * width + text[first + length]] = below
                    link[unlinked], unlinked = middle, middle
                link[0] = 0
                open_ -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - open_ + 1
        self.child, self.start, self.end, self.suffix = child, start, end, suffix

    def _tour(self) -> None:
        """Walk around the tree and note, before each leaf, the depth of the highest node passed since the last one."""
        places = np.sort(np.fromiter(self.child, dtype=np.int64, count=len(self.child)))[::-1]
        parents, first = np.unique(-(places // self.width), return_index=True)
        children = [self.child[p] for p in places.tolist()]
        cuts = [*first.tolist(), len(children)]
        below = {-p: children[a:b] for p, a, b in zip(parents.tolist(), cuts, cuts[1:])}
        start, end, suffix = self.start, self.end, self.suffix
        order, passed, todo = [], [], [(0, 0, 0)]
        while todo:
            node, depth, high = todo.pop()
            if suffix[node] >= 0:
                order.append(suffix[node])
                passed.append(high)
                continue
            depth += end[node] - start[node]
            own = below[node]
            todo.extend([(c, depth, depth) for c in own[:-1]])
            todo.append((own[-1], depth, high))
        self.order = np.array(order)
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[self.order] = np.arange(len(order))
        self.lowest = [np.array(passed, dtype=np.int32)]
        while (step := 1 << len(self.lowest) - 1) * 2 <= len(order):
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common at their starts; a and b differ."""
        one, other = self.rank[a], self.rank[b]
        first, last = np.minimum(one, other) + 1, np.maximum(one, other)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.lowest[k][first[own]], self.lowest[k][last[own] - (1 << int(k)) + 1])
        return found


def next_above(values: list[int]) -> np.ndarray:
    """For each value the place of the next greater one; the number of values if there is none."""
    found, waiting = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] < value:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found)


def all_runs(symbols: list[int]) -> np.ndarray:
    """Every run of at least two periods as a row (start, length, period), sorted by start and period."""
    n = len(symbols)
    if n < 2:
        return np.empty((0, 3), dtype=np.int64)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    rank = forward.rank[:n]
    at = np.arange(n)
    smaller, greater = next_above((-rank).tolist()), next_above(rank.tolist())
    at, end = np.concatenate((at, at)), np.concatenate((smaller, greater))
    at, end = at[end < n], end[end < n]
    period = end - at
    after = forward.common(at, end)
    before = np.zeros(len(at), dtype=np.int64)
    inner = at > 0
    before[inner] = backward.common(n - at[inner], n - end[inner])
    runs = np.stack((at - before, before + period + after, period), axis=1)[before + after >= period]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeated_parts(symbols: np.ndarray, size: int) -> np.ndarray:
    """Marks every place inside a group of ``size`` symbols that stands in the text more than once.

    Groups are compared by a hash, so a rare group too many may be marked.
    """
    marked = np.zeros(len(symbols), dtype=bool)
    if len(symbols) <= size:
        return marked
    n = len(symbols) - size + 1
    group = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        group = (group ^ symbols[k : k + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        group ^= group >> np.uint64(29)
    order = np.argsort(group, kind="stable")
    equal = group[order[1:]] == group[order[:-1]]
    for k in range(size):
        marked[order[1:][equal] + k] = True
        marked[order[:-1][equal] + k] = True
    return marked


def runs_of(words: list[str], shortest: int = SHORTEST) -> np.ndarray:
    """The runs of at least ``shortest`` words and two periods, as rows (start, length, period).

    A run of length n and period q repeats, q words on, each group of n - q words or fewer; n - q is at least half of
    ``shortest``.  So its words all lie in repeated groups of that size, and so would a word that extends it.  These
    parts are searched together, with a different symbol between one and the next.
    """
    symbols = pd.factorize(np.array(words, dtype=object))[0] + 1
    places = np.flatnonzero(repeated_parts(symbols, (shortest + 1) // 2))
    if not len(places):
        return np.empty((0, 3), dtype=np.int64)
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    joined = np.insert(symbols[places], gaps, symbols.max() + 1 + np.arange(len(gaps)))
    places = np.insert(places, gaps, -1)
    runs = all_runs((np.unique(joined, return_inverse=True)[1] + 1).tolist())
    runs = runs[runs[:, 1] >= shortest]
    runs[:, 0] = places[runs[:, 0]]
    return runs


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words joined by one space, without those that any run holds after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join([w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside])


def find_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """The runs of a text: a struct of the arrays start, length and period, sorted by start and period, and ``collapsed``.

    Starts count words from 0.  A run is at least ``shortest`` words and two periods long.  ``collapsed`` is the text with only the first period of
    each run.  A null text counts as empty: no runs and an empty collapsed text.  Each row is judged alone, so
    repeated rows get equal results.
    """
    word = re.compile(WORD)

    def search(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            words = word.findall(t or "")
            runs = runs_of(words, shortest)
            found.append((*runs.T, collapse(words, runs) if len(runs) else " ".join(words)))
        return pd.DataFrame(found, columns=["start", "length", "period", "collapsed"])

    return F.pandas_udf(search, FOUND)(text)


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its number of runs, the longest run, and digests of all runs and of the collapsed text.

    The longest run is the first one by start, then period, of those with the greatest length; its columns are null
    where a text has none.  ``exponent_milli`` tells how many thousandths of a period it holds.
    """
    found = documents.select("doc_id", find_runs(F.col("text")).alias("found"))
    runs = F.arrays_zip(F.col("found.start").alias("start"), F.col("found.length").alias("length"), F.col("found.period").alias("period"))
    found = found.select("doc_id", runs.alias("runs"), "found.collapsed")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    length, period = -F.col("longest.size"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
