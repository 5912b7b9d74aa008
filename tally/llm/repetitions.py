"""Finding stretches of a text that repeat with a period, word by word.

A run is a stretch whose words equal those a fixed number of words before, at least four times
over, and that cannot be longer. Each run holds a block of a power of two words, no shorter
than its period, whose next occurrence lies one period further on. So the search asks, for
blocks of every such length at every half length, where each occurs next in the window beside
it: the suffix array gives the block's occurrences as one range, and a wavelet matrix over the
array finds the smallest place in that range behind the block. Occurrences that close form a
progression, whose difference is the candidate period, and ranks of equal blocks tell how far
the repetition goes in both directions.

Texts in which no five words occur twice hold no run and are not searched. Others are searched
together, as one sequence in which a word that occurs nowhere else ends each text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: A run's least length, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Words that are searched together, unless a single text has more.
SEARCH_WORDS = 50_000

_ADDED = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class BlockRanks:
    """Equal blocks of 1, 2, 4, ... words of a sequence have equal ranks, and the suffix array
    lists the places of the sequence so that those of equal blocks are neighbours."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
        size = len(words)
        while True:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            behind = np.zeros(size, np.int64)
            behind[: max(size - step, 0)] = last[step:] + 1
            key = last * (size + 1) + behind
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            ranks = np.empty(size, np.int64)
            ranks[self.suffixes] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
            self.levels.append(ranks)
            if 2 * step > longest or ranks.max(initial=0) == size - 1:
                return

    def extent(self, left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words from the places `left` on equal those from `right` on; with `ahead`
        false, how many words before them do."""
        length, size = np.zeros(len(left), np.int64), len(self.suffixes)
        for level in reversed(range(len(self.levels))):
            step, ranks = 1 << level, self.levels[level]
            a, b = (left + length, right + length) if ahead else (left - length - step, right - length - step)
            inside = (a >= 0) & (b < size)
            same = inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)])
            length += np.where(same, step, 0)
        return length


class PlaceMatrix:
    """A wavelet matrix over a permutation: one row of bits a level, from the highest one,
    each level's zeros before its ones."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(len(values) - 1).bit_length(), 1)
        self.zeros, self.ones = [], []
        for level in reversed(range(self.bits)):
            bit = values >> level & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least `least` in each range `low:high`; -1 if there is none."""
        smaller = np.zeros(len(low), np.int64)
        a, b = low, high
        for level, (zeros, ones) in enumerate(zip(self.zeros, self.ones)):
            up = least >> (self.bits - 1 - level) & 1 == 1
            to_a, to_b = ones[a], ones[b]
            smaller += np.where(up, (b - to_b) - (a - to_a), 0)
            a, b = np.where(up, zeros + to_a, a - to_a), np.where(up, zeros + to_b, b - to_b)
        found = (smaller < high - low) & (least >> self.bits == 0)
        a, b, k = low[found], high[found], smaller[found]
        value = np.zeros(len(a), np.int64)
        for zeros, ones in zip(self.zeros, self.ones):
            to_a, to_b = ones[a], ones[b]
            below = (b - to_b) - (a - to_a)
            up = k >= below
            k = k - np.where(up, below, 0)
            a, b = np.where(up, zeros + to_a, a - to_a), np.where(up, zeros + to_b, b - to_b)
            value = value << 1 | up
        out = np.full(len(low), -1, np.int64)
        out[found] = value
        return out


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of numbered words, as rows `(start, length, period)` in order.

    `longest` bounds the length of a run, for sequences of several texts.
    """
    longest = len(words) if longest is None else longest
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    ranks = BlockRanks(words, longest)
    places, found = PlaceMatrix(ranks.suffixes), []
    for level, equal in enumerate(ranks.levels):
        block = 1 << level
        if block // 2 * LEAST_PERIODS > longest:
            break
        ordered = equal[ranks.suffixes]
        starts = np.arange(0, len(words), max(block // 2, 1))
        low = np.searchsorted(ordered, equal[starts], "left")
        high = np.searchsorted(ordered, equal[starts], "right")
        again = high - low > 1
        starts = starts[again]
        period = places.successor(low[again], high[again], starts + 1) - starts
        near = (period > 0) & (period <= block)
        starts, period = starts[near], period[near]
        before = ranks.extent(starts, starts + period, ahead=False)
        length = before + ranks.extent(starts, starts + period, ahead=True) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack((starts - before, length, period), axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def keep_first_periods(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of `size` words stay if each run keeps its first period only."""
    dropped = np.zeros(size + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(dropped[:-1]) == 0


def _search(texts: list[np.ndarray], next_word: int) -> Iterator[np.ndarray]:
    """The runs of each text."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    marks = np.arange(next_word, next_word + len(texts))
    joined = np.concatenate([part for t, mark in zip(texts, marks) for part in (t, [mark])])
    runs = find_runs(joined, max(map(len, texts)))
    whose = np.searchsorted(ends, runs[:, 0], "right")
    bounds = np.searchsorted(whose, np.arange(len(texts) + 1))
    for k, end in enumerate(ends.tolist()):
        yield runs[bounds[k] : bounds[k + 1]] - [end - len(texts[k]) - 1, 0, 0]


def _repeated_fives(words: np.ndarray, size: int) -> np.ndarray:
    """Places where the same five words begin, each with the next such place, as two rows.
    `size` is above every word."""
    rank = words
    for step in (1, 2):
        pair = rank[:-step] * size + rank[step:]
        rank = np.unique(pair, return_inverse=True)[1]
        size = len(rank) + 1
    five = rank[:-1] * (int(words.max()) + 1) + words[4:]
    order = np.argsort(five, kind="stable")
    same = five[order][1:] == five[order][:-1]
    return np.stack((order[:-1][same], order[1:][same]))


def runs_of_texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Per text its number of words, its runs and its words with each run's first period only."""
    number = defaultdict(count().__next__)
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    numbered = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split]
    none = np.empty((0, 3), np.int64)
    runs = [none] * len(texts)
    joined = np.concatenate([part for k, t in enumerate(numbered) for part in (t, [len(number) + k])])
    if len(joined) > LEAST_WORDS:
        ends = np.cumsum([len(t) + 1 for t in numbered])
        first, second = np.searchsorted(ends, _repeated_fives(joined, len(number) + len(texts)), "right")
        waiting, held = [], 0
        hopeful = np.unique(first[first == second]).tolist()
        for k in hopeful:
            waiting.append(k)
            held += len(numbered[k])
            if held > SEARCH_WORDS or k == hopeful[-1]:
                for own, found in zip(waiting, _search([numbered[w] for w in waiting], len(number))):
                    runs[own] = found
                waiting, held = [], 0
    for words, found in zip(split, runs):
        size = len(words)
        if len(found):
            words = [words[k] for k in np.flatnonzero(keep_first_periods(size, found)).tolist()]
        yield size, found, b" ".join(words).decode("utf-8", "surrogatepass")


def add_runs(docs: DataFrame) -> DataFrame:
    """`docs` with `n_words`, `runs (start, length, period)` and `collapsed` of their `text`.

    Words are separated by spaces, tabs and line breaks, and numbered from 0. `runs` are in
    order of start, then period; `collapsed` has the words, with single spaces between them,
    without those that a run holds after its first period. A missing text has no words.
    Columns of the added names are replaced, others stay as they are; repeated rows have equal
    results, and an empty table gives an empty one. Very long texts are searched whole, with
    memory in proportion to their length.
    """
    added = StructType.fromDDL(_ADDED)
    docs = docs.drop(*added.names)
    kinds = [pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                sizes, runs, texts = zip(*runs_of_texts(rows.column("text").to_pylist()))
                ends = pa.array(np.concatenate(([0], np.cumsum(list(map(len, runs))))), pa.int32())
                parts = pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(runs).T)), fields=list(kinds[1].value_type))
                columns = [pa.array(sizes, kinds[0]), pa.ListArray.from_arrays(ends, parts), pa.array(texts, kinds[2])]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *added.names])

    return docs.mapInArrow(run, StructType([*docs.schema, *added]))
