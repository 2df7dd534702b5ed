"""Stretches of text that repeat with a short period, such as looped output of a language model.

Internal pattern matching: blocks of a text are looked up in their neighbourhood. The places
where eight or more words recur within a text are put in the order of what follows them (a
sparse suffix array), so the places of a block are a range of that order; a wavelet tree over
it gives the next place after the block. A block at least as long as a run's period recurs
inside the run after exactly one period, so its places form a progression whose step is the
period. Blocks that follow each other with the same step are one candidate, which is then
extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import mix, text_slices, word_hashes, word_spans

SHORTEST = 24
REPEATS = 3
LEAST_BLOCK = 8
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Whole numbers below 2 ** bits, asked for the next larger one in a range of places."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(values.max(initial=1)).bit_length())
        self.zeros, self.ones_from = [], []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.append(0, np.cumsum(zero)))
            self.ones_from.append(int(zero.sum()))
            values = np.concatenate([values[zero], values[~zero]])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at the places from low up to high are smaller than value."""
        count = np.zeros_like(low)
        for bit, zeros, ones in zip(reversed(range(self.bits)), self.zeros, self.ones_from):
            a, b, right = zeros[low], zeros[high], (value >> bit & 1) == 1
            count += np.where(right, b - a, 0)
            low, high = np.where(right, ones + low - a, a), np.where(right, ones + high - b, b)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of that rank (from 0) at the places from low up to high."""
        value = np.zeros_like(low)
        for zeros, ones in zip(self.zeros, self.ones_from):
            a, b = zeros[low], zeros[high]
            right = rank >= b - a
            value = value * 2 + right
            rank = np.where(right, rank - (b - a), rank)
            low, high = np.where(right, ones + low - a, a), np.where(right, ones + high - b, b)
        return value


def factor_ranks(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per length 1, 2, 4, ...: numbers that order and identify what stands at each place; and where LEAST_BLOCK words recur.

    Ends with the first length at which no two places are equal.
    """
    n, length, recurring = len(words), 1, np.zeros(0, np.int64)
    rank = np.zeros(n + 1, np.int64)  # the last stands for the end of the text
    ranks: list[np.ndarray] = []
    active = np.argsort(words, kind="stable")
    group, key = np.zeros(n, np.int64), words[active]
    while len(active):
        # ``active`` is sorted by group, then by key; a rank is the place of the first member in this order.
        at, older = np.arange(len(active)), np.ones(len(active), bool)
        older[1:] = group[1:] != group[:-1]
        newer = older.copy()
        newer[1:] |= key[1:] != key[:-1]
        heads = np.flatnonzero(newer)
        sizes = np.diff(np.append(heads, len(active)))
        offset = at - np.maximum.accumulate(np.where(older, at, 0))
        rank[active] = np.repeat((group + offset)[heads], sizes) + (length == 1)
        ranks.append(rank.copy())
        active = active[np.repeat(sizes > 1, sizes)]
        if length == LEAST_BLOCK:
            recurring = active
        group, key = rank[active], rank[np.minimum(active + length, n)]
        order = np.lexsort((key, group))
        active, group, key, length = active[order], group[order], key[order], length * 2
    return ranks, recurring


def scales() -> Iterator[tuple[int, int, int, int]]:
    """Block length, step between blocks, and the shortest and longest period they find.

    Any run of REPEATS periods and SHORTEST words holds a whole block that recurs in it.
    """
    yield LEAST_BLOCK, LEAST_BLOCK, 1, LEAST_BLOCK
    length = LEAST_BLOCK
    while True:
        yield length * 3 // 2, length // 2, length + 1, length * 3 // 2
        yield length * 2, length, length * 3 // 2 + 1, length * 2
        length *= 2


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run: at least SHORTEST words and REPEATS times their smallest period, not extendable."""
    ranks, places = factor_ranks(words)
    found: list[tuple[int, int, int]] = []
    if len(places):
        places = places[np.argsort(ranks[-1][places])]
        tree = WaveletTree(places)
        where = np.full(len(words), -1)
        where[places] = np.arange(len(places))
    for length, step, least, most in scales():
        level = length.bit_length() - 1
        if not len(places) or level >= len(ranks):
            return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)
        rank, rest = ranks[level], np.minimum(places + length - (1 << level), len(words))
        heads = np.flatnonzero(np.append(True, (rank[places[1:]] != rank[places[:-1]]) | (rank[rest[1:]] != rank[rest[:-1]])))
        blocks = np.arange(0, len(words), step)
        blocks = blocks[where[blocks] >= 0]
        own = np.searchsorted(heads, where[blocks], "right")
        low, high = heads[own - 1], np.append(heads, len(places))[own]
        blocks, low, high = (values[high - low > 1] for values in (blocks, low, high))
        rank_after = tree.smaller(low, high, blocks + 1)
        later = rank_after < high - low
        blocks = blocks[later]
        period = tree.ranked(low[later], high[later], rank_after[later]) - blocks
        near = (period >= least) & (period <= most)
        blocks, period = blocks[near], period[near]
        if not len(blocks):
            continue
        new = np.append(True, (np.diff(blocks) != step) | (np.diff(period) != 0))
        first, period = blocks[new], period[new]
        end = blocks[np.append(new[1:], True)] + length
        enough = np.maximum(SHORTEST, REPEATS * period) - period
        for a, b, p, e in zip(*(values[end - first + 2 * step > enough].tolist() for values in (first, end, period, enough))):
            # The blocks before and after are not part of the progression, so the run ends inside them.
            before = words[max(0, a - step):a] != words[max(0, a - step) + p:a + p]
            after = words[b:b + step][:max(0, len(words) - b - p)] != words[b + p:b + p + step]
            a -= int(np.argmax(before[::-1])) if before.any() else len(before)
            b += int(np.argmax(after)) if after.any() else len(after)
            if b - a >= e:
                found.append((a, b - a + p, p))


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, runs = [], [], []
        for _, _, data, offsets in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            # Words differ between texts, so nothing recurs across them.
            found = find_runs(word_hashes(data, starts, ends) ^ mix(doc.astype(np.uint64) + np.uint64(1)))
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, found[:, 0] + found[:, 2], 1)
            np.add.at(edge, found[:, 0] + found[:, 1], -1)
            kept, cuts, raw = np.cumsum(edge[:-1]) == 0, np.searchsorted(found[:, 0], first), data.tobytes()
            for k in range(len(offsets) - 1):
                words, own = raw[offsets[k]:offsets[k + 1]].split(), found[cuts[k]:cuts[k + 1]]
                counts.append(len(words))
                if len(own):
                    words = [words[i] for i in np.flatnonzero(kept[first[k]:first[k + 1]])]
                texts.append(b" ".join(words).decode())
                runs.append([{"start": s - int(first[k]), "length": n, "period": p} for s, n, p in own.tolist()])
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in others), pa.array([t if m else None for t, m in zip(texts, batch["text"].is_valid().to_pylist())], pa.string()),
             pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN))], [*others, "text", "n_words", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text, any others) with every periodic run cut to its first period.

    A run is a stretch of at least 24 words and three times its smallest period in which words one
    period apart are identical, and which no neighbouring word extends. Words are separated by
    ASCII white space; those that stay are joined by single spaces. A word in several runs stays
    only if it lies in the first period of each. Adds n_words (before the cut) and runs (start
    word, length, period; by start, then period). NULL texts stay NULL and have no words. Columns
    named n_words or runs are replaced; each row is judged alone, so ties and repeated rows don't matter.
    """
    docs = docs.drop("n_words", "runs")
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "text string, n_words long",
                        "runs array<struct<start:long,length:long,period:long>>"])
    return docs.mapInArrow(collapse, schema)
