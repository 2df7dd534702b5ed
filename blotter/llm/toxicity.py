"""Toxicity of whole texts by a string-kernel support vector machine.

Words are compared by the letter triples that they share as subsequences. Letters between the
three cost a discount, so an insult with inserted, doubled or masked letters stays close to
the insult itself. Landmarks are words and beginnings of words from labelled texts; a text is
described by its two nearest words to each landmark, mapped into kernel space by the Nystroem
method, and a linear support vector machine over that is trained on the labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 12_000
LANDMARKS = 64
CANDIDATES = 1000
# Shortest and longest beginning of a word that can stand for all its forms.
STEM = 4, 16
# What a toxic text still counts for after each landmark that it holds.
COVERED = 0.5
DISCOUNT = 0.6
# Words less alike than this are taken as unrelated.
FLOOR = 0.45
STEPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
CACHED_WORDS = 600_000
# Signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")
SINGLE = re.compile(r"(?:(?<=\s)|\A)(?:\S\s+){3,}\S(?!\S)")


def letters(word: str) -> str:
    """The word's letters in lower case, with look-alikes read as letters if it has any letter."""
    if not word.isalpha():
        word = "".join(filter(str.isalpha, word.translate(LOOKALIKES))) if any(map(str.isalpha, word)) else ""
    return word


def words(text: str) -> set[str]:
    """Different words of a text; a row of single letters is also read as one word."""
    text = text.lower()
    return {*text.split(), *("".join(run.split()) for run in SINGLE.findall(text))}


def stems(text: str) -> set[str]:
    """The letters of every word, and the beginnings that its other forms may share."""
    own = {letters(word) for word in words(text)}
    return own | {word[:k] for word in own for k in range(STEM[0], min(len(word), STEM[1] + 1))}


def covering(held: np.ndarray, clean: np.ndarray, alike: np.ndarray, most: int) -> list[int]:
    """Up to ``most`` candidates, each unlike those before it and chosen for toxic texts that these leave out.

    ``held`` tells which candidate (row) stands in which toxic text, ``clean`` in what share of the others.
    """
    left, free, chosen = np.ones(held.shape[1]), np.ones(len(held), bool), []
    while len(chosen) < most and free.any():
        k = int(np.where(free, held @ left / len(left) - clean * left.mean(), -np.inf).argmax())
        chosen.append(k)
        left[held[k] > 0] *= COVERED
        free &= alike[:, k] < 0.8
        free[k] = False
    return chosen


def triples(group: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of all discounted letter triples of each word; weight 0 fills short rows up."""
    longest = max([3, *map(len, group)])
    codes = np.zeros((len(group), longest + 6), np.int32)
    flat = np.frombuffer("".join(word.ljust(longest, "\0") for word in group).encode("utf-32-le"), "<u4").reshape(-1, longest)
    # a to z have numbers of their own; other letters share the rest of 1 to 63.
    codes[:, :longest] = np.where(flat == 0, 0, np.where((flat >= 97) & (flat <= 122), flat - 96, 27 + flat % 37))
    parts, weights = [], []
    for a, b in STEPS:
        x, y, z = codes[:, :longest - 2], codes[:, a:a + longest - 2], codes[:, a + b:a + b + longest - 2]
        parts.append((x << 12) | (y << 6) | z)
        weights.append(np.where(z > 0, np.float32(DISCOUNT ** (a + b - 2)), np.float32(0)))
    return np.concatenate(parts, axis=1), np.concatenate(weights, axis=1)


def squared_norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Kernel of each word with itself; equal triples of a word add up first."""
    order = codes.argsort(axis=1, kind="stable")
    codes, weights = np.take_along_axis(codes, order, 1), np.take_along_axis(weights, order, 1)
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    sums = np.add.reduceat(weights.ravel(), np.flatnonzero(new))
    return np.bincount(np.nonzero(new)[0], sums.astype(np.float64) ** 2, len(codes))


@dataclass
class Kernel:
    """Similarity (0 to 1) of words with a fixed list of landmark words."""

    landmarks: list[str]
    known: dict[str, np.ndarray | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        codes, weights = triples(self.landmarks)
        used, column = np.unique(codes, return_inverse=True)
        self.row = np.full(1 << 18, -1, np.int32)
        self.row[used] = np.arange(len(used))
        self.table = np.zeros((len(used), len(self.landmarks)), np.float32)
        np.add.at(self.table, (column.reshape(codes.shape), np.arange(len(codes))[:, None]), weights)
        self.table /= np.sqrt(np.maximum(squared_norms(codes, weights), 1e-9))
        self.most = self.table.max(axis=1)

    def similar(self, group: list[str]) -> np.ndarray:
        """One row for each word, one column for each landmark."""
        out = np.zeros((len(group), len(self.landmarks)), np.float32)
        order = sorted(range(len(group)), key=lambda k: len(group[k]))
        while order:
            # Words of like length side by side, a bounded number of letters at once.
            count = max(1, min(len(order), (1 << 17) // (len(group[order[-1]]) + 1)))
            own, order = np.array(order[-count:]), order[:-count]
            codes, weights = triples([group[k] for k in own])
            rows = np.where(weights > 0, self.row[codes], -1)
            # No landmark can be nearer than its best triples together; equal triples only lower this.
            bound = (self.most[rows] * (rows >= 0) * weights).sum(axis=1) / np.sqrt(np.maximum((weights**2).sum(axis=1), 1e-9))
            close = np.flatnonzero(bound >= FLOOR)
            if not len(close):
                continue
            # Only a bounded number of products with all landmarks is held at once.
            for some in np.array_split(close, len(close) * codes.shape[1] * len(self.landmarks) // (1 << 23) + 1):
                word, place = np.nonzero(rows[some] >= 0)
                first = np.flatnonzero(np.diff(word, prepend=-1))
                if not len(first):
                    continue
                shared = self.table[rows[some][word, place]] * weights[some][word, place][:, None]
                near = np.add.reduceat(shared, first, axis=0) / np.sqrt(squared_norms(codes[some], weights[some]))[word[first], None]
                out[own[some[word[first]]]] = np.where(near >= FLOOR, near, 0)
        return out

    def describe(self, texts: list[str]) -> np.ndarray:
        """For each text, the similarity of its nearest word to each landmark, then of the second nearest."""
        out = np.zeros((len(texts), 2, len(self.landmarks)), np.float32)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = [words(text) for text in texts]
        new = list(set().union(*found).difference(self.known)) if found else []
        for word, near in zip(new, self.similar([letters(word) for word in new])):
            self.known[word] = near.copy() if near.any() else None
        for k, own in enumerate(found):
            near = [v for v in map(self.known.__getitem__, own) if v is not None]
            if len(near) > 1:
                out[k] = np.partition(near, -2, axis=0)[:-3:-1]
            elif near:
                out[k, 0] = near[0]
        return out.reshape(len(texts), -1)


@dataclass
class Model:
    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def score(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(described @ self.weights + self.bias, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by Newton steps on the rows inside the margin."""
    rows, sign = np.hstack([x, np.ones((len(x), 1))]), np.where(y > 0, 1.0, -1.0)
    w, keep = np.zeros(rows.shape[1]), np.diag([*[1.0] * x.shape[1], 1e-6])
    inside = np.ones(len(x), bool)
    for _ in range(rounds):
        own = rows[inside]
        w = np.linalg.solve(keep + 2 * cost * own.T @ own, 2 * cost * own.T @ sign[inside])
        now = sign * (rows @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w[:-1], float(w[-1])


def calibrated(margin: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities, for softened labels."""
    positive = (y > 0).sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (len(y) - positive + 2))
    rows, w = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w = w - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(2), rows.T @ (p - target) + 1e-4 * (w - [1, 0]))
    return float(w[0]), float(w[1])


def describe(batches: Iterator[pa.RecordBatch], landmarks: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    kernel = Kernel(landmarks)
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            yield batch, kernel.describe([text or "" for text in batch["text"].to_pylist()])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1), at most ``sample`` labels, chosen by hash.

    Landmarks are words, or beginnings of words, that stand in more of the toxic texts than of the
    others. Each is chosen for toxic texts that those before it leave out, so that rarer languages
    get theirs too. Rows without label count for nothing; with labels of one kind only, every text
    scores that kind's share.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") > 0).cast("int").alias("toxic"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                own = sorted(stems(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([toxic] * len(own), pa.int64())], ["word", "toxic"])

    toxic, number = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < number:
        share = toxic / number if number else 0.0
        return Model(["none"], np.zeros(2), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    counts = rows.mapInArrow(split, "word string, toxic long").where("length(word) > 2").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    lift = F.col("bad") / toxic - (F.col("n") - F.col("bad")) / (number - toxic)
    best = counts.where("bad > 1").orderBy(lift.desc(), F.length("word").desc(), "word").limit(CANDIDATES).collect()
    clean = np.array([(row.n - row.bad) / (number - toxic) for row in best] or [0.0])
    best = [row.word for row in best] or ["none"]

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = {word: k for k, word in enumerate(best)}
        for batch in batches:
            own = [sorted(column[word] for word in stems(text or "") & column.keys()) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.int32()))], ["held"])

    held = np.zeros((len(best), toxic), np.float32)
    for k, row in enumerate(rows.where("toxic = 1").select("text").mapInArrow(holders, "held array<int>").collect()):
        held[row.held, k] = 1
    alike = Kernel(best).similar(best)
    marks = covering(held, clean, alike, landmarks)
    names = [best[k] for k in marks]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, near in describe(batches, names):
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(list(near), pa.list_(pa.float32()))], ["toxic", "near"])

    table = rows.mapInArrow(described, "toxic int, near array<float>").toArrow()
    x, y = np.stack(table["near"].to_pylist()).astype(np.float64), table["toxic"].to_numpy()
    # Nystroem: texts in the coordinates of the landmarks' own kernel matrix.
    values, axes = np.linalg.eigh(alike[np.ix_(marks, marks)].astype(np.float64))
    to_space = axes / np.sqrt(np.maximum(values, 1e-2))
    to_space = np.kron(np.eye(2), to_space)
    w, bias = fit_machine(x @ to_space, y)
    slope, shift = calibrated(x @ to_space @ w + bias, y)
    return Model(names, to_space @ w * slope, bias * slope + shift)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text, any others) with toxicity, from 0 to 1; 0.5 or more is likelier toxic than not.

    A NULL or empty text scores like one without any suspicious word. A column named toxicity
    is replaced.
    """
    docs = docs.drop("toxicity")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, near in describe(batches, model.landmarks):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(near.astype(np.float64)))], [*batch.schema.names, "toxicity"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "toxicity double"])
    return docs.mapInArrow(scored, schema)
