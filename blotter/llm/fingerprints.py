"""SimHash fingerprints and the groups of documents that they link.

Near fingerprints are found by covering with anchors. Each half of a fingerprint offers 31
bits, whose perfect single-error-correcting code has a code word within one bit of every
value. Two fingerprints that differ in at most three bits differ in at most one bit of one
half, so the code word nearest to one lies within two bits (covering radius plus one) of the
other. Every fingerprint is therefore placed at its nearest anchor, copied to all anchors
within two bits, and compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from ..sources.tables import stored

SHINGLE = 3
DISTANCE = 2
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LANES = np.uint64(0x0101010101010101)
HASHES = 1 << 20


def majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the bits that are set in over half of its hashes; ``first`` has the rows' ends, from 0."""
    sizes = np.diff(first)
    out, some = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    if not len(some):
        return out
    # Eight counters share a 64-bit sum, so at most 255 hashes are added before they are widened.
    parts = -(-sizes[some] // 255)
    begin = np.repeat(first[some], parts) + 255 * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    rows = np.cumsum(parts) - parts
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, begin)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), rows, axis=0)
        over = (2 * counts > sizes[some][:, None]).astype(np.uint64)
        out[some] |= (over << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def fingerprint(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, hashes, first, held = [], [], [0], 0

        def flush() -> None:
            nonlocal hashes, first, held
            prints.append(majority(np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array(first)))
            hashes, first, held = [], [0], 0

        for text in batch["text"]:
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(LOWER).split()
            if words:
                size = min(shingle, len(words))
                line, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1].tolist()
                cuts = map(slice, starts, (ends[size - 1:] - 1).tolist())
                hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, cuts), repeat(SEED)), np.uint64, len(starts)))
                held += len(starts)
            first.append(held)
            if held > HASHES:
                flush()
        flush()
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(np.concatenate(prints).view(np.int64))],
                                         ["doc_id", "text_hash", "fingerprint"])


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per half: the nearest code word (home) and all others within two bits."""
    places = np.arange(1, 32, dtype=np.uint64)
    for batch in batches:
        whole = batch["fingerprint"].to_numpy().view(np.uint64)
        for half in (0, 1):
            bits = (whole >> np.uint64(32 * half)) & np.uint64(0x7FFFFFFF)
            # The exclusive or of the places of set bits names the bit to flip; 0: a code word already.
            wrong = np.bitwise_xor.reduce(((bits[:, None] >> (places - np.uint64(1))) & np.uint64(1)) * places, axis=1)
            at = lambda place: np.where(place > 0, np.uint64(1) << (np.maximum(place, np.uint64(1)) - np.uint64(1)), np.uint64(0))
            home = bits ^ at(wrong)
            other = wrong[:, None] ^ places
            row, k = np.nonzero((other > places) & (wrong[:, None] > 0))
            near = bits[row] ^ at(places[k]) ^ at(other[row, k])
            code = np.concatenate([home, near]) | np.uint64(half << 31)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array(whole[np.concatenate([np.arange(len(whole)), row])].view(np.int64)),
                 pa.array(np.arange(len(code)) < len(home))], ["anchor", "fingerprint", "home"])


def near_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of different values of ``fingerprint`` that differ in at most ``distance`` bits (3 at most)."""
    if not 0 <= distance <= 3:
        raise ValueError("anchors cover distances of 0 to 3 bits")
    placed = prints.select("fingerprint").distinct().mapInArrow(anchors, "anchor long, fingerprint long, home boolean")
    homes = placed.where("home").select("anchor", F.col("fingerprint").alias("a"))
    # About 30 rows for each fingerprint, which Spark can't foresee and would broadcast as a small table.
    near = placed.select("anchor", F.col("fingerprint").alias("b")).hint("merge")
    return homes.join(near, (homes.anchor == near.anchor) & (F.col("a") < F.col("b"))
                      & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, component) for every row of ``docs`` (doc_id, text).

    Words are split at white space and A-Z lower-cased. A fingerprint bit is set if it is set
    in over half of the hashed shingles, repeats included; a text of fewer words is one
    shingle, and one without words (NULL too) has fingerprint 0. component_id is the smallest
    doc_id that links of at most ``distance`` differing bits reach; rows without doc_id take
    part and are never the smallest, unless all are NULL. Where ids repeat, unlike texts can
    share a component_id; ``component``, a fingerprint, then still tells their groups apart.
    text_hash is the text's xxHash64.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        lambda batches: fingerprint(batches, shingle), "doc_id long, text_hash long, fingerprint long"), "fingerprints")
    kinds = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    # All of these grow with the documents. Going by compressed files, Spark would take them to be small and broadcast them.
    roots = component_roots(near_fingerprints(prints, distance)).hint("merge")
    rooted = kinds.join(roots, kinds.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id")).hint("merge")
    groups = rooted.join(ids, "root").select("fingerprint", "component_id", F.col("root").alias("component")).hint("merge")
    return prints.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "component")
