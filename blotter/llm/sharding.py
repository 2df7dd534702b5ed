"""Contiguous shards of near equal size that keep atomic groups of rows together.

Groups are ordered by a 64-bit key. The smallest feasible capacity of a shard is found by
binary search, each candidate checked greedily: fill a shard as far as the capacity allows,
cut, go on. The search sees sums over key ranges, not groups. A range is divided further, by
one Spark aggregation, only while a cut could fall inside it, so a few thousand sums at a time
decide exactly over any number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

DIGITS = 12
SALTS = 1024


def smallest(feasible: Callable[[int], bool], low: int, high: int) -> int:
    """The smallest whole number from ``low`` to ``high`` that is feasible, if ``high`` is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def greedy(starts: list[int], divisible: list[bool], total: int, shards: int, capacity: int) -> list[int] | None:
    """Positions where each shard ends, or None if they don't hold everything.

    ``starts`` are the sums before each range. A shard may end inside a range marked divisible.
    """
    at, ends = 0, []
    for _ in range(shards):
        reach = min(at + capacity, total)
        if reach < total:
            k = bisect_right(starts, reach) - 1
            reach = reach if divisible[k] else starts[k]
        ends.append(at := reach)
    return ends if at == total else None


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First key of every shard but the first, for ``groups`` (key long, size long, sizes above 0)."""
    ranges = [(0, 0, 0, True)]  # bits of the key that are fixed, their value, size, more than one key
    chosen = [0]
    while True:
        path = F.lit(None)
        for k in chosen:
            bits, value, _, _ = ranges[k]
            inside = F.shiftright("key", 64 - bits) == value if bits else F.lit(True)
            path = F.when(inside, F.struct(F.lit(k).alias("k"), F.shiftright("key", 64 - min(64, bits + DIGITS)).alias("value"))).otherwise(path)
        parts: dict[int, list] = {k: [] for k in chosen}
        for row in groups.groupBy(path.alias("path")).agg(F.sum("size").alias("size"), (F.min("key") < F.max("key")).alias("open")).where(
                "path is not null").collect():
            parts[row.path.k].append((min(64, ranges[row.path.k][0] + DIGITS), row.path.value, row["size"], row.open))
        ranges = [part for k, whole in enumerate(ranges) for part in (sorted(parts[k], key=lambda p: p[1]) if k in parts else [whole])]
        starts, total = [], 0
        for _, _, size, _ in ranges:
            starts.append(total)
            total += size
        if not ranges:
            return []
        whole, divisible = [False] * len(ranges), [r[3] for r in ranges]
        least = smallest(lambda c: greedy(starts, divisible, total, shards, c) is not None, -(-total // shards), total)
        inner = {k for end in greedy(starts, divisible, total, shards, least) if end < total and starts[k := bisect_right(starts, end) - 1] < end}
        if not inner:
            ends = greedy(starts, whole, total, shards, least)
            return [ranges[k][1] << 64 - ranges[k][0] for k in (bisect_left(starts, end) for end in ends) if k < len(ranges)]
        chosen = sorted(inner)


def shard_rows(rows: DataFrame, shards: int, salts: int = SALTS) -> DataFrame:
    """``rows`` (doc_id, key long, size long) with shard (from 0) and slot (from 0, without gaps, in each shard).

    Rows of one key share a shard, and the largest shard is as small as any cut of the key
    order allows. With fewer keys than shards, the last shards stay empty. Slots follow a
    numbering inside ``salts`` parts of each shard, so a shard or key of any size is numbered
    in parallel. NULL and repeated ids are numbered like others.
    """
    cuts = minimax_cuts(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    shard = sum((F.when(F.col("key") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("_salt", F.pmod(F.xxhash64("doc_id", "key"), F.lit(salts)))
    # At most shards x salts sums.
    before = placed.groupBy("shard", "_salt").agg(F.count("*").alias("n")).withColumn(
        "_before", F.sum("n").over(Window.partitionBy("shard").orderBy("_salt")) - F.col("n")).drop("n")
    number = F.row_number().over(Window.partitionBy("shard", "_salt").orderBy("doc_id", "key"))
    return placed.withColumn("_number", number).join(F.broadcast(before), ["shard", "_salt"]).withColumn(
        "slot", F.col("_before") + F.col("_number") - 1).drop("_salt", "_before", "_number")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Size is the text's UTF-8 bytes and one for its end; equal texts form an atomic group. A
    NULL text is sized and grouped as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("key")), "sharding")
    return shard_rows(rows, shards).drop("key")
