"""Approximate nearest neighbours over balanced posting lists.

Centroids are fitted on a bounded sample, with a price on full lists so that list sizes stay
even. Every vector joins its nearest list, and also others whose centroid is almost as near,
so neighbours across a boundary still meet. A query reads all lists whose centroid is within a
ratio of its nearest one, however many, and compares itself exactly with what they hold. Both
find centroids by walking a neighbour graph held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 16_384
DEGREE = 24
BEAM = 48
COPIES = 4
# On vectors without any clusters these find 19 of 20 neighbours with fewer comparisons than all.
COPY_RATIO = 1.02
READ_RATIO = 1.23
BLOCK = 4096


@dataclass
class Graph:
    """Unit centroids, and for each its nearest others."""

    centroids: np.ndarray
    near: np.ndarray

    def search(self, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each unit vector, nearest first, and their squared distances."""
        if beam >= len(self.centroids):
            distance = 2 - 2 * vectors @ self.centroids.T
            found = distance.argsort(axis=1, kind="stable")
            return found, np.take_along_axis(distance, found, axis=1)
        n = len(vectors)
        rows = np.arange(n)[:, None]
        found = np.tile(np.linspace(0, len(self.centroids) - 1, beam).astype(np.int64), (n, 1))
        distance = 2 - 2 * np.einsum("nd,nbd->nb", vectors, self.centroids[found])
        done = np.zeros(found.shape, bool)
        while True:
            order = distance.argsort(axis=1, kind="stable")
            found, distance, done = found[rows, order], distance[rows, order], done[rows, order]
            # Go on from each vector's nearest centroid whose neighbours it hasn't seen.
            open_rows = np.flatnonzero(~done.all(axis=1))
            if not len(open_rows):
                return found, distance
            at = done[open_rows].argmin(axis=1)
            done[open_rows, at] = True
            new = self.near[found[open_rows, at]]
            known = (new[:, :, None] == found[open_rows][:, None, :]).any(axis=2)
            away = np.where(known, np.inf, 2 - 2 * np.einsum("nd,nbd->nb", vectors[open_rows], self.centroids[new]))
            ids, far = np.concatenate([found[open_rows], new], axis=1), np.concatenate([distance[open_rows], away], axis=1)
            seen = np.concatenate([done[open_rows], np.zeros(new.shape, bool)], axis=1)
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            k = np.arange(len(open_rows))[:, None]
            found[open_rows], distance[open_rows], done[open_rows] = ids[k, best], far[k, best], seen[k, best]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1; the largest component is scaled first so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 0) -> Graph:
    """Balanced k-means on unit vectors, then the neighbour graph of its centroids."""
    sample = np.unique(sample, axis=0)
    lists = min(lists, len(sample))
    centroids = sample[np.random.default_rng(seed).choice(len(sample), lists, replace=False)]
    price = np.zeros(lists)
    for _ in range(rounds):
        own = np.concatenate([(part @ centroids.T - price).argmax(axis=1) for part in np.array_split(sample, -(-len(sample) // 1024))])
        sizes = np.bincount(own, minlength=lists)
        price += 0.02 * (sizes * lists / len(sample) - 1).clip(-1, 2)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[full] = unit(sums[full])
    degree = min(DEGREE, lists)
    near = np.concatenate([np.argsort(-(part @ centroids.T), axis=1)[:, :degree] for part in np.array_split(centroids, -(-lists // 1024))])
    return Graph(centroids, near)


def matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def assign(batches: Iterator[pa.RecordBatch], graph: Graph, ratio: float, most: int, enough: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row for each list of each vector: those within ``ratio`` of the nearest centroid's distance.

    With ``enough`` (a weight per list), further lists follow until their weights reach 1.
    """
    for batch in batches:
        vectors = matrix(batch["vector"])
        rest, beam = np.arange(len(vectors)), BEAM
        while len(rest):
            wider = []
            for own in np.array_split(rest, -(-len(rest) * beam // (1 << 17))):
                lists, distance = graph.search(unit(vectors[own]), beam)
                take = np.sqrt(np.maximum(distance, 0)) <= ratio * np.sqrt(np.maximum(distance[:, :1], 0)) + 1e-9
                take[:, most:] = False
                if enough is not None:
                    weights = enough[lists]
                    take |= np.cumsum(weights, axis=1) - weights < 1
                # If even the last centroid found belongs to the vector, there may be more: the walk is repeated with a wider beam.
                cut = take[:, -1] & (lists.shape[1] < len(graph.centroids))
                wider.append(own[cut])
                row, k = np.nonzero(take & ~cut[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, k].astype(np.int32)), *(c.take(pa.array(own[row])) for c in batch.columns)],
                                                 ["list", *batch.schema.names])
            rest, beam = np.concatenate(wider), 4 * beam


def compare(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each of its queries, with exact cosines; ties go to the smaller id."""
    out = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("vec_id", kind="stable")
        q, v = np.stack(queries["vector"]).astype(np.float64), np.stack(vectors["vector"]).astype(np.float64)
        ids, own = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        vs, heads = unit(v), np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        for at in range(0, len(q), 256):
            close = unit(q[at:at + 256]) @ vs.T
            close[own[at:at + 256, None] == ids] = -np.inf
            # Equal vectors may differ in the last digits here, so all near the k-th are scored exactly.
            best = np.maximum.reduceat(close, heads, axis=1)
            least = np.partition(best, -k, axis=1)[:, -k] if len(heads) > k else np.full(len(close), -3.0)
            row, column = np.nonzero((close >= least[:, None] - 1e-12) & (close > -3))
            a, b = q[at + row], v[column]
            score = np.einsum("nd,nd->n", a, b) / (np.sqrt(np.einsum("nd,nd->n", a, a)) * np.sqrt(np.einsum("nd,nd->n", b, b)))
            found = pd.DataFrame({"query_id": own[at + row], "vec_id": ids[column], "score": score})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["query_id", "vec_id"])
            out.append(found.groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, list_size: int = LIST_SIZE, sample: int = SAMPLE,
            copy_ratio: float = COPY_RATIO, read_ratio: float = READ_RATIO) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` nearest found in ``vectors``.

    Both have vec_id and embedding (float arrays of one length). Nearness is the cosine in
    double precision, ties go to the smaller vec_id, and a query never finds its own id. Rows
    with a NULL id, and vectors that are NULL, zero or hold a NULL or non-finite component,
    take no part; repeated ids count once, with their nearest vector. All rows are indexed; the centroids are fitted on at
    most ``sample`` rows, chosen by hash.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    pick = lambda df: df.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    vectors, queries = pick(vectors), pick(queries)
    fields = "list int, vec_id long, vector array<float>"
    rows = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = fit(unit(matrix(chosen)), min(MOST_LISTS, -(-rows // list_size)))
    posted = stored(vectors.mapInArrow(lambda batches: assign(batches, graph, copy_ratio, COPIES, None), fields), "posting_lists")
    # One count for each list.
    sizes = np.zeros(len(graph.centroids))
    for row in posted.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    enough = sizes / (COPIES * (k + 1))
    asked = stored(queries.mapInArrow(lambda batches: assign(batches, graph, read_ratio, len(graph.centroids), enough), fields), "posting_lists")
    calls = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    blocks = calls.join(posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "list")
    # Long lists are dealt into blocks, and so are the queries of lists that many read; each meets each.
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = posted.join(F.broadcast(blocks), "list").select("list", part("blocks").alias("block"), every("query_blocks").alias("query_block"), "vec_id", "vector")
    reads = asked.join(F.broadcast(blocks), "list").select("list", every("blocks").alias("block"), part("query_blocks").alias("query_block"), "vec_id", "vector")
    keys = ["list", "block", "query_block"]
    best = reads.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        lambda q, v: compare(q, v, k), "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
