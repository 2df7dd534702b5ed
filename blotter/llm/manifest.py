"""A Merkle manifest of a table: one hash per row, one per source and one for everything.

Rows are the leaves of one tree per source, and the roots of these trees the leaves of a last
one. Every node hashes up to FANOUT nodes below it, so a row is proven by the other nodes of
its runs. Proofs are made for many rows at once (an octopus multiproof): a part of neighbouring
rows lists the few nodes that its proofs need and its own rows don't yield, fetches them in one
join, derives all others and then writes out each row's proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
# Levels of a tree that one grouping computes.
RISE = 3
PART_ROWS = 1 << 15
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree over the sources' roots; other trees are named by the place of their first row.
TOP = -1
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_hash(columns: dict[str, str]) -> Column:
    """SHA-256 over the columns' values, each as its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    texts = [F.col(columns[name]).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` in the given order with ``place``, from 0 without gaps, counted in parallel and stored."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that are equal in all other columns may be dealt to several tasks.
    spread = rows.withColumn("_spread", F.monotonically_increasing_id())
    ranged = stored(spread.repartitionByRange(parts, *order, "_spread").sortWithinPartitions(*order).drop("_spread")
                    .withColumn("_at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("_at", 33)
    # One row for each task of the sort.
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return ranged.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        "place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_at", "_before")


def raised(level: Column) -> Column:
    """The hashes one level above ``level``, an array of hashes in order."""
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), ""), 256))


def nodes_above(leaves: DataFrame) -> DataFrame:
    """All nodes over ``leaves`` (tree, place, hash, n leaves in the tree): tree, level, place, hash, n nodes on that level."""
    out, below, level = None, leaves, 0
    while not below.where("n > 1").isEmpty():
        group = F.shiftright("place", FANOUT_BITS * RISE)
        rows = below.where("n > 1").groupBy("tree", "n", group.alias("group")).agg(F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("run"))
        rows = rows.withColumn("h0", F.col("run.hash")).drop("run").withColumn("n0", F.col("n"))
        levels = []
        for k in range(RISE):
            rows = rows.withColumn(f"n{k + 1}", F.ceil(F.col(f"n{k}") / FANOUT)).withColumn(
                f"h{k + 1}", F.when(F.col(f"n{k}") > 1, raised(F.col(f"h{k}"))))
            levels.append(F.struct(F.lit(level + k + 1).alias("level"), F.shiftleft("group", FANOUT_BITS * (RISE - k - 1)).alias("first"),
                                   F.col(f"n{k + 1}").alias("n"), F.col(f"h{k + 1}").alias("hashes")))
        nodes = rows.select("tree", F.inline(F.array(*levels))).select(
            "tree", "level", "n", "first", F.posexplode("hashes").alias("k", "hash")).select(
            "tree", "level", (F.col("first") + F.col("k")).alias("place"), "hash", "n")
        nodes = stored(nodes, "manifest")
        out = nodes if out is None else out.unionByName(nodes)
        level += RISE
        below = nodes.where(F.col("level") == level).drop("level")
    return out if out is not None else leaves.select("tree", F.lit(1).alias("level"), "place", "hash", "n").where("false")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def missing(first: int, last: int, n: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes that proofs of the leaves ``first`` to ``last`` of ``n`` need and can't derive."""
    level = 0
    while n > 1:
        yield from ((level, place) for place in range(first & -FANOUT, first))
        yield from ((level, place) for place in range(last + 1, min(n, (last | FANOUT - 1) + 1)))
        first, last, n, level = first // FANOUT, last // FANOUT, -(-n // FANOUT), level + 1


def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(run["part"], run["tree"], *node) for run in batch.to_pylist() for node in missing(run["first"], run["last"], run["n"])]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "tree", "level", "place"), row)) for row in rows], pa.schema(
            [("part", pa.int64()), ("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64())]))


def climb(fetched: dict[tuple[int, int, int], str], tree: int, hashes: list[str], first: int, n: int) -> tuple[list[tuple[int, list[str]]], str]:
    """Whole runs on every level over neighbouring leaves, each level with the place it begins at; and the root."""
    levels: list[tuple[int, list[str]]] = []
    while n > 1:
        low, after = first & -FANOUT, first + len(hashes)
        hashes = [*(fetched[tree, len(levels), place] for place in range(low, first)), *hashes,
                  *(fetched[tree, len(levels), place] for place in range(after, min(n, (after - 1 | FANOUT - 1) + 1)))]
        levels.append((low, hashes))
        hashes = [digest("".join(hashes[k:k + FANOUT])) for k in range(0, len(hashes), FANOUT)]
        first, n = low // FANOUT, -(-n // FANOUT)
    return levels, hashes[0]


def siblings(levels: list[tuple[int, list[str]]], place: int) -> list[tuple[str, str]]:
    """Per level, what stands before and after the node over ``place`` in its run."""
    out = []
    for low, hashes in levels:
        at, start = place - low, (place - low) & -FANOUT
        out.append(("".join(hashes[start:at]), "".join(hashes[at + 1:start + FANOUT])))
        place //= FANOUT
    return out


def proofs(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """Proofs of one part of neighbouring rows, with all nodes that ``missing`` names for them."""
    fetched = {(n["tree"], n["level"], n["place"]): n["hash"] for n in nodes.to_pylist()}
    trees: dict[int, list[dict]] = {}
    for row in rows.sort_by([("tree", "ascending"), ("place", "ascending")]).to_pylist():
        trees.setdefault(row["tree"], []).append(row)
    climbed = {tree: climb(fetched, tree, [r["hash"] for r in own], own[0]["place"], own[0]["n"]) for tree, own in trees.items()}
    head = next(iter(trees.values()))[0]
    top, root = climb(fetched, TOP, [subroot for _, subroot in climbed.values()], head["rank"], head["n_trees"])
    out = []
    for tree, own in trees.items():
        (levels, subroot), over, run = climbed[tree], siblings(top, own[0]["rank"]), None
        for row in own:
            if run != row["place"] // FANOUT:
                run = row["place"] // FANOUT
                shared = siblings(levels[1:], run) + over
                rest = "".join(a + b for a, b in shared)
            near = siblings(levels[:1], row["place"])
            folded = row["found"]
            for before, after in near + shared:
                folded = digest(before + folded + after)
            out.append((row["doc_id"], row["hash"], subroot, root, digest("".join(a + b for a, b in near) + rest), folded, folded == root))
    names = [field.split()[0] for field in PROOF.split(", ")]
    return pa.table([pa.array(column) for column in zip(*out)], names)


def prove_rows(docs: DataFrame, found: dict[str, str] | None = None) -> DataFrame:
    """Hash every row of ``docs``, prove it against the root of the whole table and check what is found in its place now.

    Reads doc_id, source, lang, n_chars and text. ``found`` names columns that hold present values,
    for example {"text": "text_today"}; without it rows are checked against themselves. Returns
    doc_id, leaf (the row's hash), subroot (its source's), root, proof_sha256 (hash of all nodes of
    the proof, from the row upwards), folded_root (from the present values and the proof) and
    verified. Sources are in binary order with NULL first, rows of a source by doc_id (NULL first),
    then by hash; equal rows are leaves of their own. Other columns aren't read.
    """
    recorded = {name: name for name in FIELDS}
    hashed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", row_hash(recorded).alias("hash"),
                                row_hash(recorded | (found or {})).alias("found")), "manifest")
    rows = numbered(hashed, "source", "doc_id", "hash")
    sources = numbered(rows.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("n")), "tree").select(
        F.col("source").alias("_source"), "tree", "n", F.col("place").alias("rank"))
    n_trees = sources.count()
    leaves = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "hash", "found", "tree", (F.col("place") - F.col("tree")).alias("place"), "n", "rank", F.lit(n_trees).cast("long").alias("n_trees"),
        F.floor(F.col("place") / PART_ROWS).alias("part"))
    bottom = leaves.select("tree", F.lit(0).alias("level"), "place", "hash", "n")
    inner = nodes_above(bottom.drop("level"))
    tops = bottom.unionByName(inner).where("n = 1").join(sources.select("tree", "rank"), "tree").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("rank").alias("place"), "hash", F.lit(n_trees).cast("long").alias("n"))
    nodes = bottom.unionByName(inner).unionByName(tops).unionByName(nodes_above(tops.drop("level")))
    runs = leaves.groupBy("part", "tree", "n").agg(F.min("place").alias("first"), F.max("place").alias("last")).unionByName(
        leaves.groupBy("part").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).select(
            "part", F.lit(TOP).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("n"), "first", "last"))
    # Stored, as its size then tells Spark whether to broadcast it.
    wanted = stored(runs.mapInArrow(requests, "part long, tree long, level int, place long"), "manifest")
    fetched = stored(wanted.join(nodes, ["tree", "level", "place"]).select("part", "tree", "level", "place", "hash"), "manifest")
    return leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(proofs, PROOF)
