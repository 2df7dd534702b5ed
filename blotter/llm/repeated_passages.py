"""Removal of passages that already stand in an earlier document.

Seed and extend: every text is covered with winnowed anchors (short word runs chosen by
smallest hash), so that each window of ``window`` words holds exactly one chosen anchor,
and equal windows choose the same one. Occurrences of an anchor are joined; where all of
them stand in the same surroundings the match extends over the whole stretch that the
anchor serves, elsewhere it is extended window by window. The union of matched windows is
the set of maximal repeats of at least ``window`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, run_hashes, text_slices, word_hashes, word_spans
from ..sources.tables import stored

WINDOW = 20
ANCHOR = 8

# A place packs a word position and 24 bits of the text's hash, which tell apart rows that
# share a doc_id.
TAG_BITS = 24
STRETCHES = "doc_id long, place long, anchor long, context long, windows array<long>"


def stretches(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Per anchor occurrence: where the windows that chose it begin, and their hashes."""
    choices = window - anchor + 1
    for batch in batches:
        ids, tags = batch["doc_id"].to_numpy(zero_copy_only=False), batch["tag"].to_numpy(zero_copy_only=False)
        for row, _, data, offsets in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            if len(starts) < window:
                continue
            hashes = word_hashes(data, starts, ends)
            grams, whole = run_hashes(hashes, anchor), run_hashes(hashes, window)
            least, at = grams[:len(whole)].copy(), np.zeros(len(whole), np.int64)
            for k in range(1, choices):
                lower = grams[k:k + len(whole)] < least
                np.copyto(least, grams[k:k + len(whole)], where=lower)
                at[lower] = k
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            begins = np.flatnonzero(doc[:len(whole)] == doc[window - 1:])
            if not len(begins):
                continue
            chosen, doc = begins + at[begins], doc[begins]
            new = np.ones(len(begins), bool)
            new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
            runs = np.flatnonzero(new)
            last = np.append(runs[1:], len(begins)) - 1
            length = (last - runs + 1).astype(np.uint64)
            context = mix(whole[begins[runs]] * np.uint64(3) + mix(whole[begins[last]] + length))
            where = row + doc[runs]
            place = ((begins[runs] - first[doc[runs]]) << TAG_BITS) | tags[where]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[where], pa.int64()), pa.array(place, pa.int64()),
                pa.array(least[begins[runs]].view(np.int64)), pa.array(context.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(runs, len(begins)), pa.int32()), pa.array(whole[begins].view(np.int64))),
            ], ["doc_id", "place", "anchor", "context", "windows"])


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, place, n): n consecutive windows from ``place`` on whose words also start earlier."""
    found = docs.mapInArrow(lambda batches: stretches(batches, window, anchor), STRETCHES)
    spot = F.struct("doc_id", F.shiftright("place", TAG_BITS).alias("start"))
    # Stored first, the repeated anchors are a table of their own, and Spark can split a join on a
    # very common one; it can't where the same exchange also feeds the aggregation.
    anchors = stored(found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"), F.min(spot).alias("first")
    ).where("n > 1").drop("n"), "passages")
    seeds = stored(found.join(anchors, "anchor").withColumn("alike", F.expr("low = high"))
                   .where(~F.col("alike") | (spot > F.col("first"))).drop("low", "high", "first", "context"), "passages")
    whole = seeds.where("alike").select("doc_id", "place", F.size("windows").alias("n"))
    single = seeds.where("not alike").select("anchor", "doc_id", "place", F.posexplode("windows").alias("k", "window")).select(
        "anchor", "window", "doc_id", (F.col("place") + F.col("k").cast("long") * (1 << TAG_BITS)).alias("place"))
    earliest = stored(single.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min(spot).alias("first")).where("n > 1").drop("n"), "passages")
    parts = single.join(earliest, ["anchor", "window"]).where(spot > F.col("first"))
    return whole.unionByName(parts.select("doc_id", "place", F.lit(1).alias("n")))


def cut(batches: Iterator[pa.RecordBatch], window: int, listed: str) -> Iterator[pa.RecordBatch]:
    """Take the words of the windows in the column ``listed`` out of each text; the rest stays as it was written."""
    for batch in batches:
        places, texts, words, gone = batch[listed].to_pylist(), [], [], []
        for row, end, data, offsets in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            raw = data.tobytes()
            for k in range(end - row):
                a, b, found = first[k], first[k + 1], places[row + k]
                words.append(b - a)
                if not found:
                    gone.append(0)
                    texts.append(raw[offsets[k]:offsets[k + 1]].decode())
                    continue
                packed = np.array(found, np.int64)
                edge = np.zeros(b - a + 1, np.int64)
                np.add.at(edge, packed >> 8, 1)
                np.add.at(edge, (packed >> 8) + (packed & 255) + window - 1, -1)
                kept = np.concatenate([[False], np.cumsum(edge[:-1]) == 0, [False]])
                gone.append(int(b - a - kept.sum()))
                turn = np.flatnonzero(kept[1:] != kept[:-1]).reshape(-1, 2)
                # A kept stretch takes along the white space up to the next word.
                till = np.append(starts[a:b], offsets[k + 1])
                texts.append(b"".join(raw[starts[a + s]:till[e]] for s, e in turn).decode())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c not in ("text", listed)),
             pa.array([t if m else None for t, m in zip(texts, batch["text"].is_valid().to_pylist())], pa.string()),
             pa.array(words, pa.int64()), pa.array(gone, pa.int64())],
            [*(c for c in batch.schema.names if c not in ("text", listed)), "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` (doc_id, text, any others) with every repeated passage removed from ``text``.

    A word goes if a window of ``window`` consecutive words around it also starts earlier: in
    a smaller doc_id, or further up in the same document. Windows are judged on the input, so
    the first occurrence always stays. Adds n_words and n_removed. NULL texts stay NULL with
    0 words, texts shorter than the window stay whole, rows that share a doc_id never remove
    each other's text at the same position, and a NULL doc_id sorts before all others.
    Columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    tag = F.xxhash64("text").bitwiseAND((1 << TAG_BITS) - 1)
    found = repeated_windows(docs.select(key.alias("doc_id"), tag.alias("tag"), "text"), window, anchor)
    # Names that no column of the documents has.
    own_id, own_tag, listed = (name + "_" * max(map(len, docs.columns)) for name in ("id", "tag", "places"))
    # Start of the windows and their number (at most the anchor choices, so under 256) in one long.
    places = found.groupBy(F.col("doc_id").alias(own_id), F.col("place").bitwiseAND((1 << TAG_BITS) - 1).alias(own_tag)).agg(
        F.collect_list(F.shiftright("place", TAG_BITS) * 256 + F.col("n")).alias(listed))
    joined = docs.join(places, (key == F.col(own_id)) & (tag == F.col(own_tag)), "left")
    kinds = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds), "text string, n_words long, n_removed long"])
    return joined.select(*(f"`{f.name}`" for f in kinds), "text", listed).mapInArrow(lambda batches: cut(batches, window, listed), schema)
