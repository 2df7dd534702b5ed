"""License statements in texts, found by votes for the offset between text and template.

All runs of k consecutive words of a text are joined to the places of the same run in the
templates. A pair of places votes for a diagonal: where the template would begin in the text.
Diagonals next to each other differ by a few words put in or left out and are merged. A
merged placement is kept if its runs confirm enough of the template's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrays import run_hashes, text_slices, word_hashes, word_spans
from .contamination import PLAIN
from .license_texts import NOTICES, PHRASES
from ..sources.tables import stored

RUN = 5
# Templates of fewer than RUN words are found by runs of this length.
SHORT_RUN = 2
SHARE = 0.8
# A template may have one word in so many put in or left out at one place.
SLACK = 10
WORDS = np.frombuffer(PLAIN, np.uint8)
# The run that every text has, so that texts without any match keep their row.
EVERY_TEXT = 0


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all word runs of every text, in order; and for each text one row with EVERY_TEXT alone."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch["text"]):
            starts, ends, first = word_spans(WORDS[data], offsets)
            hashes, counts = word_hashes(WORDS[data], starts, ends), np.diff(first)
            ids = [batch[name].slice(row, end - row) for name in ("doc_id", "text_hash")]
            every = np.full(end - row, EVERY_TEXT), np.ones(end - row, np.int64)
            for values, sizes in (every, *(inner_runs(hashes, first, counts, k) for k in (SHORT_RUN, RUN))):
                runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))
                yield pa.RecordBatch.from_arrays([*ids, pa.array(counts), runs], ["doc_id", "text_hash", "n_words", "runs"])


def inner_runs(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of k words that lie inside one text, and their number per text."""
    sizes = np.maximum(counts - k + 1, 0)
    inside = np.arange(sizes.sum()) + np.repeat(first[:-1] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
    return run_hashes(hashes, k)[inside].view(np.int64) if len(inside) else np.zeros(0, np.int64), sizes


def template_runs(spark: SparkSession, templates: dict[str, tuple[str, str]]) -> DataFrame:
    """(run, template, label, n_template, k, at): each place of each run in the templates."""
    rows = [(EVERY_TEXT, None, None, 0, 0, 0)]
    for name, (label, text) in templates.items():
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ends, _ = word_spans(WORDS[data], np.array([0, len(data)]))
        if len(starts) < SHORT_RUN:
            raise ValueError(f"template {name!r} has fewer than {SHORT_RUN} words")
        k = RUN if len(starts) >= RUN else SHORT_RUN
        for at, run in enumerate(run_hashes(word_hashes(WORDS[data], starts, ends), k).view(np.int64).tolist()):
            rows.append((run, name, label, len(starts), k, at))
    # Stored, as its size then tells Spark whether to broadcast it.
    return stored(spark.createDataFrame(rows, "run long, template string, label string, n_template int, k int, at int").coalesce(1), "licenses")


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, str]] = PHRASES | NOTICES, share: float = SHARE) -> DataFrame:
    """(doc_id, n_words, spans, score) for every row of ``docs`` (doc_id, text).

    ``templates`` maps names to (label, text). Words are runs of digits, a-z and characters
    beyond ASCII, after A-Z is lower-cased. ``spans`` lists each place where at least ``share``
    of a template's words stand in order: template, label, first_word, last_word (from 0) and
    the share found. ``score`` is the largest share of any template, also below the threshold,
    and 0 without a match. NULL texts have no words; rows with equal doc_id and text each keep
    a row; other columns aren't read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    runs = texts.mapInArrow(text_runs, "doc_id long, text_hash long, n_words long, runs array<long>").select(
        "doc_id", "text_hash", "n_words", F.posexplode("runs").alias("place", "run"))
    text, template = ["doc_id", "text_hash", "n_words"], ["template", "label", "n_template", "k"]
    votes = runs.join(template_runs(docs.sparkSession, templates), "run").groupBy(
        *text, *template, (F.col("place") - F.col("at")).alias("diagonal")).agg(F.count("*").alias("n"), F.collect_set("at").alias("at"))
    by_diagonal = Window.partitionBy(*text, *template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.floor(F.col("n_template") / SLACK)
    placed = votes.withColumn("apart", apart.cast("int")).withColumn("placement", F.coalesce(F.sum("apart").over(by_diagonal), F.lit(0)))
    merged = placed.groupBy(*text, *template, "placement").agg(
        F.first("n").alias("n"), F.flatten(F.collect_list("at")).alias("at"),
        F.min(F.col("diagonal") + F.array_min("at")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("at") + F.col("k") - 1).alias("last_word"))
    found = F.size(F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + F.col("k") - 1))))) / F.col("n_template")
    span = F.struct("template", "label", "first_word", "last_word", "share")
    # The row of EVERY_TEXT has no template and counts the rows that share doc_id and text.
    return merged.withColumn("share", F.when(F.col("template").isNotNull(), found)).groupBy(*text).agg(
        F.collect_list(F.when(F.col("share") >= share, span)).alias("spans"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("template").isNull(), F.col("n"))).alias("n")
    ).select("doc_id", "n_words", "spans", "score", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")
