"""Tokenised corpora as Simple-8b coded segments in ascending document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import simple8b
from .tokens import encode, pieces

END_ID = 0
SEGMENT_IDS = 1 << 20
SEGMENTS = "part int, start long, doc_ids array<long>, lengths array<long>, codes binary"


def segments(batches: Iterator[pa.RecordBatch], spec: str, end_id: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Whole documents, coded in segments of about ``limit`` ids; start counts the part's ids before each."""
    known, part, start = pieces(spec), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    docs, held = [], 0

    def coded() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(code for _, code in docs), "<u4").astype(np.uint64)
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "doc_ids": [i for i, _ in docs], "lengths": [len(code) // 4 for _, code in docs],
            "codes": simple8b.encode(ids)}], schema=pa.schema([
                ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())]))

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            code = encode(known, text.as_py() or "")
            docs.append((doc_id, code + end))
            held += len(code) // 4 + 1
            if held >= limit:
                yield coded()
                start, docs, held = start + held, [], 0
    if docs:
        yield coded()


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int = END_ID, limit: int = SEGMENT_IDS) -> None:
    """Encode every text of ``docs`` (doc_id, text), close each with ``end_id``, write them by ascending doc_id.

    ``spec`` is the JSON of a tokenizer. A NULL text counts as empty, a NULL doc_id comes
    first, and rows that share a doc_id follow each other. Each row of the files is a segment;
    the part column numbers the ranges of documents in order. ``path`` must not exist.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions(
        "doc_id", "text").mapInArrow(lambda batches: segments(batches, spec, end_id, limit), SEGMENTS).write.parquet(path)


def decoded(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, start, doc_ids, lengths, codes in zip(*(batch[c] for c in ("part", "start", "doc_ids", "lengths", "codes"))):
            ids = simple8b.decode(codes.as_buffer()).astype("<u4")
            sizes = lengths.values.to_numpy()
            ends = np.cumsum(sizes)
            columns = {
                "part": pa.array(np.full(len(sizes), part.as_py(), np.int32)), "doc_id": doc_ids.values,
                "start": pa.array(start.as_py() + ends - sizes), "n_tokens": lengths.values,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)], pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document; start counts all ids before it in the files.

    Without ``with_ids`` they are decoded and summed, but not handed on.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    docs = files.mapInArrow(lambda batches: decoded(batches, with_ids),
                            "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
    # One row for each part that was written, so few enough to number and broadcast.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    before, offsets = 0, []
    for part, n in sorted(sizes):
        offsets.append((part, before))
        before += n
    return docs.join(F.broadcast(spark.createDataFrame(offsets, "part int, before long")), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), *docs.columns[3:])
